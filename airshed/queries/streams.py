"""Queries that run a streaming job over an entire table and return its final persisted output."""

from pyspark.sql import DataFrame, SparkSession

from airshed.queries.inputs import create_lake_with_bronze
from airshed.sources.dataset import stream_table
from airshed.sources.storage import create_work_folder
from airshed.streaming.alerts import ExtremeEpisodes, Silences
from airshed.streaming.current import LatestConditions, PayloadPairing, SilverUpsert
from airshed.streaming.refresh import LakeRefresh
from airshed.streaming.windows import HourlyQuality, SlidingAqi


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh Silver and Gold as Bronze files arrive; return Gold, built from the valid readings."""
    lake = create_lake_with_bronze(spark, data_dir)
    return LakeRefresh(lake, create_work_folder(spark)).catch_up(
        lake.bronze.arriving_lines()
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into Silver, keeping the latest version of each reading."""
    return SilverUpsert(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "bronze_feed")
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest reading in the feed, with its AQI category and extreme-weather flag."""
    return LatestConditions(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "bronze_feed")
    )


def stream_payload_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each poll's weather and air-quality responses, keeping unmatched responses."""
    return PayloadPairing(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "api_responses")
    )


def stream_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's incomplete and out-of-range messages per hour, upstream of Silver."""
    return HourlyQuality(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "bronze_feed")
    )


def stream_sliding_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's air quality over three-hour windows that slide by one hour."""
    return SlidingAqi(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "bronze_feed")
    )


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per extreme-weather episode in a city, rather than one per reading."""
    return ExtremeEpisodes(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "bronze_feed")
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in a city's readings that exceed the freshness threshold, and report when readings resumed."""
    return Silences(spark, create_work_folder(spark)).catch_up(
        stream_table(spark, data_dir, "bronze_feed")
    )

"""Queries that fit models on the Silver history. Predictive models are evaluated on holdout dates."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.models import air, anomalies, climate, temperature
from airshed.sources.dataset import read_table

HOLDOUT_FROM = date(2026, 3, 22)
POLLING_START = datetime(2026, 1, 1, tzinfo=UTC)
TREND_ORIGIN = datetime(2026, 3, 1, tzinfo=UTC)


def temperature_forecast(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Forecast each city's temperature six hours ahead, with actual and previous-day values for comparison."""
    training_cutoff = datetime.combine(holdout_from, time(), UTC)
    return temperature.forecast_temperatures(
        read_table(spark, data_dir, "silver_history"), training_cutoff
    )


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's temperature trend, controlling for its daily cycle.

    Timestamps from before polling began are invalid and are excluded.
    """
    readings = read_table(spark, data_dir, "silver_history").filter(
        col("ingested_at") >= POLLING_START
    )
    return temperature.fit_daily_cycles(readings, TREND_ORIGIN)


def aqi_imputation(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Impute AQI from particulates for readings that lack it and for holdout readings with a known AQI."""
    return air.impute_aqi(read_table(spark, data_dir, "silver_history"), holdout_from)


def unhealthy_air_warning(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability that a city's next-day air quality is worse than moderate, with the actual outcome."""
    return air.predict_unhealthy_air(
        read_table(spark, data_dir, "silver_history"), holdout_from
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities by climate into six groups that can share thresholds."""
    return climate.cluster_climates(read_table(spark, data_dir, "silver_history"))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each valid reading and identify its most anomalous measurement."""
    return anomalies.score_readings(read_table(spark, data_dir, "silver_history"))

"""Queries that load Silver and publish Gold. Each returns its persisted output."""

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from airshed.operators.keys import join_on
from airshed.operators.summaries import summarise_days
from airshed.plans import gold, medallion, silver, upkeep
from airshed.plans.history import GoldHistory
from airshed.quality.gate import GateBlocked
from airshed.quality.row_checks import valid_rows
from airshed.queries.inputs import (
    HISTORY_AS_OF,
    create_empty_lake,
    create_lake_with_bronze,
    create_lake_with_history,
    polling_inputs,
)
from airshed.schemas import CITY, GOLD, POSITION
from airshed.sources.csv_files import read_csv, write_csv
from airshed.sources.dataset import read_table
from airshed.sources.runs import Run
from airshed.sources.storage import create_work_folder

_log = logging.getLogger(__name__)

FAULTY_DATES = (date(2026, 3, 27), date(2026, 3, 28))


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all non-blank Bronze lines with the declared schema. Values that do not match it become null."""
    envelopes = create_lake_with_bronze(spark, data_dir).bronze.read()
    return envelopes.select(
        *CITY,
        *POSITION,
        "ingested_at",
        "weather_raw.current.*",
        "air_quality_raw.current.*",
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze into a new Silver table of flattened, typed readings, deduplicated by city and timestamp."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver.load(lake)
    return lake.silver.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into the Silver history, skipping existing keys, and return the inserted rows."""
    lake = create_lake_with_history(spark, data_dir)
    return silver.merge(lake.silver, silver.refine_bronze(lake.bronze))


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append Bronze to Silver without checking for existing keys; report the effect on row and key counts per date."""
    lake = create_lake_with_history(spark, data_dir)
    return silver.append_and_count(lake.silver, silver.refine_bronze(lake.bronze))


def replay_partition(
    spark: SparkSession, data_dir: str, dates: Collection[date] = FAULTY_DATES
) -> DataFrame:
    """Rebuild the given Silver date partitions from Bronze and return the full Silver table."""
    lake = create_lake_with_history(spark, data_dir)
    silver.rebuild_dates(lake, dates)
    return lake.silver.read()


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by city and timestamp and write it to Silver."""
    lake = create_empty_lake(spark)
    silver.write_deduplicated(
        read_table(spark, data_dir, "silver_history"), lake.silver
    )
    return lake.silver.read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's valid rows to Silver and return the quarantined rows with their rejection reasons."""
    lake = create_empty_lake(spark)
    silver.quarantine(read_table(spark, data_dir, "silver_history"), lake)
    return lake.quarantine.read()


def silver_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a weather code column to Silver, backfill it from Bronze, and return the full table."""
    lake = create_lake_with_history(spark, data_dir)
    return upkeep.backfill_weather_code(lake.bronze, lake.silver).read()


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from the history: daily aggregates per city, with AQI category and extreme-weather flag."""
    lake = create_empty_lake(spark)
    gold.rebuild(lake.gold, read_table(spark, data_dir, "silver_history"))
    return gold.read_gold(lake.gold)


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's Gold aggregates to CSV and return the rows read back from the files."""
    export_path = f"{create_work_folder(spark)}/gold"
    write_csv(
        summarise_days(read_table(spark, data_dir, "silver_history")), export_path
    )
    return read_csv(spark, export_path, GOLD)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into the Silver history, skipping existing keys, and fully rebuild Gold."""
    lake = create_lake_with_history(spark, data_dir)
    medallion.transform(lake)
    return gold.read_gold(lake.gold)


def gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze into a lake with an existing Gold table and return the upserted Gold rows."""
    lake = create_lake_with_history(spark, data_dir)
    gold.rebuild(lake.gold, lake.silver.read())
    return medallion.transform_changes(lake)


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each Gold row across daily publishes from the feed, with its effective dates."""
    history = GoldHistory.at(spark, f"{create_work_folder(spark)}/history")
    history.create_from_feed(read_table(spark, data_dir, "bronze_feed"))
    return history.table.read()


def gated_publish(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Try to publish the valid rows, then the full history; return Gold with the attempt that wrote it."""
    lake = create_empty_lake(spark)
    history = read_table(spark, data_dir, "silver_history")
    for attempt, readings in enumerate([valid_rows(history), history], start=1):
        try:
            gold.publish(lake, readings, Run(attempt, now))
        except GateBlocked as error:
            _log.warning("Attempt %d leaves Gold as it was.\n%s", attempt, error)
    return lake.gold.read().select(
        *GOLD.names, col("published_run_id").cast("int").alias("attempt")
    )


def daily_gated_publish(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Publish Gold for each date that independently passes the quality gate and return the result per date."""
    lake = create_empty_lake(spark)
    gate_results = gold.publish_passing_dates(
        lake, read_table(spark, data_dir, "silver_history"), Run.at(now)
    )
    gold_counts = (
        lake.gold.read().groupBy("ingestion_date").agg(count("*").alias("gold_rows"))
    )
    return join_on(gate_results, gold_counts, ["ingestion_date"], "left").fillna(
        {"gold_rows": 0}
    )


def hourly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, load, validate and publish every poll run; return Gold with the last run that passed the gate."""
    lake = create_empty_lake(spark)
    medallion.run_backlog(lake, *polling_inputs(spark, data_dir))
    return lake.gold.read()


def gate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job for every poll run; return violation counts and example cities per run and row-level rule."""
    lake = create_empty_lake(spark)
    medallion.run_backlog(lake, *polling_inputs(spark, data_dir))
    return (
        lake.reports.read()
        .select("*", inline("violations"))
        .select(
            "run_id",
            "check_name",
            "column_name",
            col("rows_checked").alias("silver_rows"),
            "violation_count",
            "new_count",
            "example_cities",
            col("run_failed").alias("blocked"),
        )
    )

"""Helpers that load a dataset's tables as job inputs: a lake, a response source or a run schedule."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.plans.lake import Lake
from airshed.sources.api import LoggedSource
from airshed.sources.dataset import read_table
from airshed.sources.runs import Run, read_runs
from airshed.sources.storage import create_work_folder

# Default as-of timestamp for checks on the Silver history.
HISTORY_AS_OF = datetime(2026, 3, 29, tzinfo=UTC)


def polling_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LoggedSource, Iterator[Run]]:
    """Return the dataset's registry, a source backed by its response log, and its poll runs."""
    return (
        read_table(spark, data_dir, "cities"),
        LoggedSource(read_table(spark, data_dir, "api_responses")),
        read_runs(read_table(spark, data_dir, "poll_runs")),
    )


def replay_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the dataset's registry and recordings."""
    return read_table(spark, data_dir, "cities"), read_table(
        spark, data_dir, "recordings"
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create a temporary lake that exists for the lifetime of the application."""
    return Lake.at(spark, create_work_folder(spark))


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with Bronze seeded from the dataset's `bronze_lines`."""
    lake = create_empty_lake(spark)
    lake.bronze.append(read_table(spark, data_dir, "bronze_lines"))
    return lake


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with Bronze seeded from `bronze_lines` and Silver from `silver_history`."""
    lake = create_lake_with_bronze(spark, data_dir)
    lake.silver.create(read_table(spark, data_dir, "silver_history"))
    return lake

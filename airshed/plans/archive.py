"""Jobs that ingest a read-only archive with one envelope per file, laid out as `<run date>/<name>.json`.

Both jobs record the outcome of every file in the lake's `files` table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index, when

from airshed.functions.json_text import is_json_object, to_single_line
from airshed.operators.keys import anti_join_on
from airshed.operators.refine import (
    DEDUP_ORDER,
    deduplicate,
    flatten,
    drop_null_temperatures,
)
from airshed.plans import gold, silver
from airshed.plans.lake import Lake
from airshed.schemas import SILVER
from airshed.sources import storage
from airshed.sources.bronze import parse_envelopes
from airshed.sources.recordings import SUFFIX
from airshed.sources.small_files import read_small_files
from airshed.sources.tables import get_partition_names

_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_FILE_KEY = ["folder", "file_name"]


def _with_run_date(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "run_date", substring_index("folder", "/", -1).try_cast("date")
    )


def _skip_reason(is_readable: Column) -> Column:
    return when(~col("file_name").endswith(SUFFIX), "ignored").when(
        ~is_readable, "unreadable"
    )


def _record_outcomes(lake: Lake, files: DataFrame) -> None:
    unchanged = anti_join_on(
        lake.files.read(get_partition_names(files, "run_date")), files, _FILE_KEY
    )
    lake.files.replace_partitions(unchanged.union(files.select(unchanged.columns)))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in an archive's date folders.

    Raises `LayoutError` if the path does not exist, or has unexpected entries and no date folders.
    """
    folders = storage.list_folders(spark, f"{path}/{_DATE_FOLDER_GLOB}")
    if not folders and (
        storage.has_unexpected_entries(spark, path) or not storage.exists(spark, path)
    ):
        raise storage.LayoutError(f"{path} is not an archive: it has no <date> folders")
    return read_small_files(spark, folders)


def import_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Append the files to Bronze, preserving their original timestamps.

    Returns each file's `outcome`: `ignored` (wrong suffix), `unreadable`, `undated` (invalid folder date) or `imported`.
    """
    outcome = (
        _skip_reason(is_json_object("content"))
        .when(col("run_date").isNull(), "undated")
        .otherwise("imported")
    )
    classified = storage.stage(_with_run_date(files).withColumn("outcome", outcome))
    valid = classified.filter(col("outcome") == "imported").withColumn(
        "envelope", to_single_line("content")
    )
    lake.bronze.append(valid.hint("rebalance", "run_date"))
    _record_outcomes(lake, classified)
    return classified.drop("content")


def transform_archive(lake: Lake, path: str) -> DataFrame:
    """Append the archive's new readings to Silver and rebuild Gold, bypassing Bronze.

    Returns each file's `outcome`: `ignored` (wrong suffix), `unreadable`, `no_temperature`, `repeated` (another file's
    reading was kept for the same city and timestamp) or `loaded`. Rows for loaded files include the reading.
    """
    raw_files = _with_run_date(read_archive(lake.silver.spark, path)).withColumnRenamed(
        "content", "envelope"
    )
    files = flatten(
        parse_envelopes(raw_files), keep=[*_FILE_KEY, "run_date", "readable"]
    )
    files = storage.stage(files.withColumn("outcome", _skip_reason(col("readable"))))
    valid = drop_null_temperatures(files.filter(col("outcome").isNull()))
    loaded = storage.stage(
        deduplicate(valid, [*DEDUP_ORDER, "file_name", "folder"]).select(
            *_FILE_KEY, *SILVER.names
        )
    )

    lake.silver.append(silver.filter_new_readings(lake.silver, loaded))
    gold.rebuild(lake.gold, lake.silver.read())

    has_temperature = col("temperature_c").isNotNull()
    skip_reason = coalesce(
        "outcome", when(has_temperature, "repeated").otherwise("no_temperature")
    )
    outcomes = (
        files.select(*_FILE_KEY, "run_date", skip_reason.alias("outcome"))
        .join(loaded, _FILE_KEY, "left")
        .withColumn(
            "outcome", when(has_temperature, "loaded").otherwise(col("outcome"))
        )
    )
    _record_outcomes(lake, outcomes)
    return outcomes

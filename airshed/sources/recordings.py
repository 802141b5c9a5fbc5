"""Recordings: single-envelope JSON files, often pretty-printed, each named after a city's slug."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, left, length, lit, when

from airshed.functions.json_text import is_json_object, to_single_line
from airshed.sources.registry import slug
from airshed.sources.small_files import read_small_files
from airshed.sources.storage import list_folders

SUFFIX = ".json"


def read_recordings(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a folder, or matching a glob, as a row of `folder`, `file_name` and `content`."""
    parent, _, basename = path.rpartition("/")
    if not basename.endswith(SUFFIX) and (folders := list_folders(spark, path)):
        return read_small_files(spark, folders)
    if (basename.endswith(SUFFIX) or "*" in basename) and (
        folders := list_folders(spark, parent or ".")
    ):
        return read_small_files(spark, folders, basename)
    raise FileNotFoundError(f"no folder matches {path}")


def extract_envelopes(recordings: DataFrame) -> DataFrame:
    """Extract the `slug` and single-line `envelope` from each `.json` file. Malformed envelopes are null."""
    return (
        recordings.filter(col("file_name").endswith(SUFFIX))
        .withColumn("slug", left("file_name", length("file_name") - len(SUFFIX)))
        .withColumn(
            "envelope", when(is_json_object("content"), to_single_line("content"))
        )
        .drop("content")
    )


def filter_recorded_entries(registry: DataFrame, recordings: DataFrame) -> DataFrame:
    """Return the registry entries that have a recording, even a malformed one."""
    recorded_slugs = extract_envelopes(recordings).select("slug")
    return registry.join(
        recorded_slugs, slug("name") == recorded_slugs.slug, "left_semi"
    )


def match_recordings(registry: DataFrame, recordings: DataFrame) -> DataFrame:
    """Classify each slug as `recorded`, `unrecorded` (registry only) or `orphan` (file only)."""
    entries = (
        registry.filter(col("name").isNotNull())
        .groupBy(slug("name").alias("slug"))
        .agg(count("*").alias("entry_count"), F.min("entry_id").alias("first_entry_id"))
    )
    status = (
        when(col("file_name").isNull(), "unrecorded")
        .when(col("entry_count").isNull(), "orphan")
        .otherwise("recorded")
    )
    return entries.join(extract_envelopes(recordings), "slug", "full").select(
        "slug",
        coalesce("entry_count", lit(0)).alias("entry_count"),
        "first_entry_id",
        "file_name",
        status.alias("status"),
    )

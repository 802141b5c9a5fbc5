"""Consistency audits: conflicting duplicates in Silver, and Bronze-to-Silver reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, when, xxhash64

from airshed.functions.values import all_not_null
from airshed.operators.bloom import apply_bloom_filter
from airshed.operators.keys import flag_matching_keys
from airshed.operators.refine import (
    DEDUP_ORDER,
    at_times_of,
    deduplicate,
    flatten,
    drop_null_temperatures,
)
from airshed.schemas import MEASUREMENTS, READING_KEY
from airshed.sources.bronze import parse_envelopes
from airshed.sources.storage import stage


def find_conflicting_duplicates(silver: DataFrame) -> DataFrame:
    """Return the keys that have conflicting rows, with their version count and differing columns.

    Duplicate keys are rare. They are found by shuffling only the key hashes, and a Bloom filter of the duplicate
    hashes drops other rows during the scan. A false positive only costs an extra comparison.
    """
    value_columns = [name for name in silver.columns if name not in READING_KEY]
    hashed = silver.filter(all_not_null(*READING_KEY)).withColumn(
        "key_hash", xxhash64(*READING_KEY)
    )
    duplicate_hashes = stage(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    return (
        apply_bloom_filter(hashed, duplicate_hashes, "key_hash")
        .groupBy(*silver.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(
                ",", *(when(has_conflict(name), name) for name in value_columns)
            ).alias("differing_columns"),
        )
        .filter(col("version_count") > 1)
    )


def reconcile(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile Bronze with Silver per `run_date`, counting each Bronze line in the first matching category.

    The categories are `unreadable`, `no_temperature`, `repeated` (dropped by deduplication),
    `not_stored`, `stored_differently` (no Silver row for the key has the same measurements) and `stored_alike`.
    """
    readings = stage(
        flatten(parse_envelopes(lines), keep=["line_id", "run_date", "readable"])
    )
    bronze_counts = readings.groupBy("run_date").agg(
        count("*").alias("line_count"),
        count_if(~col("readable")).alias("unreadable"),
        count_if(col("readable") & col("temperature_c").isNull()).alias(
            "no_temperature"
        ),
        count("temperature_c").alias("usable"),
    )

    existing = at_times_of(silver, readings)
    deduplicated = deduplicate(
        drop_null_temperatures(readings), order=[*DEDUP_ORDER, "line_id"]
    )
    deduplicated = flag_matching_keys(deduplicated, existing, READING_KEY, "has_key")
    deduplicated = flag_matching_keys(
        deduplicated, existing, [*READING_KEY, *MEASUREMENTS], "has_values"
    )
    match_counts = deduplicated.groupBy("run_date").agg(
        count("*").alias("kept"),
        count_if(~col("has_key")).alias("not_stored"),
        count_if(col("has_key") & ~col("has_values")).alias("stored_differently"),
        count_if("has_values").alias("stored_alike"),
    )
    return (
        bronze_counts.join(match_counts, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            "line_count",
            "unreadable",
            "no_temperature",
            (col("usable") - col("kept")).alias("repeated"),
            "not_stored",
            "stored_differently",
            "stored_alike",
        )
    )

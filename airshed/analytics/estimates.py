"""Low-cost approximate aggregates from sketches and samples. Each task emits a fixed-size partial result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airshed.functions.times import week_start
from airshed.functions.values import finite_or_null, all_not_null
from airshed.quality.row_checks import violates_rules
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.schemas import MEASUREMENTS, READING_KEY
from airshed.sources.tables import Table

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^16 registers give a standard error of 0.4% in about 32 kB.
_HLL_LG_CONFIG_K = 16

# File name and row index distinguish duplicate rows and are stable across clusters and retries.
# A write task reuses its file names in every date partition, so the date is needed for uniqueness.
_ROW_LOCATION_COLUMNS = ("ingestion_date", "_metadata.file_name", "_metadata.row_index")


def estimate_quantiles_by_country(
    silver: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return the exact count, min and max and four approximate quantiles per country and measurement."""

    def profile_column(name: str) -> Column:
        value = finite_or_null(name)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            percentile_approx(
                value, list(_QUANTILES.values()), round(1 / rank_error)
            ).alias("quantiles"),
            F.max(value).alias("max_value"),
        )

    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        silver.groupBy("country")
        .agg(array(*map(profile_column, MEASUREMENTS)).alias("profiles"))
        .select("country", inline("profiles"))
        .filter(col("value_count") > 0)
        .select(
            "country",
            "column_name",
            "value_count",
            "min_value",
            *quantiles,
            "max_value"
        )
    )


def sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table for `build_daily_sketches` output. Reloading a date overwrites its partition."""
    schema = StructType.fromDDL(
        "ingestion_date date, row_count bigint, cities binary, readings binary"
    )
    return Table(spark, path, schema, "ingestion_date")


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Return one compact row per date with its row count and HyperLogLog sketches of its cities and readings."""
    return (
        silver.filter(all_not_null(*READING_KEY, "ingestion_date"))
        .groupBy("ingestion_date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("city"), _HLL_LG_CONFIG_K).alias("cities"),
            hll_sketch_agg(xxhash64(*READING_KEY), _HLL_LG_CONFIG_K).alias("readings"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches into row counts and distinct city and reading estimates at `day`, `week` and `all` grain."""
    period_starts = {
        "day": col("ingestion_date"),
        "week": week_start("ingestion_date"),
        "all": lit(None),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("city_estimate"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("reading_estimate"),
        )
    )


def find_heavy_hitter_cities(silver: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the cities that account for at least `min_share` of all rows.

    A frequent-items sketch yields a bounded candidate list with no false negatives. A second scan
    counts only those candidates, so neither pass stores or shuffles a counter for every city.
    """
    cities = silver.select("city").filter(all_not_null("city"))
    candidates = cities.freqItems(["city"], support=min_share / 2).first()[0]
    counts = cities.groupBy(
        when(col("city").isin(candidates), col("city")).alias("city")
    ).agg(count("*").alias("row_estimate"))
    return (
        counts.agg(
            collect_list(struct(*counts.columns)).alias("counts"),
            F.sum("row_estimate").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            all_not_null("city")
            & (col("row_estimate") / col("total_rows") >= min_share)
        )
    )


def estimate_violation_rates(
    stored_silver: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate the violation rates of the completeness and range rules from one deterministic sample.

    `stored_silver` must be read directly from Parquet, because sampling hashes each row's file name and row index.
    """
    normalized_hash = xxhash64(*_ROW_LOCATION_COLUMNS, lit(seed)) / 2.0**64 + 0.5
    is_sampled = normalized_hash < fraction

    def count_violations(check_name: str) -> Column:
        violation_count = count_if(
            is_sampled & violates_rules(stored_silver, rules, check_name)
        )
        return struct(
            lit(check_name).alias("check_name"),
            violation_count.alias("bad_sample_rows"),
        )

    return (
        stored_silver.agg(
            count("*").alias("total_rows"),
            count_if(is_sampled).alias("sample_rows"),
            array(
                count_violations("completeness"), count_violations("value_ranges")
            ).alias("checks"),
        )
        .select("*", inline("checks"))
        .withColumn("estimated_share", try_divide("bad_sample_rows", "sample_rows"))
        .select(
            "check_name",
            "total_rows",
            "sample_rows",
            "bad_sample_rows",
            "estimated_share",
        )
    )

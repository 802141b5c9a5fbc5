"""Running totals over sorted values, used for ranks and exact quantiles in groups of any size.

A plain window would sort an entire group in one task. Instead, values are bucketed into narrow
ranges, each bucket is aggregated independently, and only the bucket subtotals are combined in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, rint, signum

from airshed.operators.keys import join_on

# Each bucket is about 0.4% wide, so fewer than 400,000 buckets cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 256


def _log_bucket(value_col: str) -> Column:
    return signum(value_col) * rint(log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)


def running_totals(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total `<name>_up_to` and a group total `<name>_total` for each of `count_cols`.

    `histogram` has one row per group and value. It is read twice, so it should come from staged data
    or from a shuffle that Spark can reuse.
    """
    bucketed = histogram.withColumn("_range", _log_bucket(value_col))
    value_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = bucketed.withColumns(
        {f"_{name}_within": F.sum(name).over(value_window) for name in count_cols}
    )

    group_window = Window.partitionBy(*keys)
    bucket_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, 0
    )
    subtotals = bucketed.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = subtotals.select(
        *keys,
        "_range",
        *(
            (F.sum(name).over(bucket_window) - col(name)).alias(f"_{name}_below")
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )
    return join_on(local_sums, offsets, [*keys, "_range"]).select(
        *histogram.columns,
        *(
            (col(f"_{name}_below") + col(f"_{name}_within")).alias(f"{name}_up_to")
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add the descending rank as `rank_col`: one plus the number of rows in the group with a strictly higher value."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    ranks = running_totals(histogram, keys, value_col, ["rows"]).select(
        *keys, value_col, (col("rows_total") - col("rows_up_to") + 1).alias(rank_col)
    )
    return join_on(df, ranks, [*keys, value_col])

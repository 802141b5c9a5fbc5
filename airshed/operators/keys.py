"""Key-based deduplication and join helpers. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed key
    shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared key columns. Tolerates skew on the left side.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a
    shuffle. A plain join against an aggregate reuses the aggregate's shuffle, which prevents the split.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Struct comparison is null-safe, and a single struct key lets the join reuse the shuffle from `distinct`.
    return df.select(struct(*keys).alias("_known_key")).distinct()


def anti_join_on(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not occur in `other`, which may contain any number of duplicate keys."""
    return df.join(
        _distinct_keys(other, keys), struct(*keys) == col("_known_key"), "left_anti"
    )


def flag_matching_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's key occurs in `other`."""
    joined_df = df.join(
        _distinct_keys(other, keys), struct(*keys) == col("_known_key"), "left"
    )
    return joined_df.withColumn(flag_col, col("_known_key").isNotNull()).drop(
        "_known_key"
    )

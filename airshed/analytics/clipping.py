"""Compute a plausible temperature range per city using iterative sigma clipping.

Clipping only trims the tails, so a city's retained values form an interval. Readings are aggregated
into a histogram of distinct values, typically a few hundred bins, which is clipped to convergence
within a single row. Cities with too many distinct values fall back to one distributed pass per
iteration. Both paths use the formulas in `_Spread`, so they produce the same results.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    element_at,
    forall,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from airshed.functions.values import all_finite, all_not_null
from airshed.operators.keys import join_on
from airshed.schemas import CITY
from airshed.sources.storage import StagingTable, release_staged, stage

MAX_VALUES_PER_ROW = 100_000

_SIGMA_THRESHOLD = 3
_TOLERANCE = 0.000001


class _Spread(NamedTuple):
    """The count (`n`) and range (`low` to `high`) of a city's retained values.

    Values are scaled by the largest magnitude before summing, so extreme values cannot overflow.
    """

    n: Column
    low: Column
    high: Column

    @classmethod
    def of(cls, state: Column) -> "_Spread":
        return cls(state.n, state.low, state.high)

    @property
    def unit(self) -> Column:
        return greatest(F.abs(self.low), F.abs(self.high), lit(1.0))

    def mean_term(self, value: Column, frequency: Column) -> Column:
        return value / self.unit * (frequency / self.n)

    def variance_term(self, value: Column, frequency: Column, mean: Column) -> Column:
        return F.pow(value / self.unit - mean, 2) * (frequency / self.n)

    def is_outlier(self, value: Column, mean: Column, variance: Column) -> Column:
        return (
            F.abs(value / self.unit - mean) - _SIGMA_THRESHOLD * sqrt(variance)
            > _TOLERANCE / self.unit
        )


def _array_sum(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _histogram_stats(bins: Column, iteration_count: Column) -> Column:
    """Return a struct of the sorted bins, their `_Spread` fields, mean and variance, and the iteration count."""

    def init_state(bins: Column) -> Column:
        n = _array_sum(bins.times).cast("long")
        fields = {
            "bins": bins,
            "n": n,
            "low": bins[0].value,
            "high": element_at(bins, -1).value,
            "steps": iteration_count,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def with_mean(state: Column) -> Column:
        terms = transform(
            state.bins,
            lambda entry: _Spread.of(state).mean_term(entry.value, entry.times),
        )
        return state.withField("mean", _array_sum(terms))

    def with_variance(state: Column) -> Column:
        spread = _Spread.of(state)
        terms = transform(
            state.bins,
            lambda entry: spread.variance_term(entry.value, entry.times, state.mean),
        )
        return state.withField("variance", _array_sum(terms))

    # Transforming a one-element array binds each result to a lambda variable, so it is evaluated only once.
    return reduce(transform, [init_state, with_mean, with_variance], array(bins))[0]


def _sigma_clip_arrays(value_counts: DataFrame) -> DataFrame:
    def clip(state: Column, iteration: Column) -> Column:
        def is_inlier(entry: Column) -> Column:
            return ~_Spread.of(state).is_outlier(
                entry.value, state.mean, state.variance
            )

        should_continue = (state.steps == iteration - 1) & ~forall(
            state.bins, is_inlier
        )
        return when(
            should_continue,
            _histogram_stats(F.filter(state.bins, is_inlier), iteration),
        ).otherwise(state)

    # Every iteration but the last removes at least one bin, so the bin count bounds the iteration count.
    bins = col("bins")
    clipped = aggregate(
        sequence(lit(1), size(bins)), _histogram_stats(bins, lit(0)), clip
    )
    return (
        value_counts.groupBy(*CITY)
        .agg(
            F.sum("times").alias("total"),
            sort_array(collect_list(struct("value", "times"))).alias("bins"),
        )
        .select(*CITY, "total", inline(array(clipped)))
        .drop("bins")
    )


def _sigma_clip_distributed(value_counts: DataFrame) -> DataFrame:
    value, frequency, mean, variance = map(col, ("value", "times", "mean", "variance"))
    spread = _Spread(*map(col, _Spread._fields))
    moment_terms = {
        "mean": spread.mean_term(value, frequency),
        "variance": spread.variance_term(value, frequency, mean),
    }
    has_outlier = spread.is_outlier(spread.low, mean, variance) | spread.is_outlier(
        spread.high, mean, variance
    )
    iterations = StagingTable(value_counts.sparkSession)
    while not iterations.count or not value_counts.isEmpty():
        city_stats = value_counts.groupBy(*CITY, "total").agg(
            F.sum(frequency), F.min(value), F.max(value)
        )
        city_stats = city_stats.toDF(*CITY, "total", *_Spread._fields)
        for name, term in moment_terms.items():
            city_stats = (
                join_on(value_counts, city_stats, [*CITY, "total"])
                .groupBy(city_stats.columns)
                .agg(F.sum(term).alias(name))
            )
        unconverged = iterations.add(
            city_stats.withColumn("steps", lit(iterations.count))
        ).filter(has_outlier)
        inliers = join_on(value_counts, unconverged, [*CITY, "total"]).filter(
            ~spread.is_outlier(value, mean, variance)
        )
        previous_counts = value_counts
        value_counts = stage(inliers.select(value_counts.columns))
        release_staged(previous_counts)
    return iterations.read().filter(~has_outlier)


def sigma_clip_temperatures(
    silver: DataFrame, max_values_per_row: int = MAX_VALUES_PER_ROW
) -> DataFrame:
    """Return per-city temperature statistics after iteratively removing three-sigma outliers until none remain."""
    value_counts = stage(
        silver.filter(all_not_null(*CITY) & all_finite("temperature_c"))
        .groupBy(*CITY, col("temperature_c").alias("value"))
        .agg(count("*").alias("times"))
    )
    oversized_cities = stage(
        value_counts.groupBy(*CITY)
        .agg(F.sum("times").alias("total"), count("*").alias("values"))
        .filter(col("values") > max_values_per_row)
    )
    clipped = _sigma_clip_arrays(
        value_counts.join(oversized_cities, list(CITY), "left_anti")
    )
    if not oversized_cities.isEmpty():
        clipped = clipped.unionByName(
            _sigma_clip_distributed(value_counts.join(oversized_cities, list(CITY)))
        )
    scale = _Spread(*map(col, _Spread._fields)).unit
    return clipped.withColumns(
        {"mean_c": col("mean") * scale, "std_c": sqrt("variance") * scale}
    ).selectExpr(
        *CITY,
        "n AS kept_count",
        "total - n AS discarded_count",
        "mean_c",
        "std_c",
        "low AS low_c",
        "high AS high_c",
        "steps AS round_count",
    )

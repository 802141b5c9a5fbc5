"""Skew-resistant window operations over each city's time series.

A window partitioned only by city would put a heavily polled city into a single task. Instead, each
time series is split into slices and every operation has two phases: it runs within each slice, then
combines only the boundary rows per city to resolve results that cross slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from airshed.functions.times import DAY, period_number
from airshed.functions.values import all_not_null
from airshed.schemas import CITY
from airshed.sources.storage import stage

ROWS_PER_SLICE = 200_000


@dataclass(frozen=True)
class Timeline:
    """A time series with one `value` per key and timestamp `at`, partitioned into time slices."""

    points: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        value: Column,
        keys: Sequence[str] = CITY,
        time_col: str = "ingested_at",
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> "Timeline":
        """Build a timeline of the minimum non-null `value` per key and timestamp, dropping null keys and timestamps.

        A slice covers one key for one day. Oversized days are split into enough equal intervals to average
        at most `rows_per_slice` rows; detecting those days costs one scan of the key and time columns.
        """
        series = readings.filter(all_not_null(*keys, time_col)).select(
            *keys,
            period_number(time_col, DAY).alias("day"),
            col(time_col).alias("at"),
            value.alias("value"),
        )
        micros = unix_micros("at")
        span = ceil(
            (F.max(micros) - F.min(micros) + 1) / ceil(count("*") / rows_per_slice)
        )
        skewed_days = stage(
            series.groupBy(*keys, "day")
            .agg(count("*").alias("rows"), span.alias("span"))
            .filter(col("rows") > rows_per_slice)
            .drop("rows")
        )
        df = series.join(skewed_days, [*keys, "day"], "left")
        if not skewed_days.isEmpty():
            # Time slicing cannot split rows with the same timestamp, so deduplicate them before the window shuffle.
            deduped = (
                df.filter(all_not_null("span"))
                .groupBy(*keys, "day", "span", "at")
                .agg(F.min("value").alias("value"))
            )
            df = df.filter(col("span").isNull()).unionByName(deduped)

        dedup_window = Window.partitionBy(*keys, "day", "part").orderBy(
            "at", asc_nulls_last("value")
        )
        points = (
            df.withColumn(
                "part", coalesce(call_function("div", micros, col("span")), lit(0))
            )
            .withColumn("repeated", col("at").eqNullSafe(lag("at").over(dedup_window)))
            .filter("NOT repeated")
            .drop("span", "repeated")
        )
        return cls(points, keys)

    @property
    def _slice(self) -> list[str]:
        return [*self.keys, "day", "part"]

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice).orderBy("at")

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("day", "part")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _to_seams(self, df: DataFrame, keep: Column) -> DataFrame:
        # Boundary rows share one window partition (a null `lane`) per key. Interior rows are already
        # final and stay partitioned by slice.
        is_boundary = col("opens_slice") | col("closes_slice")
        return df.filter(is_boundary | keep).withColumn(
            "lane", when(~is_boundary, struct("day", "part"))
        )

    def with_neighbours(self, keep: Column) -> DataFrame:
        """Add `previous` and `next` structs of `at` and `value`, then filter by `keep`, which may reference them."""
        point = struct("at", "value")
        slice_window = self._within_slice()
        slice_results = self.points.withColumns(
            {
                "previous": lag(point).over(slice_window),
                "next": lead(point).over(slice_window),
            }
        ).withColumns(
            {
                "opens_slice": col("previous").isNull(),
                "closes_slice": col("next").isNull(),
            }
        )

        merge_window = Window.partitionBy(*self.keys, "lane").orderBy("at")
        merged = self._to_seams(slice_results, keep).withColumns(
            {
                "previous": coalesce("previous", lag(point).over(merge_window)),
                "next": coalesce("next", lead(point).over(merge_window)),
            }
        )
        return merged.filter(keep).select(*self.points.columns, "previous", "next")

    def _pieces_of_runs(self) -> DataFrame:
        """Return runs of consecutive equal values within each slice, excluding interior single-point runs."""
        slice_window = self._within_slice()
        is_run_start = col("starts")
        flagged = self.points.withColumns(
            {
                "place": row_number().over(slice_window),
                "starts": ~col("value").eqNullSafe(lag("value").over(slice_window)),
                "ends": ~col("value").eqNullSafe(lead("value").over(slice_window)),
                "closes_slice": lead("at").over(slice_window).isNull(),
            }
        )

        def get_run_start_value(col_name: str) -> Column:
            return when(is_run_start, col(col_name)).otherwise(
                lag(col_name).over(slice_window)
            )

        return (
            flagged.filter("starts != ends OR place = 1 OR closes_slice")
            .withColumns(
                {
                    "first_at": get_run_start_value("at"),
                    "first_place": get_run_start_value("place"),
                }
            )
            .filter("ends")
            .selectExpr(
                *self._slice,
                "value",
                "first_at",
                "at AS last_at",
                "place - first_place + 1 AS length",
                "first_place = 1 AS opens_slice",
                "closes_slice",
            )
        )

    def runs(self, keep: Column) -> DataFrame:
        """Return runs of a repeated `value` matching `keep`, which may reference `first_at`, `last_at` and `length`."""
        segments = self._pieces_of_runs()
        keep = keep & (col("length") > 1)
        merge_window = Window.partitionBy(*self.keys, "lane").orderBy("first_at")
        continues_run = col("opens_slice") & col("value").eqNullSafe(
            lag("value").over(merge_window)
        )
        return (
            self._to_seams(segments, keep)
            .withColumn("changed", ~continues_run)
            .withColumn("run", count_if("changed").over(merge_window))
            .groupBy(*self.keys, "lane", "run", "value")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("length").alias("length"),
            )
            .filter(keep)
            .drop("lane", "run")
        )

    def versions(self) -> DataFrame:
        """Return each change of `value` with its 1-based version `number` and validity interval, `at` to `until`."""
        previous = col("previous")
        changes = stage(
            self.with_neighbours(
                previous.isNull() | ~previous.value.eqNullSafe(col("value"))
            ).drop("previous", "next")
        )
        key_window = Window.partitionBy(*self.keys).orderBy("day", "part")
        slice_offsets = (
            changes.groupBy(*self._slice)
            .agg(count("*").alias("changes"), F.min("at").alias("first_at"))
            .select(
                *self._slice,
                coalesce(F.sum("changes").over(self._earlier_slices()), lit(0)).alias(
                    "earlier_changes"
                ),
                lead("first_at").over(key_window).alias("next_slice_at"),
            )
        )
        slice_window = self._within_slice()
        return changes.join(slice_offsets, self._slice).select(
            *self.keys,
            "value",
            (col("earlier_changes") + row_number().over(slice_window)).alias("number"),
            "at",
            coalesce(lead("at").over(slice_window), "next_slice_at").alias("until"),
        )

    def gaps(self) -> DataFrame:
        """Return the points with a null value, each with the last preceding non-null point as `latest`, if any."""
        valid_point = when(col("value").isNotNull(), struct("at", "value"))
        running_window = self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        latest = last(valid_point, ignorenulls=True)
        is_slice_end = lead("at").over(self._within_slice()).isNull()
        slice_results = stage(
            self.points.withColumns(
                {"latest": latest.over(running_window), "closes_slice": is_slice_end}
            ).filter("value IS NULL OR closes_slice")
        )
        carried_forward = slice_results.filter("closes_slice").select(
            *self._slice,
            last("latest", ignorenulls=True)
            .over(self._earlier_slices())
            .alias("carried"),
        )
        return (
            slice_results.filter(col("value").isNull())
            .join(carried_forward, self._slice)
            .select(*self.keys, "at", coalesce("latest", "carried").alias("latest"))
        )

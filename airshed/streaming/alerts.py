"""Alerts of unbounded duration: extreme weather episodes and silences (gaps in a city's messages).

Both jobs bucket each micro-batch into time slots as wide as the gap threshold. A longer gap cannot fit inside
a slot, so each slot reduces to its first and last timestamp, leaving only a few rows per day for even the
busiest city. The slots are then merged into the existing alerts they overlap. Alerts are partitioned by end
date, so partition pruning skips those that ended before the batch's messages.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from airshed.functions.signals import is_extreme_weather
from airshed.functions.times import to_micros, micros_between, period_number, utc_date
from airshed.functions.values import (
    FRESHNESS_LIMIT,
    finite_or_null,
    all_plausible,
    all_not_null,
)
from airshed.operators.keys import flag_matching_keys
from airshed.operators.refine import at_times_of, flatten
from airshed.schemas import CITY
from airshed.sources.storage import staged
from airshed.sources.tables import Table
from airshed.streaming.job import StreamJob
from airshed.streaming.sinks import (
    BatchStore,
    PartitionUpdate,
    build_partition_update,
    apply_partition_update,
)

_EXTREME_READING_SCHEMA = (
    "city string, country string, ingested_at timestamp, batch_id bigint, day date"
)
_EPISODE_SCHEMA = (
    "city string, country string, first_at timestamp, last_at timestamp, reading_count bigint, max_temp_c double, "
    "min_temp_c double, max_wind_kmh double, day date"
)
_SILENCE_SCHEMA = "city string, country string, last_heard_at timestamp, resumed_at timestamp, silent_micros bigint, day date"


def _preceding_intervals_window() -> WindowSpec:
    return (
        Window.partitionBy(*CITY)
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _interval_bounds() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _find_overlapping_alerts(
    alerts: Table, start_col: str, end_col: str, slots_df: DataFrame, margin: timedelta
) -> DataFrame:
    """Return existing alerts that overlap the time range of their city's slots, extended by `margin`."""
    since = unix_micros(F.min("first_at")) - to_micros(margin)
    until = unix_micros(F.max("last_at")) + to_micros(margin)
    earliest, latest = (
        timestamp_micros(lit(bound).cast("long"))
        for bound in slots_df.agg(since, until).first()
    )
    return (
        alerts.read()
        .filter((col("day") >= utc_date(earliest)) & (col(start_col) <= latest))
        .join(
            slots_df.groupBy(*CITY).agg(since.alias("since"), until.alias("until")),
            list(CITY),
        )
        .filter(
            (unix_micros(end_col) >= col("since"))
            & (unix_micros(start_col) <= col("until"))
        )
        .select(alerts.schema.names)
    )


class ExtremeEpisodes(StreamJob):
    """Sessionize each city's extreme readings into episodes, with consecutive readings at most `gap` apart.

    A late reading can extend an episode or merge two episodes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = FRESHNESS_LIMIT
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.instants = self._table("extreme_instants", _EXTREME_READING_SCHEMA, "day")
        self.table = self._table("episodes", _EPISODE_SCHEMA, "day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        temperature = col("temperature_c")
        wind = finite_or_null("wind_speed_kmh")
        ingested_at = col("ingested_at")
        return (
            flatten(stream_df)
            .filter(all_not_null(*CITY, "ingested_at") & all_plausible("temperature_c"))
            .filter(is_extreme_weather(temperature, temperature, wind))
            .select(
                *CITY,
                ingested_at,
                temperature,
                wind.alias("wind_kmh"),
                utc_date(ingested_at).alias("day"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        join_keys = [*CITY, "ingested_at"]
        with staged(batch_df.distinct()) as readings_df:
            partitions = self.instants.append(
                readings_df.withColumn("batch_id", lit(batch_id))
            )
            previous_df = at_times_of(
                self.instants.read(partitions), readings_df
            ).filter(col("batch_id") < batch_id)
            with staged(
                self._slots(
                    flag_matching_keys(readings_df, previous_df, join_keys, "counted")
                )
            ) as slots_df:
                apply_partition_update(
                    self.table, batch_id, lambda: self._joined(slots_df)
                )

    def results(self) -> DataFrame:
        return self.table.read().drop("day")

    def _slots(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.groupBy(
            *CITY, period_number("ingested_at", self.gap).alias("slot")
        ).agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            count_distinct(when(~col("counted"), col("ingested_at"))).alias(
                "reading_count"
            ),
            F.max("temperature_c").alias("max_temp_c"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("wind_kmh").alias("max_wind_kmh"),
        )

    def _joined(self, slots_df: DataFrame) -> PartitionUpdate:
        overlapping_df = _find_overlapping_alerts(
            self.table, "first_at", "last_at", slots_df, self.gap
        )
        gap_micros = micros_between(
            F.max("last_at").over(_preceding_intervals_window()), "first_at"
        )
        episodes_df = (
            overlapping_df.drop("day")
            .unionByName(slots_df.drop("slot"))
            .withColumn("starts", gap_micros > to_micros(self.gap))
            .withColumn(
                "episode",
                count_if("starts").over(Window.partitionBy(*CITY).orderBy("first_at")),
            )
            .groupBy(*CITY, "episode")
            .agg(
                *_interval_bounds(),
                F.sum("reading_count").alias("reading_count"),
                *(F.max(name).alias(name) for name in ("max_temp_c", "max_wind_kmh")),
                F.min("min_temp_c").alias("min_temp_c"),
            )
        )
        return build_partition_update(
            self.table,
            overlapping_df,
            episodes_df.withColumn("day", utc_date("last_at")),
        )


class Silences(StreamJob):
    """Track periods longer than `gap` in which a city sent no messages. Ongoing ones have a null `resumed_at`.

    The current event time is the latest `sent_at` in the feed. A late message can shorten or split a silence.
    Ongoing silences grow with event time, so they are stored separately, as are each city's first and last send times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = FRESHNESS_LIMIT
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.heard = BatchStore(spark, f"{folder}/heard")
        self.table = self._table("ended_silences", _SILENCE_SCHEMA, "day")
        self.ongoing = self._table("ongoing_silences", _SILENCE_SCHEMA, "day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(*CITY, "sent_at AS first_at", "sent_at AS last_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_bounds_df = batch_df.groupBy(
            *CITY, period_number("first_at", self.gap)
        ).agg(*_interval_bounds())
        with staged(slot_bounds_df.select(batch_df.columns)) as slots_df:
            previous_df = self.heard.read(batch_id - 1) or slots_df.limit(0)
            apply_partition_update(
                self.table,
                batch_id,
                lambda: self._interrupted(
                    slots_df.filter(all_not_null(*CITY)), previous_df
                ),
            )
            bounds_df = self.heard.write(
                batch_id,
                previous_df.union(slots_df).groupBy(*CITY).agg(*_interval_bounds()),
            )
        max_event_time = bounds_df.agg(F.max("last_at")).scalar()
        last_seen_df = bounds_df.filter(all_not_null(*CITY)).withColumnRenamed(
            "last_at", "last_heard_at"
        )
        self.ongoing.overwrite(
            self._long_enough(last_seen_df, max_event_time).withColumn(
                "resumed_at", lit(None)
            )
        )

    def results(self) -> DataFrame:
        return self.table.read().union(self.ongoing.read()).drop("day")

    def _long_enough(self, gaps_df: DataFrame, end: Column) -> DataFrame:
        duration_df = gaps_df.withColumns(
            {
                "silent_micros": micros_between("last_heard_at", end),
                "day": utc_date(end),
            }
        )
        return duration_df.filter(col("silent_micros") > to_micros(self.gap))

    def _interrupted(
        self, slots_df: DataFrame, bounds_df: DataFrame
    ) -> PartitionUpdate:
        """Subtract the slots from existing silences and from the time outside each city's known message range."""

        def unpivot_bounds(df: DataFrame, start_col: str, stop_col: str) -> DataFrame:
            expr = f"stack(2, {start_col}, {start_col}, 1, {stop_col}, {stop_col}, -1) AS (first_at, last_at, awake)"
            return df.selectExpr(*CITY, expr)

        overlapping_df = _find_overlapping_alerts(
            self.table, "last_heard_at", "resumed_at", slots_df, timedelta()
        )
        gaps_df = (
            slots_df.withColumn("awake", lit(0))
            .union(unpivot_bounds(overlapping_df, "resumed_at", "last_heard_at"))
            .union(
                unpivot_bounds(
                    bounds_df.join(slots_df.select(*CITY), list(CITY), "left_semi"),
                    "first_at",
                    "last_at",
                )
            )
            .select(
                *CITY,
                F.max("last_at")
                .over(_preceding_intervals_window())
                .alias("last_heard_at"),
                col("first_at").alias("resumed_at"),
                F.sum("awake").over(_preceding_intervals_window()).alias("awake"),
            )
            .filter(col("awake") == 0)
        )
        return build_partition_update(
            self.table, overlapping_df, self._long_enough(gaps_df, col("resumed_at"))
        )

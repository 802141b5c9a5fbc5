"""Time-window aggregations that stay correct with arbitrarily late or duplicate messages.

Tables are partitioned by hours since the Unix epoch, so a late message only triggers recomputation of nearby hours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, window

from airshed.functions.exact import rounded_mean
from airshed.functions.signals import aqi_category
from airshed.functions.times import HOUR, period_number
from airshed.functions.values import all_plausible, all_not_null
from airshed.operators.refine import flatten
from airshed.quality.row_checks import violates_rules
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.schemas import CITY
from airshed.streaming.job import StreamJob
from airshed.streaming.sinks import append_and_refresh_summary


class HourlyQuality(StreamJob):
    """Counts feed messages that violate the completeness and range rules, per hour of `sent_at`."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.log = self._table(
            "verdicts",
            "message_id bigint, sent_at timestamp, incomplete boolean, out_of_range boolean, hour bigint",
            "hour",
        )
        self.table = self._table(
            "hours",
            "hour_start timestamp, message_count bigint, incomplete_count bigint, out_of_range_count bigint, "
            "passed boolean, hour bigint",
            "hour",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        readings_df = flatten(stream_df, keep=["message_id", "sent_at"])
        return readings_df.select(
            "message_id",
            "sent_at",
            violates_rules(readings_df, self.rules, "completeness").alias("incomplete"),
            violates_rules(readings_df, self.rules, "value_ranges").alias(
                "out_of_range"
            ),
            period_number("sent_at", HOUR).alias("hour"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        append_and_refresh_summary(self.log, batch_df, self._count_per_hour, self.table)

    def results(self) -> DataFrame:
        return self.table.read().drop("hour")

    @staticmethod
    def _count_per_hour(check_results_df: DataFrame) -> DataFrame:
        return (
            check_results_df.distinct()
            .groupBy("hour", window("sent_at", "1 hour").start.alias("hour_start"))
            .agg(
                count("*").alias("message_count"),
                count_if("incomplete").alias("incomplete_count"),
                count_if("out_of_range").alias("out_of_range_count"),
                bool_and(~col("incomplete") & ~col("out_of_range")).alias("passed"),
            )
        )


class SlidingAqi(StreamJob):
    """Aggregates AQI per city over three-hour windows with a one-hour slide."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = self._table(
            "readings",
            "city string, country string, ingested_at timestamp, us_aqi double, hour bigint",
            "hour",
        )
        self.table = self._table(
            "windows",
            "city string, country string, window_start timestamp, reading_count bigint, max_us_aqi double, "
            "avg_us_aqi double, aqi_category string, hour bigint",
            "hour",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            flatten(stream_df)
            .filter(all_not_null(*CITY, "ingested_at") & all_plausible("us_aqi"))
            .select(
                *CITY,
                "ingested_at",
                "us_aqi",
                period_number("ingested_at", HOUR).alias("hour")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A reading also belongs to the windows that started in the previous two hours.
        append_and_refresh_summary(
            self.log, batch_df, self._summarise_windows, self.table, reach=(-2, -1, 0)
        )

    def results(self) -> DataFrame:
        return self.table.read().drop("hour")

    @staticmethod
    def _summarise_windows(readings_df: DataFrame) -> DataFrame:
        return (
            readings_df.distinct()
            .groupBy(
                *CITY,
                window("ingested_at", "3 hours", "1 hour").start.alias("window_start")
            )
            .agg(
                count("*").alias("reading_count"),
                F.max("us_aqi").alias("max_us_aqi"),
                rounded_mean("us_aqi", 0).alias("avg_us_aqi"),
            )
            .withColumn("aqi_category", aqi_category(col("avg_us_aqi")))
            .withColumn("hour", period_number("window_start", HOUR))
        )

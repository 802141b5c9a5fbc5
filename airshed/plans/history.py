"""SCD Type 2 history of published Gold rows, used to reproduce the dashboard as of any earlier date.

Each version is valid from publication date `valid_from` (inclusive) to `valid_to` (exclusive).
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType

from airshed.functions.times import utc_date
from airshed.functions.values import all_not_null
from airshed.operators.keys import (
    first_per_key,
    join_on,
    flag_matching_keys,
    anti_join_on,
)
from airshed.operators.refine import flatten, newest_first
from airshed.operators.summaries import summarise_days
from airshed.schemas import CITY_DAY, GOLD, READING_KEY, extend_schema
from airshed.sources.storage import staged
from airshed.sources.tables import Table, get_partition_names

_VERSIONS = extend_schema(GOLD, valid_from=DateType(), valid_to=DateType())


def _reading_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each reading per send date, valid from `sent_on` until `replaced_on`."""
    valid = flatten(feed, keep=["message_id", "sent_at"]).filter(
        all_not_null(*READING_KEY, "temperature_c")
    )
    daily = first_per_key(
        valid.withColumn("sent_on", utc_date("sent_at")),
        [*READING_KEY, "sent_on"],
        newest_first(),
    )
    return daily.withColumn(
        "replaced_on",
        lead("sent_on").over(Window.partitionBy(*READING_KEY).orderBy("sent_on")),
    )


def _summary_versions(readings: DataFrame) -> DataFrame:
    """Summarise each city-day only on dates when a reading was added or replaced, and drop unchanged versions."""
    valid_from = col("valid_from")
    events = readings.select(
        *CITY_DAY, explode(array("sent_on", "replaced_on")).alias("valid_from")
    )
    events = events.filter(valid_from.isNotNull()).distinct()
    is_valid = (col("sent_on") <= valid_from) & coalesce(
        valid_from < col("replaced_on"), lit(True)
    )
    summaries = summarise_days(
        join_on(readings, events, CITY_DAY).filter(is_valid), by=["valid_from"]
    )

    values = struct(*GOLD.names)
    version_window = Window.partitionBy(*CITY_DAY).orderBy(valid_from)
    return (
        join_on(events, summaries, [*CITY_DAY, "valid_from"], "left")
        .withColumn("differs", ~values.eqNullSafe(lag(values).over(version_window)))
        .filter("differs")
        .withColumn("valid_to", lead(valid_from).over(version_window))
        .filter(all_not_null("reading_count"))
    )


@dataclass(frozen=True)
class GoldHistory:
    """The table of Gold row versions, partitioned like Gold."""

    table: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "GoldHistory":
        """Return the history table at `path`, which need not exist yet."""
        return cls(Table(spark, path, _VERSIONS, "ingestion_date"))

    def create_from_feed(self, feed: DataFrame) -> None:
        """Backfill a new history table as if Gold had been published from the feed at the end of every day."""
        with staged(_reading_versions(feed)) as readings:
            self.table.create(_summary_versions(readings))

    def add(self, snapshot: DataFrame, published_on: date) -> None:
        """Merge a full Gold snapshot into the history, rewriting only the changed date partitions.

        A snapshot with the same date as the latest one replaces it; an earlier date raises `ValueError`.
        Old versions exist nowhere else, so the new partitions are backed up before they are swapped in,
        and the next call completes an interrupted swap.
        """
        if self.table.was_interrupted():
            self.table.replace_partitions(self.table.spare.read())
            self.table.clear_spare()
        history = self.table.read()
        valid_to = col("valid_to")
        if not history.filter(
            greatest("valid_from", valid_to) > published_on
        ).isEmpty():
            raise ValueError(f"the history already goes beyond {published_on}")
        prior_versions = history.filter(col("valid_from") < published_on)
        was_current = coalesce(valid_to == published_on, lit(True))
        current = flag_matching_keys(
            prior_versions.filter(was_current), snapshot, GOLD.names, "stays"
        )
        updates = current.withColumn(
            "valid_to", when(~col("stays"), published_on)
        ).drop("stays")
        inserts = anti_join_on(
            snapshot.select(GOLD.names), prior_versions.filter(was_current), GOLD.names
        )
        inserts = inserts.withColumns(
            {"valid_from": lit(published_on), "valid_to": lit(None).cast("date")}
        )

        with staged(updates.unionByName(inserts)) as merged:
            existing = history.filter(was_current)
            dates = get_partition_names(
                merged.subtract(existing).union(existing.subtract(merged)),
                "ingestion_date",
            )
            if dates:
                expired = self.table.read(dates).filter(~was_current)
                with self.table.safeguarded(
                    expired.union(merged.filter(self.table.in_partitions(dates)))
                ) as versions:
                    self.table.replace(dates, versions)

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return the Gold snapshot as of the end of the given date."""
        is_valid = (col("valid_from") <= as_of_date) & coalesce(
            col("valid_to") > as_of_date, lit(True)
        )
        return self.table.read().filter(is_valid).select(GOLD.names)

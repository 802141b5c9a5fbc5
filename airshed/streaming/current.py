"""Streaming jobs that maintain one current row per key: readings, city conditions and paired API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from airshed.functions.times import LOCAL_DATE_OFFSETS
from airshed.functions.values import all_plausible, all_not_null
from airshed.operators.keys import anti_join_on
from airshed.operators.refine import at_times_of, deduplicate, flatten, newest_first
from airshed.operators.summaries import SNAPSHOT_MEASUREMENTS, classify_readings
from airshed.schemas import CITY, READING_KEY, SILVER, extend_schema
from airshed.sources.api import AIR_QUALITY, POLL_KEY, WEATHER, logged_error
from airshed.sources.storage import staged
from airshed.sources.tables import get_partition_names, shift_date_partitions
from airshed.streaming.job import StreamJob
from airshed.streaming.sinks import PartitionUpdate, apply_partition_update

_PAYLOAD_COLUMNS = {"weather": WEATHER.name, "air": AIR_QUALITY.name}


class SilverUpsert(StreamJob):
    """Upsert into silver from a queue with duplicates and corrections. The last message sent replaces the whole row.

    Each batch first deletes the rows it supersedes, which may be in another date partition if their timestamp used
    a different UTC offset. It then appends rows for the missing keys, so inserting new keys never rewrites a file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = extend_schema(SILVER, message_id=LongType(), sent_at=TimestampType())
        self.table = self._table("silver", schema, "ingestion_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return flatten(stream_df, keep=["message_id", "sent_at"]).filter(
            all_not_null(*READING_KEY, "temperature_c")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = deduplicate(batch_df, newest_first())
        if not self.table.exists():
            self.table.append(latest_df)
            return
        with staged(latest_df) as new_df:
            partitions = shift_date_partitions(
                get_partition_names(new_df, self.table.partition_by), LOCAL_DATE_OFFSETS
            )
            apply_partition_update(
                self.table,
                batch_id,
                lambda: self._without_corrected(new_df, partitions),
            )
            self.table.append(
                anti_join_on(
                    new_df,
                    at_times_of(self.table.read(partitions), new_df),
                    READING_KEY,
                )
            )

    def results(self) -> DataFrame:
        return self.table.read().drop("sent_at")

    def _without_corrected(
        self, new_df: DataFrame, partitions: set[str]
    ) -> PartitionUpdate:
        key = struct(*READING_KEY)
        version = struct("sent_at", "message_id")
        versions_df = new_df.select(key.alias("key"), version.alias("version"))
        is_superseded = (key == col("key")) & (version < col("version"))
        superseded_df = at_times_of(self.table.read(partitions), new_df).join(
            versions_df, is_superseded, "left_semi"
        )
        affected_partitions = get_partition_names(
            superseded_df, self.table.partition_by
        )
        return affected_partitions, self.table.read(affected_partitions).join(
            versions_df, is_superseded, "left_anti"
        )


class LatestConditions(StreamJob):
    """Track and classify the latest plausible reading for each city. Older readings that arrive late are ignored.

    State is bounded at one row per city, so it is kept in Spark's state store.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        reading_schema = StructType(
            [SILVER[name] for name in (*CITY, "ingested_at", *SNAPSHOT_MEASUREMENTS)]
        )
        schema = extend_schema(
            reading_schema,
            aqi_category=StringType(),
            extreme_weather_flag=BooleanType(),
        )
        self.table = self._table("conditions", schema, "aqi_category")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_reading = F.max(
            struct("ingested_at", "sent_at", "message_id", *SNAPSHOT_MEASUREMENTS)
        )
        return (
            flatten(stream_df, keep=["message_id", "sent_at"])
            .filter(all_not_null(*CITY, "ingested_at") & all_plausible("temperature_c"))
            .groupBy(*CITY)
            .agg(latest_reading.alias("newest"))
            .select(*CITY, "newest.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.overwrite(classify_readings(batch_df))

    def results(self) -> DataFrame:
        return self.table.read()


class PayloadPairing(StreamJob):
    """Pair the first valid response from each endpoint for each poll, regardless of how far apart they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        payload_ddl = ", ".join(
            f"{column} struct<response_id: bigint, body: string>"
            for column in _PAYLOAD_COLUMNS
        )
        self.table = self._table(
            "polls",
            f"run_id bigint, latitude double, longitude double, {payload_ddl}",
            "run_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        endpoint = col("endpoint")
        payload = struct("response_id", "body")
        is_valid = (
            endpoint.isin(*_PAYLOAD_COLUMNS.values())
            & all_not_null(*POLL_KEY)
            & logged_error().isNull()
        )
        return stream_df.filter(is_valid).select(
            *POLL_KEY,
            *(
                when(endpoint == name, payload).alias(column)
                for column, name in _PAYLOAD_COLUMNS.items()
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_payloads() -> PartitionUpdate:
            partitions = get_partition_names(batch_df, self.table.partition_by)
            grouped_by_poll = (
                self.table.read(partitions).unionByName(batch_df).groupBy(*POLL_KEY)
            )
            return partitions, grouped_by_poll.agg(
                *(F.min(column).alias(column) for column in _PAYLOAD_COLUMNS)
            )

        apply_partition_update(self.table, batch_id, merge_payloads)

    def results(self) -> DataFrame:
        status = (
            when(col("air").isNull(), "weather_only")
            .when(col("weather").isNull(), "air_quality_only")
            .otherwise("paired")
        )
        payload_cols = (
            col(column)[field].alias(f"{column}_{field}")
            for field in ("response_id", "body")
            for column in _PAYLOAD_COLUMNS
        )
        return self.table.read().select(
            *POLL_KEY, *payload_cols, status.alias("status")
        )

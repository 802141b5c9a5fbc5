"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airshed.sources.tables import Table


class StreamJob(ABC):
    """A job that incrementally updates tables from a stream. Its checkpoint and tables are stored under `folder`."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval `every`. If omitted, process all available data and stop."""
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the results."""
        self.start(stream_df).awaitTermination()
        return self.results()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. The last batch may be replayed after a restart."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the currently stored results."""

    def _table(self, name: str, schema: StructType | str, partition_by: str) -> Table:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by)

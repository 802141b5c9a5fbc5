"""Bronze layer: append-only raw envelopes stored as JSON Lines, partitioned by run date."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace

from airshed.operators.parsing import parse_json_objects
from airshed.schemas import BRONZE
from airshed.sources import storage

_log = logging.getLogger(__name__)

_LINE_SCHEMA = "envelope string, run_date date"

# Compressed files are not splittable, so cap their size to limit the work of a single read task.
_LINES_PER_FILE = 100_000


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse the `envelope` JSON column, adding the Bronze schema fields and a `readable` flag."""
    return parse_json_objects(lines, "envelope", BRONZE)


@dataclass(frozen=True)
class BronzeFolder:
    """The root folder of the `run_date=YYYY-MM-DD` partitions. Files may use different `compression` codecs."""

    spark: SparkSession
    path: str
    compression: str = "lz4"

    def append(self, lines: DataFrame) -> None:
        """Append each `envelope` to its `run_date` partition, preserving data from earlier runs."""
        # JSON allows tabs exactly where it allows line feeds, so this replacement does not affect validity.
        single_line = replace("envelope", lit("\n"), lit("\t")).alias("envelope")
        writer = lines.select(single_line, "run_date").write.option(
            "maxRecordsPerFile", _LINES_PER_FILE
        )
        writer.mode("append").partitionBy("run_date").text(self.path, self.compression)

    def lines(self) -> DataFrame:
        """Read all raw lines as `envelope` and `run_date`. Filtering on `run_date` prunes partitions.

        Raises `LayoutError` if the folder has unexpected entries and no `run_date` partitions.
        """
        if not storage.count_matches(self.spark, self.path, "run_date=*"):
            if storage.has_unexpected_entries(self.spark, self.path):
                raise storage.LayoutError(
                    f"{self.path} is not Bronze: it has no run_date=<date> folders"
                )
            _log.warning(
                "Bronze is empty: %s has no run_date=<date> folders", self.path
            )
            return self.spark.createDataFrame([], _LINE_SCHEMA).limit(0)
        return self.spark.read.schema(_LINE_SCHEMA).text(self.path, lineSep="\n")

    def read(self) -> DataFrame:
        """Parse all non-blank lines with the Bronze schema. Malformed lines produce null fields."""
        lines = self.lines().filter(col("envelope").rlike(r"(?U)\S"))
        return parse_envelopes(lines).select(*BRONZE.names, "run_date")

    def arriving_lines(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the same columns as `lines` from files as they arrive, oldest file first."""
        reader = self.spark.readStream.option("lineSep", "\n").option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        stream = reader.option("maxFileAge", storage.UNLIMITED_FILE_AGE).text(self.path)
        run_date = regexp_extract(
            "_metadata.file_path", r"run_date=([^/]+)/[^/]+$", 1
        ).try_cast("date")
        return stream.select(col("value").alias("envelope"), run_date.alias("run_date"))

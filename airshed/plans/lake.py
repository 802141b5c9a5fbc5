"""Storage layout of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType

from airshed.schemas import (
    DATE_VERDICTS,
    FILE_OUTCOMES,
    GOLD,
    QUALITY_REPORTS,
    SILVER,
    SKIPPED_ENTRIES,
    extend_schema,
)
from airshed.sources.bronze import BronzeFolder
from airshed.sources.tables import Table

# `published_run_id` links a row to the quality report that approved it. It is null if no quality gate ran.
_STORED_GOLD_SCHEMA = extend_schema(GOLD, published_run_id=LongType())
_QUARANTINE_SCHEMA = extend_schema(SILVER, reasons=StringType())


@dataclass(frozen=True)
class Lake:
    """The medallion layers, plus tables for skipped entries, quality results, quarantined rows and file imports."""

    bronze: BronzeFolder
    silver: Table
    gold: Table
    skipped: Table
    reports: Table
    date_verdicts: Table
    quarantine: Table
    files: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        table_format: str = "parquet",
    ) -> "Lake":
        """Return a lake under `root`, with optional path overrides for Bronze, Silver and Gold."""
        return cls(
            bronze=BronzeFolder(spark, bronze or f"{root}/bronze"),
            silver=Table(
                spark,
                silver or f"{root}/silver",
                SILVER,
                "ingestion_date",
                table_format,
            ),
            gold=Table(
                spark,
                gold or f"{root}/gold",
                _STORED_GOLD_SCHEMA,
                "ingestion_date",
                table_format,
            ),
            skipped=Table(
                spark, f"{root}/skipped", SKIPPED_ENTRIES, "run_date", table_format
            ),
            reports=Table(
                spark, f"{root}/reports", QUALITY_REPORTS, "run_date", table_format
            ),
            date_verdicts=Table(
                spark, f"{root}/date_verdicts", DATE_VERDICTS, "run_date", table_format
            ),
            quarantine=Table(
                spark,
                f"{root}/quarantine",
                _QUARANTINE_SCHEMA,
                "ingestion_date",
                table_format,
            ),
            files=Table(
                spark, f"{root}/files", FILE_OUTCOMES, "run_date", table_format
            ),
        )

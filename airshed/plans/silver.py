"""Jobs that load and maintain the Silver table."""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from airshed.functions.times import DAY, utc_date
from airshed.operators.keys import anti_join_on
from airshed.operators.refine import at_times_of, deduplicate, refine_readings
from airshed.plans.lake import Lake
from airshed.quality.row_checks import invalid_rows, valid_rows
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.quality.structure import SchemaDriftError, count_drift
from airshed.schemas import READING_KEY
from airshed.sources.bronze import BronzeFolder, parse_envelopes
from airshed.sources.storage import stage
from airshed.sources.tables import Table

_log = logging.getLogger(__name__)

DriftMode = Literal["ignore", "lenient", "strict"]
DRIFT_MODES = get_args(DriftMode)


def refine_bronze(
    bronze: BronzeFolder, since: date | None = None, drift: DriftMode = "ignore"
) -> DataFrame:
    """Return refined readings from Bronze, optionally limited to partitions on or after `since`.

    With `drift` set to "lenient", schema drift is logged first; with "strict",
    any drift raises `SchemaDriftError`.
    """
    lines = (
        bronze.lines()
        if since is None
        else bronze.lines().filter(col("run_date") >= since)
    )
    drift_counts = {} if drift == "ignore" else count_drift(lines)
    if drift_counts and drift == "strict":
        raise SchemaDriftError(drift_counts)
    if drift_counts:
        _log.warning(
            "Bronze departs from its schema: %s", SchemaDriftError(drift_counts)
        )
    return refine_readings(parse_envelopes(lines))


def filter_new_readings(
    silver: Table, readings: DataFrame, dates: Collection[str] | None = None
) -> DataFrame:
    """Return readings whose city and timestamp are not in Silver, checking only the `dates` partitions if given.

    The readings are evaluated twice, so stage them first if they are expensive to compute.
    """
    if not silver.exists():
        return readings
    return anti_join_on(
        readings, at_times_of(silver.read(dates), readings), READING_KEY
    )


def insert_new_readings(silver: Table, readings: DataFrame) -> None:
    """Insert readings that are not already in Silver. Existing rows are never updated."""
    silver.append(
        filter_new_readings(silver, stage(readings)) if silver.exists() else readings
    )


def merge(silver: Table, readings: DataFrame) -> DataFrame:
    """Like `insert_new_readings`, but also return the inserted readings."""
    new_readings = stage(filter_new_readings(silver, stage(readings)))
    silver.append(new_readings)
    return new_readings


def load(lake: Lake, since: date | None = None, drift: DriftMode = "ignore") -> None:
    """Load new Bronze readings into Silver. The load is idempotent."""
    insert_new_readings(lake.silver, refine_bronze(lake.bronze, since, drift))


def append_and_count(silver: Table, readings: DataFrame) -> DataFrame:
    """Append without deduplicating, and return the before and after row counts and distinct key count per date."""
    counts_before = stage(
        silver.read().groupBy("ingestion_date").agg(count("*").alias("rows_before"))
    )
    silver.append(readings)
    counts_after = (
        silver.read()
        .groupBy("ingestion_date", *READING_KEY)
        .agg(count("*").alias("copies"))
    )
    rows_before = coalesce(F.sum("rows_before"), lit(0))
    return (
        counts_after.unionByName(counts_before, allowMissingColumns=True)
        .groupBy("ingestion_date")
        .agg(
            rows_before.alias("rows_before"),
            (F.sum("copies") - rows_before).alias("rows_added"),
            F.sum("copies").alias("rows_after"),
            count("copies").alias("distinct_keys"),
        )
    )


def rebuild_dates(
    lake: Lake, dates: Collection[date], since: date | None = None
) -> None:
    """Rebuild only the given Silver date partitions from Bronze.

    Data can arrive late, so all of Bronze is scanned, starting at `since` if given. Partitions with no
    readings in Bronze are left unchanged.
    """
    # The date filter implies this predicate, but a filter on the key is pushed below the deduplication shuffle.
    key_filter = utc_date("ingested_at").isin(
        [day + offset * DAY for day in dates for offset in (-1, 0, 1)]
    )
    predicate = key_filter & col("ingestion_date").isin(list(dates))
    lake.silver.replace_partitions(refine_bronze(lake.bronze, since).filter(predicate))


def write_deduplicated(readings: DataFrame, target: Table) -> None:
    """Deduplicate the readings by city and timestamp and write them to a new Silver table.

    Silver may hold the only copy of a reading, so it is not rewritten in place. The old table stays
    until its owner has pointed the lake at the new one.
    """
    target.create(deduplicate(readings))


def quarantine(
    readings: DataFrame, target: Lake, rules: Sequence[Rule] = DEFAULT_RULES
) -> None:
    """Create Silver in `target` from the valid readings, and quarantine the invalid ones with their `reasons`."""
    target.quarantine.create(invalid_rows(readings, rules))
    target.silver.create(valid_rows(readings, rules), rebalance=False)

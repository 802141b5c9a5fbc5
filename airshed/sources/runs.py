"""Polling runs. Each run has a fixed start time, so task and job retries produce the same reading timestamps."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, unix_micros

from airshed.functions.literals import literal_array, literal_table
from airshed.functions.times import EPOCH, as_utc
from airshed.operators.paging import paginate_rows, chunk_items
from airshed.sources.tables import Table

# Runs are embedded in the query plan as literals, so larger backlogs are processed in batches of this size.
RUNS_PER_PART = 2_500

_COLUMNS = (
    "run_id bigint, run_number int, started_at timestamp, stamp string, run_date date"
)


@dataclass(frozen=True)
class Run:
    """One scheduled poll of the whole registry."""

    run_id: int
    started_at: datetime

    @classmethod
    def at(cls, clock: datetime) -> "Run":
        """Create a run starting at `clock`, using its Unix timestamp in seconds as the run ID."""
        return cls(int(as_utc(clock).timestamp()), clock)

    @property
    def stamp(self) -> str:
        """The clock as it is written into envelopes: 2026-01-31T08:00:00.000000+00:00."""
        return as_utc(self.started_at).isoformat(timespec="microseconds")

    @property
    def date(self) -> date:
        """The UTC start date, used to name the run's folders."""
        return as_utc(self.started_at).date()


def in_order(runs: Iterable[Run]) -> list[Run]:
    """Sort runs by start time, then ID. Raise `ValueError` on duplicate IDs."""
    sorted_runs = sorted(runs, key=lambda run: (as_utc(run.started_at), run.run_id))
    if len({run.run_id for run in sorted_runs}) < len(sorted_runs):
        raise ValueError("two runs share a run_id")
    return sorted_runs


def read_runs(schedule_df: DataFrame) -> Iterator[Run]:
    """Lazily yield runs in sorted order from a DataFrame with `run_id` and `started_at` columns."""
    runs_df = schedule_df.select(unix_micros("started_at").alias("start"), "run_id")
    for start_micros, run_id in paginate_rows(runs_df, runs_df.columns, RUNS_PER_PART):
        yield Run(run_id, EPOCH + timedelta(microseconds=start_micros))


def batch_runs(runs: Iterable[Run]) -> Iterator[list[Run]]:
    """Split runs into one or more ordered batches. Iterators must already be sorted, as `read_runs` output is."""
    return chunk_items(
        in_order(runs) if isinstance(runs, Collection) else runs, RUNS_PER_PART
    )


def overwrite_run_rows(table: Table, runs: Collection[Run], df: DataFrame) -> None:
    """Write the output of the given runs, replacing any rows from their previous attempts."""
    table.replace_where({str(run.date) for run in runs}, is_in_runs(runs), df)


def is_in_runs(runs: Iterable[Run]) -> Column:
    """Return a predicate for rows whose `run_id` matches one of the given runs."""
    run_ids = ", ".join(f"{run.run_id:d}L" for run in runs)
    return expr(f"run_id IN ({run_ids})" if run_ids else "false")


def _runs_to_records(runs: Iterable[Run], first_run_number: int = 0) -> list[dict]:
    return [
        {
            "run_id": run.run_id,
            "run_number": run_number,
            "started_at": run.stamp,
            "stamp": run.stamp,
            "run_date": run.date.isoformat(),
        }
        for run_number, run in enumerate(in_order(runs), first_run_number)
    ]


def explode_runs(runs: Iterable[Run], first_run_number: int = 0) -> Column:
    """Return an expression that explodes each row into one row per run, with the columns of `runs_to_df`."""
    return inline(literal_array(_runs_to_records(runs, first_run_number), _COLUMNS))


def runs_to_df(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Return one row per run: `run_id`, `run_number` (zero-based, in run order), `started_at`, `stamp`, `run_date`."""
    return literal_table(spark, _runs_to_records(runs), _COLUMNS)

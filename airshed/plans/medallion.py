"""Jobs that span multiple medallion layers."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from airshed.functions.times import as_utc
from airshed.operators.refine import refine_readings
from airshed.plans import gold, silver
from airshed.plans.ingest import ingest_live
from airshed.plans.lake import Lake
from airshed.quality.gate import QualityReport
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.quality.run_reports import cumulative_reports
from airshed.sources.api import Source
from airshed.sources.bronze import parse_envelopes
from airshed.sources.runs import (
    Run,
    is_in_runs,
    batch_runs,
    overwrite_run_rows,
    runs_to_df,
)
from airshed.sources.storage import release_staged, stage, stage_step
from airshed.sources.tables import get_partition_names


def transform(
    lake: Lake, since: date | None = None, drift: silver.DriftMode = "ignore"
) -> None:
    """Load new Bronze readings into Silver, then rebuild Gold from all of Silver without a quality gate."""
    silver.load(lake, since, drift)
    gold.rebuild(lake.gold, lake.silver.read())


def transform_changes(
    lake: Lake, since: date | None = None, drift: silver.DriftMode = "ignore"
) -> DataFrame:
    """Like `transform`, but incremental: upsert and return only the Gold rows that have new readings."""
    readings = stage(silver.refine_bronze(lake.bronze, since, drift))
    lake.silver.append(silver.filter_new_readings(lake.silver, readings))
    return gold.upsert(lake, get_partition_names(readings, "ingestion_date"))


def _split_at_duplicate_timestamps(runs: Sequence[Run]) -> list[Sequence[Run]]:
    boundaries = [
        index
        for index, run in enumerate(runs)
        if index == 0 or runs[index - 1].stamp == run.stamp
    ]
    return [runs[start:end] for start, end in pairwise([*boundaries, len(runs)])]


def _with_run_numbers(readings: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Add `run_number` by joining on the run timestamp. It is null for readings loaded before these runs."""
    # Safe to broadcast: there are at most `RUNS_PER_PART` runs.
    run_times = runs_to_df(readings.sparkSession, runs).select(
        col("started_at").alias("ingested_at"), "run_number"
    )
    return readings.join(broadcast(run_times), "ingested_at", "left")


def _apply_quality_gate(
    lake: Lake, readings: DataFrame, runs: Sequence[Run], rules: Sequence[Rule]
) -> set[int]:
    """Write each run's quality report and return the IDs of the runs that were not blocked."""
    first_run = runs[0]
    is_prior_at_same_time = (col("checked_at") == as_utc(first_run.started_at)) & (
        col("run_id") < first_run.run_id
    )
    prior_reports = lake.reports.read([str(first_run.date)]).filter(
        is_prior_at_same_time
    )
    reports = stage_step(
        lambda: cumulative_reports(readings, rules, runs, prior_reports)
    )
    overwrite_run_rows(lake.reports, runs, reports)
    passing_ids = {
        row.run_id
        for row in reports.filter(~col("run_failed"))
        .select("run_id")
        .distinct()
        .collect()
    }
    release_staged(reports)
    return passing_ids


def _run_batch(
    lake: Lake,
    registry: DataFrame,
    source: Source,
    batch: Sequence[Run],
    rules: Sequence[Rule],
) -> None:
    for runs in _split_at_duplicate_timestamps(batch):
        landed = ingest_live(lake, registry, source, runs).landed()
        silver.insert_new_readings(
            lake.silver, refine_readings(parse_envelopes(landed))
        )
        readings = _with_run_numbers(lake.silver.read(), runs)
        if passing_ids := _apply_quality_gate(lake, readings, runs, rules):
            last_index = max(
                index for index, run in enumerate(runs) if run.run_id in passing_ids
            )
            gold.rebuild(
                lake.gold,
                readings.filter(coalesce("run_number", lit(0)) <= last_index),
                runs[last_index],
            )


def run_backlog(
    lake: Lake,
    registry: DataFrame,
    source: Source,
    runs: Iterable[Run],
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> list[Run]:
    """Run the hourly job: ingest, load Silver, validate all of Silver, and publish Gold unless the gate blocks it.

    A scheduler passes the current run. Each backlog batch needs the same few Spark jobs as a single run and
    gives the same result as sequential execution: each run is validated against Silver as of that run, and
    Gold reflects the last run that was not blocked. A blocked run keeps its Bronze and Silver rows, and its
    stored report is marked `run_failed`. Returns the runs of the last batch; no report is collected.
    """
    for batch in batch_runs(runs):
        _run_batch(lake, registry, source, batch, rules)
    return batch


def run_cycles(
    lake: Lake,
    registry: DataFrame,
    source: Source,
    runs: Iterable[Run],
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> dict[Run, QualityReport]:
    """Call `run_backlog` and return the last batch's quality reports. All reports are stored in the lake."""
    last_batch = run_backlog(lake, registry, source, runs, rules)
    rows_by_run_id = defaultdict(list)
    for row in (
        lake.reports.read({str(run.date) for run in last_batch})
        .filter(is_in_runs(last_batch))
        .collect()
    ):
        rows_by_run_id[row.run_id].append(row)
    return {
        run: QualityReport.from_stored(rows_by_run_id[run.run_id]) for run in last_batch
    }

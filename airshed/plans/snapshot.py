"""Snapshot report: validate and classify each run's readings, then export them by descending temperature.

Unlike Silver, a snapshot is neither filtered nor deduplicated, so null temperatures reach the quality gate.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from airshed.functions.values import nan_as_null
from airshed.operators.ranking import rank_descending
from airshed.operators.refine import flatten
from airshed.operators.summaries import SNAPSHOT_COLUMNS, classify_readings
from airshed.plans.gold import record_reports
from airshed.plans.ingest import IngestionResult, ingest_live, ingest_replay
from airshed.plans.lake import Lake
from airshed.quality.gate import QualityReport, inspect_runs
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.sources.api import Source
from airshed.sources.bronze import parse_envelopes
from airshed.sources.csv_files import write_csv
from airshed.sources.recordings import filter_recorded_entries
from airshed.sources.runs import Run, is_in_runs, batch_runs
from airshed.sources.storage import union_parts, stage


@dataclass(frozen=True)
class Snapshots:
    """Every run's quality report, and the classified readings of the runs that were not blocked."""

    reports: dict[Run, QualityReport]
    readings: DataFrame

    def ranked(self) -> DataFrame:
        """Return the exported rows with their `run_id` and `heat_rank`. Equal temperatures share a rank."""
        df = self.readings.select(
            "run_id", *SNAPSHOT_COLUMNS, nan_as_null("temperature_c").alias("heat")
        )
        return rank_descending(df, ["run_id"], "heat", "heat_rank").drop("heat")


def _gate_and_export(
    lake: Lake, ingestion: IngestionResult, export_path: str, rules: Sequence[Rule]
) -> Snapshots:
    readings = stage(
        flatten(
            parse_envelopes(ingestion.landed()),
            keep=["run_id", "run_number", "entry_id"],
        )
    )
    reports = inspect_runs(readings, rules, ingestion.runs, cumulative=False)
    record_reports(lake, reports)

    passing_runs = [run for run, report in reports.items() if not report.blocked]
    classified = classify_readings(readings.filter(is_in_runs(passing_runs)))
    if passing_runs:
        # Also sort by `entry_id` to avoid skew: rows with a very common temperature can span several files.
        sorted_readings = classified.orderBy(
            "run_id", desc(nan_as_null("temperature_c")), "entry_id"
        )
        write_csv(
            sorted_readings.select("run_id", *SNAPSHOT_COLUMNS),
            export_path,
            folder_per="run_id",
        )
    return Snapshots(reports, classified)


def snapshot_live(
    lake: Lake,
    registry: DataFrame,
    source: Source,
    runs: Sequence[Run],
    export_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> Snapshots:
    """Poll the source, validate each run independently, and export passing runs to `export_path/run_id=<id>`."""
    return _gate_and_export(
        lake, ingest_live(lake, registry, source, runs), export_path, rules
    )


def snapshot_backlog(
    lake: Lake,
    registry: DataFrame,
    source: Source,
    runs: Iterable[Run],
    export_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Call `snapshot_live` in batches for any number of runs and return all exported rows with their ranks."""
    batch_results = (
        snapshot_live(lake, registry, source, batch, export_path, rules)
        for batch in batch_runs(runs)
    )
    return union_parts(snapshots.ranked() for snapshots in batch_results)


def snapshot_replay(
    lake: Lake,
    registry: DataFrame,
    recordings: DataFrame,
    run: Run,
    export_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> Snapshots:
    """Like `snapshot_live`, but offline and only for the cities that have a recording."""
    ingestion = ingest_replay(
        lake, filter_recorded_entries(registry, recordings), recordings, run
    )
    return _gate_and_export(lake, ingestion, export_path, rules)

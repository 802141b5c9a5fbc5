"""Command-line interface with one subcommand per job. Exits with 1 if the data is rejected, and 0 on warnings."""

import argparse
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from airshed.plans import archive, gold, ingest, medallion, silver, snapshot, upkeep
from airshed.plans.lake import Lake
from airshed.quality.gate import GateBlocked, QualityReport, enforce_quality
from airshed.quality.row_checks import valid_rows
from airshed.quality.rules import DEFAULT_RULES, rules_from_file
from airshed.quality.structure import SchemaDriftError
from airshed.queries.catalog import QUERIES
from airshed.session import session_builder
from airshed.sources.api import HttpSource, LoggedSource, Source
from airshed.sources.csv_files import write_csv
from airshed.sources.recordings import read_recordings
from airshed.sources.registry import RegistryError, read_registry
from airshed.sources.runs import Run
from airshed.sources.storage import LayoutError
from airshed.streaming.refresh import LakeRefresh

_OPTIONS = {
    "--lake": {"required": True, "help": "folder that holds the layers"},
    "--bronze": {"help": "location of Bronze (default: <lake>/bronze)"},
    "--silver": {"help": "location of Silver (default: <lake>/silver)"},
    "--gold": {"help": "location of Gold (default: <lake>/gold)"},
    "--format": {
        "choices": ("parquet", "orc"),
        "default": "parquet",
        "help": "file format of the tables",
    },
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the run's clock (default: now); repeat it to retry a run",
    },
    "--run-id": {
        "type": int,
        "help": "the run's number (default: its clock in seconds since 1970)",
    },
    "--registry": {
        "required": True,
        "help": "the cities to poll, as YAML, CSV or Parquet",
    },
    "--connections": {
        "type": int,
        "default": HttpSource.connections,
        "help": "tasks that ask the endpoints at once",
    },
    "--responses": {
        "help": "take the answers from this Parquet log instead of the network"
    },
    "--recordings": {
        "help": "replay the <slug>.json files in this folder instead of polling"
    },
    "--rules": {
        "type": rules_from_file,
        "default": DEFAULT_RULES,
        "help": "JSON file of quality rules",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "read only Bronze's folders from this run date on",
    },
    "--drift": {
        "choices": silver.DRIFT_MODES,
        "default": "ignore",
        "help": "what to do about a changed shape",
    },
    "--upsert": {
        "action": "store_true",
        "help": "rewrite only the dates of Gold that gained readings",
    },
    "--valid-only": {
        "action": "store_true",
        "help": "leave out the rows that break a rule",
    },
    "--per-date": {
        "action": "store_true",
        "help": "gate each date on its own and publish those that pass",
    },
    "--every": {
        "type": float,
        "metavar": "MINUTES",
        "help": "keep running at this interval (default: run once)",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "dates of Silver",
    },
    "--new-lake": {
        "required": True,
        "help": "folder for the copy; the old lake stays as it is",
    },
    "--files": {"required": True, "help": "glob of <run date>/<name>.json files"},
    "--archive": {
        "required": True,
        "help": "folder that holds <run date>/<name>.json files",
    },
    "--before": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first date that is not finished",
    },
    "--file-mib": {
        "type": int,
        "default": upkeep.TARGET_FILE_BYTES >> 20,
        "help": "target size of a file",
    },
    "--to": {"required": True, "help": "folder for the CSV files"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--output": {
        "help": "write the result to this new folder as Parquet (default: show its first rows)"
    },
}
_LAKE_OPTIONS = ("--lake", "--bronze", "--silver", "--gold", "--format")
_RUN_OPTIONS = ("--at", "--run-id")
_POLLING_OPTIONS = ("--registry", "--connections", "--responses")


class DatesRejectedError(Exception):
    """Raised when some dates fail the quality gate and are not published to Gold."""


_DATA_ERRORS = (GateBlocked, DatesRejectedError, SchemaDriftError, RegistryError)
_PATH_ERRORS = (LayoutError, FileExistsError, FileNotFoundError)


def _lake_from_args(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake.at(spark, args.lake, args.bronze, args.silver, args.gold, args.format)


def _run_from_args(args: argparse.Namespace) -> Run:
    run_time = args.at or datetime.now(UTC)
    return Run.at(run_time) if args.run_id is None else Run(args.run_id, run_time)


def _source_from_args(spark: SparkSession, args: argparse.Namespace) -> Source:
    return (
        LoggedSource(spark.read.parquet(args.responses))
        if args.responses
        else HttpSource(args.connections)
    )


def _print_reports(reports: Mapping[Run, QualityReport]) -> None:
    (report,) = reports.values()
    if report.blocked:
        raise GateBlocked(report)
    print(report)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one envelope per city into Bronze."""
    lake = _lake_from_args(spark, args)
    registry = read_registry(spark, args.registry)
    if args.recordings:
        ingestion = ingest.ingest_replay(
            lake,
            registry,
            read_recordings(spark, args.recordings),
            _run_from_args(args),
        )
    else:
        ingestion = ingest.ingest_live(
            lake, registry, _source_from_args(spark, args), [_run_from_args(args)]
        )
    ingestion.summary().show(truncate=False)


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an archive of single-envelope JSON files into Bronze. Each file's outcome is logged in <lake>/files."""
    archive.import_files(
        _lake_from_args(spark, args), read_recordings(spark, args.files)
    ).groupBy("outcome").count().show()


def _transform_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build Silver and Gold directly from a JSON file archive. Each file's outcome is logged in <lake>/files."""
    archive.transform_archive(_lake_from_args(spark, args), args.archive).groupBy(
        "outcome"
    ).count().show()


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new Bronze records into Silver and update Gold, without running the quality gate."""
    job = medallion.transform_changes if args.upsert else medallion.transform
    job(_lake_from_args(spark, args), args.since, args.drift)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new Bronze records into Silver without updating Gold."""
    silver.load(_lake_from_args(spark, args), args.since, args.drift)


def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate on all of Silver without writing anything."""
    print(
        enforce_quality(_lake_from_args(spark, args).silver.read(), args.rules, args.at)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Gold from Silver if the quality gate passes."""
    lake = _lake_from_args(spark, args)
    readings = (
        valid_rows(lake.silver.read(), args.rules)
        if args.valid_only
        else lake.silver.read()
    )
    if args.per_date:
        gate_results = gold.publish_passing_dates(
            lake, readings, _run_from_args(args), args.rules
        )
        if rejected_count := gate_results.filter("NOT published").count():
            raise DatesRejectedError(
                f"{rejected_count} of {gate_results.count()} dates were refused; see {lake.date_verdicts.path}"
            )
    else:
        print(gold.publish(lake, readings, _run_from_args(args), args.rules))


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the hourly job: ingest, load Silver, run the quality gate, and publish Gold."""
    lake = _lake_from_args(spark, args)
    registry = read_registry(spark, args.registry)
    _print_reports(
        medallion.run_cycles(
            lake,
            registry,
            _source_from_args(spark, args),
            [_run_from_args(args)],
            args.rules,
        )
    )


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and validate a single run, then export its readings as CSV by descending temperature."""
    lake = _lake_from_args(spark, args)
    registry = read_registry(spark, args.registry)
    run = _run_from_args(args)
    if args.recordings:
        recordings = read_recordings(spark, args.recordings)
        result = snapshot.snapshot_replay(
            lake, registry, recordings, run, args.to, args.rules
        )
    else:
        result = snapshot.snapshot_live(
            lake, registry, _source_from_args(spark, args), [run], args.to, args.rules
        )
    _print_reports(result.reports)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update Silver, the quality reports and Gold from unprocessed Bronze files."""
    lake = _lake_from_args(spark, args)
    trigger_interval = timedelta(minutes=args.every) if args.every else None
    LakeRefresh(lake, f"{args.lake}/refresh", args.rules).start(
        lake.bronze.arriving_lines(), trigger_interval
    ).awaitTermination()


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the given Silver date partitions from Bronze."""
    silver.rebuild_dates(_lake_from_args(spark, args), args.dates, args.since)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in Silver's completed date partitions without changing any rows."""
    upkeep.compact(
        _lake_from_args(spark, args).silver, args.before, args.file_mib << 20
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the weather code in Silver from Bronze."""
    lake = _lake_from_args(spark, args)
    upkeep.backfill_weather_code(lake.bronze, lake.silver)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy Silver into a new lake, deduplicating readings by city and timestamp."""
    silver.write_deduplicated(
        _lake_from_args(spark, args).silver.read(),
        Lake.at(spark, args.new_lake, table_format=args.format).silver,
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy Silver into a new lake, quarantining rows that violate a quality rule."""
    target = Lake.at(spark, args.new_lake, table_format=args.format)
    silver.quarantine(_lake_from_args(spark, args).silver.read(), target, args.rules)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the Gold table as CSV."""
    write_csv(gold.read_gold(_lake_from_args(spark, args).gold), args.to)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a dataset."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


_COMMANDS = {
    "ingest": (
        _ingest,
        [*_LAKE_OPTIONS, *_RUN_OPTIONS, *_POLLING_OPTIONS, "--recordings"],
    ),
    "import-files": (_import_files, [*_LAKE_OPTIONS, "--files"]),
    "transform": (_transform, [*_LAKE_OPTIONS, "--since", "--drift", "--upsert"]),
    "transform-archive": (_transform_archive, [*_LAKE_OPTIONS, "--archive"]),
    "load": (_load, [*_LAKE_OPTIONS, "--since", "--drift"]),
    "gate": (_gate, [*_LAKE_OPTIONS, "--at", "--rules"]),
    "publish": (
        _publish,
        [*_LAKE_OPTIONS, *_RUN_OPTIONS, "--rules", "--valid-only", "--per-date"],
    ),
    "cycle": (_cycle, [*_LAKE_OPTIONS, *_RUN_OPTIONS, *_POLLING_OPTIONS, "--rules"]),
    "snapshot": (
        _snapshot,
        [
            *_LAKE_OPTIONS,
            *_RUN_OPTIONS,
            *_POLLING_OPTIONS,
            "--recordings",
            "--rules",
            "--to",
        ],
    ),
    "refresh": (_refresh, [*_LAKE_OPTIONS, "--rules", "--every"]),
    "rebuild": (_rebuild, [*_LAKE_OPTIONS, "--dates", "--since"]),
    "compact": (_compact, [*_LAKE_OPTIONS, "--before", "--file-mib"]),
    "backfill": (_backfill, _LAKE_OPTIONS),
    "repair": (_repair, [*_LAKE_OPTIONS, "--new-lake"]),
    "quarantine": (_quarantine, [*_LAKE_OPTIONS, "--new-lake", "--rules"]),
    "export": (_export, [*_LAKE_OPTIONS, "--to"]),
    "query": (_query, ["name", "--data", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        args.job(session_builder().getOrCreate(), args)
    except (*_DATA_ERRORS, *_PATH_ERRORS) as error:
        print(error, file=sys.stderr)
        return 1
    return 0

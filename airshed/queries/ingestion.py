"""Queries for the city registry, API endpoints, recordings and snapshot report."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.values import all_not_null
from airshed.plans import ingest, snapshot
from airshed.quality.delivery import health_per_endpoint
from airshed.queries.inputs import create_empty_lake, polling_inputs, replay_inputs
from airshed.schemas import CITY, MEASUREMENT_PATHS, POSITION
from airshed.sources.api import ENDPOINTS, fetch_responses_for_runs
from airshed.sources.bronze import parse_envelopes
from airshed.sources.dataset import read_table
from airshed.sources.recordings import match_recordings
from airshed.sources.registry import audit_registry
from airshed.sources.runs import Run, batch_runs
from airshed.sources.storage import union_parts, create_work_folder

REPLAY_AS_OF = datetime(2026, 4, 7, 6, tzinfo=UTC)

_TEMPERATURE = MEASUREMENT_PATHS["temperature_c"]
_AQI = MEASUREMENT_PATHS["us_aqi"]


def city_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry entry with its slug and flags for missing fields, invalid coordinates and collisions."""
    return audit_registry(read_table(spark, data_dir, "cities"))


def recording_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cities have a recording for offline replay, which do not, and which recordings are orphaned."""
    return match_recordings(*replay_inputs(spark, data_dir))


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload or error for each run, endpoint and registry entry with coordinates."""
    registry, source, runs = polling_inputs(spark, data_dir)
    locations = registry.filter(all_not_null(*POSITION)).select("entry_id", *POSITION)
    return (
        union_parts(
            fetch_responses_for_runs(locations, source, batch)
            for batch in batch_runs(runs)
        )
        .unpivot(
            ["run_id", "entry_id"],
            [endpoint.name for endpoint in ENDPOINTS],
            "endpoint",
            "result",
        )
        .select("run_id", "entry_id", "endpoint", "result.payload", "result.error")
    )


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and response times per endpoint and run."""
    return health_per_endpoint(read_table(spark, data_dir, "api_responses"))


def ingest_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every entry in every run and write to Bronze; return each attempt's outcome, temperature and AQI."""
    attempts = ingest.ingest_backlog(
        create_empty_lake(spark), *polling_inputs(spark, data_dir)
    )
    return parse_envelopes(attempts).selectExpr(
        "run_id",
        "entry_id",
        "name AS city",
        "outcome",
        "stamp AS ingested_at",
        "run_date",
        _TEMPERATURE,
        _AQI,
    )


def ingest_replay_run(
    spark: SparkSession, data_dir: str, now: datetime = REPLAY_AS_OF
) -> DataFrame:
    """Ingest each entry's recording with a new timestamp; return each attempt's outcome and parsed fields."""
    attempts = ingest.ingest_replay(
        create_empty_lake(spark), *replay_inputs(spark, data_dir), Run.at(now)
    ).attempts
    parsed = parse_envelopes(attempts)
    return parsed.select(
        "entry_id", "slug", "outcome", *CITY, *POSITION, "ingested_at", _TEMPERATURE
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities requested, written, skipped (by reason) and newly skipped in each run."""
    attempts = ingest.poll(*polling_inputs(spark, data_dir))
    return ingest.count_outcomes(
        attempts, read_table(spark, data_dir, "poll_runs"), ingest.POLL_FAILURES
    )


def skip_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every run and return the skip log, which distinguishes rate limits, failures and invalid entries."""
    lake = create_empty_lake(spark)
    ingest.ingest_backlog(lake, *polling_inputs(spark, data_dir))
    return lake.skipped.read().selectExpr(
        "run_id",
        "entry_id",
        "name AS city",
        "endpoint",
        "coalesce(error, outcome) AS cause",
        "http_status",
        "detail",
    )


def failing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped entries with their failure streaks, to distinguish persistent from intermittent failures."""
    return ingest.failure_streaks(ingest.poll(*polling_inputs(spark, data_dir)))


def envelope_files_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-envelope files into JSON Lines; return each file with its line and fields, if readable."""
    files = ingest.compact_files(
        read_table(spark, data_dir, "recordings"), f"{create_work_folder(spark)}/lines"
    )
    return parse_envelopes(files).select(
        "file_name", "readable", "envelope", *CITY, "ingested_at", _TEMPERATURE, _AQI
    )


def snapshot_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll, validate and export each run separately; return the exported readings ranked by temperature per run."""
    export_path = f"{create_work_folder(spark)}/snapshots"
    return snapshot.snapshot_backlog(
        create_empty_lake(spark), *polling_inputs(spark, data_dir), export_path
    )


def snapshot_replay_run(
    spark: SparkSession, data_dir: str, now: datetime = REPLAY_AS_OF
) -> DataFrame:
    """Replay, validate and export the recorded cities; return the exported readings ranked by temperature."""
    export_path = f"{create_work_folder(spark)}/snapshots"
    exported = snapshot.snapshot_replay(
        create_empty_lake(spark),
        *replay_inputs(spark, data_dir),
        Run.at(now),
        export_path,
    )
    return exported.ranked().drop("run_id")

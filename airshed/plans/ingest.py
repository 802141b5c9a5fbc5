"""Ingest envelopes into Bronze for registry entries, by polling the API or replaying recordings.

Failures are isolated per city: only that city's envelope is skipped. A run succeeds even if every city fails.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from airshed.functions.json_text import (
    append_members,
    set_string_member,
    to_single_line,
)
from airshed.plans.lake import Lake
from airshed.schemas import POSITION
from airshed.sources.api import ENDPOINTS, Endpoint, Source, fetch_responses_for_runs
from airshed.sources.recordings import extract_envelopes
from airshed.sources.registry import cast_to_registry, is_complete, slug
from airshed.sources.runs import (
    RUNS_PER_PART,
    Run,
    explode_runs,
    batch_runs,
    overwrite_run_rows,
    runs_to_df,
)
from airshed.sources.storage import union_parts, stage

_log = logging.getLogger(__name__)

LANDED = "landed"
POLL_FAILURES = ("bad_entry", *(f"{endpoint.name}_failed" for endpoint in ENDPOINTS))
REPLAY_FAILURES = ("bad_entry", "no_recording", "unreadable")

_ATTEMPT_COLUMNS = (
    "run_id",
    "run_number",
    "stamp",
    "run_date",
    "entry_id",
    "name",
    "outcome",
    "failure.*",
)
_FAILURE = "struct<endpoint: string, error: string, http_status: int, detail: string>"


def _build_envelope(endpoints: Sequence[Endpoint]) -> Column:
    # Concatenate the payloads as raw text. Parsing and reserializing them would change number formatting.
    urls = struct(
        *(lit(endpoint.url).alias(f"{endpoint.name}_url") for endpoint in endpoints)
    )
    header = struct(
        col("name").alias("city"),
        "country",
        *POSITION,
        col("stamp").alias("ingested_at"),
        urls.alias("source"),
    )
    payloads = (
        concat(lit(f'"{ep.name}_raw":'), to_single_line(f"{ep.name}.payload"))
        for ep in endpoints
    )
    return append_members(to_json(header), concat_ws(",", *payloads))


def _pre_request_failure(detail: Column) -> Column:
    """Build the failure struct for an attempt that made no API request."""
    return struct(lit(None), lit(None), lit(None), detail).cast(_FAILURE)


def _missing_fields_message() -> Column:
    missing_fields = (
        when(col(name).isNull(), name) for name in ("name", "country", *POSITION)
    )
    return concat(lit("the registry entry lacks "), concat_ws(", ", *missing_fields))


def _build_attempts(responses: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    outcome = when(~is_complete(), "bad_entry")
    failure = when(~is_complete(), _pre_request_failure(_missing_fields_message()))
    for endpoint in endpoints:
        result = col(endpoint.name)
        error_info = struct(
            lit(endpoint.name), result.error, result.http_status, result.detail
        ).cast(_FAILURE)
        outcome = outcome.when(result.error.isNotNull(), f"{endpoint.name}_failed")
        failure = failure.when(result.error.isNotNull(), error_info)
    return responses.withColumns(
        {"outcome": outcome.otherwise(LANDED), "failure": failure}
    ).select(
        *_ATTEMPT_COLUMNS,
        when(col("outcome") == LANDED, _build_envelope(endpoints)).alias("envelope"),
    )


def poll(
    registry: DataFrame,
    source: Source,
    runs: Iterable[Run],
    endpoints: Sequence[Endpoint] = ENDPOINTS,
) -> DataFrame:
    """Return one attempt per run and entry, with its `outcome` and, if every request succeeded, its `envelope`.

    Failed attempts have a `detail`, and the `endpoint`, `error` and `http_status` of the first failed request.
    """
    entries = cast_to_registry(registry)
    return union_parts(
        _build_attempts(
            fetch_responses_for_runs(
                entries, source, batch, endpoints, index * RUNS_PER_PART
            ),
            endpoints,
        )
        for index, batch in enumerate(batch_runs(runs))
    )


def replay(registry: DataFrame, recordings: DataFrame, run: Run) -> DataFrame:
    """Return one attempt per entry, using its recording as the `envelope` with the run's timestamp."""
    outcome = (
        when(~is_complete(), "bad_entry")
        .when(col("file_name").isNull(), "no_recording")
        .when(col("envelope").isNull(), "unreadable")
        .otherwise(LANDED)
    )
    detail = (
        when(~is_complete(), _missing_fields_message())
        .when(col("file_name").isNull(), concat(lit("no file is named after "), "slug"))
        .when(
            col("envelope").isNull(),
            concat("file_name", lit(" is not one valid JSON object")),
        )
    )
    updated_envelope = set_string_member(col("envelope"), "ingested_at", run.stamp)
    return (
        cast_to_registry(registry)
        .select("*", slug("name").alias("slug"), explode_runs([run]))
        .join(
            extract_envelopes(recordings).select("slug", "file_name", "envelope"),
            "slug",
            "left",
        )
        .withColumns({"outcome": outcome, "failure": _pre_request_failure(detail)})
        .select(
            *_ATTEMPT_COLUMNS,
            "slug",
            when(col("outcome") == LANDED, updated_envelope).alias("envelope"),
        )
    )


def count_outcomes(
    attempts: DataFrame, schedule: DataFrame, failures: Sequence[str]
) -> DataFrame:
    """Count entries per run: `requested`, `written`, each failure type, and newly skipped since the previous run."""
    outcome = col("outcome")
    previous_outcome = lag(outcome).over(
        Window.partitionBy("entry_id").orderBy("run_number")
    )
    counts = (
        attempts.withColumn("lost", (previous_outcome == LANDED) & (outcome != LANDED))
        .groupBy("run_id")
        .agg(
            count("*").alias("requested"),
            count_if(outcome == LANDED).alias("written"),
            *(count_if(outcome == failure).alias(failure) for failure in failures),
            count_if("lost").alias("newly_skipped"),
        )
    )
    return (
        schedule.select("run_id", "started_at").join(counts, "run_id", "left").fillna(0)
    )


def failure_streaks(attempts: DataFrame) -> DataFrame:
    """Return the skip count, failure streaks and latest failure reason for each entry skipped at least once.

    City failures never fail a run, so use this to distinguish persistent failures from transient ones.
    """
    run_number = col("run_number")
    landed = col("outcome") == LANDED
    last_landed = F.max(when(landed, run_number)).over(
        Window.partitionBy("entry_id").orderBy(run_number)
    )
    return (
        attempts.withColumn("streak", run_number - coalesce(last_landed, lit(-1)))
        .groupBy("entry_id", "name")
        .agg(
            count("*").alias("run_count"),
            count_if(~landed).alias("skipped_runs"),
            F.max("streak").alias("longest_streak"),
            max_by("streak", run_number).alias("current_streak"),
            *(
                max_by(name, when(~landed, run_number)).alias(f"last_{name}")
                for name in ("outcome", "error")
            ),
            max_by("run_id", when(landed, run_number)).alias("last_landed_run_id"),
        )
        .filter(col("skipped_runs") > 0)
    )


@dataclass(frozen=True)
class IngestionResult:
    """The result of one ingestion call. `attempts` is materialized, so reading it does not poll the source again."""

    attempts: DataFrame
    runs: Sequence[Run]
    failures: Sequence[str]

    def landed(self) -> DataFrame:
        """Return the attempts whose envelopes were written to Bronze."""
        return self.attempts.filter(col("outcome") == LANDED)

    def skipped(self) -> DataFrame:
        """Return the attempts that produced no envelope."""
        return self.attempts.filter(col("outcome") != LANDED)

    def summary(self) -> DataFrame:
        """Return the counts of requested, written and failed cities per run."""
        return count_outcomes(
            self.attempts,
            runs_to_df(self.attempts.sparkSession, self.runs),
            self.failures,
        )


def _write_attempts(
    lake: Lake, attempts: DataFrame, runs: Sequence[Run], failures: Sequence[str]
) -> IngestionResult:
    metrics = Observation()
    observed = attempts.observe(
        metrics, count("envelope").alias("written"), count("*").alias("requested")
    )
    ingestion = IngestionResult(stage(observed), runs, failures)
    lake.bronze.append(ingestion.landed())
    overwrite_run_rows(lake.skipped, runs, ingestion.skipped())
    _log.info("Landed %(written)d of %(requested)d requested envelopes", metrics.get)
    return ingestion


def ingest_live(
    lake: Lake,
    registry: DataFrame,
    source: Source,
    runs: Sequence[Run],
    endpoints: Sequence[Endpoint] = ENDPOINTS,
) -> IngestionResult:
    """Poll every entry in every run, append the envelopes to Bronze and record the skipped entries."""
    return _write_attempts(
        lake, poll(registry, source, runs, endpoints), runs, POLL_FAILURES
    )


def ingest_backlog(
    lake: Lake, registry: DataFrame, source: Source, runs: Iterable[Run]
) -> DataFrame:
    """Call `ingest_live` in batches for any number of runs and return all attempts."""
    ingestions = (
        ingest_live(lake, registry, source, batch) for batch in batch_runs(runs)
    )
    return union_parts(
        ingestion.attempts.drop("run_number") for ingestion in ingestions
    )


def ingest_replay(
    lake: Lake, registry: DataFrame, recordings: DataFrame, run: Run
) -> IngestionResult:
    """Like `ingest_live`, but offline: write each entry's recording to Bronze with the run's timestamp."""
    return _write_attempts(
        lake, replay(registry, recordings, run), [run], REPLAY_FAILURES
    )


def compact_files(recordings: DataFrame, path: str) -> DataFrame:
    """Compact single-envelope files into larger JSON Lines files in the new directory `path`.

    Returns each input file's `file_name` and `envelope`, which is null if the file could not be read.
    """
    files = stage(extract_envelopes(recordings).select("file_name", "envelope"))
    files.select("envelope").dropna().hint("rebalance").write.text(path)
    return files

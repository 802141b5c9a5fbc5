"""Tests that streaming results are independent of batching, arrival order, duplicates and restarts."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from airshed.plans.lake import Lake
from airshed.quality.gate import inspect_quality, reports_to_df
from airshed.quality.row_checks import valid_rows
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.queries import expected_sql
from airshed.schemas import FEED
from airshed.sources.dataset import read_table, stream_table
from airshed.sources.runs import Run
from airshed.streaming.alerts import ExtremeEpisodes, Silences
from airshed.streaming.current import LatestConditions, PayloadPairing, SilverUpsert
from airshed.streaming.refresh import LakeRefresh
from airshed.streaming.windows import HourlyQuality, SlidingAqi
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    NOON,
    make_envelope,
    make_df,
    append_to_bronze,
    noon_plus,
    collect_sorted,
    readings,
    read_data_files,
)

JOBS = {
    "stream_silver_upsert": (SilverUpsert, "bronze_feed"),
    "stream_latest_conditions": (LatestConditions, "bronze_feed"),
    "stream_payload_pairing": (PayloadPairing, "api_responses"),
    "stream_quality_hourly": (HourlyQuality, "bronze_feed"),
    "stream_sliding_aqi": (SlidingAqi, "bronze_feed"),
    "stream_extreme_alerts": (ExtremeEpisodes, "bronze_feed"),
    "stream_silence_alerts": (Silences, "bronze_feed"),
}


def crash_before_commit(job, stream):
    """Run the job and crash it after it writes a micro-batch but before it commits the checkpoint."""
    original_apply = job.apply

    def apply_and_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("killed")

    job.apply = apply_and_crash
    with pytest.raises(StreamingQueryException, match="killed"):
        job.catch_up(stream)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends (`sent_at`, envelope) messages to a feed and returns the feed as a stream."""
    sent_rows = []

    def append_messages(*messages):
        rows = [
            {**envelope, "sent_at": sent_at, "message_id": len(sent_rows) + i}
            for i, (sent_at, envelope) in enumerate(messages)
        ]
        sent_rows.extend(rows)
        make_df(spark, FEED, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed.parquet")
        )
        return stream_table(spark, str(tmp_path), "feed")

    return append_messages


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_late_data_duplicates_and_crashes(
    spark, odd_data, tmp_path, name
):
    job_class, table_name = JOBS[name]
    table = pq.read_table(f"{odd_data}/{table_name}.parquet")
    table = table.sort_by(table.column_names[0])
    rng = random.Random(8)
    batch_size = table.num_rows // 3 + 1
    assigned_ids = [
        rng.randrange(3) if rng.random() < 0.2 else (row_index // batch_size + 2) % 3
        for row_index in range(table.num_rows)
    ]
    batches = [
        table.filter([assigned_id == batch_id for assigned_id in assigned_ids])
        for batch_id in range(3)
    ]
    batches[2] = pa.concat_tables([batches[2], batches[0]])

    (tmp_path / "inbox.parquet").mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch, tmp_path / "inbox.parquet" / f"{batch_id}.parquet")
        stream = stream_table(spark, str(tmp_path), "inbox")
        if batch_id == 1:
            crash_before_commit(job_class(spark, str(tmp_path / "state")), stream)
        else:
            result_df = job_class(spark, str(tmp_path / "state")).catch_up(stream)
    assert_matches_sql(result_df, expected_sql(name), odd_data)


def test_correction_in_another_date_partition_replaces_reading(
    spark, tmp_path, deliver
):
    job = SilverUpsert(spark, str(tmp_path / "state"))
    job.catch_up(deliver((NOON, make_envelope(temperature=1.0))))
    corrected_stream = deliver(
        (
            noon_plus(hours=2),
            make_envelope(at="2026-03-11T01:00:00+13:00", temperature=2.0, aqi=None),
        )
    )
    crash_before_commit(SilverUpsert(spark, job.folder), corrected_stream)
    job.catch_up(deliver((noon_plus(hours=1), make_envelope(temperature=3.0))))
    silver_df = Lake.at(spark, job.folder).silver.read()
    assert collect_sorted(silver_df, "ingestion_date", "temperature_c", "us_aqi") == [
        (date(2026, 3, 11), 2.0, None)
    ]


def test_upsert_rewrites_only_partitions_with_updated_readings(
    spark, tmp_path, deliver
):
    job = SilverUpsert(spark, str(tmp_path / "state"))
    job.catch_up(
        deliver((NOON, make_envelope(at=noon_plus(days=-1))), (NOON, make_envelope()))
    )
    yesterday_file, today_file = read_data_files(job.table.path).items()
    job.catch_up(
        deliver(
            (NOON, make_envelope("new")),
            (noon_plus(hours=-1), make_envelope(temperature=0.0)),
        )
    )
    assert {yesterday_file, today_file} < read_data_files(job.table.path).items()
    job.catch_up(deliver((noon_plus(hours=1), make_envelope(temperature=1.0))))
    assert {yesterday_file, today_file} & read_data_files(job.table.path).items() == {
        yesterday_file
    }


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    spark, tmp_path, deliver
):
    state_dir = str(tmp_path / "state")
    SilverUpsert(spark, state_dir).catch_up(
        deliver((NOON, make_envelope("a")), (NOON, make_envelope("b")))
    )
    stream = deliver(
        (noon_plus(hours=1), make_envelope("b", temperature=1.0)),
        (NOON, make_envelope("c")),
    )
    crash_before_commit(SilverUpsert(spark, state_dir), stream)

    job = SilverUpsert(spark, state_dir)
    job.table.replace([str(NOON.date())], job.table.read([]))
    assert collect_sorted(job.catch_up(stream), "city", "temperature_c") == [
        ("a", 18.0),
        ("b", 1.0),
        ("c", 18.0),
    ]


@pytest.mark.parametrize(
    ("job", "rewritten"),
    [(ExtremeEpisodes, 1), (Silences, 1), (HourlyQuality, 1), (SlidingAqi, 3)],
)
def test_late_message_rewrites_only_affected_partitions(
    spark, tmp_path, deliver, job, rewritten
):
    def make_heat_message(**offset):
        return noon_plus(**offset), make_envelope(
            at=noon_plus(**offset), temperature=45.0
        )

    job = job(spark, str(tmp_path / "state"))
    job.catch_up(deliver(*(make_heat_message(days=day) for day in range(30))))
    files_before = read_data_files(job.table.path).items()
    job.catch_up(deliver(make_heat_message(days=12, minutes=5)))
    assert (
        len(files_before) >= 29
        and len(files_before - read_data_files(job.table.path).items()) == rewritten
    )


def test_late_reading_merges_two_episodes_across_midnight(spark, tmp_path, deliver):
    def make_heat_message(hours):
        return NOON, make_envelope(at=noon_plus(hours=hours), temperature=45.0)

    job = ExtremeEpisodes(spark, str(tmp_path / "state"))
    assert collect_sorted(
        job.catch_up(deliver(make_heat_message(8), make_heat_message(14))),
        "reading_count",
    ) == [1, 1]
    assert collect_sorted(
        job.catch_up(deliver(make_heat_message(11))),
        "first_at",
        "last_at",
        "reading_count",
    ) == [(noon_plus(hours=8), noon_plus(hours=14), 3)]


def test_silence_is_detected_closed_and_split_by_late_message(spark, tmp_path, deliver):
    def collect_silences_after(*messages):
        stream = deliver(
            *((noon_plus(hours=hours), make_envelope(city)) for city, hours in messages)
        )
        return collect_sorted(
            Silences(spark, str(tmp_path / "state")).catch_up(stream),
            "last_heard_at",
            "resumed_at",
        )

    assert collect_silences_after(("a", 0), (None, 3)) == []
    assert collect_silences_after((None, 100)) == [(NOON, None)]
    assert collect_silences_after(("a", 101)) == [(NOON, noon_plus(hours=101))]
    assert collect_silences_after(("a", 50)) == [
        (NOON, noon_plus(hours=50)),
        (noon_plus(hours=50), noon_plus(hours=101)),
    ]


def test_refresh_handles_restarts_crashes_and_duplicate_bronze_files(
    spark, small_data, lake, tmp_path
):
    lines_df = read_table(spark, small_data, "bronze_lines")
    dates = collect_sorted(lines_df.select("run_date").distinct(), "run_date")
    for batch_id, batch_dates in enumerate(
        [dates[:1], dates[1:2], dates[2:] + dates[:1]]
    ):
        lake.bronze.append(lines_df.filter(col("run_date").isin(batch_dates)))
        job = LakeRefresh(lake, str(tmp_path / "state"))
        if batch_id == 1:
            crash_before_commit(job, lake.bronze.arriving_lines())
        else:
            result_df = job.catch_up(lake.bronze.arriving_lines())
    assert_matches_sql(result_df, expected_sql("incremental_refresh"), small_data)
    assert collect_sorted(lake.reports.read(), "run_id") == sorted([0, 1, 2] * 5)


def test_each_refresh_runs_quality_checks_on_all_valid_silver_rows(lake, tmp_path):
    rules = [*DEFAULT_RULES, Rule("row_count", threshold=2)]
    batches = [
        [
            make_envelope("a"),
            make_envelope("b"),
            make_envelope("invalid", temperature=999.0),
        ],
        ['{"city": "cut off on purpose'],
        [make_envelope("late", at=noon_plus(days=-3))],
        [make_envelope("c", at=noon_plus(days=1))],
    ]
    for batch_id, lines in enumerate(batches):
        append_to_bronze(lake, *lines)
        job = LakeRefresh(lake, str(tmp_path / "state"), rules, lambda: NOON)
        published_df = job.catch_up(lake.bronze.arriving_lines())
        expected_report = inspect_quality(
            valid_rows(lake.silver.read(), rules), rules, NOON
        )
        stored_report_df = lake.reports.read().filter(col("run_id") == batch_id)
        assert expected_report.passed
        assert_same_rows(
            stored_report_df,
            reports_to_df(lake.reports.spark, {Run(batch_id, NOON): expected_report}),
        )
    assert collect_sorted(published_df, "city", "reading_count") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("late", 1),
    ]
    assert collect_sorted(lake.gold.read(), "published_run_id") == [0, 0, 2, 3]


def test_refresh_deduplicates_against_key_in_distant_date_partition(
    spark, lake, tmp_path
):
    lake.silver.append(readings(spark, {"ingestion_date": date(2020, 1, 1)}))
    for city in ("other", "Aldwick"):
        append_to_bronze(lake, make_envelope(city))
        LakeRefresh(lake, str(tmp_path / "state")).catch_up(
            lake.bronze.arriving_lines()
        )
    assert collect_sorted(lake.silver.read(), "city") == ["Aldwick", "other"]


def test_first_refresh_also_publishes_existing_silver_rows(spark, lake, tmp_path):
    lake.silver.append(
        readings(spark, {"city": "inherited", "ingested_at": noon_plus(days=-9)})
    )
    append_to_bronze(lake, make_envelope("new"))
    published_df = LakeRefresh(lake, str(tmp_path / "state")).catch_up(
        lake.bronze.arriving_lines()
    )
    assert collect_sorted(published_df, "city") == ["inherited", "new"]


def test_refresh_deduplicates_equivalent_and_null_timestamps(lake, tmp_path):
    for timestamp in ("2026-03-11T02:00:00+14:00", "2026-03-09T23:00:00-13:00"):
        append_to_bronze(lake, make_envelope(at=timestamp), make_envelope(at=None))
        LakeRefresh(lake, str(tmp_path / "state")).catch_up(
            lake.bronze.arriving_lines()
        )
    assert collect_sorted(lake.silver.read(), "ingested_at", "ingestion_date") == [
        (None, None),
        (NOON, date(2026, 3, 11)),
    ]


def test_scheduled_refresh_publishes_only_after_quality_gate_passes(lake, tmp_path):
    rules = [*DEFAULT_RULES, Rule("row_count", threshold=2)]
    append_to_bronze(
        lake,
        make_envelope("a", at=noon_plus(days=-1)),
        make_envelope("invalid", temperature=999.0),
    )
    job = LakeRefresh(lake, str(tmp_path / "state"), rules, clock=lambda: NOON)
    query = job.start(lake.bronze.arriving_lines(), every=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        assert collect_sorted(lake.silver.read(), "city") == ["a", "invalid"]
        assert collect_sorted(job.results(), "city") == []
        append_to_bronze(lake, make_envelope("b"))
        query.processAllAvailable()
        assert collect_sorted(job.results(), "city") == ["a", "b"]
    finally:
        query.stop()

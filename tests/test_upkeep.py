"""Tests for in-place Silver compaction and the `weather_code` backfill, including crash recovery."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from airshed.operators.refine import at_times_of
from airshed.plans import upkeep
from airshed.plans.lake import Lake
from airshed.schemas import SILVER
from airshed.sources.small_files import copy_files
from airshed.sources.storage import stage
from airshed.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.samples import (
    NAN,
    TODAY,
    make_envelope,
    append_to_bronze,
    noon_plus,
    collect_sorted,
    readings,
    read_data_files,
)

TOMORROW = date(2026, 3, 11)


@pytest.fixture
def appended(spark, lake):
    """Write three small files per Silver partition (today, tomorrow and null) and return a snapshot of the rows."""
    for hour in range(3):
        timestamps = [
            noon_plus(hours=hour),
            noon_plus(hours=hour),
            noon_plus(days=1, hours=hour),
            None,
        ]
        lake.silver.append(
            readings(
                spark,
                *({"ingested_at": timestamp, "pm10": NAN} for timestamp in timestamps),
            )
        )
    return stage(lake.silver.read())


def make_weather_code_envelope(code, **overrides):
    return make_envelope(temperature=None, **overrides) | {
        "weather_raw": {"current": {"weather_code": code}}
    }


def test_compaction_rewrites_only_finished_dates_and_is_idempotent(lake, appended):
    files_before = read_data_files(lake.silver.path).items()
    report = collect_sorted(
        upkeep.compact(lake.silver, TOMORROW),
        "ingestion_date",
        "finished",
        "files_before",
        "files_after",
    )
    assert report == [(None, False, 3, 3), (TODAY, True, 3, 1), (TOMORROW, False, 3, 3)]
    assert_same_rows(lake.silver.read(), appended)

    compacted_files = read_data_files(lake.silver.path)
    assert (
        len(files_before & compacted_files.items()) == 6 and len(compacted_files) == 7
    )
    upkeep.compact(lake.silver, TOMORROW)
    assert read_data_files(lake.silver.path) == compacted_files


def test_compaction_splits_large_partition_into_files_near_target_size(spark, lake):
    rng = random.Random(1)
    for _ in range(8):
        lake.silver.append(
            readings(spark, *({"city": rng.randbytes(20).hex()} for _ in range(1_000)))
        )
    (report,) = upkeep.compact(lake.silver, TOMORROW, target_bytes=130_000).collect()
    assert report.files_after == -(-report.bytes_before // 130_000) == 3
    assert all(
        80_000 < len(data) < 160_000
        for data in read_data_files(lake.silver.path).values()
    )


def test_backfill_uses_max_code_per_key_and_rewrites_only_matching_partition(
    lake, appended
):
    noon_with_offset = "2026-03-11T01:00:00+13:00"
    append_to_bronze(
        lake,
        make_weather_code_envelope(3),
        make_weather_code_envelope(61, at=noon_with_offset),
        make_weather_code_envelope(NAN),
        make_weather_code_envelope(95, city="aldwick"),
        make_weather_code_envelope(95, at=None),
    )
    files_before = read_data_files(lake.silver.path).items()
    backfilled_df = upkeep.backfill_weather_code(lake.bronze, lake.silver).read()
    assert collect_sorted(backfilled_df, "weather_code") == [None] * 10 + [61.0] * 2
    assert_same_rows(backfilled_df.drop("weather_code"), appended)

    backfilled_files = read_data_files(lake.silver.path)
    assert len(files_before & backfilled_files.items()) == 6
    upkeep.backfill_weather_code(lake.bronze, lake.silver)
    assert read_data_files(lake.silver.path) == backfilled_files


@pytest.mark.parametrize("swapped", [False, True])
def test_compaction_interrupted_during_partition_swap_preserves_rows_and_columns(
    spark, lake, appended, monkeypatch, swapped
):
    def swap_and_crash(table, df):
        table.replace([str(TODAY)], df if swapped else df.limit(0))
        raise InterruptedError

    append_to_bronze(lake, make_weather_code_envelope(3))
    backfilled_table = upkeep.backfill_weather_code(lake.bronze, lake.silver)
    late_df = readings(spark, {"city": "late"})
    lake.silver.append(late_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_as_dealt", swap_and_crash)
        upkeep.compact(lake.silver, TOMORROW)
    post_crash_df = readings(spark, {"city": "later"})
    lake.silver.append(post_crash_df)

    upkeep.compact(lake.silver, TOMORROW)
    assert_same_rows(
        backfilled_table.read().select(SILVER.names),
        appended.union(late_df).union(post_crash_df),
    )
    assert collect_sorted(
        backfilled_table.read().dropna(subset="weather_code"), "weather_code"
    ) == [3.0, 3.0]


def stop(*_):
    raise InterruptedError


def test_compaction_backs_up_eligible_files_unchanged(lake, appended, monkeypatch):
    files_to_rewrite = {
        name: data
        for name, data in read_data_files(lake.silver.path).items()
        if str(TODAY) in name
    }
    monkeypatch.setattr(Table, "replace_as_dealt", stop)
    with pytest.raises(InterruptedError):
        upkeep.compact(lake.silver, TOMORROW)
    assert (
        read_data_files(lake.silver.spare.path) == files_to_rewrite
        and lake.silver.was_interrupted()
    )


@pytest.mark.parametrize("used_before", [False, True])
def test_compaction_interrupted_during_backup_does_not_lose_or_duplicate_rows(
    lake, appended, monkeypatch, used_before
):
    def copy_one_file_and_crash(spark, names, source, target):
        copy_files(spark, [max(names)], source, target)
        # Simulate a partially written file.
        Path(lake.silver.spare.path, f"ingestion_date={TOMORROW}", ".half").write_bytes(
            b"PAR1"
        )
        stop()

    if used_before:
        lake.silver.clear_spare()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("airshed.sources.tables.copy_files", copy_one_file_and_crash)
        upkeep.compact(lake.silver, date(2026, 4, 1))

    assert collect_sorted(upkeep.compact(lake.silver, TOMORROW), "files_after") == [
        1,
        3,
        3,
    ]
    assert_same_rows(lake.silver.read(), appended)


@pytest.mark.parametrize(
    ("root", "table_format"),
    [
        ("{tmp}/é 100%25+", "parquet"),
        ("{tmp}", "orc"),
        ("viewfs://upkeep/lake", "parquet"),
    ],
)
def test_compaction_preserves_edge_case_rows_across_paths_and_formats(
    spark, tmp_path, root, table_format
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.upkeep.link./lake", tmp_path.as_uri()
    )
    silver = Lake.at(spark, root.format(tmp=tmp_path), table_format=table_format).silver
    assert upkeep.compact(silver, TOMORROW).isEmpty()

    null_timestamp_row = {"ingested_at": None, "ingestion_date": TODAY}
    edge_case_df = readings(
        spark,
        {},
        {},
        {"city": None},
        {"city": "", "country": None, "pm10": NAN},
        null_timestamp_row,
    )
    for _ in range(2):
        silver.append(edge_case_df)
    assert collect_sorted(
        upkeep.compact(silver, TOMORROW), "files_before", "files_after"
    ) == [(2, 1)]
    assert_same_rows(silver.read(), edge_case_df.union(edge_case_df))


def test_backfill_builds_time_filters_without_scan_and_joins_only_codes_for_affected_days(
    lake, appended, monkeypatch
):
    def spy_on_time_filter(stored_df, timestamps_df):
        filtered_df = at_times_of(stored_df, timestamps_df)
        calls.append((timestamps_df.inputFiles(), filtered_df.count()))
        return filtered_df

    calls = []
    append_to_bronze(
        lake,
        make_weather_code_envelope(3),
        make_weather_code_envelope(61, at=noon_plus(days=5)),
    )
    monkeypatch.setattr(upkeep, "at_times_of", spy_on_time_filter)
    upkeep.backfill_weather_code(lake.bronze, lake.silver)
    assert calls == [([], 6), ([], 1)]


@pytest.mark.parametrize("swapped", [False, True])
def test_backfill_interrupted_during_partition_swap_recovers_from_backup(
    lake, appended, monkeypatch, swapped
):
    def swap_and_crash(table, df):
        monkeypatch.undo()
        table.replace([str(TODAY)], df if swapped else df.limit(0))
        stop()

    files_to_rewrite = {
        name: data
        for name, data in read_data_files(lake.silver.path).items()
        if str(TODAY) in name
    }
    append_to_bronze(lake, make_weather_code_envelope(3))
    monkeypatch.setattr(Table, "replace_partitions", swap_and_crash)
    with pytest.raises(InterruptedError):
        upkeep.backfill_weather_code(lake.bronze, lake.silver)
    assert read_data_files(lake.silver.spare.path) == files_to_rewrite

    backfilled_df = upkeep.backfill_weather_code(lake.bronze, lake.silver).read()
    assert collect_sorted(backfilled_df, "weather_code") == [None] * 10 + [3.0] * 2
    assert_same_rows(backfilled_df.drop("weather_code"), appended)


def test_backfill_covers_day_boundaries_in_any_partition_and_preserves_edge_case_rows(
    spark, lake
):
    start_of_day = noon_plus(hours=-12)
    end_of_day = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    boundary_rows = [
        {"ingested_at": timestamp, "ingestion_date": day}
        for timestamp in (start_of_day, end_of_day, end_of_day)
        for day in (None, TOMORROW)
    ]
    edge_case_df = readings(
        spark,
        *boundary_rows,
        {"city": None, **boundary_rows[0]},
        {"ingested_at": None},
        {"city": ""},
    )
    append_to_bronze(
        lake,
        make_weather_code_envelope(1, at=start_of_day),
        make_weather_code_envelope(2, at=end_of_day),
        make_weather_code_envelope(3, city=None, at=start_of_day),
        make_weather_code_envelope(4, city=""),
    )
    assert upkeep.backfill_weather_code(lake.bronze, lake.silver).read().isEmpty()

    lake.silver.append(edge_case_df)
    backfilled_df = upkeep.backfill_weather_code(lake.bronze, lake.silver).read()
    assert collect_sorted(backfilled_df, "weather_code") == [None] * 2 + [1.0] * 2 + [
        2.0
    ] * 4 + [4.0]

    append_to_bronze(lake, make_weather_code_envelope(5, at=start_of_day))
    backfilled_df = upkeep.backfill_weather_code(lake.bronze, lake.silver).read()
    assert (
        collect_sorted(backfilled_df, "weather_code")
        == [None] * 2 + [2.0] * 4 + [4.0] + [5.0] * 2
    )
    assert_same_rows(backfilled_df.drop("weather_code"), edge_case_df)


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [make_weather_code_envelope(NAN)],
        [make_weather_code_envelope(3, city="elsewhere")],
    ],
)
def test_backfill_without_matching_code_rewrites_nothing(spark, lake, lines):
    lake.silver.append(readings(spark, {}))
    files_before = read_data_files(lake.silver.path)
    append_to_bronze(lake, *lines)
    assert collect_sorted(
        upkeep.backfill_weather_code(lake.bronze, lake.silver).read(), "weather_code"
    ) == [None]
    assert read_data_files(lake.silver.path) == files_before

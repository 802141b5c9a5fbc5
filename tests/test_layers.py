"""Tests for the Silver load and Gold publish jobs: idempotency, crash recovery and quality gate failures."""

import csv
import io
import json
from datetime import date
from pathlib import Path

import pytest

from airshed.operators.summaries import SNAPSHOT_COLUMNS, summarise_days
from airshed.plans import gold, medallion, silver, snapshot
from airshed.plans.lake import Lake
from airshed.quality.gate import GateBlocked, QualityReport
from airshed.queries.layers import gate_history
from airshed.sources.runs import Run
from tests.comparison import assert_same_rows
from tests.samples import (
    NOON,
    TODAY,
    make_responses,
    make_envelope,
    make_hourly_runs,
    append_to_bronze,
    noon_plus,
    collect_sorted,
    make_logged_source,
    readings,
    registry,
    read_data_files,
)

YESTERDAY = date(2026, 3, 9)
TOMORROW = date(2026, 3, 11)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments):
    raise SimulatedCrash


def test_silver_load_is_idempotent(lake):
    append_to_bronze(
        lake,
        make_envelope("a"),
        make_envelope("a"),
        make_envelope(None),
        make_envelope("b", at="unparsable"),
        "",
        "{",
    )
    silver.load(lake)
    files_before = read_data_files(lake.silver.path)
    silver.load(lake)
    assert read_data_files(lake.silver.path) == files_before
    assert collect_sorted(lake.silver.read(), "city", "ingested_at") == [
        (None, NOON),
        ("a", NOON),
        ("b", None),
    ]


def test_merge_skips_existing_keys_regardless_of_partition_or_values(spark, lake):
    lake.silver.append(
        readings(
            spark,
            {"city": "a", "ingestion_date": date(2020, 1, 1), "temperature_c": 1.0},
        )
    )
    inserted_df = silver.merge(
        lake.silver, readings(spark, {"city": "a"}, {"city": "b"})
    )
    assert collect_sorted(inserted_df, "city") == ["b"]
    assert collect_sorted(lake.silver.read(), "city", "temperature_c") == [
        ("a", 1.0),
        ("b", 18.0),
    ]


def test_load_with_since_skips_older_partitions(lake):
    append_to_bronze(lake, make_envelope("old"), run_date=YESTERDAY)
    append_to_bronze(lake, make_envelope("new"))
    silver.load(lake, since=TODAY)
    assert collect_sorted(lake.silver.read(), "city") == ["new"]


def test_load_includes_plain_json_files_from_external_writers(lake):
    append_to_bronze(lake, make_envelope("ours"))
    Path(lake.bronze.path, f"run_date={TODAY}", "theirs.json").write_text(
        json.dumps(make_envelope("theirs")) + "\r\n"
    )
    silver.load(lake)
    assert collect_sorted(lake.silver.read(), "city") == ["ours", "theirs"]


def test_rebuild_dates_leaves_other_files_unchanged(spark, lake):
    lake.silver.append(
        readings(
            spark,
            *(
                {"city": "stored", "ingested_at": noon_plus(days=offset)}
                for offset in (-1, 0, 1)
            ),
        )
    )
    append_to_bronze(
        lake,
        make_envelope("late"),
        make_envelope("unchosen", at=noon_plus(days=-1)),
        run_date=TOMORROW,
    )

    def read_other_partitions():
        return {
            name: data
            for name, data in read_data_files(lake.silver.path).items()
            if str(TODAY) not in name
        }

    files_before = read_other_partitions(), read_data_files(lake.bronze.path)
    for _ in range(2):
        silver.rebuild_dates(lake, [TODAY, TOMORROW])
        silver_rows = collect_sorted(lake.silver.read(), "ingestion_date", "city")
        assert silver_rows == [
            (YESTERDAY, "stored"),
            (TODAY, "late"),
            (TOMORROW, "stored"),
        ]
    assert (read_other_partitions(), read_data_files(lake.bronze.path)) == files_before


def test_union_of_silver_and_quarantine_equals_input(spark, lake):
    input_df = readings(spark, {}, {}, {"city": None}, {"humidity_pct": 101.0})
    silver.quarantine(input_df, lake)
    assert_same_rows(
        lake.silver.read().union(lake.quarantine.read().drop("reasons")), input_df
    )
    assert gold.publish(lake, lake.silver.read(), Run.at(NOON)).passed


@pytest.mark.parametrize(
    ("job", "gold_step"),
    [(medallion.transform, "rebuild"), (medallion.transform_changes, "upsert")],
)
def test_transform_recovers_from_crash_before_gold_write(
    lake, monkeypatch, job, gold_step
):
    append_to_bronze(lake, make_envelope("a"), make_envelope("b"))
    job(lake)
    append_to_bronze(
        lake,
        make_envelope("a", at=noon_plus(hours=1)),
        make_envelope("a", at=noon_plus(days=1)),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, gold_step, stop)
        job(lake)
    job(lake)
    assert lake.silver.read().count() == 4
    assert_same_rows(gold.read_gold(lake.gold), summarise_days(lake.silver.read()))


def test_upsert_returns_changes_and_rewrites_only_affected_partitions(lake):
    append_to_bronze(
        lake,
        make_envelope("a", at=noon_plus(days=-1)),
        make_envelope("a"),
        make_envelope("b"),
    )
    medallion.transform(lake)
    files_before = read_data_files(f"{lake.gold.path}/ingestion_date={YESTERDAY}")
    append_to_bronze(
        lake, make_envelope("a", at=noon_plus(hours=1)), make_envelope("c")
    )

    changes_df = medallion.transform_changes(lake)
    assert collect_sorted(
        changes_df, "city", "change_type", "previous_reading_count"
    ) == [("a", "update", 1), ("c", "insert", 0)]
    assert (
        read_data_files(f"{lake.gold.path}/ingestion_date={YESTERDAY}") == files_before
    )
    assert_same_rows(gold.read_gold(lake.gold), summarise_days(lake.silver.read()))
    assert medallion.transform_changes(lake).isEmpty()


def test_blocked_publish_saves_report_and_leaves_gold_unchanged(spark, lake):
    gold.publish(lake, readings(spark, {}), Run(1, noon_plus(days=5)))
    files_before = read_data_files(lake.gold.path)
    with pytest.raises(GateBlocked):
        gold.publish(lake, readings(spark, {"temperature_c": 999.0}), Run(2, NOON))
    assert read_data_files(lake.gold.path) == files_before
    assert collect_sorted(lake.gold.read(), "published_run_id") == [1]
    assert collect_sorted(
        lake.reports.read().filter("NOT passed"), "run_id", "status", "run_failed"
    ) == [
        (1, "WARN", False),
        (2, "FAIL (blocking)", True),
    ]


def test_published_date_is_removed_from_gold_when_it_fails_checks(spark, lake):
    valid_rows = [{}, {"ingested_at": noon_plus(days=1)}]
    gold.publish_passing_dates(lake, readings(spark, *valid_rows), Run.at(NOON))
    verdicts_df = gold.publish_passing_dates(
        lake, readings(spark, *valid_rows, {"city": None}), Run.at(NOON)
    )
    assert collect_sorted(verdicts_df, "ingestion_date", "published") == [
        (TODAY, False),
        (TOMORROW, True),
    ]
    assert collect_sorted(lake.gold.read(), "ingestion_date") == [TOMORROW]
    assert_same_rows(lake.date_verdicts.read().select(verdicts_df.columns), verdicts_df)


def test_batched_cycles_match_sequential_cycles(spark, lake, tmp_path):
    # Run 1 has no data at all, run 3 has no new data, and run 4 ingests an out-of-range temperature.
    source = make_logged_source(
        spark,
        make_responses(2, 1),
        make_responses(2, 2, None),
        make_responses(4, 1, 999.0),
        make_responses(5, 1),
    )
    cities_df = registry(spark, "a", "b")
    runs = make_hourly_runs(5)
    batch_reports = medallion.run_cycles(lake, cities_df, source, runs)
    assert [report.blocked for report in batch_reports.values()] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert collect_sorted(
        lake.gold.read(), "city", "reading_count", "published_run_id"
    ) == [("a", 1, 3)]

    sequential_lake = Lake.at(spark, str(tmp_path / "stepwise"))
    for run in runs:
        assert medallion.run_cycles(sequential_lake, cities_df, source, [run]) == {
            run: batch_reports[run]
        }
    for table in ("silver", "gold", "reports", "skipped"):
        assert_same_rows(
            getattr(sequential_lake, table).read(), getattr(lake, table).read()
        )


def test_cycles_with_same_timestamp_are_validated_separately(spark, lake):
    source = make_logged_source(
        spark,
        make_responses(1, 1, 20.0),
        make_responses(2, 1, 10.0),
        make_responses(2, 2, 999.0),
    )
    reports = medallion.run_cycles(
        lake, registry(spark, "a", "b"), source, [Run(1, NOON), Run(2, NOON)]
    )
    assert [report.blocked for report in reports.values()] == [False, True]
    assert collect_sorted(
        lake.gold.read(), "city", "avg_temp_c", "published_run_id"
    ) == [("a", 20.0, 1)]


def test_retried_cycle_does_not_duplicate_readings(spark, lake, monkeypatch):
    inputs = (
        registry(spark, "a"),
        make_logged_source(spark, make_responses(1, 1)),
        make_hourly_runs(1),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, "rebuild", stop)
        medallion.run_cycles(lake, *inputs)
    medallion.run_cycles(lake, *inputs)
    assert lake.bronze.lines().count() == 2
    assert collect_sorted(lake.gold.read(), "reading_count") == [1]
    assert lake.reports.read().count() == 5


def test_backfill_saves_reports_without_building_python_objects(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(QualityReport, "__init__", stop)
    assert not gate_history(spark, small_data).isEmpty()


def test_saved_reports_include_cumulative_violations_and_new_counts(spark, lake):
    out_of_range = [
        make_responses(run_id, entry_id, 999.0)
        for run_id, entry_id in ((2, 3), (2, 4), (3, 2), (4, 1), (4, 3), (4, 4))
    ]
    inputs = registry(spark, *"abcd"), make_logged_source(
        spark, make_responses(1, 1), *out_of_range
    )
    medallion.run_cycles(
        lake,
        *inputs,
        [Run(1, NOON), Run(2, noon_plus(hours=1)), Run(3, noon_plus(hours=1))],
    )
    (report,) = medallion.run_cycles(
        lake, *inputs, [Run(4, noon_plus(hours=2))]
    ).values()
    assert "temperature_c fails value_ranges in ['a', 'b', 'c', 'c', 'd']" in str(
        GateBlocked(report)
    )

    range_checks_df = (
        lake.reports.read()
        .filter("check_name = 'value_ranges'")
        .selectExpr("*", "inline(violations)")
    )
    columns = [
        "run_id",
        "rows_checked",
        "violation_count",
        "new_count",
        "example_cities",
    ]
    assert collect_sorted(
        range_checks_df.filter("column_name = 'temperature_c'"), *columns
    ) == [
        (1, 1, 0, 0, []),
        (2, 3, 2, 2, ["c", "d"]),
        (3, 4, 3, 1, ["b", "c", "d"]),
        (4, 7, 6, 3, ["a", "b", "c", "c", "d"]),
    ]


def test_snapshot_exports_passing_runs_sorted_by_temperature_descending(
    spark, lake, tmp_path
):
    first_run_responses = (
        make_responses(1, entry_id, temp_c)
        for entry_id, temp_c in enumerate([9.4, 41.0, 9.4, -3.0], 1)
    )
    source = make_logged_source(
        spark, *first_run_responses, make_responses(2, 1), make_responses(2, 2, None)
    )
    export_dir = tmp_path / "export"
    result = snapshot.snapshot_live(
        lake, registry(spark, *"abcd"), source, make_hourly_runs(3), str(export_dir)
    )

    assert [report.blocked for report in result.reports.values()] == [False, True, True]
    assert lake.bronze.lines().count() == 6
    assert collect_sorted(result.ranked(), "heat_rank", "city") == [
        (1, "b"),
        (2, "a"),
        (2, "c"),
        (4, "d"),
    ]
    assert [folder.name for folder in export_dir.glob("run_id=*")] == ["run_id=1"]
    rows = [
        row
        for data in read_data_files(str(export_dir)).values()
        for row in csv.DictReader(io.StringIO(data.decode()))
    ]
    assert tuple(rows[0]) == SNAPSHOT_COLUMNS
    assert [(row["city"], row["extreme_weather_flag"]) for row in rows] == [
        ("b", "true"),
        ("a", "false"),
        ("c", "false"),
        ("d", "false"),
    ]

"""Tests that batched processing returns complete results for any number of rules or poll runs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, concat, lit

from airshed.quality.rule_tables import evaluate_rule_table, report_rule_sets
from airshed.queries import expected_sql, ingestion
from airshed.queries.catalog import QUERIES
from airshed.sources import runs
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import (
    NOON,
    make_responses,
    make_df,
    noon_plus,
    collect_sorted,
    make_logged_source,
    readings,
    registry,
)

RULES_SCHEMA = (
    "rule_id bigint, rule_set string, check_name string, column_name string, expected_kind string, "
    "low double, high double, threshold bigint"
)


def test_evaluates_every_rule_in_large_rule_table(spark):
    upper_bounds = {rule_id: float(rule_id % 500) for rule_id in range(1_500)}
    rule_rows = [
        (
            rule_id,
            "tight" if high < 250 else "lax",
            "value_ranges",
            "us_aqi",
            None,
            None,
            high,
            None,
        )
        for rule_id, high in upper_bounds.items()
    ]
    df = readings(spark, {"us_aqi": 100.0}, {"us_aqi": 250.0})
    rules_df = make_df(spark, RULES_SCHEMA, rule_rows)
    expected = [
        (rule_id, (high < 100) + (high < 250)) for rule_id, high in upper_bounds.items()
    ]
    assert (
        collect_sorted(evaluate_rule_table(df, rules_df, NOON), "rule_id", "observed")
        == expected
    )
    assert collect_sorted(
        report_rule_sets(df, rules_df, NOON), "rule_set", "blocked"
    ) == [("lax", False), ("tight", True)]


def test_tracks_failure_streaks_across_ten_thousand_runs(spark, tmp_path):
    tables = {
        "poll_runs": make_df(
            spark,
            "run_id bigint, started_at timestamp",
            [(-n, noon_plus(hours=n)) for n in range(10_001)],
        ),
        "cities": registry(spark, "a"),
        "api_responses": make_logged_source(spark, make_responses(-9_000, 1)).responses,
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    streaks_df = ingestion.failing_cities(spark, str(tmp_path))
    assert collect_sorted(
        streaks_df, "run_count", "longest_streak", "current_streak"
    ) == [(10_001, 9_000, 1_000)]


@pytest.mark.parametrize(
    "name",
    [
        "fetch_payloads",
        "ingest_live_run",
        "ingest_summary",
        "snapshot_live_run",
        "hourly_cycle",
        "gate_history",
    ],
)
def test_batch_size_does_not_affect_results(spark, small_data, monkeypatch, name):
    monkeypatch.setattr(runs, "RUNS_PER_PART", 6)
    assert_matches_sql(QUERIES[name](spark, small_data), expected_sql(name), small_data)


def test_skip_log_includes_every_unsuccessful_attempt(spark, odd_data):
    skips_df = ingestion.skip_causes(spark, odd_data)
    outcome = coalesce(concat("endpoint", lit("_failed")), "cause").alias("outcome")
    attempts_df = ingestion.ingest_live_run(spark, odd_data).select(
        "run_id", "entry_id", "city", "outcome"
    )
    assert_same_rows(
        skips_df.select("run_id", "entry_id", "city", outcome),
        attempts_df.filter("outcome != 'landed'"),
    )
    assert skips_df.filter(
        "nvl(detail, '') = '' OR NOT contains(detail, string(http_status))"
    ).isEmpty()

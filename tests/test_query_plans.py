"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from airshed.analytics.correlation import correlate_with_particles
from airshed.analytics.series import resample_hourly
from airshed.models.anomalies import score_readings
from airshed.operators.refine import deduplicate
from airshed.operators.summaries import summarise_days
from airshed.plans import silver
from airshed.plans.ingest import poll
from airshed.quality.consistency import find_conflicting_duplicates
from airshed.quality.rules import DEFAULT_RULES
from airshed.queries import quality
from airshed.queries.inputs import polling_inputs
from airshed.session import settings
from airshed.sources.dataset import read_table
from airshed.sources.tables import Table
from tests.samples import (
    TODAY,
    make_envelope,
    make_hourly_runs,
    append_to_bronze,
    noon_plus,
    collect_sorted,
    readings,
)


def get_query_plan(df: DataFrame, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.explain()
    return capsys.readouterr().out


def test_quality_gate_reads_only_rule_columns_in_one_scan(spark, small_data, capsys):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(quality.quality_gate(spark, small_data), capsys),
    )
    assert set(re.findall(r"(\w+):", columns)) == {
        rule.column_name for rule in DEFAULT_RULES if rule.column_name
    }


def test_all_rule_sets_share_one_scan(spark, small_data, capsys):
    assert (
        get_query_plan(quality.quality_report(spark, small_data), capsys).count(
            "silver_history.parquet"
        )
        == 1
    )


def test_poll_pushes_down_run_id_filter(spark, small_data, capsys):
    registry, source, _ = polling_inputs(spark, small_data)
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(run_id,1\)",
        get_query_plan(poll(registry, source, make_hourly_runs(1)), capsys),
    )


def test_daily_summary_partially_aggregates_before_single_shuffle(
    spark, small_data, capsys
):
    plan = get_query_plan(
        summarise_days(read_table(spark, small_data, "silver_history")), capsys
    )
    assert re.findall(r"\w+Aggregate|Exchange", plan) == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]


def test_resampling_shuffles_only_first_and_last_readings_per_hour_as_flat_columns(
    spark, small_data, capsys
):
    hourly_df = resample_hourly(read_table(spark, small_data, "silver_history"))
    assert "partial_min" in get_query_plan(hourly_df, capsys).split("Exchange")[-1]
    hourly_df.explain("formatted")
    _, city_shuffle_input = re.findall(
        r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert re.findall(r"(\w+)#", city_shuffle_input) == [
        "city",
        "country",
        "first_at",
        "first_c",
        "last_at",
        "last_c",
    ]


def test_duplicates_are_dropped_before_shuffle(spark, small_data, capsys):
    plan = get_query_plan(
        deduplicate(read_table(spark, small_data, "silver_history")), capsys
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan.split("Exchange")[-1])


def test_conflict_check_uses_broadcast_semi_join_with_auto_broadcast_disabled(
    spark, capsys
):
    history_df = readings(
        spark, {}, {"pm10": None}, {"city": "b"}, {"city": "b"}, {"city": "c"}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        conflicts_df = find_conflicting_duplicates(history_df)
        assert re.findall(
            r"(\w+Join) .*LeftSemi", get_query_plan(conflicts_df, capsys)
        ) == ["BroadcastHashJoin"]
        assert collect_sorted(
            conflicts_df, "city", "row_count", "differing_columns"
        ) == [("Aldwick", 2, "pm10")]


def test_refine_bronze_prunes_old_partitions_and_uses_no_python_udfs(lake, capsys):
    append_to_bronze(lake, make_envelope())
    plan = get_query_plan(silver.refine_bronze(lake.bronze, since=TODAY), capsys)
    assert re.search(r"PartitionFilters: \[.*run_date.* >= 2026-03-10", plan)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "Python" not in plan


def test_merge_reads_only_key_columns_for_affected_days(spark, lake, capsys):
    lake.silver.append(readings(spark, {}))
    plan = get_query_plan(
        silver.filter_new_readings(lake.silver, readings(spark, {})), capsys
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ingested_at", plan)
    assert "ReadSchema: struct<city:string,ingested_at:timestamp>" in plan


def test_read_lists_only_requested_partitions(spark, lake):
    lake.silver.append(readings(spark, {}, {"ingested_at": noon_plus(days=1)}))
    (file,) = lake.silver.read([str(TODAY), "2020-01-01"]).inputFiles()
    assert f"ingestion_date={TODAY}" in file


def test_rebuild_filters_to_adjacent_dates_before_shuffle(lake, capsys, monkeypatch):
    append_to_bronze(lake, make_envelope())
    plans = []
    monkeypatch.setattr(
        Table,
        "replace_partitions",
        lambda _, df: plans.append(get_query_plan(df, capsys)),
    )
    silver.rebuild_dates(lake, [TODAY])
    assert "2026-03-09" in plans[0].split("Exchange")[-1]


@pytest.mark.parametrize(
    "widest", [summarise_days, score_readings, correlate_with_particles]
)
def test_codegen_for_widest_expressions_stays_within_jit_method_size_limit(
    spark, small_data, capsys, widest
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        widest(read_table(spark, small_data, "silver_history")).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )

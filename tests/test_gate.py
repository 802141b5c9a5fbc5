"""Tests for the five data quality checks, the quality report and the quality gate."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from airshed.quality import checks
from airshed.quality.gate import GateBlocked, enforce_quality, inspect_quality
from airshed.quality.inspection import evaluate_rules
from airshed.quality.row_checks import invalid_rows, range_violations, valid_rows
from airshed.quality.rules import CHECKS, DEFAULT_RULES, Rule, rules_from_config
from airshed.queries import expected_sql, quality
from tests.comparison import assert_matches_sql
from tests.samples import NAN, NOON, make_df, noon_plus, collect_sorted, readings


def test_valid_readings_pass_every_check(spark):
    report = enforce_quality(
        readings(spark, {}, {"city": "", "temperature_c": -15.0, "us_aqi": None}),
        now=NOON,
    )
    assert report.passed and not report.blocked
    assert [(check.check_name, check.status) for check in report.checks] == [
        (name, "PASS") for name in CHECKS
    ]


def test_blocking_failure_raises_with_full_report_and_examples(spark):
    with pytest.raises(GateBlocked) as exc_info:
        enforce_quality(
            readings(spark, {}, {"city": "Emberly", "temperature_c": 999.0}), now=NOON
        )
    error = exc_info.value
    assert len(error.report.checks) == 5
    assert [check.check_name for check in error.report.blocking_failures] == [
        "value_ranges"
    ]
    assert error.examples == {"temperature_c": ["Emberly"]}
    assert "[FAIL (blocking)] value_ranges: temperature_c" in str(error)


def test_stale_readings_fail_report_without_raising(spark):
    report = enforce_quality(readings(spark, {}), now=noon_plus(hours=6))
    assert report["freshness"].status == "WARN"
    assert not report.passed and not report.blocked
    assert str(report).splitlines()[0].endswith("FAIL")


def test_reports_on_table_without_rows_or_columns(spark):
    report = inspect_quality(spark.range(0).select(), now=NOON)
    assert [check.check_name for check in report.checks if check.passed] == [
        "value_ranges"
    ]
    assert len(report.blocking_failures) == 4


def test_completeness_counts_null_and_nan_and_fails_on_missing_column(spark):
    df = readings(spark, {}, {"temperature_c": None}, {"temperature_c": NAN})
    result = checks.check_completeness(df, ["city", "temperature_c"])
    assert (result.status, result.observed) == ("FAIL (blocking)", 2)
    assert not checks.check_completeness(df, ["CITY"]).passed


@pytest.mark.parametrize(
    ("kind", "expected", "passes"),
    [
        ("double", "floating", True),
        ("float", "float", True),
        ("bigint", "floating", False),
        ("string", "floating", False),
        ("timestamp", "date", True),
    ],
)
def test_schema_check_matches_type_category_by_substring(spark, kind, expected, passes):
    assert (
        checks.check_schema(make_df(spark, f"x {kind}", []), {"x": expected}).passed
        is passes
    )


def test_range_check_allows_boundary_values_null_and_nan(spark):
    df = make_df(
        spark,
        "x double",
        [(value,) for value in (-90.0, 60.0, None, NAN, 250.0, -math.inf)],
    )
    assert (
        checks.check_value_ranges(df, {"x": (-90, 60), "absent": (0, 1)}).observed == 2
    )
    assert checks.check_value_ranges(df, {"x": (None, 60)}).observed == 1


def test_range_check_on_string_column_blocks_without_raising(spark):
    df = make_df(spark, "x string", [("warm",)])
    assert checks.check_value_ranges(df, {"x": (0, 1)}).status == "FAIL (blocking)"


@pytest.mark.parametrize(
    ("now", "status"),
    [
        (noon_plus(minutes=180), "PASS"),
        (noon_plus(minutes=180, microseconds=1), "WARN"),
        (noon_plus(days=-1), "PASS"),
    ],
)
def test_freshness_uses_latest_value_of_timestamp_or_string_column(spark, now, status):
    df = make_df(
        spark,
        "at timestamp, stamp string",
        [(NOON, NOON.isoformat()), (noon_plus(days=-9), "unparsable")],
    )
    assert [
        checks.check_freshness(df, column, 180, now).status for column in df.columns
    ] == [status] * 2


def test_row_count_minimum_is_inclusive(spark):
    assert [
        checks.check_row_count(spark.range(2), min_rows).passed for min_rows in (2, 3)
    ] == [True, False]


def test_invalid_rules_fail_independently(spark):
    rules = [
        Rule("uniqueness", "city", rule_id=1),
        Rule("row_count", rule_id=2),
        Rule("schema", "city", rule_id=3),
        Rule("freshness", "us_aqi", threshold=5, rule_id=4),
        Rule("freshness", "absent", threshold=5, rule_id=5),
        Rule("completeness", "odd `name`.here", rule_id=6),
    ]
    df = readings(spark, {}).withColumn("odd `name`.here", lit(1))
    assert collect_sorted(
        evaluate_rules(df, rules, NOON), "rule_id", "observed", "passed", "blocking"
    ) == [
        (1, None, False, True),
        (2, None, False, True),
        (3, None, False, True),
        (4, None, False, False),
        (5, None, False, True),
        (6, 0, True, True),
    ]


def test_examples_are_five_smallest_labels_including_duplicates(spark):
    df = readings(
        spark, *({"city": city, "us_aqi": 900.0} for city in [None, *"dbbaecf"])
    )

    def collect_violations(input_df):
        return collect_sorted(
            range_violations(input_df).filter("NOT passed"),
            "column_name",
            "above_count",
            "examples",
        )

    assert collect_violations(df) == [("us_aqi", 8, list("abbcd"))]
    assert collect_violations(df.drop("city")) == [("us_aqi", 8, [])]


def test_splits_table_into_valid_and_invalid_rows(spark):
    df = readings(
        spark,
        {"humidity_pct": NAN},
        {"country": None, "us_aqi": -1.0},
        {"temperature_c": NAN},
    )
    assert collect_sorted(invalid_rows(df), "reasons") == [
        "missing_country,range_us_aqi",
        "missing_temperature_c",
    ]
    assert inspect_quality(valid_rows(df), now=NOON)["row_count"].observed == 1


def test_example_config_matches_default_rules():
    config = json.loads(
        (Path(__file__).parents[1] / "config" / "rules.json").read_text()
    )
    assert rules_from_config(config) == list(DEFAULT_RULES)
    with pytest.raises(ValueError, match="ranges"):
        rules_from_config({"ranges": {}})


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
def test_quality_results_on_history_match_reference_sql(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        quality.quality_gate(spark, data_dir).drop("details"),
        expected_sql("gate_verdicts"),
        data_dir,
    )
    reports_df = quality.quality_report(spark, data_dir)
    assert_matches_sql(
        reports_df.drop("summary"), expected_sql("rule_set_verdicts"), data_dir
    )
    for report in reports_df.collect():
        title, *lines = report.summary.split("\n")
        assert title.endswith("PASS" if report.passed else "FAIL")
        assert [line.split(":")[0] for line in lines] == [
            f"  [{report[f'{name}_status']}] {name}" for name in CHECKS
        ]

"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from airshed.analytics.estimates import estimate_violation_rates
from airshed.queries import analytics
from airshed.schemas import MEASUREMENTS
from airshed.session import settings
from tests.datasets import read_rows
from tests.samples import collect_sorted, readings, collect_dicts


@pytest.fixture(scope="module", params=["data", "odd_data"])
def folder_and_history(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_rows(data_dir, "silver_history")


def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, folder_and_history
):
    data_dir, history = folder_and_history
    groups = defaultdict(list)
    for row in history:
        for name in MEASUREMENTS:
            if row[name] is not None and math.isfinite(row[name]):
                groups[row["country"], name].append(row[name])

    estimates = collect_dicts(analytics.approx_measure_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.array(groups[row["country"], row["column_name"]])
        assert (row["value_count"], row["min_value"], row["max_value"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in {
            "p01": 0.01,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            assert row[name] in values
            assert (
                (values < row[name]).mean() - 0.005
                <= quantile
                <= (values <= row[name]).mean() + 0.005
            )


def test_distinct_counts_from_daily_sketches_are_within_five_percent(
    spark, folder_and_history
):
    data_dir, history = folder_and_history
    keys_by_period = defaultdict(list)
    for row in history:
        key = (row["city"], row["ingested_at"])
        day = row["ingestion_date"]
        if None not in (*key, day):
            for period in [
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ]:
                keys_by_period[period].append(key)

    estimates = collect_dicts(analytics.approx_distinct_readings(spark, data_dir))
    assert len(estimates) == len(keys_by_period)
    for row in estimates:
        keys = keys_by_period[row["grain"], row["period_start"]]
        assert row["row_count"] == len(keys)
        assert row["city_estimate"] == pytest.approx(
            len({city for city, _ in keys}), rel=0.05, abs=2
        )
        assert row["reading_estimate"] == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_ten_percent_sample_is_unbiased_and_independent_of_partitioning(
    spark, folder_and_history
):
    data_dir, history = folder_and_history
    ranges = {"temperature_c": (-90, 60), "humidity_pct": (0, 100), "us_aqi": (0, 500)}
    violation_counts = {
        "completeness": sum(
            None in (row["city"], row["country"], row["ingested_at"])
            or math.isnan(row["temperature_c"])
            for row in history
        ),
        "value_ranges": sum(
            any(
                row[name] is not None and (row[name] < low or row[name] > high)
                for name, (low, high) in ranges.items()
            )
            for row in history
        ),
    }

    def approx_sample_count(count):
        return pytest.approx(count / 10, abs=5 * math.sqrt(count / 10) + 5)

    def run_sampled_check():
        columns = ("check_name", "total_rows", "sample_rows", "bad_sample_rows")
        return collect_sorted(
            analytics.sampled_quality_check(spark, data_dir), *columns
        )

    results = run_sampled_check()
    assert results == [
        (
            check,
            len(history),
            approx_sample_count(len(history)),
            approx_sample_count(count),
        )
        for check, count in violation_counts.items()
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert run_sampled_check() == results


def test_sample_size_stays_within_bounds_when_partitions_share_file_name(spark, lake):
    replicated_df = readings(spark, {}).withColumn(
        "copy", explode(sequence(lit(1), lit(60_000)))
    )
    lake.silver.create(
        replicated_df.withColumn(
            "ingestion_date", date_add("ingestion_date", col("copy") % 60)
        ),
        False,
    )
    assert (
        len({file.rpartition("/")[2] for file in lake.silver.read().inputFiles()}) == 1
    )
    silver_df = lake.silver.read()
    for seed in range(12):
        assert (
            abs(
                estimate_violation_rates(silver_df, seed=seed).first().sample_rows
                - 6_000
            )
            <= 5 * math.sqrt(6_000) + 5
        )

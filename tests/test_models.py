"""Tests that models beat naive baselines on holdout data, avoid data leakage, and match brute-force results."""

from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from airshed.models import air, anomalies, climate, temperature
from airshed.queries import models
from airshed.schemas import CITY, SILVER
from airshed.sources.dataset import read_table
from airshed.sources.storage import stage
from tests.comparison import assert_same_rows
from tests.datasets import read_rows
from tests.samples import NAN, make_df, collect_sorted, readings


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_silver_history(folder, *required_columns):
    return pd.read_parquet(f"{folder}/silver_history.parquet").dropna(
        subset=list(required_columns)
    )


def compute_hourly_means(folder):
    history_pdf = read_silver_history(folder, *CITY, "ingested_at").query(
        "-90 <= temperature_c <= 60"
    )
    return history_pdf.groupby(
        [*CITY, history_pdf.ingested_at.dt.floor("h")]
    ).temperature_c.mean()


@pytest.fixture(params=["data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_forecast_beats_previous_day_baseline(spark, folder):
    forecast_pdf = (
        to_pandas(models.temperature_forecast(spark, folder))
        .set_index([*CITY, "hour_start"])
        .sort_index()
    )
    hourly_means = compute_hourly_means(folder).to_dict()
    expected = {
        (city, country, hour_start): value
        for (city, country, hour_start), value in hourly_means.items()
        if hour_start.date() >= models.HOLDOUT_FROM
        and all(
            (city, country, hour_start - pd.Timedelta(hours=lag)) in hourly_means
            for lag in (6, 24)
        )
    }
    assert forecast_pdf.actual_c.to_dict() == pytest.approx(expected)
    assert np.isfinite(forecast_pdf.forecast_c).all()
    mae = (
        forecast_pdf[["forecast_c", "day_before_c"]]
        .sub(forecast_pdf.actual_c, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_c <= 0.85 * mae.day_before_c


def test_forecast_has_no_leakage_from_last_six_hours(spark, small_data):
    history_df = read_table(spark, small_data, "silver_history")
    train_cutoff = datetime(2026, 3, 22, tzinfo=UTC)
    perturbed_temp = col("temperature_c") + when(
        col("ingested_at") >= datetime(2026, 3, 24, tzinfo=UTC), 1
    ).otherwise(0)
    original_df, perturbed_df = (
        temperature.forecast_temperatures(df, train_cutoff)
        .where(col("hour_start") < datetime(2026, 3, 24, 6, tzinfo=UTC))
        .drop("actual_c")
        for df in (history_df, history_df.withColumn("temperature_c", perturbed_temp))
    )
    assert_same_rows(perturbed_df, original_df)


def test_forecast_partition_size_stays_bounded_with_many_cities(spark, monkeypatch):
    num_cities = 60 * spark.sparkContext.defaultParallelism
    num_hours = 48
    cities_per_task = 10
    history_df = spark.range(num_cities * num_hours).selectExpr(
        f"string(id div {num_hours}) as city",
        f"string(id div {num_hours} % 3) as country",
        f"timestamp_seconds(id % {num_hours} * 3600) as ingested_at",
        "double(pmod(hash(id), 30)) as temperature_c",
    )
    train_cutoff = datetime(1970, 1, 2, 20, tzinfo=UTC)
    task_city_counts = []
    large_tasks_df = temperature.forecast_temperatures(history_df, train_cutoff)

    def stage_and_count_cities(df):
        staged_df = stage(df.withColumn("task", spark_partition_id()))
        task_city_counts.extend(
            collect_sorted(
                staged_df.groupBy("task").agg(count_distinct("city").alias("cities")),
                "cities",
            )
        )
        return staged_df.drop("task")

    monkeypatch.setattr(temperature, "stage", stage_and_count_cities)
    monkeypatch.setattr(
        temperature, "_HOURS_PER_TASK", cities_per_task * num_hours, raising=False
    )
    small_tasks_df = temperature.forecast_temperatures(history_df, train_cutoff)
    assert sum(task_city_counts) == num_cities
    assert max(task_city_counts) <= 3 * cities_per_task
    assert small_tasks_df.count() == 4 * num_cities
    assert_same_rows(small_tasks_df, large_tasks_df)


def test_daily_cycle_fit_matches_numpy_least_squares(spark, folder):
    expected = {}
    for city, series in compute_hourly_means(folder).groupby(list(CITY)):
        series = series.droplevel(list(CITY)).loc[models.POLLING_START :]
        if len(series) >= 48 and series.index.hour.nunique() >= 12:
            days = (
                (series.index - models.TREND_ORIGIN) / pd.Timedelta(days=1)
            ).to_numpy()
            design_matrix = np.column_stack(
                [
                    np.ones(len(days)),
                    days,
                    np.cos(2 * np.pi * days),
                    np.sin(2 * np.pi * days),
                ]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, series.to_numpy(), rcond=None
            )
            expected[city] = pytest.approx(
                [len(days), *coefficients, np.sqrt(rss / len(days))], abs=1e-8
            )
    assert {
        row[:2]: list(row[2:])
        for row in models.daily_cycle_fit(spark, folder).collect()
    } == expected


def test_aqi_imputation_beats_mean_baseline(spark, folder):
    history_pdf = read_silver_history(folder, "ingestion_date").query(
        "0 <= pm2_5 < inf and 0 <= pm10 < inf"
    )
    is_training = history_pdf.us_aqi.between(0, 500) & (
        history_pdf.ingestion_date < models.HOLDOUT_FROM
    )
    predictions_pdf = to_pandas(models.aqi_imputation(spark, folder))
    assert len(predictions_pdf) == (~is_training).sum()
    assert predictions_pdf.predicted_us_aqi.between(0, 500).all()
    assert (
        predictions_pdf.groupby(["pm2_5", "pm10"]).predicted_us_aqi.nunique().max() == 1
    )

    holdout_pdf = predictions_pdf.query("row_role == 'holdout'")
    baseline_mae = (
        (holdout_pdf.actual_us_aqi - history_pdf.us_aqi[is_training].mean())
        .abs()
        .mean()
    )
    assert (
        holdout_pdf.actual_us_aqi - holdout_pdf.predicted_us_aqi
    ).abs().mean() <= 0.25 * baseline_mae


def test_unhealthy_air_warning_beats_base_rate_brier_score(spark, folder):
    history_pdf = read_silver_history(folder, *CITY, "ingestion_date").query(
        "0 <= us_aqi <= 500"
    )
    labels = history_pdf.groupby([*CITY, "ingestion_date"]).us_aqi.mean() >= 100.5
    base_rate = labels[
        labels.index.get_level_values("ingestion_date") < models.HOLDOUT_FROM
    ].mean()
    warnings_pdf = to_pandas(models.unhealthy_air_warning(spark, folder)).set_index(
        labels.index.names
    )
    assert warnings_pdf.unhealthy.to_dict() == {
        (city, country, day): label
        for (city, country, day), label in labels.items()
        if day >= models.HOLDOUT_FROM
        and (city, country, day - pd.Timedelta(days=1)) in labels
    }
    assert warnings_pdf.probability.between(0, 1).all()
    outcomes = warnings_pdf.unhealthy.astype(float)
    assert ((warnings_pdf.probability - outcomes) ** 2).mean() <= 0.75 * (
        (base_rate - outcomes) ** 2
    ).mean()


def test_unhealthy_air_warning_has_no_same_day_leakage(spark, small_data):
    history_df = read_table(spark, small_data, "silver_history")
    target_date = date(2026, 3, 24)
    perturbed_aqi = when(
        col("ingestion_date") >= target_date, col("us_aqi") / 2
    ).otherwise(col("us_aqi"))
    original_df, perturbed_df = (
        air.predict_unhealthy_air(df, models.HOLDOUT_FROM)
        .where(col("ingestion_date") <= target_date)
        .drop("unhealthy")
        for df in (history_df, history_df.withColumn("us_aqi", perturbed_aqi))
    )
    assert_same_rows(perturbed_df, original_df)


def test_climate_clusters_are_compact_and_converged(spark, folder):
    cities_pdf = to_pandas(models.climate_clusters(spark, folder))
    features = cities_pdf.filter(like="avg_")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(cities_pdf.cluster_id).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = (
        (scaled_features - centroids.loc[cities_pdf.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    assert set(cities_pdf.cluster_id) <= set(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize("cities", ["a", "ab"])
def test_too_few_or_identical_cities_form_one_cluster(spark, cities):
    clustered_df = climate.cluster_climates(
        readings(spark, *({"city": city} for city in cities))
    )
    assert collect_sorted(clustered_df, "cluster_id") == [0] * len(cities)


def test_inconsistent_particulate_values_are_flagged_as_anomalous(spark, small_data):
    history_rows = read_rows(small_data, "silver_history")
    normal_row = next(
        row
        for row in history_rows
        if None not in row.values() and 20 < row["pm2_5"] < 40
    )
    # These two readings are synthetic.
    inconsistent_row = normal_row | {
        "ingested_at": datetime(2030, 1, 1, tzinfo=UTC),
        "pm10": 0.5,
    }
    incomplete_row = normal_row | {
        "ingested_at": datetime(2031, 1, 1, tzinfo=UTC),
        "pm10": None,
        "us_aqi": NAN,
    }

    scores_pdf = to_pandas(
        anomalies.score_readings(
            make_df(spark, SILVER, [*history_rows, inconsistent_row, incomplete_row])
        )
    )
    inconsistent_result, incomplete_result = (
        scores_pdf.sort_values("ingested_at").tail(2).itertuples()
    )
    assert (
        inconsistent_result.is_anomaly
        and inconsistent_result.oddest_measurement == "pm10"
    )
    assert not incomplete_result.is_anomaly
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert scores_pdf.is_anomaly.mean() < 0.02


def test_anomaly_scores_are_finite_for_valid_edge_case_readings(spark, odd_data):
    scores_pdf = to_pandas(models.reading_anomaly_scores(spark, odd_data))
    assert len(scores_pdf) and np.isfinite(scores_pdf.anomaly_score).all()

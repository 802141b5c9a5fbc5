"""City temperature models: short-term forecasting, and trend and daily cycle estimation."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    pmod,
    sin,
    sqrt,
)

from airshed.analytics.series import compute_hourly_temperatures
from airshed.functions.times import EPOCH, HOUR, as_utc, period_start
from airshed.functions.values import all_not_null
from airshed.models.linear import fit_linear_regression
from airshed.schemas import CITY
from airshed.sources.storage import stage

FORECAST_HOURS = 6

_BASELINE_DAYS = 14
_CYCLE_TERMS = ("t", "cos", "sin")

# The forecast's window functions sort each partition twice, using about 270 bytes per hourly row.
_HOURS_PER_TASK = 500_000


def _hours_since_epoch(timestamp: datetime) -> float:
    return (as_utc(timestamp) - EPOCH) / HOUR


def _build_forecast_features(
    hours: DataFrame, num_partitions: int
) -> tuple[DataFrame, list[str]]:
    """Build features available `FORECAST_HOURS` before each hour, as differences from the previous day or the baseline.

    Each city has one row per hour regardless of polling frequency, so all windows can share a shuffle by city.
    """

    def lagged_mean(name: str, min_lag: int, max_lag: int) -> Column:
        return avg(name).over(
            Window.partitionBy(*CITY).orderBy("hour").rangeBetween(-max_lag, -min_lag)
        )

    hour_of_day_window = Window.partitionBy(*CITY, pmod("hour", lit(24))).orderBy(
        "hour"
    )
    baseline = avg("temperature_c").over(
        hour_of_day_window.rangeBetween(-24 * _BASELINE_DAYS, -24)
    )
    features_df = (
        hours.repartition(num_partitions, *CITY)
        .withColumn("usual", baseline)
        .withColumn("excess", col("temperature_c") - col("usual"))
        .withColumns(
            {
                "day_before_c": lagged_mean("temperature_c", 24, 24),
                "latest_c": lagged_mean(
                    "temperature_c", FORECAST_HOURS, FORECAST_HOURS
                ),
                "latest_excess": lagged_mean("excess", FORECAST_HOURS, FORECAST_HOURS),
                "recent_excess": lagged_mean(
                    "excess", FORECAST_HOURS, FORECAST_HOURS + 3
                ),
                "earlier_excess": lagged_mean(
                    "excess", FORECAST_HOURS + 4, FORECAST_HOURS + 11
                ),
            }
        )
        .filter(all_not_null("day_before_c", "latest_c"))
        .withColumns(
            {
                f"{name}_change": col(name) - col("day_before_c")
                for name in ("usual", "latest_c", "temperature_c")
            }
        )
    )
    feature_cols = [
        "usual_change",
        "latest_c_change",
        "latest_excess",
        "recent_excess",
        "earlier_excess",
    ]
    columns = [
        *CITY,
        "hour",
        "temperature_c",
        "day_before_c",
        "temperature_c_change",
        *feature_cols,
    ]
    return features_df.fillna(0.0, feature_cols).select(columns), feature_cols


def forecast_temperatures(silver: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Forecast each hour from `train_cutoff` onwards at a six-hour horizon, training on earlier hours.

    All cities share one linear model. It adjusts the previous day's temperature using the city's baseline
    for that hour of day and the most recent deviations from the baseline.

    The partition count scales with the row count to bound task size, so `stage` the input if it is costly to recompute.
    """
    row_count = silver.count()
    num_partitions = max(
        math.ceil(row_count / _HOURS_PER_TASK),
        silver.sparkSession.sparkContext.defaultParallelism,
    )
    features_df, feature_cols = _build_forecast_features(
        compute_hourly_temperatures(silver), num_partitions
    )
    features_df = stage(features_df)
    is_training = col("hour") + 1 <= _hours_since_epoch(train_cutoff)
    predicted_change = fit_linear_regression(
        features_df.filter(is_training), feature_cols, "temperature_c_change"
    )
    return features_df.filter(~is_training).select(
        *CITY,
        period_start(col("hour"), HOUR).alias("hour_start"),
        col("temperature_c").alias("actual_c"),
        "day_before_c",
        (col("day_before_c") + predicted_change).alias("forecast_c"),
    )


def _determinant_sql(matrix: list[list[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def fit_daily_cycles(
    silver: DataFrame,
    origin: datetime,
    min_points: int = 48,
    min_hours_of_day: int = 12,
) -> DataFrame:
    """Fit `level + trend * t + cos_c * cos(2 pi t) + sin_c * sin(2 pi t)` per city by least squares.

    The data points are hourly means and `t` is days since `origin`. The fit needs only the covariances of its
    terms, so it uses a single aggregation and Cramer's rule without collecting any city's data points.
    """
    hour_of_day = pmod("hour", lit(24)).cast("int")
    elapsed_days = (col("hour") - _hours_since_epoch(origin)) / 24
    points_df = compute_hourly_temperatures(silver).select(
        *CITY,
        hour_of_day.alias("hour_of_day"),
        elapsed_days.alias("t"),
        cos(2 * math.pi * elapsed_days).alias("cos"),
        sin(2 * math.pi * elapsed_days).alias("sin"),
        col("temperature_c").alias("y"),
    )

    def covariance_col(left: str, right: str) -> str:
        return "_".join(sorted((left, right)))

    variables = (*_CYCLE_TERMS, "y")
    moments_df = (
        points_df.groupBy(*CITY)
        .agg(
            count("*").alias("point_count"),
            expr("bit_count(bit_or(shiftleft(1, hour_of_day)))").alias("hours_of_day"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(
                covar_pop(*pair).alias(covariance_col(*pair))
                for pair in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(
            (col("point_count") >= min_points)
            & (col("hours_of_day") >= min_hours_of_day)
        )
    )

    def det_sql(replaced_term: str | None) -> str:
        columns = ["y" if term == replaced_term else term for term in _CYCLE_TERMS]
        return _determinant_sql(
            [
                [covariance_col(row, column) for column in columns]
                for row in _CYCLE_TERMS
            ]
        )

    fitted_df = moments_df.withColumns(
        {term: expr(f"{det_sql(term)} / {det_sql(None)}") for term in _CYCLE_TERMS}
    )
    intercept = col("mean_y") - sum(
        col(term) * col(f"mean_{term}") for term in _CYCLE_TERMS
    )
    residual_variance = col("y_y") - sum(
        col(term) * col(covariance_col(term, "y")) for term in _CYCLE_TERMS
    )
    return fitted_df.select(
        *CITY,
        "point_count",
        intercept.alias("level_c"),
        col("t").alias("trend_c_per_day"),
        col("cos").alias("cos_c"),
        col("sin").alias("sin_c"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse_c"),
    )

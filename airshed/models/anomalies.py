"""Multivariate anomaly detection for readings whose measurements are individually plausible but jointly unlikely.

The model is a multivariate Gaussian over deviations from the city's means. It captures correlations,
such as PM10 tracking PM2.5 or humidity falling as temperature rises, so readings that violate them have
a large Mahalanobis distance. Incomplete readings are scored on their available measurements.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, greatest, log

from airshed.functions.literals import literal_table
from airshed.functions.values import (
    non_negative_or_null,
    plausible_or_null,
    all_not_null,
)
from airshed.quality.row_checks import valid_rows
from airshed.schemas import CITY, MEASUREMENTS
from airshed.sources.storage import stage

ANOMALY_THRESHOLD = 4.0

# The expressions below refer to measurements by index.
_MEASUREMENT_INDICES = range(len(MEASUREMENTS))
_INDEX_PAIRS = list(combinations_with_replacement(_MEASUREMENT_INDICES, 2))
_SYMMETRIC_MEASUREMENTS = ("temperature_c", "humidity_pct")

# Regularization: inflate each variance by this fraction so measurements are never perfectly correlated.
_SLACK = 0.01


def _add_level_features(silver: DataFrame) -> DataFrame:
    """Add a `level_<index>` feature for each measurement, log-transforming the skewed ones."""
    levels = {
        f"level_{i}": (
            plausible_or_null(name)
            if name in _SYMMETRIC_MEASUREMENTS
            else log(non_negative_or_null(name) + 1)
        )
        for i, name in enumerate(MEASUREMENTS)
    }
    readings_df = valid_rows(silver).select(*CITY, "ingested_at", *MEASUREMENTS)
    return readings_df.withColumns(levels).withColumn("complete", all_not_null(*levels))


def _compute_city_stats(readings_df: DataFrame) -> DataFrame:
    """Compute each city's feature means and the scatter matrix of its complete readings about their own mean."""

    def sum_sql(term: str) -> str:
        return f"sum(CASE WHEN complete THEN {term} END)"

    def scatter_sql(x: str, y: str) -> str:
        return f"{sum_sql(f'{x} * {y}')} - {sum_sql(x)} * {sum_sql(y)} / {sum_sql('1')}"

    return readings_df.groupBy(*CITY).agg(
        expr(f"{sum_sql('1')} AS complete_count"),
        *(expr(f"avg(level_{i}) AS mean_{i}") for i in _MEASUREMENT_INDICES),
        *(
            expr(f"{scatter_sql(f'level_{i}', f'level_{j}')} AS scatter_{i}_{j}")
            for i, j in _INDEX_PAIRS
        ),
    )


def _pooled_covariance(city_stats_df: DataFrame) -> np.ndarray:
    """Compute the pooled within-city covariance matrix. Constant measurements get unit variance."""
    pooled = city_stats_df.selectExpr(
        *(f"sum(scatter_{i}_{j}) / sum(complete_count)" for i, j in _INDEX_PAIRS)
    ).first()
    covariance = np.zeros((len(_MEASUREMENT_INDICES), len(_MEASUREMENT_INDICES)))
    for (i, j), value in zip(_INDEX_PAIRS, pooled):
        covariance[i, j] = covariance[j, i] = value or 0.0
    variances = np.diag(covariance)
    return covariance + np.diag(np.where(variances > 1e-9, variances * _SLACK, 1.0))


def _build_pattern_models(spark: SparkSession, covariance: np.ndarray) -> DataFrame:
    """Build one model per subset of observed measurements, keyed by the `pattern` bitmask.

    Each row holds the subset's precision matrix and each measurement's conditional `variance` given the others.
    """
    models = []
    for pattern in range(2 ** len(_MEASUREMENT_INDICES)):
        observed = [i for i in _MEASUREMENT_INDICES if pattern >> i & 1]
        precision = np.zeros_like(covariance)
        precision[np.ix_(observed, observed)] = np.linalg.inv(
            covariance[np.ix_(observed, observed)]
        )
        params = {f"precision_{i}_{j}": precision[i, j] for i, j in _INDEX_PAIRS}
        params |= {f"variance_{i}": 1 / precision[i, i] for i in observed}
        models.append({"pattern": pattern, **params})
    schema = ", ".join(["pattern int", *(f"{name} double" for name in params)])
    # Non-nullable columns also keep the generated code small enough for the JVM to compile.
    return literal_table(spark, models, schema).fillna(0.0)


def score_readings(
    silver: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each reading that passes the default validation rules.

    `anomaly_score` is the Mahalanobis distance normalized for the number of observed measurements, about 1 for
    a typical reading. `oddest_measurement` has the largest standardized residual given the other measurements.
    """
    readings_df = _add_level_features(silver)
    city_stats_df = stage(_compute_city_stats(readings_df))
    models_df = _build_pattern_models(
        silver.sparkSession, _pooled_covariance(city_stats_df)
    )

    def weighted_deviation_sql(i: int) -> str:
        return " + ".join(
            f"precision_{min(i, j)}_{max(i, j)} * departure_{j}"
            for j in _MEASUREMENT_INDICES
        )

    pattern = " | ".join(
        f"if(level_{i} IS NULL, 0, {1 << i})" for i in _MEASUREMENT_INDICES
    )
    squared_distance = " + ".join(
        f"pull_{i} * departure_{i}" for i in _MEASUREMENT_INDICES
    )
    when_clauses = " ".join(
        f"WHEN surprise_{i} THEN '{name}'" for i, name in enumerate(MEASUREMENTS)
    )
    return (
        readings_df.withColumn("pattern", expr(pattern))
        .join(city_stats_df, list(CITY))
        .join(broadcast(models_df), "pattern")
        .withColumns(
            {
                f"departure_{i}": expr(f"coalesce(level_{i} - mean_{i}, 0)")
                for i in _MEASUREMENT_INDICES
            }
        )
        .withColumns(
            {f"pull_{i}": expr(weighted_deviation_sql(i)) for i in _MEASUREMENT_INDICES}
        )
        .withColumns(
            {
                f"surprise_{i}": expr(f"pull_{i} * pull_{i} * variance_{i}")
                for i in _MEASUREMENT_INDICES
            }
        )
        .withColumn(
            "greatest_surprise",
            greatest(*(f"surprise_{i}" for i in _MEASUREMENT_INDICES)),
        )
        .selectExpr(
            *CITY,
            "ingested_at",
            *MEASUREMENTS,
            f"sqrt(abs({squared_distance}) / bit_count(pattern)) AS anomaly_score",
            f"CASE greatest_surprise {when_clauses} END AS oddest_measurement",
        )
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
    )

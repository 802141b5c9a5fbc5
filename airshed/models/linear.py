"""Linear models, trained on the cluster and handed back as plain column expressions.

Scoring with the expression stays inside generated code and builds no vector per row.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, sqrt


def _second_moment_matrix(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """The matrix of the mean product of every two columns, from one aggregate. Without rows it is all zeros."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means = rows.selectExpr(
        *(f"avg(`{columns[row]}` * `{columns[column]}`)" for row, column in pairs)
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    for (row, column), mean in zip(pairs, means):
        matrix[row, column] = matrix[column, row] = mean or 0.0
    return matrix


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (col(name) * float(weight) for name, weight in zip(features, weights)),
        lit(float(intercept)),
    )


def fit_linear_regression(
    training: DataFrame, features: Sequence[str], label: str, weight: str | None = None
) -> Column:
    """The least-squares prediction of the number `label`; 0 if there is nothing to learn from.

    A row counts as often as its column `weight` says. The fit takes one pass, whatever the size.
    """
    scale = sqrt(weight) if weight else lit(1.0)
    scaled = training.select(
        scale.alias("one"),
        *((scale * col(name)).alias(name) for name in (*features, label)),
    )
    products = _second_moment_matrix(scaled, scaled.columns)
    intercept, *weights = np.linalg.lstsq(
        products[:-1, :-1], products[:-1, -1], rcond=1e-10
    )[0]
    return _weighted_sum(features, weights, intercept)


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """The logistic probability that `label` is true; one half if there is nothing to learn from."""
    if training.isEmpty():
        return lit(0.5)
    labelled = training.select(*features, col(label).cast("double").alias("label"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(vectors)
    return 1 / (
        1 + exp(-_weighted_sum(features, model.coefficients.toArray(), model.intercept))
    )

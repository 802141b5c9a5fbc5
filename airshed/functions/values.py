"""Null, finiteness and physical range checks on column values."""

import operator
from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, nanvl, when

# Inclusive range of physically plausible values for each column.
PLAUSIBLE_RANGES = {
    "temperature_c": (-90.0, 60.0),
    "humidity_pct": (0.0, 100.0),
    "us_aqi": (0.0, 500.0),
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
}

# Maximum age of a reading before it is considered stale.
FRESHNESS_LIMIT = timedelta(minutes=180)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null."""
    return all_of(col(col_name).isNotNull() for col_name in col_names)


def all_finite(*col_names: str) -> Column:
    """Check that all columns are finite. Spark orders NaN above infinity, so NaN fails too."""
    return all_of(F.abs(col_name) < float("inf") for col_name in col_names)


def all_plausible(*col_names: str) -> Column:
    """Check that all columns are within their plausible ranges. Null and NaN do not pass."""
    return all_of(
        col(col_name).between(*PLAUSIBLE_RANGES[col_name]) for col_name in col_names
    )


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(all_finite(col_name), col(col_name))


def plausible_or_null(col_name: str) -> Column:
    """Return the column's value if it is within its plausible range, otherwise null."""
    return when(all_plausible(col_name), col(col_name))


def non_negative_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and non-negative (a valid concentration or speed), otherwise null."""
    return when(all_finite(col_name) & (col(col_name) >= 0), col(col_name))


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null so that it never satisfies a threshold comparison."""
    return nanvl(col_name, lit(None))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    The optimizer inlines a plain expression into every downstream filter that uses it, but never inlines a generator.
    """
    return explode(array(expr))

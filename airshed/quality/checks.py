"""Standalone versions of the five quality gate checks. Use `gate.inspect_quality` to run several in one scan."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from airshed.quality.gate import CheckOutcome, inspect_quality
from airshed.quality.rules import rules_from_config


def _run_check(
    df: DataFrame, name: str, now: datetime | None = None, **config: Any
) -> CheckOutcome:
    return inspect_quality(df, rules_from_config(config), now)[name]


def check_completeness(df: DataFrame, columns: Iterable[str]) -> CheckOutcome:
    """Check that each column exists and contains no nulls or NaNs. Empty strings pass."""
    return _run_check(df, "completeness", required_columns=columns)


def check_schema(df: DataFrame, expected_types: Mapping[str, str]) -> CheckOutcome:
    """Check that each column exists and its type name contains the expected string: "float" matches "floating"."""
    return _run_check(df, "schema", expected_types=expected_types)


def check_value_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]
) -> CheckOutcome:
    """Check that values are within their column's inclusive bounds. Nulls, NaNs and missing columns pass."""
    return _run_check(df, "value_ranges", value_ranges=ranges)


def check_freshness(
    df: DataFrame, column: str, max_age_minutes: int, now: datetime | None = None
) -> CheckOutcome:
    """Check the age of the column's latest timestamp. Stale data only warns; empty input or a missing column blocks."""
    return _run_check(
        df,
        "freshness",
        now,
        freshness={"column": column, "max_age_minutes": max_age_minutes},
    )


def check_row_count(df: DataFrame, min_rows: int) -> CheckOutcome:
    """Check that the DataFrame has at least `min_rows` rows."""
    return _run_check(df, "row_count", expected_min_rows=min_rows)

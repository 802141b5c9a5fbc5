"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the dataset's tables."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            # Load into a table because Parquet statistics exclude NaN and DuckDB would use them for pruning.
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
    return pa.table(connection.sql(sql))


def _type_name(field: pa.Field) -> str:
    if pa.types.is_timestamp(field.type):
        return "timestamp"
    return (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 5) + 0.0) if isinstance(value, float) else ""
            for value in row
        ]

    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    )
    return sorted(zip(*columns), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    schemas = [
        [(field.name, _type_name(field)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, row, expected_row)), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of the reference query."""
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())

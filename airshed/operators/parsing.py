"""Parse JSON text into typed columns with stricter validation than Spark's JSON reader.

Spark's reader ignores trailing content, explodes arrays into multiple rows, accepts unquoted Infinity
or quoted "NaN" as numbers, and falls back to the earlier value of a duplicate key. Here, clean lines are
parsed once, and only the rare suspect line is revalidated against its JSON shape.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from airshed.functions.json_shapes import extract_json_shape
from airshed.functions.json_text import (
    FRAME,
    INFINITY_LITERALS,
    SEAL,
    parse_wrapped_json,
)
from airshed.functions.values import evaluate_once

_RECORD = f"get(get(_parsed.{FRAME}, 0), 0)"

# SQL literal for the value Spark's parser produces from an unquoted NaN in a string field.
_REQUOTED_NAN = """'"NaN"'"""


def _numeric_field_paths(record: str, schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _numeric_field_paths(f"{record}.`{field.name}`", field.dataType)
        elif isinstance(field.dataType, DoubleType):
            yield f"{record}.`{field.name}`"


def _is_clean_record_sql(json_col: str, schema: StructType) -> str:
    """Build a SQL predicate that is true when the parsed record needs no sanitizing."""
    conditions = [
        "_parsed.damaged IS NULL",
        f"_parsed.{SEAL} AND size(_parsed.{FRAME}) = 1 AND size(get(_parsed.{FRAME}, 0)) = 1",
        f"{_RECORD} IS NOT NULL",
        *(f"NOT contains(`{json_col}`, '{literal}')" for literal in INFINITY_LITERALS),
        *(
            f"coalesce(abs({field_path}), 0) < double('inf')"
            for field_path in _numeric_field_paths(_RECORD, schema)
        ),
        *(
            f"NOT {_RECORD}.`{field.name}` <=> {_REQUOTED_NAN}"
            for field in schema
            if field.dataType == StringType()
        ),
    ]
    return f"coalesce({' AND '.join(conditions)}, false)"


def _sanitize_record_sql(record: str, shape: str, schema: StructType) -> str:
    """Build a SQL expression that sanitizes each field of the record according to its JSON type in `shape`."""

    def sanitize_field(field: StructField) -> str:
        value = f"{record}.`{field.name}`"
        field_shape = f"members.`{field.name}`"
        if isinstance(field.dataType, StructType):
            return _sanitize_record_sql(value, field_shape, field.dataType)
        if isinstance(field.dataType, DoubleType):
            return f"if({field_shape} = '0', {value}, NULL)"
        return f"if({field_shape} = '0' AND {value} = {_REQUOTED_NAN}, 'NaN', {value})"

    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    fields = ", ".join(f"{sanitize_field(field)} AS `{field.name}`" for field in schema)
    # The single-element array binds the parsed members to a lambda variable so they are parsed only once.
    return f"transform(array(from_json({shape}, '{string_schema}')), members -> struct({fields}))[0]"


def parse_json_objects(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse the JSON in `json_col`, adding a `readable` flag and the fields of `schema`.

    A type mismatch nulls only the affected field. Text that is not exactly one valid JSON object
    nulls all fields. The schema may contain structs, doubles and strings.
    """
    sanitized = _sanitize_record_sql(_RECORD, "_shape", schema)
    return (
        df.withColumn("_parsed", evaluate_once(parse_wrapped_json(json_col, schema)))
        .withColumn("_spotless", expr(_is_clean_record_sql(json_col, schema)))
        .withColumn(
            "_shape",
            evaluate_once(when(expr("NOT _spotless"), extract_json_shape(json_col))),
        )
        .select(
            *df.columns,
            expr("_spotless OR _shape IS NOT NULL AS readable"),
            expr(
                f"inline(array(CASE WHEN _spotless THEN {_RECORD} WHEN _shape IS NOT NULL THEN {sanitized} END))"
            ),
        )
    )

"""Strictly validate and edit raw JSON text without reserializing it.

Throughout this module, an unquoted NaN is a number and duplicate keys resolve to the last value.
"""

import json
import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    contains,
    from_json,
    lit,
    regexp_count,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from airshed.functions.values import any_of

# Token patterns for valid JSON: a string body, a quoted string, and an unquoted scalar.
STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
STRING_PATTERN = f'"{STRING_BODY_PATTERN}"'
UNQUOTED_VALUE_PATTERN = r"[^\s,{}\[\]]++"

# Spark parses these literals as numbers, as it does NaN, but they are not valid JSON.
INFINITY_LITERALS = ("Infinity", "INF")
_UNQUOTED_INFINITY_PATTERN = rf'\A(?:[^"I]++|{STRING_PATTERN})*+I'

# Keys of the wrapper object. They are randomized so that input text cannot close the wrapper or inject another.
FRAME, SEAL = (f"{prefix}_{secrets.token_hex(6)}" for prefix in ("frame", "seal"))


def parse_wrapped_json(text: Column | str, schema: StructType) -> Column:
    """Parse `{<FRAME>: [[<text>]], <SEAL>: true}` into a struct of both fields plus `damaged`, set on parse errors.

    Spark normally stops reading after the first value. The wrapper makes trailing text detectable.
    """
    wrapper_schema = (
        StructType()
        .add(FRAME, ArrayType(ArrayType(schema)))
        .add(SEAL, "boolean")
        .add("damaged", "string")
    )
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damaged"}
    return from_json(
        concat(lit(f'{{"{FRAME}":[['), text, lit(f']],"{SEAL}":true}}')),
        wrapper_schema,
        options,
    )


def _extract_member_text(text: Column, key: str) -> Column:
    return from_json(text, StructType([StructField(key, StringType())]))[key]


def is_json_object(text: Column | str) -> Column:
    """Whether the text is exactly one valid JSON object; false, never null, for anything else."""
    may_contain_infinity = any_of(
        contains(text, lit(literal)) for literal in INFINITY_LITERALS
    )
    is_single_object = parse_wrapped_json(text, StructType()).eqNullSafe(
        parse_wrapped_json(lit("{}"), StructType())
    )
    return is_single_object & ~(
        may_contain_infinity & regexp_like(text, lit(_UNQUOTED_INFINITY_PATTERN))
    )


def to_single_line(valid_json: Column | str) -> Column:
    """Remove line breaks and indentation, which in valid JSON can only occur between tokens."""
    return regexp_replace(valid_json, r"[\r\n]\s*", "")


def append_members(valid_object: Column, members: Column) -> Column:
    """Insert additional `"key":value` text before the object's closing brace."""
    prefix = regexp_extract(valid_object, r"(?s)\A(.*\S)\s*\}\s*\z", 1)
    return concat(
        prefix, when(prefix.endswith("{"), "").otherwise(","), members, lit("}")
    )


def set_string_member(valid_object: Column, key: str, value: str) -> Column:
    """Set a top-level string member. All other text, including nested members with the same key, is preserved."""
    member = lit(f"{json.dumps(key)}:{json.dumps(value)}")
    key_pattern = rf"{re.escape(json.dumps(key))}\s*:"
    member_pattern = rf"\A{key_pattern}\s*(?:{STRING_PATTERN}|{UNQUOTED_VALUE_PATTERN})"

    def merge_segment(acc: Column, segment: Column) -> Column:
        without_strings = regexp_replace(acc, STRING_PATTERN, "")
        depth = regexp_count(without_strings, lit(r"\{")) - regexp_count(
            without_strings, lit(r"\}")
        )
        replaced = concat(member, regexp_replace(segment, member_pattern, ""))
        return concat(
            acc,
            when((depth == 1) & segment.rlike(member_pattern), replaced).otherwise(
                segment
            ),
        )

    def append_unless_set(text: Column) -> Column:
        return when(_extract_member_text(text, key) == value, text).otherwise(
            append_members(text, member)
        )

    segments = split(valid_object, rf"(?<!\\)(?={key_pattern})")
    return aggregate(segments, lit(""), merge_segment, append_unless_set)

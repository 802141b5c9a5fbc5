"""Tests for JSON validation and editing, with Python's parser as the reference. All malformed input is synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructType

from airshed.functions.json_text import (
    is_json_object,
    set_string_member,
    to_single_line,
)
from airshed.schemas import BRONZE
from airshed.sources.bronze import parse_envelopes
from tests.samples import (
    NAN,
    TODAY,
    make_envelope,
    evaluate_expression,
    make_df,
    collect_sorted,
    collect_dicts,
)

OBJECTS = [
    "{}",
    ' {"a": NaN}\t',
    '{\n  "a": [1, {"b": null}]\r\n}',
    '{"a": "}\\"{", "a": 1e400}',
    '{"": "\\u00e9"}',
]
OBJECTS += ['{"INF": "\\"Infinity"}']
NOT_OBJECTS = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
    ),
    *(
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        '{"a": 01}',
        '{"a": nan}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
        "{}],[{}",
    ),
    *(
        '{"a": Infinity}',
        '{"latitude": -Infinity}',
        '{"a": ["\\"", +INF]}',
        "{}],[]]} junk",
        "{}]]} junk",
    ),
]
VALUES = [
    None,
    True,
    7,
    -2.5,
    NAN,
    "12.5",
    "NaN",
    "",
    [1.0],
    {},
    {"current": 3},
    {"current": {"us_aqi": "9"}},
]


def make_bronze_lines_df(spark, texts):
    return make_df(
        spark,
        "line_id bigint, run_date date, envelope string",
        [(i, TODAY, text) for i, text in enumerate(texts)],
    )


def make_corrupted_envelopes(count):
    rng = random.Random(3)
    for _ in range(count):
        record = make_envelope()
        objects = [
            record,
            record["weather_raw"],
            *(record[name]["current"] for name in BRONZE.names[-2:]),
        ]
        for parent in rng.sample(objects, 2):
            key = rng.choice(list(parent))
            value = parent.pop(key)
            parent.update(
                rng.choice(
                    [
                        {},
                        {key.upper(): value},
                        *({key: replacement} for replacement in VALUES),
                    ]
                )
            )
        text = json.dumps(record, separators=(",", ":"))
        yield text[: rng.randrange(len(text))] if rng.random() < 0.1 else text


def reference_parse_value(value, data_type):
    if isinstance(data_type, StructType):
        members = value if isinstance(value, dict) else {}
        return [
            leaf
            for field in data_type
            for leaf in reference_parse_value(members.get(field.name), field.dataType)
        ]
    if isinstance(data_type, DoubleType):
        return [
            (
                None
                if type(value) not in (int, float)
                else "nan" if math.isnan(value) else float(value)
            )
        ]
    return [
        (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    ]


def loads_or_none(text):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return None


def test_accepts_only_a_single_complete_json_object(spark):
    texts = [*OBJECTS, *NOT_OBJECTS]
    expected = {text: text in OBJECTS for text in texts}
    assert (
        dict(
            zip(texts, evaluate_expression(spark, is_json_object("x"), "string", texts))
        )
        == expected
    )
    assert (
        dict(
            collect_sorted(
                parse_envelopes(make_bronze_lines_df(spark, texts)),
                "envelope",
                "readable",
            )
        )
        == expected
    )


def test_quoted_nan_and_infinity_parse_as_null_even_when_escaped(spark):
    escaped = [
        token.replace(char, f"\\u{ord(char):04x}")
        for token, char in (("NaN", "a"), ("Infinity", "y"))
    ]
    texts = [
        f'{{"latitude": "{token}", "longitude": 4}}'
        for token in ["NaN", "-INF", *escaped]
    ]
    parsed_df = parse_envelopes(make_bronze_lines_df(spark, texts))
    assert (
        collect_sorted(parsed_df, "readable", "latitude", "longitude")
        == [(True, None, 4.0)] * 4
    )


def test_corrupt_field_does_not_affect_other_fields(spark):
    for row in collect_dicts(
        parse_envelopes(make_bronze_lines_df(spark, make_corrupted_envelopes(600)))
    ):
        assert reference_parse_value(row, BRONZE) == reference_parse_value(
            loads_or_none(row["envelope"]), BRONZE
        ), row["envelope"]


@pytest.mark.parametrize(
    "text",
    [
        '{"city": "Old", "city": "New", "latitude": 1, "latitude": 2}',
        '{"latitude": 1, "latitude": "2", "longitude": "3", "longitude": 4}',
        '{"weather_raw": {"current": {"temperature_2m": 1}}, "weather_raw": {"current": {"precipitation": 2}}}',
        '{"weather_raw": {"current": {"temperature_2m": 1}}, "weather_raw": 5}',
    ],
)
def test_duplicate_key_uses_last_value(spark, text):
    (row,) = collect_dicts(parse_envelopes(make_bronze_lines_df(spark, [text])))
    assert reference_parse_value(row, BRONZE) == reference_parse_value(
        json.loads(text), BRONZE
    )


def test_to_single_line_preserves_tokens(spark):
    indented = '{\r\n  "a": 1.50,\n\t"b": "two  spaces\\n",\n  "c": [\n 1E2 ]\n}\n'
    assert evaluate_expression(spark, to_single_line("x"), "string", [indented]) == [
        '{"a": 1.50,"b": "two  spaces\\n","c": [1E2 ]}'
    ]


def test_set_string_member_preserves_other_content(spark):
    objects = [
        "{}",
        '{"n": 1.50}',
        '{"at": "old", "n": 1.50}',
        '{"inner": {"at": "kept"}, "at" : null, "list": [{"at": 1}]}',
        '{"note": "\\"at\\": {", "inner": {"at": "kept"}}',
        '{"at": {"at": "replaced with its parent"}}',
        '{"at": "first", "at": "second"}',
        '{"at": "first", "\\u0061t": "spelled with an escape"}',
    ]
    updated = evaluate_expression(
        spark, set_string_member(col("x"), "at", "new"), "string", objects
    )
    assert [json.loads(text) for text in updated] == [
        json.loads(text) | {"at": "new"} for text in objects
    ]
    assert updated[2] == '{"at":"new", "n": 1.50}'

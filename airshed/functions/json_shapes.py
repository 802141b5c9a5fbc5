"""Extract the structure of JSON objects, ignoring their values.

A *shape* is a JSON object with its number and string values replaced by placeholders. Millions of envelopes
share a few hundred shapes, so schema checks run once per shape instead of once per line.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    flatten,
    from_json,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

from airshed.functions.json_text import (
    UNQUOTED_VALUE_PATTERN,
    STRING_PATTERN,
    STRING_BODY_PATTERN,
    is_json_object,
)

# Group 1 is everything up to the next number or string value; group 2 is set if it is a string.
_NEXT_VALUE_PATTERN = rf'\G((?:{STRING_PATTERN}\s*+:|[\s,{{}}\[\]]|true|false|null)*+)(?:("){STRING_BODY_PATTERN}"|{UNQUOTED_VALUE_PATTERN})'

# In a shape every number is 0 and every string is " 0". The leading space distinguishes them after
# Spark has parsed both as strings.
_VALUE_PLACEHOLDER = "$1$2 0$2"
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    " ": "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
}


def extract_json_shape(text: Column | str) -> Column:
    """The shape of the text, or null if it is not one valid JSON object."""
    return when(
        is_json_object(text),
        regexp_replace(text, _NEXT_VALUE_PATTERN, _VALUE_PLACEHOLDER),
    )


def _infer_json_type(blanked: Column) -> Column:
    type_by_first_char = from_json(
        lit(json.dumps(_JSON_TYPE_BY_FIRST_CHAR)), "map<string, string>"
    )
    return coalesce(type_by_first_char[substring(blanked, 1, 1)], lit("null"))


def _deduplicate_keys(members: Column) -> Column:
    keys = map_keys(members)
    entries = map_entries(members)
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry.key)
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def extract_field_types(shape: Column) -> Column:
    """Return a map from each field path (an array of keys) in a shape to its JSON type.

    Nested objects are flattened recursively; arrays are not. The root object has the empty path.
    """

    def make_field(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_child_fields(parent: Column, members: Column) -> Column:
        return transform(
            _deduplicate_keys(members),
            lambda child: make_field(array_append(parent.path, child.key), child.value),
        )

    def expand_field(parent: Column) -> Column:
        # The single-element array binds the parsed members to a lambda variable, so they are parsed only once.
        members = array(from_json(parent.value, "map<string, string>"))
        child_fields = flatten(
            transform(members, lambda parsed: get_child_fields(parent, parsed))
        )
        empty_parent = make_field(parent.path, lit("{}"))
        has_members = parent.value.startswith("{") & (parent.value != "{}")
        return when(has_members, array_append(child_fields, empty_parent)).otherwise(
            array(parent)
        )

    def to_type_map(fields: Column) -> Column:
        return map_from_arrays(fields.path, transform(fields.value, _infer_json_type))

    root = array(make_field(array(), shape)).cast(
        "array<struct<path: array<string>, value: string>>"
    )
    depth_bound = regexp_count(shape, lit(r":\s*\{")) + 1
    return aggregate(
        sequence(lit(1), depth_bound),
        root,
        lambda fields, _: flatten(transform(fields, expand_field)),
        to_type_map,
    )

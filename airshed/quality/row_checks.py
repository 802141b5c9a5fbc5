"""What the completeness and range rules say about single rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from airshed.functions.literals import literal_table
from airshed.functions.values import any_of
from airshed.operators.keys import first_per_key, join_on
from airshed.quality.rules import DEFAULT_RULES, Rule

# So many offending rows are named for each rule.
MAX_EXAMPLES = 5

# The names by which schema rules refer to column types.
_KINDS = (
    ((FloatType, DoubleType), "floating"),
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (StringType, "string"),
    (BooleanType, "boolean"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "datetime64"),
)
_NUMERIC_KINDS = ("floating", "integer", "decimal")
_REASON_PREFIXES = {"completeness": "missing", "value_ranges": "range"}


def column_kinds(schema: StructType) -> dict[str, str]:
    """The kind of each column, by its exact name."""
    return {
        field.name: next(
            (kind for types, kind in _KINDS if isinstance(field.dataType, types)),
            field.dataType.typeName(),
        )
        for field in schema
    }


def quote_identifier(name: str) -> str:
    """A column name as it must be written in SQL."""
    return "`" + name.replace("`", "``") + "`"


def violation_sql(rule: Rule, kind: str | None) -> str | None:
    """The condition, never null, under which a row breaks the rule. None if rows cannot break it."""
    if kind is None:
        return None
    column = quote_identifier(rule.column_name)
    missing = (
        f"{column} IS NULL OR isnan({column})"
        if kind == "floating"
        else f"{column} IS NULL"
    )
    if rule.check_name == "completeness":
        return missing
    if rule.check_name == "value_ranges" and kind in _NUMERIC_KINDS:
        bounds = (("<", rule.low), (">", rule.high))
        outside = [
            f"{column} {side} double('{float(bound)}')"
            for side, bound in bounds
            if bound is not None and not math.isnan(bound)
        ]
        return f"NOT ({missing}) AND ({' OR '.join(outside) or 'false'})"
    return None


def violations(
    rows: DataFrame, rules: Sequence[Rule], check: str | None = None
) -> dict[Rule, Column]:
    """The condition for each rule that a row can break, optionally only for rules of one check."""
    kinds = column_kinds(rows.schema)
    conditions = {
        rule: violation_sql(rule, kinds.get(rule.column_name)) for rule in rules
    }
    return {
        rule: expr(sql)
        for rule, sql in conditions.items()
        if sql and check in (None, rule.check_name)
    }


def violates_rules(
    rows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, check: str | None = None
) -> Column:
    """Whether a row breaks any rule, or any rule of one check."""
    return any_of(violations(rows, rules, check).values())


def valid_rows(rows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows that break no rule."""
    return rows.filter(~violates_rules(rows, rules))


def invalid_rows(rows: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows that break a rule, with `reasons` such as "missing_city,range_us_aqi" in rule order."""
    reasons = (
        when(broken, f"{_REASON_PREFIXES[rule.check_name]}_{rule.column_name}")
        for rule, broken in violations(rows, rules).items()
    )
    return rows.filter(violates_rules(rows, rules)).withColumn(
        "reasons", concat_ws(",", *reasons)
    )


def _label_column(rows: DataFrame, label: str) -> Column:
    return (
        (col(label) if label in rows.columns else lit(None))
        .cast("string")
        .alias("label")
    )


def _collect_example_labels(
    per_label: DataFrame, keys: Sequence[str], examples: int
) -> DataFrame:
    """Each group's smallest labels as `examples`, each as often as its `count` says."""
    repeated = array_repeat("label", least("count", lit(examples)).cast("int"))
    return (
        first_per_key(per_label, keys, [asc_nulls_last("label")], examples)
        .groupBy(*keys)
        .agg(
            F.slice(
                sort_array(array_compact(flatten(collect_list(repeated)))), 1, examples
            ).alias("examples")
        )
    )


def summarize_violations(
    rows: DataFrame,
    conditions: Sequence[Column],
    by: Sequence[str] = (),
    label: str = "city",
) -> DataFrame:
    """For each group and broken `rule`, by its place in `conditions`: the rows' `count`, and `examples`."""
    keys = ["rule", *by]
    per_label = (
        rows.filter(any_of(conditions))
        .select(
            *by,
            _label_column(rows, label),
            posexplode(array(*conditions)).alias("rule", "broken"),
        )
        .filter("broken")
        .groupBy(*keys, "label")
        .count()
    )
    totals = per_label.groupBy(*keys).agg(F.sum("count").alias("count"))
    return join_on(totals, _collect_example_labels(per_label, keys, MAX_EXAMPLES), keys)


def range_violations(
    rows: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    label: str = "city",
    examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Per range rule, how many values lie below and above it, and the smallest labels of such rows.

    A label is listed once per offending row. Without a `label` column there are no examples.
    """
    ranges = violations(rows, rules, "value_ranges")
    listed = literal_table(
        rows.sparkSession,
        ({"rule": number, **vars(rule)} for number, rule in enumerate(ranges)),
        "rule int, column_name string, low double, high double",
    )
    sides = array(
        *(
            when(
                broken,
                when(
                    col(quote_identifier(rule.column_name)) > rule.high, "above"
                ).otherwise("below"),
            )
            for rule, broken in ranges.items()
        )
    )
    per_label = (
        rows.filter(any_of(ranges.values()))
        .select(_label_column(rows, label), posexplode(sides).alias("rule", "side"))
        .filter(col("side").isNotNull())
        .groupBy("rule", "side", "label")
        .count()
    )
    totals = per_label.groupBy("rule").agg(
        *(
            F.sum(when(col("side") == side, col("count"))).alias(f"{side}_count")
            for side in ("below", "above")
        )
    )
    return (
        listed.join(totals, "rule", "left")
        .join(_collect_example_labels(per_label, ["rule"], examples), "rule", "left")
        .fillna(0, ["below_count", "above_count"])
        .select(
            "column_name",
            "low",
            "high",
            "below_count",
            "above_count",
            (col("below_count") + col("above_count") == 0).alias("passed"),
            coalesce("examples", array()).alias("examples"),
        )
    )

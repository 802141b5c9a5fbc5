"""Evaluate rule sets stored in a table of any size, with one column per `Rule` field.

Rules are deduplicated by definition and converted to expressions in batches. Each batch takes one scan,
and the results are joined back to the rule table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    lit,
    when,
)

from airshed.operators.keys import join_on
from airshed.operators.paging import paginate_rows, chunk_items
from airshed.quality.inspection import (
    BLOCKING,
    PASS,
    REPORT_LINE,
    REPORT_TITLE,
    evaluate_rules,
    aggregate_by_check,
)
from airshed.quality.rules import CHECKS, Rule
from airshed.sources.storage import union_parts

RULES_PER_SCAN = 400

_RULE_DEFINITION_COLUMNS = [
    "check_name",
    "column_name",
    "expected_kind",
    "low",
    "high",
    "threshold",
]


def evaluate_rule_table(df: DataFrame, rules_df: DataFrame, now: datetime) -> DataFrame:
    """Run `evaluate_rules` for every rule in `rules_df`. Each rule must have a unique `rule_id`."""
    distinct_rules_df = rules_df.groupBy(_RULE_DEFINITION_COLUMNS).agg(
        F.min("rule_id").alias("rule_id")
    )
    rules = (
        Rule(**row.asDict())
        for row in paginate_rows(distinct_rules_df, ["rule_id"], RULES_PER_SCAN)
    )
    results_df = union_parts(
        evaluate_rules(df, batch, now) for batch in chunk_items(rules, RULES_PER_SCAN)
    )
    definition_results_df = distinct_rules_df.join(
        results_df.drop("rule_set", "check_name"), "rule_id"
    ).drop("rule_id")
    rule_definitions_df = rules_df.select(
        "rule_id", "rule_set", *_RULE_DEFINITION_COLUMNS
    )
    return join_on(
        rule_definitions_df, definition_results_df, _RULE_DEFINITION_COLUMNS
    ).select(results_df.columns)


def report_rule_sets(df: DataFrame, rules_df: DataFrame, now: datetime) -> DataFrame:
    """Return one row per rule set with each check's status, the overall result and a text summary.

    A warning fails the report, but only a blocking failure sets `blocked`. A check without rules passes.
    """
    results_df = evaluate_rule_table(df, rules_df, now)
    deduplicated_df = results_df.groupBy(results_df.drop("rule_id").columns).agg(
        F.min("rule_id").alias("position")
    )
    checks_df = aggregate_by_check(
        deduplicated_df.withColumn("rows_checked", lit(None).cast("long"))
    )

    def get_check_field(name: str, field: str, default: str) -> Column:
        return coalesce(
            F.max(when(col("check_name") == name, col(field))), lit(default)
        )

    statuses = {name: get_check_field(name, "status", PASS) for name in CHECKS}
    passed = count_if(~col("passed")) == 0
    title = format_string(REPORT_TITLE, when(passed, "PASS").otherwise("FAIL"))
    lines = (
        format_string(
            REPORT_LINE, status, lit(name), get_check_field(name, "details", "no rules")
        )
        for name, status in statuses.items()
    )
    return (
        checks_df.unionByName(rules_df.select("rule_set"), allowMissingColumns=True)
        .groupBy("rule_set")
        .agg(
            *(status.alias(f"{name}_status") for name, status in statuses.items()),
            passed.alias("passed"),
            (count_if(col("status") == BLOCKING) > 0).alias("blocked"),
            concat_ws("\n", title, *lines).alias("summary"),
        )
    )

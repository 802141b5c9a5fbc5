"""Quality reports for a backlog of runs, built as a DataFrame that can be stored without collecting to the driver."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from airshed.functions.literals import literal_array
from airshed.operators.keys import join_on
from airshed.quality.inspection import BLOCKING, run_checks_per_run
from airshed.quality.row_checks import MAX_EXAMPLES, summarize_violations, violations
from airshed.quality.rules import Rule
from airshed.schemas import QUALITY_REPORTS
from airshed.sources.runs import Run, runs_to_df
from airshed.sources.storage import stage

_CHECK_KEY = ["rule_set", "check_name"]


def _explode_rules(rules: Iterable[Rule]) -> Column:
    """Return a generator column that emits one row per `rule`, with `place` as the rule's index within its check."""
    counters = defaultdict(count)
    records = (
        {
            **vars(rule),
            "rule": rule_index,
            "place": next(counters[rule.rule_set, rule.check_name]),
        }
        for rule_index, rule in enumerate(rules)
    )
    schema = (
        "rule int, place int, rule_set string, check_name string, column_name string"
    )
    return inline(literal_array(records, schema))


def _accumulate_violations(violations_df: DataFrame) -> DataFrame:
    """Add each rule's cumulative `violation_count` and `example_cities`, up to and including each run."""
    window = Window.partitionBy("rule").orderBy(asc_nulls_first("run_number"))
    merged_examples = sort_array(concat("earlier", "examples"))
    violations_df = violations_df.withColumn("earlier", array().cast("array<string>"))
    # Each running minimum finds the next smallest city from earlier runs, which avoids collecting them all in one row.
    for rank in range(MAX_EXAMPLES):
        next_city = F.min(get(merged_examples, rank)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        violations_df = violations_df.withColumn(
            "earlier", array_compact(array_append("earlier", next_city))
        )
    return violations_df.withColumns(
        {
            "violation_count": F.sum("count").over(window),
            "example_cities": F.slice(merged_examples, 1, MAX_EXAMPLES),
        }
    )


def _count_violations_per_run(
    df: DataFrame, rules: Sequence[Rule], n_runs: int, any_broken: bool
) -> DataFrame:
    """Return `count` and `examples` for every row-level rule and `run_number` (including null), even if zero."""
    conditions = violations(df, rules)
    run_number = when(col("id") < n_runs, col("id").cast("int")).alias("run_number")
    run_rules_df = df.sparkSession.range(n_runs + 1, numPartitions=1).select(
        run_number, _explode_rules(conditions)
    )
    defaults = {"count": lit(0).cast("long"), "examples": array().cast("array<string>")}
    if not any_broken:
        return run_rules_df.withColumns(defaults)
    joined_df = join_on(
        run_rules_df,
        summarize_violations(df, list(conditions.values()), ["run_number"]),
        ["rule", "run_number"],
        "left",
    )
    return joined_df.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def cumulative_reports(
    df: DataFrame,
    rules: Sequence[Rule],
    runs: Sequence[Run],
    prior_reports_df: DataFrame,
) -> DataFrame:
    """Build `QUALITY_REPORTS` rows for the runs. Each covers rows up to its `run_number`, plus rows where that is null.

    `prior_reports_df` holds the stored reports with the same timestamp as the first run. Violations they
    counted as new are not counted as new again. The data is rescanned only if some rows violate a rule.
    """
    outcomes_df = stage(
        run_checks_per_run(df.fillna({"run_number": 0}), rules, runs, cumulative=True)
    )
    failed_df = outcomes_df.filter(
        col("check_name").isin("completeness", "value_ranges") & (col("observed") > 0)
    )
    violations_df = _accumulate_violations(
        _count_violations_per_run(
            df, rules, len(runs), any_broken=not failed_df.isEmpty()
        )
    )

    prior_counts_df = prior_reports_df.select(
        *_CHECK_KEY, posexplode("violations.new_count").alias("place", "new")
    )
    prior_totals_df = (
        prior_counts_df.groupBy(*_CHECK_KEY, "place")
        .agg(F.sum("new").alias("counted"))
        .withColumn("run_number", lit(0))
    )
    already_counted = coalesce(when(col("violation_count") > 0, col("counted")), lit(0))
    rule_summary = struct(
        "column_name",
        "violation_count",
        (col("count") - already_counted).alias("new_count"),
        "example_cities",
    )
    per_check_df = (
        join_on(
            violations_df, prior_totals_df, ["run_number", *_CHECK_KEY, "place"], "left"
        )
        .groupBy("run_number", *_CHECK_KEY)
        .agg(
            sort_array(collect_list(struct("place", rule_summary.alias("rule"))))[
                "rule"
            ].alias("violations")
        )
    )

    run_outcomes_df = outcomes_df.join(runs_to_df(df.sparkSession, runs), "run_id")
    report_cols = {
        "checked_at": col("started_at"),
        "run_failed": bool_or(col("status") == BLOCKING).over(
            Window.partitionBy("run_id")
        ),
        "violations": coalesce("violations", array()),
    }
    return (
        join_on(run_outcomes_df, per_check_df, ["run_number", *_CHECK_KEY], "left")
        .withColumns(report_cols)
        .select(QUALITY_REPORTS.names)
    )

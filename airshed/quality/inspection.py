"""Evaluate any number of rules in a single table scan.

Each rule needs at most one metric: a row count or a latest timestamp. A single aggregation computes all
metrics, reading only the columns that the rules reference, and the rule results are derived from its output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    inline,
    lit,
    regexp_replace,
    sort_array,
    struct,
    unix_micros,
    when,
)

from airshed.functions.literals import literal_array
from airshed.functions.times import as_utc, to_micros, parse_iso_timestamp
from airshed.quality.row_checks import column_kinds, quote_identifier, violation_sql
from airshed.quality.rules import CHECKS, Rule
from airshed.sources.runs import Run, runs_to_df

PASS = "PASS"
WARN = "WARN"
BLOCKING = "FAIL (blocking)"
REPORT_TITLE = "Data quality report: %s"
REPORT_LINE = "  [%s] %s: %s"

_TEST_COLUMNS = (
    "position int, rule_id bigint, rule_set string, check_name string, subject string, limit string, "
    "slot int, at_least decimal(38, 0), at_most decimal(38, 0), holds boolean, only_warns boolean"
)


@dataclass(frozen=True)
class _CountMetric:
    """The number of rows that meet a condition."""

    condition: str

    def of(self, df: DataFrame) -> Column:
        # Spark codegen puts all `count_if` conditions in one method, which quickly gets too large to compile.
        return expr(f"count(CASE WHEN {self.condition} THEN 1 END)")

    def combined(self, metric_col: Column) -> Column:
        return F.sum(metric_col)

    def observed(self, metric_col: Column, now: Column) -> Column:
        return coalesce(metric_col, lit(0))


@dataclass(frozen=True)
class _AgeMetric:
    """The age in microseconds of the latest value in a timestamp, date or ISO 8601 string column."""

    column_name: str

    def of(self, df: DataFrame) -> Column:
        column = col(quote_identifier(self.column_name))
        is_timestamp = df.schema[self.column_name].dataType.typeName() == "timestamp"
        return F.max(
            column if is_timestamp else parse_iso_timestamp(column.cast("string"))
        )

    def combined(self, metric_col: Column) -> Column:
        return F.max(metric_col)

    def observed(self, metric_col: Column, now: Column) -> Column:
        return unix_micros(now) - unix_micros(metric_col)


_ROW_COUNT = _CountMetric("true")


@dataclass(frozen=True)
class _RuleTest:
    """How to evaluate one rule: compare the `measure` metric with its bounds, or fall back to `holds`."""

    subject: str
    limit: str | None = None
    measure: _CountMetric | _AgeMetric | None = None
    at_least: int | None = None
    at_most: int | None = None
    holds: bool = False
    only_warns: bool = False


def _freshness_test(rule: Rule, kind: str) -> _RuleTest:
    if rule.threshold is None:
        return _RuleTest("the rule has no threshold", only_warns=True)
    if kind not in ("datetime64", "date", "string"):
        return _RuleTest(f"{rule.column_name} is {kind}, not a time", only_warns=True)
    return _RuleTest(
        f"age of the newest {rule.column_name}",
        f"at most {rule.threshold} min",
        _AgeMetric(rule.column_name),
        at_most=rule.threshold * to_micros(timedelta(minutes=1)),
        only_warns=True,
    )


def _build_rule_test(rule: Rule, kind: str | None) -> _RuleTest:
    name, check = rule.column_name, rule.check_name
    if check not in CHECKS:
        return _RuleTest(f"unknown check {check}")
    if check == "row_count":
        if rule.threshold is None:
            return _RuleTest("the rule has no threshold")
        return _RuleTest(
            "rows", f"at least {rule.threshold}", _ROW_COUNT, at_least=rule.threshold
        )
    if kind is None:
        return _RuleTest(f"column {name} is absent", holds=check == "value_ranges")
    if check == "freshness":
        return _freshness_test(rule, kind)
    if check == "schema":
        matches = rule.expected_kind is not None and rule.expected_kind in kind
        return _RuleTest(
            f"{name} is {kind}",
            None if matches else f"expected {rule.expected_kind}",
            holds=matches,
        )
    violation_condition = violation_sql(rule, kind)
    if violation_condition is None:
        return _RuleTest(f"{name} is {kind}, not a number")
    subject = (
        f"missing {name}"
        if check == "completeness"
        else f"{name} outside [{rule.low}, {rule.high}]"
    )
    return _RuleTest(subject, measure=_CountMetric(violation_condition), at_most=0)


class RuleEvaluator:
    """Resolves rules against a DataFrame's schema and evaluates them."""

    def __init__(self, df: DataFrame, rules: Sequence[Rule], every_check: bool = True):
        kinds = column_kinds(df.schema)
        self._rows = df
        self._tests = [
            (rule, _build_rule_test(rule, kinds.get(rule.column_name)))
            for rule in rules
        ]
        if every_check:
            checks_with_rules = {(rule.rule_set, rule.check_name) for rule in rules}
            self._tests += [
                (Rule(check, rule_set=rule_set), _RuleTest("no rules", holds=True))
                for rule_set in sorted(
                    {rule.rule_set for rule in rules} or {Rule.rule_set}
                )
                for check in CHECKS
                if (rule_set, check) not in checks_with_rules
            ]
        metrics = dict.fromkeys(
            [_ROW_COUNT, *(test.measure for _, test in self._tests if test.measure)]
        )
        self._slots = {metric: slot for slot, metric in enumerate(metrics)}

    def measure(self, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per group, with a column for each distinct metric that the rules need."""
        agg_exprs = (
            metric.of(self._rows).alias(f"_{slot}")
            for metric, slot in self._slots.items()
        )
        return self._rows.groupBy(*by).agg(*agg_exprs)

    def _combined(self) -> dict[str, Column]:
        return {
            f"_{slot}": metric.combined(col(f"_{slot}"))
            for metric, slot in self._slots.items()
        }

    def accumulate(self, metrics_df: DataFrame, window: WindowSpec) -> DataFrame:
        """Replace each group's metrics with their aggregates over `window`."""
        return metrics_df.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in self._combined().items()}
        )

    def check_total(self, metrics_df: DataFrame, now: datetime) -> DataFrame:
        """Compute the overall `run_checks` result using only the per-group metrics."""
        totals_df = metrics_df.agg(
            *(agg_expr.alias(name) for name, agg_expr in self._combined().items())
        )
        return aggregate_by_check(self.judge(totals_df, lit(as_utc(now))))

    def judge(
        self, metrics_df: DataFrame, now: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Evaluate the rules against the metrics, returning one row per group and rule."""
        test_records = (
            {
                **vars(rule),
                **vars(test),
                "measure": None,
                "position": position,
                "slot": self._slots.get(test.measure),
            }
            for position, (rule, test) in enumerate(self._tests)
        )
        values = array(
            *(
                metric.observed(col(f"_{slot}"), now)
                for metric, slot in self._slots.items()
            )
        )
        return (
            metrics_df.select(
                *by,
                values.alias("values"),
                inline(literal_array(test_records, _TEST_COLUMNS)),
            )
            .withColumn("observed", get("values", "slot"))
            .selectExpr(
                *by,
                "position",
                "rule_id",
                "rule_set",
                "check_name",
                "`values`[0] AS rows_checked",
                "observed",
                "coalesce(observed >= at_least, observed <= at_most, holds) AS passed",
                "NOT (only_warns AND `values`[0] > 0) AS blocking",
                """subject
                    || CASE WHEN slot IS NULL THEN ''
                            WHEN observed IS NULL THEN ': unknown'
                            WHEN check_name = 'freshness' THEN format_string(': %.1f min', observed / 6e7)
                            ELSE ': ' || observed END
                    || coalesce(' (' || `limit` || ')', '') AS details""",
            )
        )


def _concat_in_order(position: Column, text: Column, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(position, text.alias("text")))).text, separator
    )


def aggregate_by_check(rule_results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per-rule results by group, rule set and check."""
    check = col("check_name")
    failed = ~col("passed")
    position = col("position")
    observed = (
        when(check == "schema", count_if(failed))
        .when(check.isin("freshness", "row_count"), F.max("observed"))
        .otherwise(F.sum("observed"))
    )
    details = when(
        bool_or(failed), _concat_in_order(position, when(failed, col("details")), "; ")
    )
    details = details.otherwise(_concat_in_order(position, col("details"), "; "))
    status = (
        when(bool_or(failed & col("blocking")), BLOCKING)
        .when(bool_or(failed), WARN)
        .otherwise(PASS)
    )
    return (
        rule_results_df.filter(check.isin(*CHECKS))
        .groupBy(*by, "rule_set", "check_name")
        .agg(
            bool_and("passed").alias("passed"),
            coalesce(F.max(when(failed, col("blocking"))), F.max("blocking")).alias(
                "blocking"
            ),
            status.alias("status"),
            observed.alias("observed"),
            regexp_replace(details, r"\R", " ").alias("details"),
            F.max("rows_checked").alias("rows_checked"),
        )
    )


def evaluate_rules(df: DataFrame, rules: Sequence[Rule], now: datetime) -> DataFrame:
    """Return one row per rule with the `observed` value, whether it `passed`, and whether a failure is `blocking`.

    A rule that cannot be evaluated fails, except that a range rule on a missing column passes.
    """
    evaluator = RuleEvaluator(df, rules, every_check=False)
    return evaluator.judge(evaluator.measure(), lit(as_utc(now))).drop(
        "position", "rows_checked"
    )


def run_checks(
    df: DataFrame, rules: Sequence[Rule], now: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Run all five checks regardless of failures, returning one row per group, rule set and check.

    All failures are blocking, except that stale data in a non-empty table is only a warning.
    """
    evaluator = RuleEvaluator(df, rules)
    return aggregate_by_check(
        evaluator.judge(evaluator.measure(by), lit(as_utc(now)), by), by
    )


def run_checks_per_run(
    df: DataFrame, rules: Sequence[Rule], runs: Sequence[Run], cumulative: bool
) -> DataFrame:
    """Run the checks for each `run_number` as of that run's start time, including runs with no rows.

    With `cumulative`, each run is evaluated on its own rows plus those of all earlier runs.
    """
    evaluator = RuleEvaluator(df, rules)
    metrics_df = runs_to_df(df.sparkSession, runs).join(
        evaluator.measure(["run_number"]), "run_number", "left"
    )
    if cumulative and len(runs) > 1:
        # The unpartitioned window only processes one row per entry in `runs`.
        metrics_df = evaluator.accumulate(metrics_df, Window.orderBy("run_number"))
    return aggregate_by_check(
        evaluator.judge(metrics_df, col("started_at"), ["run_id"]), ["run_id"]
    )

"""Data quality gate: builds quality reports and raises an error on blocking failures."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from airshed.functions.literals import literal_table
from airshed.quality.inspection import (
    BLOCKING,
    REPORT_LINE,
    REPORT_TITLE,
    run_checks,
    run_checks_per_run,
)
from airshed.quality.row_checks import MAX_EXAMPLES, summarize_violations, violations
from airshed.quality.rules import CHECKS, DEFAULT_RULES, Rule
from airshed.schemas import QUALITY_REPORTS
from airshed.sources.runs import Run, in_order


@dataclass(frozen=True)
class Violations:
    """Violation count and example cities (the first in sort order) for one completeness or range rule.

    `new_count` is the number of violating rows that belong to the evaluated run.
    """

    column_name: str
    violation_count: int = 0
    new_count: int = 0
    example_cities: tuple[str, ...] = ()

    def including(
        self, count: int, examples: Iterable[str], are_new: bool
    ) -> "Violations":
        """Return a copy with `count` more violations and their examples merged in."""
        merged_examples = tuple(
            sorted([*self.example_cities, *examples])[:MAX_EXAMPLES]
        )
        return Violations(
            self.column_name,
            self.violation_count + count,
            count if are_new else 0,
            merged_examples,
        )


@dataclass(frozen=True)
class CheckOutcome:
    """The result of one check for one rule set."""

    rule_set: str
    check_name: str
    passed: bool
    blocking: bool
    status: str
    observed: int | None
    details: str
    violations: tuple[Violations, ...] = ()


@dataclass(frozen=True)
class QualityReport:
    """The outcomes of all five checks. Use `str` to render the report as text."""

    checks: tuple[CheckOutcome, ...]
    rows_checked: int

    @classmethod
    def from_rows(
        cls, rows: Sequence[Row], violations_by_rule: Mapping[Rule, Violations]
    ) -> "QualityReport":
        """Build a report from collected `run_checks` rows and per-rule violations."""

        def to_outcome(row: Row) -> CheckOutcome:
            key = row.rule_set, row.check_name
            check_violations = tuple(
                v
                for rule, v in violations_by_rule.items()
                if (rule.rule_set, rule.check_name) == key
            )
            return CheckOutcome(
                *key,
                row.passed,
                row.blocking,
                row.status,
                row.observed,
                row.details,
                check_violations,
            )

        sorted_rows = sorted(
            rows, key=lambda row: (row.rule_set, CHECKS.index(row.check_name))
        )
        return cls(tuple(map(to_outcome, sorted_rows)), rows[0].rows_checked)

    @classmethod
    def from_stored(cls, rows: Sequence[Row]) -> "QualityReport":
        """Build a report from one run's collected `QUALITY_REPORTS` rows."""

        def to_outcome(row: Row) -> CheckOutcome:
            key = row.rule_set, row.check_name
            check_violations = tuple(
                Violations(*fields, tuple(cities)) for *fields, cities in row.violations
            )
            return CheckOutcome(
                *key,
                row.passed,
                row.blocking,
                row.status,
                row.observed,
                row.details,
                check_violations,
            )

        sorted_rows = sorted(
            rows, key=lambda row: (row.rule_set, CHECKS.index(row.check_name))
        )
        return cls(tuple(map(to_outcome, sorted_rows)), rows[0].rows_checked)

    @property
    def passed(self) -> bool:
        """Whether all checks passed without warnings."""
        return all(check.passed for check in self.checks)

    @property
    def blocking_failures(self) -> list[CheckOutcome]:
        """The failed checks that block publishing."""
        return [check for check in self.checks if check.status == BLOCKING]

    @property
    def blocked(self) -> bool:
        """Whether any failed check blocks publishing."""
        return bool(self.blocking_failures)

    def __getitem__(self, check_name: str) -> CheckOutcome:
        return {check.check_name: check for check in self.checks}[check_name]

    def __str__(self) -> str:
        check_lines = (
            REPORT_LINE % (check.status, check.check_name, check.details)
            for check in self.checks
        )
        example_lines = (
            f"  {violation.column_name} fails {check.check_name} in {list(violation.example_cities)}"
            for check in self.checks
            for violation in check.violations
            if violation.example_cities
        )
        return "\n".join(
            [
                REPORT_TITLE % ("PASS" if self.passed else "FAIL"),
                *check_lines,
                *example_lines,
            ]
        )


class GateBlocked(Exception):
    """Raised when a blocking check fails.

    `report` holds all check outcomes. `examples` maps each column with out-of-range values to example cities.
    """

    def __init__(self, report: QualityReport):
        self.report = report
        range_violations = (
            v
            for check in report.checks
            if check.check_name == "value_ranges"
            for v in check.violations
        )
        self.examples = {
            v.column_name: list(v.example_cities)
            for v in range_violations
            if v.example_cities
        }
        super().__init__(str(report))


class _Violations:
    """Violations by rule and `run_number`. The data is rescanned only if the check outcomes show a violation."""

    def __init__(self, df: DataFrame, rules: Sequence[Rule], outcomes: Iterable[Row]):
        conditions = violations(df, rules)
        has_violations = any(
            row.check_name in ("completeness", "value_ranges") and row.observed
            for row in outcomes
        )
        summaries = (
            summarize_violations(
                df, list(conditions.values()), ["run_number"]
            ).collect()
            if has_violations
            else []
        )
        self._found = {
            (row.rule, row.run_number): (row["count"], row.examples)
            for row in summaries
        }
        self.inherited = self.after(
            {rule: Violations(rule.column_name) for rule in conditions}, None
        )

    def after(
        self, totals: Mapping[Rule, Violations], run_number: int | None
    ) -> dict[Rule, Violations]:
        """Return `totals` plus one run's violations. A `run_number` of None selects rows that have no run number."""
        return {
            rule: total.including(
                *self._found.get((rule_index, run_number), (0, ())),
                are_new=run_number is not None,
            )
            for rule_index, (rule, total) in enumerate(totals.items())
        }


def build_report(
    df: DataFrame, rules: Sequence[Rule], checks_df: DataFrame
) -> QualityReport:
    """Build a report from the check results for `df`, with example cities for any violations."""
    outcomes = checks_df.collect()
    violation_lookup = _Violations(
        df.withColumn("run_number", lit(None).cast("int")), rules, outcomes
    )
    return QualityReport.from_rows(outcomes, violation_lookup.inherited)


def inspect_quality(
    df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, now: datetime | None = None
) -> QualityReport:
    """Run all five checks in one scan. A second scan collects examples only if some rows violate a rule."""
    return build_report(df, rules, run_checks(df, rules, now or datetime.now(UTC)))


def enforce_quality(
    df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, now: datetime | None = None
) -> QualityReport:
    """Run `inspect_quality` and raise `GateBlocked` on a blocking failure. Warnings do not raise."""
    report = inspect_quality(df, rules, now)
    if report.blocked:
        raise GateBlocked(report)
    return report


def inspect_runs(
    df: DataFrame, rules: Sequence[Rule], runs: Sequence[Run], cumulative: bool
) -> dict[Run, QualityReport]:
    """Build a quality report for each run, in run order. `df` must have a `run_number` column.

    With `cumulative`, each report also covers rows from earlier runs and rows with a null `run_number`.
    """
    outcomes = run_checks_per_run(
        df.fillna({"run_number": 0}), rules, runs, cumulative
    ).collect()
    outcomes_by_run = defaultdict(list)
    for outcome in outcomes:
        outcomes_by_run[outcome.run_id].append(outcome)

    violation_lookup = _Violations(df, rules, outcomes)
    reports, totals = {}, violation_lookup.inherited
    for run_number, run in enumerate(in_order(runs)):
        totals = violation_lookup.after(
            totals if cumulative else violation_lookup.inherited, run_number
        )
        reports[run] = QualityReport.from_rows(outcomes_by_run[run.run_id], totals)
    return reports


def reports_to_df(
    spark: SparkSession, reports: Mapping[Run, QualityReport]
) -> DataFrame:
    """Convert reports to a DataFrame with the `QUALITY_REPORTS` schema."""
    records = (
        {
            "run_id": run.run_id,
            "checked_at": run.stamp,
            "run_failed": report.blocked,
            "run_date": run.date.isoformat(),
            "rows_checked": report.rows_checked,
            **asdict(check),
        }
        for run, report in reports.items()
        for check in report.checks
    )
    return literal_table(spark, records, QUALITY_REPORTS.toDDL())

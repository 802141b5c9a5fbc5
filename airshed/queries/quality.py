"""Data quality queries: the quality gate, user-defined rule sets and audits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.quality import (
    consistency,
    coverage,
    delivery,
    inspection,
    plausibility,
    row_checks,
    structure,
)
from airshed.quality.rule_tables import evaluate_rule_table, report_rule_sets
from airshed.quality.rules import DEFAULT_RULES
from airshed.queries.inputs import HISTORY_AS_OF
from airshed.sources.dataset import read_table, read_text_table

RULE_SET_AS_OF = datetime(2026, 3, 29, 2, tzinfo=UTC)


def quality_gate(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Run the five default checks on the full history and return the results, even if the gate would block."""
    checks = inspection.run_checks(
        read_table(spark, data_dir, "silver_history"), DEFAULT_RULES, now
    )
    return checks.drop("rule_set", "rows_checked")


def rule_set_results(
    spark: SparkSession, data_dir: str, now: datetime = RULE_SET_AS_OF
) -> DataFrame:
    """Evaluate every team-defined rule in `quality_rules` against the history."""
    rules = read_table(spark, data_dir, "quality_rules")
    return evaluate_rule_table(
        read_table(spark, data_dir, "silver_history"), rules, now
    ).drop("details")


def quality_report(
    spark: SparkSession, data_dir: str, now: datetime = RULE_SET_AS_OF
) -> DataFrame:
    """Return the overall result of each team's rule set on the history, with a human-readable report."""
    rules = read_table(spark, data_dir, "quality_rules")
    return report_rule_sets(read_table(spark, data_dir, "silver_history"), rules, now)


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each default range rule in the history, with up to five example cities."""
    violations = row_checks.range_violations(
        read_table(spark, data_dir, "silver_history")
    )
    return violations.withColumnRenamed("examples", "example_cities")


def completeness_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measurements are missing for each city, how often, and since when."""
    return coverage.completeness_per_city(read_table(spark, data_dir, "silver_history"))


def city_freshness(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Identify stale, never-seen and unregistered cities, which one fresh row can mask in the table-level check."""
    history = read_table(spark, data_dir, "silver_history")
    registry = read_table(spark, data_dir, "cities")
    return coverage.freshness_per_city(history, registry, now)


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a country's row count is unusually low or high."""
    return coverage.volume_per_country(read_table(spark, data_dir, "silver_history"))


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of hours with readings and the longest outage per registered city and day."""
    return coverage.hours_polled(
        read_table(spark, data_dir, "silver_history"),
        read_table(spark, data_dir, "cities"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where, and on which run dates, Bronze deviates from its declared schema."""
    return structure.find_drift(read_text_table(spark, data_dir, "bronze_lines"))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which fields and types occur in Bronze and when, to reveal new and renamed fields."""
    return structure.take_census(read_text_table(spark, data_dir, "bronze_lines"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze lines against the Silver history per run date."""
    lines = read_text_table(spark, data_dir, "bronze_lines")
    return consistency.reconcile(lines, read_table(spark, data_dir, "silver_history"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values, which deduplication would resolve silently."""
    return consistency.find_conflicting_duplicates(
        read_table(spark, data_dir, "silver_history")
    )


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each day's drift from the previous week, to catch unit changes that pass range checks."""
    return plausibility.drift_per_day(read_table(spark, data_dir, "silver_history"))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city's weather values stayed identical despite new timestamps."""
    return plausibility.find_flatline_spans(
        read_table(spark, data_dir, "silver_history")
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperatures that differ sharply from both the previous and next readings."""
    return plausibility.find_temperature_spikes(
        read_table(spark, data_dir, "silver_history")
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure queue arrival delay per country, which determines how long a day's Gold rows keep changing."""
    return delivery.lateness_per_country(read_table(spark, data_dir, "bronze_feed"))


def observation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the age of each endpoint's observations at poll time, which ingestion timestamps do not show."""
    return delivery.lag_per_endpoint(read_text_table(spark, data_dir, "bronze_lines"))


def aqi_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check each city's reported AQI, which determines Gold's category, against its particulate readings."""
    return plausibility.compare_aqi_to_particulates(
        read_table(spark, data_dir, "silver_history")
    )

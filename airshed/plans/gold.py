"""Jobs that publish Gold, fully or incrementally, with or without the quality gate."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, when

from airshed.operators.keys import join_on
from airshed.operators.summaries import summarise_days
from airshed.plans.lake import Lake
from airshed.quality.gate import (
    GateBlocked,
    QualityReport,
    inspect_quality,
    reports_to_df,
)
from airshed.quality.inspection import BLOCKING, run_checks
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.schemas import CITY_DAY, GOLD
from airshed.sources.runs import Run, explode_runs, overwrite_run_rows
from airshed.sources.storage import stage
from airshed.sources.tables import Table, get_partition_names


def _with_published_run_id(summaries: DataFrame, run: Run | None = None) -> DataFrame:
    return summaries.select(
        *GOLD.names, lit(run and run.run_id).cast("long").alias("published_run_id")
    )


def read_gold(gold: Table) -> DataFrame:
    """Read the daily summaries without the `published_run_id` column."""
    return gold.read().select(GOLD.names)


def record_reports(lake: Lake, reports: Mapping[Run, QualityReport]) -> None:
    """Write the quality reports, whether they passed or failed. A retried run overwrites its earlier report."""
    overwrite_run_rows(
        lake.reports, reports, reports_to_df(lake.reports.spark, reports)
    )


def rebuild(gold: Table, readings: DataFrame, run: Run | None = None) -> None:
    """Overwrite all of Gold with the daily summaries of the readings."""
    gold.overwrite(_with_published_run_id(summarise_days(readings), run))


def rebuild_dates(gold: Table, readings: DataFrame, run: Run) -> None:
    """Overwrite only the Gold partitions for the dates in `readings`, which must cover those dates in full."""
    gold.replace_partitions(_with_published_run_id(summarise_days(readings), run))


def publish(
    lake: Lake, readings: DataFrame, run: Run, rules: Sequence[Rule] = DEFAULT_RULES
) -> QualityReport:
    """Run the quality gate and save its report, then rebuild Gold, or raise `GateBlocked` if the gate fails."""
    report = inspect_quality(readings, rules, run.started_at)
    record_reports(lake, {run: report})
    if report.blocked:
        raise GateBlocked(report)
    rebuild(lake.gold, readings, run)
    return report


def publish_passing_dates(
    lake: Lake, readings: DataFrame, run: Run, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Run the quality gate per date and overwrite Gold with the summaries of the dates that pass.

    Stores and returns each date's row count, missing and out-of-range cell counts, and `published` flag.
    """

    def get_observed_value(check_name: str) -> Column:
        return F.max(when(col("check_name") == check_name, col("observed")))

    date_results = stage(
        run_checks(readings, rules, run.started_at, by=["ingestion_date"])
        .groupBy("ingestion_date")
        .agg(
            get_observed_value("row_count").alias("row_count"),
            get_observed_value("completeness").alias("missing_cells"),
            get_observed_value("value_ranges").alias("out_of_range_cells"),
            bool_and(col("status") != BLOCKING).alias("published"),
        )
    )
    overwrite_run_rows(
        lake.date_verdicts, [run], date_results.select("*", explode_runs([run]))
    )
    failed_dates = get_partition_names(
        date_results.filter("NOT published"), "ingestion_date"
    )
    rebuild(lake.gold, readings.filter(~lake.gold.in_partitions(failed_dates)), run)
    return date_results


def upsert(lake: Lake, dates: Collection[str]) -> DataFrame:
    """Upsert daily summaries from Silver into Gold for the given dates, and return the changed groups.

    A group has changed if its reading count in Silver differs from the count stored in Gold. Because this
    compares the two stored tables, a job that failed after loading Silver catches up when rerun.
    """
    existing = lake.gold.read(dates)
    existing_counts = existing.select(*CITY_DAY, col("reading_count").alias("counted"))
    changes = stage(
        join_on(
            summarise_days(lake.silver.read(dates)), existing_counts, CITY_DAY, "left"
        )
        .filter(~col("reading_count").eqNullSafe(col("counted")))
        .select(
            *GOLD.names,
            when(col("counted").isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            coalesce("counted", lit(0)).alias("previous_reading_count"),
        )
    )
    affected_partitions = lake.gold.read(get_partition_names(changes, "ingestion_date"))
    unchanged = join_on(
        affected_partitions, changes.select(*CITY_DAY), CITY_DAY, "left_anti"
    )
    lake.gold.replace_partitions(unchanged.unionByName(_with_published_run_id(changes)))
    return changes

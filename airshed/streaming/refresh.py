"""Streaming job that incrementally updates Silver, quality reports and Gold as Bronze files arrive."""

import logging
import zlib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airshed.functions.times import utc_date
from airshed.operators.keys import join_on
from airshed.operators.refine import refine_by_arrival
from airshed.plans import gold, silver
from airshed.plans.lake import Lake
from airshed.quality.gate import QualityReport, build_report
from airshed.quality.inspection import RuleEvaluator
from airshed.quality.row_checks import violates_rules, valid_rows
from airshed.quality.rules import DEFAULT_RULES, Rule
from airshed.sources.bronze import parse_envelopes
from airshed.sources.runs import Run
from airshed.sources.storage import staged
from airshed.sources.tables import get_partition_names
from airshed.streaming.job import StreamJob
from airshed.streaming.sinks import BatchStore

_log = logging.getLogger(__name__)


class LakeRefresh(StreamJob):
    """Incrementally refreshes a lake from `lake.bronze.arriving_lines()`.

    Each micro-batch appends new keys to Silver, runs the quality gate on all valid Silver rows, saves the report
    under its batch ID, and updates Gold unless the gate blocks it. Invalid rows stay in Silver but are
    excluded from the gate and from Gold, so one bad reading does not block the stream permanently.

    Quality metrics are additive and stored per date, so a batch reads only the affected date partitions.
    Silver is scanned in full on the first batch and whenever the rules change. After that, the job assumes
    it is Silver's only writer; if another writer modifies Silver, restart with a new `folder`.
    """

    def __init__(
        self,
        lake: Lake,
        folder: str,
        rules: Sequence[Rule] = DEFAULT_RULES,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ):
        super().__init__(lake.silver.spark, folder)
        self.lake = lake
        self.rules = rules
        self.clock = clock
        self.tallies = BatchStore(
            self.spark, f"{folder}/tallies-{zlib.crc32(repr(list(rules)).encode()):x}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_envelopes(stream_df).drop("envelope")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run = Run(batch_id, self.clock())
        table = self.lake.silver
        previous_metrics_df = self.tallies.read(batch_id - 1)
        dates = self._load(refine_by_arrival(batch_df, "run_date"), previous_metrics_df)
        if previous_metrics_df is None:
            metrics_df = self._tally(table.read())
        else:
            still_pending = col("due") & lit(
                self._report(previous_metrics_df, run).blocked
            )
            unaffected_df = previous_metrics_df.filter(
                ~table.in_partitions(dates)
            ).withColumn("due", still_pending)
            metrics_df = unaffected_df.unionByName(self._tally(table.read(dates)))
        metrics_df = self.tallies.write(batch_id, metrics_df.hint("rebalance"))

        report = self._report(metrics_df, run)
        gold.record_reports(self.lake, {run: report})
        if report.blocked:
            _log.error("Batch %d leaves Gold as it was.\n%s", batch_id, report)
        elif previous_metrics_df is None:
            gold.rebuild(self.lake.gold, valid_rows(table.read(), self.rules), run)
        else:
            pending_df = table.read(
                get_partition_names(metrics_df.filter("due"), table.partition_by)
            )
            gold.rebuild_dates(self.lake.gold, valid_rows(pending_df, self.rules), run)

    def results(self) -> DataFrame:
        return gold.read_gold(self.lake.gold)

    def _load(self, readings_df: DataFrame, metrics_df: DataFrame | None) -> set[str]:
        """Append new readings to Silver. Return the dates of all input readings, since none are new on a retry.

        Keys are deduplicated across partitions. The metrics identify which partitions cover the same UTC days.
        """
        table = self.lake.silver
        if not table.exists():
            return table.append(readings_df)
        with staged(readings_df) as staged_df:
            dates, lookup_dates = (
                get_partition_names(staged_df, table.partition_by),
                None,
            )
            if metrics_df is not None:
                days_df = staged_df.select(
                    utc_date("ingested_at").alias("utc_day")
                ).distinct()
                lookup_dates = dates | get_partition_names(
                    join_on(metrics_df, days_df, ["utc_day"], "left_semi"),
                    table.partition_by,
                )
            table.append(silver.filter_new_readings(table, staged_df, lookup_dates))
        return dates

    def _tally(self, silver_df: DataFrame) -> DataFrame:
        """Compute quality metrics by date, UTC day and validity, marking every row as `due` for publishing."""
        flagged_df = silver_df.withColumns(
            {
                "utc_day": utc_date("ingested_at"),
                "valid": ~violates_rules(silver_df, self.rules),
            }
        )
        metrics_df = RuleEvaluator(flagged_df, self.rules).measure(
            [self.lake.silver.partition_by, "utc_day", "valid"]
        )
        return metrics_df.withColumn("due", lit(True))

    def _report(self, metrics_df: DataFrame, run: Run) -> QualityReport:
        # Valid rows pass every rule, so there is no need to scan for violations.
        empty_df = self.lake.silver.read([])
        checks = RuleEvaluator(empty_df, self.rules).check_total(
            metrics_df.filter("valid"), run.started_at
        )
        return build_report(empty_df, self.rules, checks)

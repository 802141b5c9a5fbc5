"""Tests for Gold table history, both backfilled from a feed and built incrementally."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from airshed.functions.times import utc_date
from airshed.functions.values import all_not_null
from airshed.operators.refine import deduplicate, flatten, newest_first
from airshed.operators.summaries import summarise_days
from airshed.plans.history import GoldHistory
from airshed.schemas import FEED, READING_KEY
from airshed.sources.dataset import read_table
from airshed.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.samples import (
    make_envelope,
    make_df,
    noon_plus,
    collect_sorted,
    read_data_files,
)


def march(day):
    return date(2026, 3, day)


def build_expected_daily_summary(feed_df, day):
    readings_df = flatten(
        feed_df.filter(utc_date("sent_at") <= day), keep=["message_id", "sent_at"]
    )
    return summarise_days(
        deduplicate(
            readings_df.filter(all_not_null(*READING_KEY, "temperature_c")),
            newest_first(),
        )
    )


@pytest.fixture
def feed(spark):
    """A feed in which one reading with a null country is resent, corrected, moved to the next date, and moved back."""
    envelopes = [
        make_envelope(),
        make_envelope(),
        make_envelope(temperature=1.0),
        make_envelope(at="2026-03-11T01:00:00+13:00"),
        make_envelope(),
    ]
    messages = [
        envelope | {"country": None, "message_id": i, "sent_at": noon_plus(days=i)}
        for i, envelope in enumerate(envelopes)
    ]
    return make_df(spark, FEED, messages * 2)


def test_version_is_closed_when_row_is_updated_or_deleted(spark, feed, tmp_path):
    backfilled, incremental = (
        GoldHistory.at(spark, str(tmp_path / name)) for name in ("at_once", "stepwise")
    )
    backfilled.create_from_feed(feed)
    assert collect_sorted(
        backfilled.table.read(),
        "valid_from",
        "valid_to",
        "ingestion_date",
        "avg_temp_c",
    ) == [
        (march(10), march(12), march(10), 18.0),
        (march(12), march(13), march(10), 1.0),
        (march(13), march(14), march(11), 18.0),
        (march(14), None, march(10), 18.0),
    ]
    for day in map(march, range(10, 15)):
        incremental.add(build_expected_daily_summary(feed, day), day)
    assert_same_rows(incremental.table.read(), backfilled.table.read())


def test_only_latest_publication_can_be_rerun_or_replaced(spark, feed, tmp_path):
    history = GoldHistory.at(spark, str(tmp_path / "history"))
    history.create_from_feed(feed)
    files_before = read_data_files(history.table.path)
    history.add(build_expected_daily_summary(feed, march(14)), march(14))
    assert read_data_files(history.table.path) == files_before
    with pytest.raises(ValueError, match="beyond"):
        history.add(build_expected_daily_summary(feed, march(13)), march(13))

    history.add(build_expected_daily_summary(feed, march(13)), march(14))
    assert collect_sorted(
        history.table.read().filter(col("valid_to").isNull()), "valid_from"
    ) == [march(13)]


@pytest.mark.parametrize("swapped", [False, True])
def test_retry_after_interrupted_partition_swap_preserves_all_versions(
    spark, feed, tmp_path, monkeypatch, swapped
):
    original_replace = Table.replace

    def replace_then_crash(table, dates, df):
        original_replace(table, dates, df if swapped else df.limit(0))
        raise InterruptedError

    expected, interrupted = (
        GoldHistory.at(spark, str(tmp_path / name)) for name in ("whole", "stopped")
    )
    expected.create_from_feed(feed)
    interrupted.create_from_feed(feed.filter(utc_date("sent_at") < march(14)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", replace_then_crash)
        interrupted.add(build_expected_daily_summary(feed, march(14)), march(14))

    interrupted.add(build_expected_daily_summary(feed, march(14)), march(14))
    assert_same_rows(interrupted.table.read(), expected.table.read())


def test_as_of_reproduces_summary_for_every_date(spark, odd_data, tmp_path):
    feed_df = read_table(spark, odd_data, "bronze_feed")
    history = GoldHistory.at(spark, str(tmp_path / "history"))
    history.create_from_feed(feed_df)
    for day in collect_sorted(
        feed_df.select(utc_date("sent_at").alias("day")).distinct(), "day"
    ):
        assert_same_rows(history.as_of(day), build_expected_daily_summary(feed_df, day))

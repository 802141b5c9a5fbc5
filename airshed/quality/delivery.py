"""Delivery audits: endpoint health, source data lag and queue latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, regexp_replace, when
from pyspark.sql.types import StructType

from airshed.functions.times import (
    to_micros,
    micros_between,
    parse_iso_timestamp,
    utc_date,
)
from airshed.functions.values import FRESHNESS_LIMIT, evaluate_once, all_not_null
from airshed.operators.parsing import parse_json_objects
from airshed.operators.ranking import running_totals
from airshed.operators.refine import flatten
from airshed.sources.api import ENDPOINTS, logged_error

_ERROR_COLUMNS = {
    "timeout": "timeouts",
    "connection": "connection_errors",
    "http_error": "http_errors",
    "bad_body": "bad_bodies",
}


def health_per_endpoint(responses: DataFrame) -> DataFrame:
    """Return counts by error type and exact latency percentiles of successful responses, per run and endpoint."""

    def latency_percentile(quantile: float) -> Column:
        # The aggregate keeps a count per distinct latency, and the request timeout caps successful latencies.
        latency_sql = "CASE WHEN error IS NULL THEN elapsed_ms END"
        return expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {latency_sql})"
        ).cast("int")

    error = col("error")
    return (
        responses.withColumn("error", evaluate_once(logged_error()))
        .groupBy("run_id", "endpoint")
        .agg(
            count("*").alias("response_count"),
            *(
                count_if(error == error_type).alias(name)
                for error_type, name in _ERROR_COLUMNS.items()
            ),
            count_if(error.isNull()).alias("good_responses"),
            latency_percentile(0.5).alias("median_ms"),
            latency_percentile(0.95).alias("p95_ms"),
        )
    )


def lateness_per_country(
    feed: DataFrame, max_delay: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Summarize poll-to-queue latency per country and UTC poll date, including the exact 95th percentile.

    Duplicate deliveries count once. Messages without a parseable timestamp are excluded.
    """
    group_keys = ["country", "poll_date"]
    delays = (
        flatten(feed, keep=["message_id", "sent_at"])
        .filter(all_not_null("ingested_at"))
        .select("message_id", "country", "ingested_at", "sent_at")
        .distinct()
        .withColumns(
            {
                "poll_date": utc_date("ingested_at"),
                "delay": micros_between("ingested_at", "sent_at"),
            }
        )
        .groupBy(*group_keys, "delay")
        .agg(
            count("*").alias("messages"),
            count_if(utc_date("sent_at") > col("poll_date")).alias("after_day"),
        )
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("messages")).otherwise(0))

    delay = col("delay")
    reaches_p95 = col("messages_up_to") * 100 >= col("messages_total") * 95
    return (
        running_totals(delays, group_keys, "delay", ["messages", "after_day"])
        .groupBy(*group_keys)
        .agg(
            F.sum("messages").alias("message_count"),
            count_messages_if(delay < 0).alias("early_count"),
            count_messages_if(delay > to_micros(max_delay)).alias("late_count"),
            F.max("after_day_total").alias("after_day_count"),
            F.min(when(reaches_p95, delay)).alias("p95_delay_micros"),
            F.max(delay).alias("max_delay_micros"),
        )
    )


def lag_per_endpoint(
    lines: DataFrame, max_lag: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Summarize the lag between source observation time and poll time, per run date and endpoint.

    Silver stores only the poll time, so stale source data still looks fresh there.
    Lines without a parseable poll timestamp are excluded.
    """

    def compute_lag(endpoint: str) -> Column:
        # Source timestamps omit the seconds.
        observed_at = regexp_replace(
            f"{endpoint}_raw.current.time", r"T\d\d:\d\d\z", "$0:00"
        )
        return micros_between(parse_iso_timestamp(observed_at), "polled_at").alias(
            endpoint
        )

    endpoint_names = [endpoint.name for endpoint in ENDPOINTS]
    payload_ddl = ", ".join(
        f"{name}_raw struct<current: struct<time: string>>" for name in endpoint_names
    )
    return (
        parse_json_objects(
            lines, "envelope", StructType.fromDDL(f"ingested_at string, {payload_ddl}")
        )
        .withColumn("polled_at", evaluate_once(parse_iso_timestamp("ingested_at")))
        .filter(all_not_null("polled_at"))
        .unpivot(
            "run_date",
            [compute_lag(name) for name in endpoint_names],
            "endpoint",
            "lag",
        )
        .groupBy("run_date", "endpoint")
        .agg(
            count("*").alias("line_count"),
            count_if(col("lag").isNull()).alias("untimed_count"),
            count_if(col("lag") < 0).alias("ahead_count"),
            count_if(col("lag") > to_micros(max_lag)).alias("stale_count"),
            F.max("lag").alias("max_lag_micros"),
        )
    )

"""Transform typed Bronze envelopes into Silver readings."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros, when

from airshed.functions.times import (
    DAY,
    parse_iso_timestamp,
    period_number,
    parse_local_date,
)
from airshed.functions.values import any_of, evaluate_once
from airshed.operators.keys import first_per_key
from airshed.schemas import CITY, MEASUREMENT_PATHS, MEASUREMENTS, POSITION, READING_KEY

# Sort duplicates by every non-key column so that deduplication never depends on input row order.
DEDUP_ORDER = (*MEASUREMENTS, "country", *POSITION, "ingestion_date")

_MAX_TIME_RANGES = 16


def flatten(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten envelopes to the Silver columns, followed by the columns in `keep`. No rows are dropped.

    `ingested_at` is the parsed timestamp and `ingestion_date` is its local date as written in the source.
    Both are null if the timestamp cannot be parsed.
    """
    parsed = envelopes.withColumn(
        "_instant", evaluate_once(parse_iso_timestamp("ingested_at"))
    )
    return parsed.select(
        *CITY,
        *POSITION,
        col("_instant").alias("ingested_at"),
        when(col("_instant").isNotNull(), parse_local_date("ingested_at")).alias(
            "ingestion_date"
        ),
        *(col(path).alias(name) for name, path in MEASUREMENT_PATHS.items()),
        *keep,
    )


def drop_null_temperatures(readings: DataFrame) -> DataFrame:
    """Drop readings with a null temperature. NaN and out-of-range values are kept for the quality gate to detect."""
    return readings.filter(col("temperature_c").isNotNull())


def newest_first() -> list[Column]:
    """Return the sort order for queued versions of a reading, with the most recently sent correction first."""
    return [desc("sent_at"), desc("message_id")]


def deduplicate(
    readings: DataFrame, order: Sequence[Column | str] = DEDUP_ORDER
) -> DataFrame:
    """Keep the first reading per city and timestamp, sorted by `order` with nulls first and NaN last."""
    return first_per_key(readings, READING_KEY, order)


def refine_readings(envelopes: DataFrame) -> DataFrame:
    """Return flattened, typed, deduplicated readings.

    Null temperatures are dropped before deduplication so that an empty duplicate cannot replace a valid reading.
    """
    return deduplicate(drop_null_temperatures(flatten(envelopes)))


def refine_by_arrival(envelopes: DataFrame, arrival: str) -> DataFrame:
    """Like `refine_readings`, but retain the `arrival` column and keep the duplicate with its lowest value.

    This makes processing several loads in one batch equivalent to loading them sequentially.
    """
    return deduplicate(
        drop_null_temperatures(flatten(envelopes, keep=[arrival])),
        order=[arrival, *DEDUP_ORDER],
    )


def at_times_of(existing: DataFrame, readings: DataFrame) -> DataFrame:
    """Filter `existing` to the rows that could share a key with `readings`, based on timestamp alone.

    The predicate is pushed down to file statistics, so an hourly load skips nearly all of a long history.
    It uses the timestamp rather than the partition column because a matching key may be in any partition.
    """
    timestamp = col("ingested_at")
    micros = unix_micros("ingested_at")
    daily_bounds = (
        readings.groupBy(period_number(timestamp, DAY))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    spans = sorted((start, end) for day, start, end in daily_bounds if day is not None)
    filters = [
        timestamp.between(*(timestamp_micros(lit(ts)) for ts in span))
        for span in _coalesce_spans(spans)
    ]
    if len(spans) < len(daily_bounds):
        filters.append(timestamp.isNull())
    return existing.filter(any_of(filters))


def _coalesce_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted spans into at most `_MAX_TIME_RANGES` covering spans, splitting at the largest gaps."""
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda index: spans[index - 1][1] - spans[index][0]
    )
    boundaries = [0, *sorted(indices_by_gap[: _MAX_TIME_RANGES - 1]), len(spans)]
    return [
        (spans[start][0], spans[stop - 1][1])
        for start, stop in pairwise(boundaries)
        if start < stop
    ]

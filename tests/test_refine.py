"""Tests for transforming typed Bronze envelopes into Silver readings."""

import random
from datetime import UTC, date, datetime

from airshed.operators.refine import at_times_of, deduplicate, flatten, refine_readings
from airshed.schemas import BRONZE, SILVER
from airshed.session import settings
from tests.samples import (
    NAN,
    NOON,
    TODAY,
    make_envelope,
    make_df,
    noon_plus,
    collect_sorted,
    make_reading,
    readings,
    collect_dicts,
)


def test_flatten_renames_nested_measurements(spark):
    flattened_df = flatten(make_df(spark, BRONZE, [make_envelope()]))
    assert flattened_df.dtypes == make_df(spark, SILVER, []).dtypes
    assert collect_dicts(flattened_df) == [make_reading(precipitation_mm=0.5)]


def test_flatten_returns_nulls_for_missing_payload(spark):
    bronze_df = make_df(
        spark,
        BRONZE,
        [
            make_envelope() | {"air_quality_raw": payload}
            for payload in (None, {"current": None})
        ],
    )
    assert (
        collect_sorted(flatten(bronze_df), "temperature_c", "us_aqi")
        == [(18.0, None)] * 2
    )


def test_flatten_parses_timestamp_and_local_date_regardless_of_session_time_zone(spark):
    expected = {
        "2026-03-10T12:00:00+00:00": (NOON, TODAY),
        "2026-03-10T12:00:00Z": (NOON, TODAY),
        "  2026-03-10 12:00:00 ": (NOON, TODAY),
        "2026-03-10T12:00:00.1234569": (noon_plus(microseconds=123456), TODAY),
        "2026-03-10": (noon_plus(hours=-12), TODAY),
        "2026-03-01T23:30:00-05:00": (
            datetime(2026, 3, 2, 4, 30, tzinfo=UTC),
            date(2026, 3, 1),
        ),
    }
    unparsable = [
        None,
        "",
        "now",
        "2026",
        "12:30:00",
        "2026-02-30",
        "2026-03-10T24:00:00",
        "2026-03-10T12:00:00 CET",
    ]
    expected |= dict.fromkeys(unparsable, (None, None))
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        rows = collect_dicts(
            flatten(
                make_df(
                    spark,
                    BRONZE,
                    [
                        make_envelope(city=timestamp, at=timestamp)
                        for timestamp in expected
                    ],
                )
            )
        )
    assert {
        row["city"]: (row["ingested_at"], row["ingestion_date"]) for row in rows
    } == expected


def test_duplicate_without_temperature_does_not_replace_valid_reading(spark):
    bronze_df = make_df(
        spark,
        BRONZE,
        [make_envelope(temperature=value) for value in (None, NAN, 12.0, 11.0)],
    )
    assert collect_sorted(refine_readings(bronze_df), "temperature_c") == [11.0]


def test_same_instant_with_different_utc_offsets_is_deduplicated(spark):
    bronze_df = make_df(
        spark,
        BRONZE,
        [
            make_envelope(at="2026-03-11T01:00:00+13:00"),
            make_envelope(at="2026-03-10T12:00:00Z"),
        ],
    )
    assert collect_sorted(
        refine_readings(bronze_df), "ingested_at", "ingestion_date"
    ) == [(NOON, TODAY)]


def test_deduplicate_uses_null_safe_key_of_exact_city_and_timestamp(spark):
    cities = [{"city": name} for name in ("Aldwick", "aldwick", "Aldwick ", None, None)]
    deduplicated_df = deduplicate(readings(spark, *cities, {"country": "AA"}))
    assert collect_sorted(deduplicated_df, "city", "country") == [
        (None, "XA"),
        ("Aldwick", "AA"),
        ("Aldwick ", "XA"),
        ("aldwick", "XA"),
    ]


def test_time_filter_keeps_all_candidate_matches(spark):
    stored_df = readings(
        spark,
        {"ingested_at": None},
        *({"ingested_at": noon_plus(days=day)} for day in range(200))
    )
    timestamps = [
        noon_plus(days=day) for day in random.Random(1).sample(range(200), 40)
    ]
    filtered_df = at_times_of(
        stored_df,
        readings(
            spark, *({"ingested_at": timestamp} for timestamp in [None, *timestamps])
        ),
    )
    assert {None, *timestamps} <= set(collect_sorted(filtered_df, "ingested_at"))
    assert collect_sorted(
        at_times_of(stored_df, readings(spark, {})), "ingested_at"
    ) == [NOON]

"""Boundary tests for reports and audits, using small synthetic inputs and hand-computed expected values."""

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from airshed.functions.times import EPOCH
from airshed.queries.catalog import QUERIES
from airshed.queries.inputs import HISTORY_AS_OF
from airshed.schemas import FEED, REGISTRY
from tests.samples import (
    NAN,
    NOON,
    TODAY,
    make_responses,
    make_envelope,
    make_df,
    noon_plus,
    collect_sorted,
    make_logged_source,
    readings,
    registry,
)

MICROS_PER_MINUTE = 60_000_000
ONE_MICROSECOND = timedelta(microseconds=1)


def today_plus(offset):
    return TODAY + timedelta(days=offset)


def make_row_on_day(offset, **overrides):
    return {"ingested_at": noon_plus(days=offset), **overrides}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the named columns in sorted order."""

    def serialize_line(line):
        return line if isinstance(line, str) else json.dumps(line)

    def run_query(name, columns, *history, lines=(), feed=(), **tables):
        bronze_rows = [
            (line_id, TODAY, serialize_line(line)) for line_id, line in enumerate(lines)
        ]
        tables["silver_history"] = readings(spark, *history)
        tables["bronze_lines"] = make_df(
            spark, "line_id bigint, run_date date, envelope string", bronze_rows
        )
        tables["bronze_feed"] = make_df(
            spark,
            FEED,
            [{**body, "message_id": n, "sent_at": ts} for n, ts, body in feed],
        )
        for table, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{table}.parquet")
        return collect_sorted(QUERIES[name](spark, str(tmp_path)), *columns.split())

    return run_query


@pytest.fixture
def polls(spark):
    """Build four runs with descending IDs. Entry a always succeeds, b only in the third run, c only in the first."""
    entry_a_responses = (make_responses(run_id, 1) for run_id in (4, 3, 2, 1))
    source = make_logged_source(
        spark,
        *entry_a_responses,
        make_responses(2, 2),
        make_responses(1, 2, http_status=429),
        make_responses(4, 3),
        make_responses(3, 3)[:1],
    )
    return {
        "cities": registry(spark, "a", "b", "c", None),
        "poll_runs": make_df(
            spark,
            "run_id bigint, started_at timestamp",
            [(4 - n, noon_plus(hours=n)) for n in range(4)],
        ),
        "api_responses": source.responses,
    }


def test_failing_cities(ask, polls):
    columns = "entry_id skipped_runs longest_streak current_streak last_error last_landed_run_id"
    assert ask("failing_cities", columns, **polls) == [
        (2, 3, 2, 1, "http_error", 2),
        (3, 3, 3, 3, "no_response", 4),
        (4, 4, 4, 4, None, None),
    ]


def test_ingest_summary(ask, polls):
    columns = "run_id written bad_entry weather_failed air_quality_failed newly_skipped"
    expected = [
        (1, 1, 1, 2, 0, 1),
        (2, 2, 1, 1, 0, 0),
        (3, 1, 1, 1, 1, 1),
        (4, 2, 1, 1, 0, 0),
    ]
    assert ask("ingest_summary", columns, **polls) == expected


def test_observation_lag(ask):
    times = [
        "2026-03-10T09:00",
        "2026-03-10T08:59",
        "2026-03-10T12:00",
        "2026-03-10T12:01",
        "soon",
    ]
    lines = [
        make_envelope() | {"weather_raw": {"current": {"time": time}}} for time in times
    ] + [make_envelope(at=None)]
    columns = "endpoint line_count untimed_count ahead_count stale_count max_lag_micros"
    expected = [
        ("air_quality", 5, 5, 0, 0, None),
        ("weather", 5, 1, 1, 1, 181 * MICROS_PER_MINUTE),
    ]
    assert ask("observation_lag", columns, lines=lines) == expected


def test_aqi_cross_check(ask):
    cases = {"a": (0.0, 54.9), "b": (0.0, 55.0), "c": (12.09, 0.0), "d": (12.1, 0.0)}
    cases |= {"e": (35.9, 0.0), "f": (1e308, 0.0)}
    rows = (
        {"city": city, "pm2_5": pm2_5, "pm10": pm10, "us_aqi": 50.0}
        for city, (pm2_5, pm10) in cases.items()
    )
    expected = [
        ("a", 0, 0),
        ("b", 1, 1),
        ("c", 0, 0),
        ("d", 1, 1),
        ("e", 52, 1),
        ("f", 450, 1),
    ]
    assert (
        ask(
            "aqi_cross_check",
            "city largest_difference understated_count",
            *rows,
            {"pm10": -1.0},
        )
        == expected
    )


def test_polling_bias(ask):
    samples = [(0, 10.0, 2.0), (1, 10.0, 2.0), (59, 10.0, None), (60, 22.0, 1.0)]
    rows = (
        {
            "ingested_at": noon_plus(minutes=minutes),
            "temperature_c": t,
            "precipitation_mm": rain,
        }
        for minutes, t, rain in samples
    )
    columns = "reading_count hour_count temp_by_reading_c temp_by_hour_c rain_by_reading_mm rain_by_hour_mm"
    assert ask("polling_bias", columns, *rows) == [(4, 2, 13.0, 16.0, 5.0, 3.0)]


def test_city_registry(spark, ask):
    entries = [
        ("Å b", 90.0),
        ("Å b", 90.0),
        ("å_B", 1.0),
        ("c", 90.5),
        ("C", 1.0),
        ("", NAN),
        (None, 1.0),
    ]
    cities_df = make_df(
        spark,
        REGISTRY,
        [(n, name, "XA", latitude, 4.0) for n, (name, latitude) in enumerate(entries)],
    )
    assert [
        row[1:]
        for row in ask(
            "city_registry", "entry_id slug status slug_owner_id", cities=cities_df
        )
    ] == [
        ("å_b", "ok", 0),
        ("å_b", "repeated", 0),
        ("å_b", "slug_taken", 0),
        ("c", "bad_position", 3),
        ("c", "slug_taken", 3),
        ("", "bad_position", 5),
        (None, "missing_field", None),
    ]


def test_recording_coverage(spark, ask):
    files_df = make_df(
        spark,
        "file_name string, content string",
        [("a_b.json", ""), ("C.json", "{}"), ("c.json.bak", "{}")],
    )
    cities_df = registry(spark, "A b", "a_B", "C", None)
    assert ask(
        "recording_coverage",
        "slug entry_count first_entry_id status",
        cities=cities_df,
        recordings=files_df,
    ) == [
        ("C", 0, None, "orphan"),
        ("a_b", 2, 1, "recorded"),
        ("c", 1, 3, "unrecorded"),
    ]


def test_endpoint_health(spark, ask):
    successes = [{"elapsed_ms": elapsed} for elapsed in [*range(1, 20), 15_000]]
    failures = [
        {"elapsed_ms": 15_001, "http_status": None},
        {"http_status": None},
        {"http_status": 400},
        {"body": "[]"},
    ]
    responses_df = make_logged_source(
        spark,
        *(make_responses(1, 1, **overrides)[:1] for overrides in successes + failures),
    ).responses
    columns = "timeouts connection_errors http_errors bad_bodies good_responses median_ms p95_ms"
    assert ask("endpoint_health", columns, api_responses=responses_df) == [
        (1, 1, 1, 1, 20, 10, 19)
    ]


def test_silver_append(ask):
    lines = [
        make_envelope(),
        make_envelope(),
        make_envelope("b"),
        make_envelope(at=None),
        make_envelope("c", temperature=None),
    ]
    columns = "ingestion_date rows_before rows_added rows_after distinct_keys"
    assert ask("silver_append", columns, {}, {}, lines=lines) == [
        (None, 0, 1, 1, 1),
        (TODAY, 2, 2, 4, 2),
    ]


def test_layer_reconciliation(ask):
    lines = [
        "",
        make_envelope(temperature=None),
        make_envelope(aqi=NAN),
        make_envelope(aqi=NAN),
        make_envelope("b"),
        make_envelope("c"),
    ]
    silver_rows = [
        {"us_aqi": NAN, "precipitation_mm": 0.5},
        {},
        {"city": "b"},
        {"city": "b"},
    ]
    columns = "line_count unreadable no_temperature repeated not_stored stored_differently stored_alike"
    assert ask("layer_reconciliation", columns, *silver_rows, lines=lines) == [
        (6, 1, 1, 1, 1, 1, 1)
    ]


def test_duplicate_conflicts(ask):
    rows = [
        {"pm10": NAN},
        {"pm10": NAN},
        {"pm10": None, "country": "XB"},
        {"city": "b"},
        {"city": "b"},
    ]
    columns = "city row_count version_count differing_columns"
    assert ask("duplicate_conflicts", columns, *rows) == [
        ("Aldwick", 3, 2, "country,pm10")
    ]


def test_distribution_drift(ask):
    values = [
        (-8, 9.0),
        (-7, 1.0),
        (-7, 2.0),
        (-7, 3.0),
        (-7, 4.0),
        (0, 3.0),
        (0, 5.0),
        (0, NAN),
    ]
    rows = (make_row_on_day(offset, pm10=value) for offset, value in values)
    drift = ask(
        "distribution_drift",
        "column_name ingestion_date value_count baseline_count distance",
        *rows,
    )
    assert [row[1:] for row in drift if row[0] == "pm10"] == [
        (today_plus(-7), 4, 1, 1.0),
        (TODAY, 2, 4, 0.5),
    ]


def test_arrival_lateness(ask):
    sent_times = [
        NOON - ONE_MICROSECOND,
        NOON,
        noon_plus(minutes=180),
        noon_plus(minutes=180) + ONE_MICROSECOND,
        noon_plus(hours=12),
    ]
    feed = [
        (message_id, ts, make_envelope()) for message_id, ts in enumerate(sent_times)
    ] * 2 + [(9, NOON, make_envelope(at="noon"))]
    columns = "message_count early_count late_count after_day_count p95_delay_micros"
    assert ask("arrival_lateness", columns, feed=feed) == [
        (5, 1, 2, 1, 720 * MICROS_PER_MINUTE)
    ]


def test_completeness_by_city(ask):
    rows = [
        {"pm10": -999.0},
        make_row_on_day(1, pm10=NAN),
        make_row_on_day(2, pm10=None),
        {"ingested_at": None},
    ]
    counts = ask(
        "completeness_by_city",
        "column_name missing_count missing_share last_present_at",
        *rows,
    )
    assert [row for row in counts if row[1]] == [
        ("ingested_at", 1, 0.25, noon_plus(days=2)),
        ("pm10", 2, 0.5, NOON),
    ]
    assert len(counts) == 8


def test_city_freshness(spark, ask):
    cutoff = HISTORY_AS_OF - timedelta(minutes=180)
    rows = (
        {"city": city, "ingested_at": ts}
        for city, ts in [("a", cutoff), ("b", cutoff - ONE_MICROSECOND), ("c", None)]
    )
    assert ask(
        "city_freshness",
        "city registered reading_count status",
        *rows,
        cities=registry(spark, *"aad"),
    ) == [
        ("a", True, 1, "fresh"),
        ("b", False, 1, "stale"),
        ("c", False, 1, "never"),
        ("d", True, 0, "never"),
    ]


def test_daily_volume_check(ask):
    today_counts = {"XA": 5, "XB": 6, "XC": 10, "XD": 11, "XE": 0}
    rows = [
        make_row_on_day(-days_ago, country=country)
        for country in today_counts
        for days_ago in range(1, 5)
        for _ in range(8)
    ]
    rows += [
        {"country": country}
        for country, count in today_counts.items()
        for _ in range(count)
    ]
    results = ask(
        "daily_volume_check", "ingestion_date country usual_count status", *rows
    )
    assert [row[2:] for row in results[-5:]] == [
        (8, "low"),
        (8, "ok"),
        (8, "ok"),
        (8, "high"),
        (8, "low"),
    ]
    assert {row[2:] for row in results[:-5]} == {(0, "no_baseline")}


def test_poll_coverage(spark, ask):
    rows = [
        {"city": "a", "ingested_at": noon_plus(minutes=minutes)}
        for minutes in (-720, -661, 0, 719)
    ] + [{}]
    coverage = ask(
        "poll_coverage",
        "city hours_covered longest_gap_hours",
        *rows,
        cities=registry(spark, *"aab"),
    )
    assert coverage == [("a", 3, 11), ("b", 0, 24)]


def test_daily_city_rankings(ask):
    tied = ({"city": city, "us_aqi": None} for city in "bcdefghijklZ")
    rounded_up = [
        {"city": "z", "temperature_c": 18.05, "us_aqi": 50.0},
        {"city": "z", "us_aqi": 51.0},
    ]
    ranked = ask("daily_city_rankings", "ranking place city score", *tied, *rounded_up)
    assert "".join(city for _, _, city, _ in ranked) == "zZbcdefghi" + "z"
    assert (ranked[0], ranked[-1]) == (
        ("hottest", 1, "z", 18.1),
        ("most_polluted", 1, "z", 51.0),
    )


def test_weekly_rollup(ask):
    rows = [
        make_row_on_day(-2),
        make_row_on_day(-1, temperature_c=10.0),
        make_row_on_day(5, temperature_c=10.0),
        {"city": "b", "temperature_c": 40.0},
    ]
    weeks = ask(
        "weekly_rollup",
        "grain week_start reading_count city_count avg_temp_c",
        *rows,
        {"temperature_c": 61.0},
    )
    assert weeks[-2:] == [
        ("world", date(2026, 3, 2), 1, 1, 18.0),
        ("world", date(2026, 3, 9), 3, 2, 20.0),
    ]
    assert [row[0] for row in weeks[:-2]] == ["city"] * 3 + ["country"] * 2


def test_aqi_category_days(ask):
    values = [
        (-10, 50.4),
        (-9, 50.5),
        (-8, None),
        (-7, 200.0),
        (-6, 201.0),
        (-4, 500.0),
        (-3, 501.0),
    ]
    columns = "month_start good_days moderate_days unhealthy_days very_unhealthy_days unknown_days worsened_days"
    assert ask(
        "aqi_category_days",
        columns,
        *(make_row_on_day(offset, us_aqi=value) for offset, value in values),
    ) == [
        (date(2026, 2, 1), 1, 0, 0, 0, 0, 0),
        (date(2026, 3, 1), 0, 1, 1, 2, 2, 2),
    ]


def test_extreme_weather_spells(ask):
    rows = [
        make_row_on_day(0, temperature_c=39.95),
        make_row_on_day(1, temperature_c=-20.0, wind_speed_kmh=60.0),
        make_row_on_day(3, wind_speed_kmh=59.95),
    ]
    columns = "first_date day_count hot_days cold_days windy_days max_temp_c"
    spells = ask(
        "extreme_weather_spells",
        columns,
        *rows,
        make_row_on_day(4, temperature_c=39.94, wind_speed_kmh=None),
    )
    assert spells == [(TODAY, 2, 1, 1, 1, 40.0), (today_plus(3), 1, 0, 0, 1, 18.0)]


def test_temperature_anomalies(ask):
    values = {
        -15: 50.0,
        -14: 10.0,
        -6: 8.0,
        -5: 8.0,
        -4: 8.0,
        -3: 12.0,
        -2: 12.0,
        -1: 12.0,
        0: 16.0,
    }
    rows = (
        make_row_on_day(offset, temperature_c=value) for offset, value in values.items()
    )
    scored = ask(
        "temperature_anomalies",
        "ingestion_date baseline_days baseline_mean_c baseline_std_c z_score",
        *rows,
    )
    assert (scored[-3], scored[-1]) == (
        (today_plus(-2), 6, None, None, None),
        (TODAY, 7, approx(10), approx(2), approx(3)),
    )


def test_daily_weather_code(ask):
    def make_envelope_with_code(minute, code):
        return make_envelope(at=noon_plus(minutes=minute)) | {
            "weather_raw": {"current": {"weather_code": code}}
        }

    bodies = [
        make_envelope_with_code(0, 95.0),
        make_envelope_with_code(0, 1.0),
        make_envelope_with_code(1, 1.0),
        make_envelope_with_code(2, 3.0),
        make_envelope_with_code(3, 3.0),
        make_envelope_with_code(4, 61.0),
        make_envelope_with_code(4, NAN),
    ]
    feed = [(message_id, NOON, body) for message_id, body in enumerate(bodies)]
    columns = "reading_count prevailing_code prevailing_count worst_code"
    assert ask("daily_weather_code", columns, feed=feed) == [(5, 3.0, 2, 61.0)]


def test_weather_air_correlation(ask):
    values = [(1.0, 1.0, 9.0), (2.0, 3.0, 5.0), (3.0, 2.0, NAN)]
    rows = (
        {"pm2_5": pm, "temperature_c": t, "wind_speed_kmh": w, "precipitation_mm": None}
        for pm, t, w in values
    )
    assert ask("weather_air_correlation", "factor pair_count correlation", *rows) == [
        ("humidity_pct", 3, None),
        ("temperature_c", 3, approx(0.5)),
        ("wind_speed_kmh", 2, approx(-1.0)),
    ]


def test_rolling_particulates(ask):
    values = [
        (0, 19.0),
        (0, 19.0),
        *((hour, 1.0) for hour in range(1, 18)),
        (23, -1.0),
        (24, None),
    ]
    rows = (
        {"ingested_at": noon_plus(hours=hour), "pm2_5": value} for hour, value in values
    )
    means = ask("rolling_particulates", "hour_start pm2_5_hours pm2_5_24h", *rows)
    assert [row[1:] for row in means[-4:]] == [
        (17, None),
        (18, 2.0),
        (18, 2.0),
        (17, None),
    ]


def test_hourly_resample(ask):
    values = [
        (NOON, 9.0),
        (NOON, 0.0),
        (noon_plus(hours=3), 6.0),
        (noon_plus(hours=6) + ONE_MICROSECOND, 0.0),
    ]
    rows = ({"ingested_at": ts, "temperature_c": value} for ts, value in values)
    grid = ask("hourly_resample", "grid_at temperature_c interpolated", *rows)
    assert grid == [
        (noon_plus(hours=hour), approx(2.0 * hour), hour in (1, 2)) for hour in range(4)
    ]


def test_hourly_resample_interpolates_from_min_at_latest_timestamp_and_skips_invalid_rows(
    ask,
):
    def make_row(minutes, value, **overrides):
        return {
            "ingested_at": EPOCH + timedelta(minutes=minutes),
            "temperature_c": value,
            **overrides,
        }

    dense_rows = [
        make_row(-50, 30.0),
        make_row(-30, 20.0),
        make_row(-10, 7.0),
        make_row(-10, -4.0),
        make_row(-10, -4.0),
    ]
    sparse_rows = [
        make_row(30, 4.0),
        make_row(30, 9.0),
        make_row(90, 8.0),
        make_row(600, 1.0),
    ]
    invalid_rows = [
        make_row(50, NAN),
        make_row(55, 61.0),
        make_row(58, None),
        make_row(0, 1.0, city=None),
        make_row(0, 1.0, country=None),
    ]
    rows = [
        *dense_rows,
        *sparse_rows,
        *invalid_rows,
        {"ingested_at": None},
        make_row(0, 5.0, city=""),
    ]
    assert ask("hourly_resample", "city grid_at temperature_c interpolated", *rows) == [
        ("", EPOCH, 5.0, False),
        ("Aldwick", EPOCH, -2.0, True),
        ("Aldwick", EPOCH + timedelta(hours=1), 6.0, True),
        ("Aldwick", EPOCH + timedelta(hours=10), 1.0, False),
    ]


def test_temperature_grid(ask):
    cities = [("a", 179.9, 10.0), ("b", -179.8, 20.0)]
    rows = (
        {"city": city, "latitude": 0.0, "longitude": lon, "temperature_c": value}
        for city, lon, value in cities
    )
    nodes = ask(
        "temperature_grid",
        "node_latitude node_longitude city_count temperature_c",
        *rows,
    )
    assert nodes == [
        (0.0, -180.0, 2, approx(12.0)),
        (0.0, -179.5, 1, approx(20.0)),
        (0.0, 179.5, 1, approx(10.0)),
    ]


def test_approx_heavy_cities(ask):
    cities = (
        ["just in"] * 20
        + ["just out"] * 17
        + [f"c{n}" for n in range(963)]
        + [None] * 50
    )
    rows = [{"city": city} for city in cities]
    ((city, estimate, total),) = ask(
        "approx_heavy_cities", "city row_estimate total_rows", *rows
    )
    assert (city, total) == ("just in", 1_000) and math.isclose(estimate, 20, abs_tol=2)

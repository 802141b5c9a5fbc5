"""Tests for live and replayed ingestion of envelopes into Bronze. The corrupt files here are synthetic."""

import json
import logging
from datetime import date
from pathlib import Path

from airshed.plans import ingest
from airshed.sources.api import AIR_QUALITY, WEATHER
from airshed.sources.recordings import read_recordings
from airshed.sources.registry import read_registry
from airshed.sources.runs import Run
from tests.samples import (
    NOON,
    TODAY,
    make_responses,
    make_envelope,
    make_hourly_runs,
    noon_plus,
    collect_sorted,
    make_logged_source,
    registry,
    read_data_files,
)


def landed(lake):
    return [
        json.loads(line) for line in collect_sorted(lake.bronze.lines(), "envelope")
    ]


def write_files(folder: Path, contents: dict[str, dict | str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content, indent=2)
        )
    return str(folder)


def test_envelope_preserves_both_raw_payloads(spark, lake):
    body = '{\n  "elevation": 12.50,\n  "current": {"temperature_2m": 1E1, "note": "a\\nb"}\n}'
    ingest.ingest_live(
        lake,
        registry(spark, 'Ald "wick"'),
        make_logged_source(spark, make_responses(1, 1, body=body)),
        make_hourly_runs(1),
    )
    assert landed(lake) == [
        {
            "city": 'Ald "wick"',
            "country": "XA",
            "latitude": 1.0,
            "longitude": 4.0,
            "ingested_at": "2026-03-10T12:00:00.000000+00:00",
            "source": {"weather_url": WEATHER.url, "air_quality_url": AIR_QUALITY.url},
            "weather_raw": json.loads(body),
            "air_quality_raw": {"current": {"us_aqi": 40}},
        }
    ]
    (line,) = collect_sorted(lake.bronze.lines(), "envelope")
    assert "12.50" in line and "1E1" in line


def test_failed_city_does_not_affect_other_cities(spark, lake, caplog):
    source = make_logged_source(
        spark,
        make_responses(1, 1),
        make_responses(1, 2, http_status=500),
        make_responses(1, 3)[:1],
        make_responses(1, 4),
    )
    with caplog.at_level(logging.INFO, "airshed"):
        ingestion = ingest.ingest_live(
            lake, registry(spark, "a", "b", "c", None), source, make_hourly_runs(1)
        )
    assert [envelope["city"] for envelope in landed(lake)] == ["a"]
    assert collect_sorted(lake.skipped.read(), "entry_id", "outcome", "error") == [
        (2, "weather_failed", "http_error"),
        (3, "air_quality_failed", "no_response"),
        (4, "bad_entry", None),
    ]
    assert collect_sorted(ingestion.summary(), "written", "requested") == [(1, 4)]
    assert "1 of 4" in caplog.text


def test_malformed_coordinate_does_not_affect_other_entries(spark, lake, tmp_path):
    (tmp_path / "cities.csv").write_text(
        "entry_id,name,country,latitude,longitude\n1,a,XA,1,4\n2,b,XA,2 N,4\n"
    )
    cities_df = read_registry(spark, str(tmp_path / "cities.csv"))
    ingestion = ingest.ingest_live(
        lake,
        cities_df,
        make_logged_source(spark, make_responses(1, 1), make_responses(1, 2)),
        make_hourly_runs(1),
    )
    assert collect_sorted(ingestion.attempts, "name", "outcome") == [
        ("a", "landed"),
        ("b", "bad_entry"),
    ]


def test_run_succeeds_when_all_cities_fail(spark, lake):
    ingestion = ingest.ingest_live(
        lake, registry(spark, "a", "b"), make_logged_source(spark), make_hourly_runs(1)
    )
    assert collect_sorted(ingestion.summary(), "written", "requested") == [(0, 2)]
    assert landed(lake) == []


def test_bronze_is_append_only_across_runs(spark, lake):
    cities_df = registry(spark, "a")
    source = make_logged_source(
        spark, make_responses(1, 1), make_responses(2, 1), make_responses(3, 1)
    )
    ingest.ingest_live(lake, cities_df, source, [Run(1, NOON)])
    files_before = read_data_files(lake.bronze.path)
    ingest.ingest_live(
        lake,
        cities_df,
        source,
        [Run(2, noon_plus(hours=1)), Run(3, noon_plus(hours=12))],
    )
    assert files_before.items() < read_data_files(lake.bronze.path).items()
    assert collect_sorted(lake.bronze.lines(), "run_date") == [
        TODAY,
        TODAY,
        date(2026, 3, 11),
    ]


def test_replay_updates_ingested_at_and_skips_missing_or_corrupt_recordings(
    spark, lake, tmp_path
):
    recording = make_envelope(city="As recorded", at="2020-01-01T00:00:00+00:00") | {
        "extra": {"ingested_at": "kept"}
    }
    folder = write_files(
        tmp_path / "recordings", {"new_åby.json": recording, "cut.json": '{"city": "C'}
    )
    cities_df = registry(spark, "New Åby", "Cut", "Nowhere")
    ingest.ingest_replay(lake, cities_df, read_recordings(spark, folder), Run.at(NOON))
    assert landed(lake) == [recording | {"ingested_at": Run.at(NOON).stamp}]
    assert collect_sorted(lake.skipped.read(), "name", "outcome") == [
        ("Cut", "unreadable"),
        ("Nowhere", "no_recording"),
    ]


def test_compaction_merges_envelopes_into_one_file(spark, tmp_path):
    contents = {f"{city}.json": make_envelope(city) for city in "abc"}
    folder = write_files(
        tmp_path / "files", contents | {"cut.json": "{", "old.bak": "{}"}
    )
    files_df = ingest.compact_files(
        read_recordings(spark, folder), str(tmp_path / "lines")
    )
    (compacted,) = read_data_files(str(tmp_path / "lines")).values()
    assert sorted(
        map(json.loads, compacted.splitlines()), key=lambda envelope: envelope["city"]
    ) == list(contents.values())
    assert collect_sorted(files_df.filter("envelope IS NULL"), "file_name") == [
        "cut.json"
    ]


def test_replay_does_not_ignore_empty_or_hidden_files(spark, lake, tmp_path):
    folder = write_files(
        tmp_path / "with space",
        {"a.json": "", "_c.json": make_envelope("c"), ".d.json": make_envelope("d")},
    )
    ingest.ingest_replay(
        lake,
        registry(spark, "A", "_C", ".D"),
        read_recordings(spark, folder),
        Run.at(NOON),
    )
    assert collect_sorted(lake.bronze.read(), "city") == ["c", "d"]
    assert collect_sorted(lake.skipped.read(), "outcome", "detail") == [
        ("unreadable", "a.json is not one valid JSON object")
    ]


def test_skip_log_records_reason_for_each_entry(spark, lake):
    rate_limited = make_responses(1, 1, http_status=429, body="slow down")
    unreachable = make_responses(
        1, 2, http_status=None, body="ConnectionError('refused')"
    )
    timed_out = make_responses(1, 4, elapsed_ms=15_001, body="")
    source = make_logged_source(
        spark,
        rate_limited,
        make_responses(1, 1),
        unreachable,
        make_responses(1, 3)[:1],
        timed_out,
    )
    ingest.ingest_live(
        lake, registry(spark, *"abcd", None), source, make_hourly_runs(1)
    )
    assert collect_sorted(
        lake.skipped.read(), "entry_id", "endpoint", "error", "http_status", "detail"
    ) == [
        (1, "weather", "http_error", 429, "HTTP 429 after 80 ms: slow down"),
        (
            2,
            "weather",
            "connection",
            None,
            "no answer after 80 ms: ConnectionError('refused')",
        ),
        (3, "air_quality", "no_response", None, "no answer"),
        (4, "weather", "timeout", 200, "HTTP 200 after 15001 ms"),
        (5, None, None, None, "the registry entry lacks name"),
    ]


def test_retried_run_overwrites_only_its_own_skip_records(spark, lake):
    cities_df, (first_run, second_run) = registry(spark, "a"), make_hourly_runs(2)
    for runs in ([first_run, second_run], [first_run]):
        ingest.ingest_live(lake, cities_df, make_logged_source(spark), runs)
    assert collect_sorted(lake.skipped.read(), "run_id") == [1, 2]
    ingest.ingest_live(
        lake,
        cities_df,
        make_logged_source(spark, make_responses(1, 1), make_responses(2, 1)),
        [first_run, second_run],
    )
    assert lake.skipped.read().isEmpty()

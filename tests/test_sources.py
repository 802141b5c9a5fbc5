"""Tests for the city registry, API endpoints, and file and table storage."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.functions import get_json_object, raise_error

from airshed.schemas import SILVER
from airshed.sources import storage
from airshed.sources.api import ENDPOINTS, HttpSource, fetch_responses
from airshed.sources.csv_files import read_csv, write_csv
from airshed.sources.registry import (
    RegistryError,
    cast_to_registry,
    read_registry,
    slug,
)
from airshed.sources.runs import Run, explode_runs, in_order
from airshed.sources.tables import NULL_PARTITION, Table
from tests.comparison import assert_same_rows
from tests.samples import (
    NAN,
    NOON,
    TODAY,
    make_responses,
    evaluate_expression,
    make_df,
    make_hourly_runs,
    noon_plus,
    collect_sorted,
    make_logged_source,
    readings,
    registry,
    read_data_files,
)


def test_slug_changes_only_case_and_spaces(spark):
    assert evaluate_expression(spark, slug("x"), "string", ["São  Élo ", "", None]) == [
        "são__élo_",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "cities.yaml",
            "cities:\n  - name: Nord, Vik\n    country: NO\n    latitude: 1\n    longitude: 2.5\n",
        ),
        (
            "cities.csv",
            'entry_id,name,country,latitude,longitude\n1,"Nord, Vik",NO,1,2.5\n',
        ),
    ],
)
def test_read_registry_parses_yaml_and_csv(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert read_registry(spark, str(tmp_path / name)).collect() == [
        (1, "Nord, Vik", "NO", 1.0, 2.5)
    ]


def test_example_registry_is_complete(spark):
    registry_df = read_registry(
        spark, str(Path(__file__).parents[1] / "config" / "cities.yaml")
    )
    assert registry_df.dropna().count() == registry_df.count() > 0


def test_registry_with_missing_or_unknown_field_is_rejected(spark, tmp_path):
    with pytest.raises(
        RegistryError, match=r"missing \['country'\], unknown \['nation'\]"
    ):
        cast_to_registry(
            registry(spark, "Aldwick").withColumnRenamed("country", "nation")
        )
    (tmp_path / "cities.yaml").write_text("cities:\n  - name: Aldwick\n")
    with pytest.raises(RegistryError, match="entry 1"):
        read_registry(spark, str(tmp_path / "cities.yaml"))


def test_runs_are_sorted_by_timestamp_and_require_unique_ids():
    assert [
        run.run_id
        for run in in_order([Run(1, noon_plus(hours=1)), Run(3, NOON), Run(2, NOON)])
    ] == [2, 3, 1]
    assert Run.at(NOON).stamp == "2026-03-10T12:00:00.000000+00:00"
    with pytest.raises(ValueError, match="run_id"):
        in_order([Run(1, NOON), Run(1, noon_plus(hours=1))])


def test_fetch_uses_first_response_and_first_matching_error(spark):
    source = make_logged_source(
        spark,
        make_responses(1, 1, elapsed_ms=15000, http_status=399),
        make_responses(1, 2, elapsed_ms=15001, http_status=None),
        make_responses(1, 3, http_status=None, body=None),
        make_responses(1, 4, http_status=400, body="<html>"),
        make_responses(1, 5, body='{"current":'),
        make_responses(1, 5),
        make_responses(2, 6),
    )
    responses_df = fetch_responses(
        registry(spark, *"abcdef").select("*", explode_runs(make_hourly_runs(1))),
        source,
    )
    errors = [None, "timeout", "connection", "http_error", "bad_body", "no_response"]
    assert collect_sorted(responses_df, "entry_id", "weather.error") == list(
        enumerate(errors, 1)
    )
    assert collect_sorted(
        responses_df.filter("weather.payload IS NOT NULL"), "entry_id"
    ) == [1]


def test_http_requests_send_expected_query_params_and_fail_independently(spark):
    # Fake HTTP session that echoes the requested URL instead of calling the network.
    def open_session():
        def get(url, timeout):
            if "latitude=2.0" in url:
                raise ConnectionError("refused")
            return SimpleNamespace(
                status_code=503 if "latitude=3.0" in url else 200,
                text=f'{{"url": "{url}"}}',
            )

        return SimpleNamespace(get=get, close=lambda: None)

    responses_df = storage.stage(
        fetch_responses(registry(spark, *"abc"), HttpSource(2, open_session))
    )
    for endpoint in ENDPOINTS:
        errors = collect_sorted(responses_df, "entry_id", f"{endpoint.name}.error")
        assert errors == [(1, None), (2, "connection"), (3, "http_error")]
        url = collect_sorted(
            responses_df, get_json_object(f"{endpoint.name}.payload", "$.url")
        )[-1]
        assert url.startswith(f"{endpoint.url}?")
        assert parse_qs(urlsplit(url).query) == {
            "latitude": ["1.0"],
            "longitude": ["4.0"],
            "current": [",".join(endpoint.fields)],
            "timezone": ["UTC"],
        }


def test_csv_round_trip_preserves_strings_nulls_and_numbers(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        'say "x"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\\",
        "#1",
        "東京",
        "null",
    ]
    numbers = [None, 0.1, -1e-7, 1e11, NAN]
    df = make_df(
        spark,
        "city string, value double, flag boolean, day date",
        [
            (name, numbers[i % 5], (None, True, False)[i % 3], TODAY if i else None)
            for i, name in enumerate(names)
        ],
    )
    write_csv(df.limit(2), str(tmp_path))
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)

    exported_names = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            exported_names += [row["city"] for row in csv.DictReader(file)]
    assert sorted(exported_names) == sorted(name or "" for name in names)


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_supports_append_partition_replacement_and_overwrite(
    spark, tmp_path, file_format
):
    table = Table(spark, str(tmp_path / "table"), SILVER, "ingestion_date", file_format)
    assert table.read().collect() == []

    initial_df = readings(spark, {"city": "a"}, {"city": "b", "ingested_at": None})
    assert table.append(initial_df) == {"2026-03-10", NULL_PARTITION}
    assert_same_rows(table.read(), initial_df)
    assert collect_sorted(table.read([NULL_PARTITION]), "city") == ["b"]

    table.append(readings(spark, {"city": "c"}))
    assert collect_sorted(table.read(), "city") == ["a", "b", "c"]
    table.replace_partitions(table.read().filter("city = 'c'"))
    assert collect_sorted(table.read(), "city") == ["b", "c"]
    table.overwrite(readings(spark, {"city": "d"}))
    assert collect_sorted(table.read(), "city") == ["d"]
    table.overwrite(readings(spark))
    assert collect_sorted(table.read(), "city") == []


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.silver.append(readings(spark, {}))
    files_before = read_data_files(lake.silver.path)
    failing_df = storage.stage(readings(spark, {})).withColumn(
        "city", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        lake.silver.overwrite(failing_df)
    assert read_data_files(lake.silver.path) == files_before


def test_stage_writes_to_shared_checkpoint_directory(spark):
    files = storage.stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(storage.CHECKPOINT_SETTING) in file for file in files
    )


def test_stage_step_cleans_up_only_its_own_staging_directories(spark):
    checkpoint_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    input_df = storage.stage(spark.range(3))
    dirs_before = set(checkpoint_dir.iterdir())
    result_df = storage.stage_step(
        lambda: storage.stage_step(lambda: storage.stage(input_df)).union(input_df)
    )
    assert (
        dirs_before < set(checkpoint_dir.iterdir())
        and len(set(checkpoint_dir.iterdir()) - dirs_before) == 1
    )
    assert (input_df.count(), result_df.count()) == (3, 6)


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_work_folder(cluster_session)

"""End-to-end CLI tests using a synthetic city."""

import json
from pathlib import Path

import pytest

from airshed.cli import main
from airshed.plans.lake import Lake
from tests.samples import (
    NOON,
    make_responses,
    make_envelope,
    append_to_bronze,
    noon_plus,
    collect_sorted,
    make_logged_source,
    readings,
)

AT_NOON_ARG = f"--at={NOON.isoformat()}"


@pytest.fixture
def run(lake, tmp_path):
    """Return a function that runs a CLI command on the test lake. `{tmp}` in an argument expands to `tmp_path`."""
    (tmp_path / "cities.csv").write_text(
        "entry_id,name,country,latitude,longitude\n1,Aldwick,XA,1,4\n"
    )
    (tmp_path / "2026-03-10").mkdir()
    (tmp_path / "2026-03-10" / "aldwick.json").write_text(
        json.dumps(make_envelope(), indent=2)
    )

    def run_command(*args):
        return main(
            [
                *(arg.format(tmp=tmp_path) for arg in args),
                f"--lake={Path(lake.silver.path).parent}",
            ]
        )

    return run_command


def read_exported_csv(export_dir):
    return "".join(file.read_text() for file in export_dir.rglob("*.csv"))


def test_pipeline_stages_from_recordings_to_csv(run, tmp_path, capsys):
    assert (
        run(
            "ingest",
            AT_NOON_ARG,
            "--registry={tmp}/cities.csv",
            "--recordings={tmp}/2026-03-10",
        )
        == 0
    )
    assert run("load", "--drift=strict") == 0
    assert run("gate", AT_NOON_ARG) == 0
    assert run("publish", AT_NOON_ARG) == 0
    assert run("export", "--to={tmp}/export") == 0
    assert capsys.readouterr().out.count("Data quality report: PASS") == 2
    assert (
        "Aldwick,XA,2026-03-10,18.0,18.0,18.0,55.0,10.0,0.5,40.0,1,Good,false"
        in read_exported_csv(tmp_path / "export")
    )


def test_blocked_cycle_exits_with_error(spark, run, lake, tmp_path, capsys):
    make_logged_source(
        spark, make_responses(1, 1), make_responses(2, 1, 999.0)
    ).responses.write.parquet(str(tmp_path / "responses"))
    cycle_args = ["cycle", "--registry={tmp}/cities.csv", "--responses={tmp}/responses"]
    assert run(*cycle_args, "--run-id=1", AT_NOON_ARG) == 0
    assert run(*cycle_args, "--run-id=2", f"--at={noon_plus(hours=1).isoformat()}") == 1
    assert "[FAIL (blocking)] value_ranges" in capsys.readouterr().err
    assert collect_sorted(lake.gold.read(), "published_run_id") == [1]

    assert run("publish", "--valid-only", "--run-id=3") == 0
    assert collect_sorted(lake.gold.read(), "published_run_id", "reading_count") == [
        (3, 1)
    ]


def test_snapshot_applies_rules_from_file(run, tmp_path):
    (tmp_path / "rules.json").write_text('{"expected_min_rows": 2}')
    snapshot_args = [
        "snapshot",
        "--registry={tmp}/cities.csv",
        "--recordings={tmp}/2026-03-10",
        "--to={tmp}/export",
    ]
    assert run(*snapshot_args, "--rules={tmp}/rules.json") == 1
    assert not (tmp_path / "export").exists()
    assert run(*snapshot_args) == 0
    assert "Aldwick,XA,18.0" in read_exported_csv(tmp_path / "export")


def test_imported_archive_is_transformed_refreshed_and_rebuilt(run, lake):
    assert run("import-files", "--files={tmp}/*/*.json") == 0
    assert run("transform") == 0
    append_to_bronze(lake, make_envelope("Brackwater"))
    assert run("refresh") == 0
    assert run("rebuild", "--dates", "2026-03-10") == 0
    assert (
        collect_sorted(lake.gold.read(), "city")
        == collect_sorted(lake.silver.read(), "city")
        == ["Aldwick", "Brackwater"]
    )


def test_archive_is_transformed_in_place_but_rejected_as_bronze(run, lake):
    assert (
        run("transform", "--bronze={tmp}")
        == run("transform-archive", "--archive={tmp}/2026-03-10")
        == 1
    )
    assert (
        run("transform-archive", "--archive={tmp}")
        == run("compact", "--before=2026-04-01")
        == run("backfill")
        == 0
    )
    assert (
        collect_sorted(lake.gold.read(), "city")
        == collect_sorted(lake.silver.read(), "city")
        == ["Aldwick"]
    )


def test_publish_with_rejected_dates_exits_with_error_and_records_all_results(
    spark, run, lake, capsys
):
    lake.silver.append(
        readings(
            spark,
            {},
            *({"ingested_at": noon_plus(days=-n), "city": None} for n in range(1, 23)),
        )
    )
    assert run("publish", "--per-date", AT_NOON_ARG) == 1
    assert "22 of 23 dates were refused" in capsys.readouterr().err
    assert collect_sorted(lake.date_verdicts.read(), "published") == [False] * 22 + [
        True
    ]


def test_repair_and_quarantine_do_not_modify_source_lake(spark, run, lake, tmp_path):
    lake.silver.append(readings(spark, {}, {}, {"city": None}))
    assert (
        run("repair", "--new-lake={tmp}/repaired")
        == run("quarantine", "--new-lake={tmp}/sorted")
        == 0
    )
    repaired_lake, quarantine_lake = (
        Lake.at(spark, str(tmp_path / name)) for name in ("repaired", "sorted")
    )
    assert collect_sorted(repaired_lake.silver.read(), "city") == [None, "Aldwick"]
    assert collect_sorted(quarantine_lake.quarantine.read(), "reasons") == [
        "missing_city"
    ]
    assert lake.silver.read().count() == 3


def test_query_writes_result(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "quality_gate",
                f"--data={small_data}",
                f"--output={tmp_path}/result",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 5

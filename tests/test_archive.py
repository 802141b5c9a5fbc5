"""Tests for archives with one envelope per file. The corrupt files are synthetic."""

from datetime import date

import pytest

from airshed.plans import archive
from airshed.sources.recordings import read_recordings
from airshed.sources.storage import LayoutError
from tests.samples import TODAY, make_envelope, collect_sorted
from tests.test_ingest import landed, write_files

YESTERDAY = date(2026, 3, 9)


def test_import_partitions_by_directory_date_and_records_all_outcomes(
    spark, lake, tmp_path
):
    valid_files = {
        "2026-03-09/a.json": make_envelope("a"),
        "2026-03-10/_b.json": make_envelope("b"),
    }
    invalid_files = {
        "misc/c.json": make_envelope("c"),
        **{f"2026-03-10/cut{n}.json": "{" * n for n in range(25)},
    }
    archive_dir = write_files(tmp_path / "archive", valid_files | invalid_files)
    archive.import_files(lake, read_recordings(spark, f"{archive_dir}/*/*.json"))
    assert landed(lake) == list(valid_files.values())
    assert collect_sorted(lake.bronze.read(), "city", "run_date") == [
        ("a", YESTERDAY),
        ("b", TODAY),
    ]
    assert (
        collect_sorted(lake.files.read(), "outcome")
        == ["imported"] * 2 + ["undated"] + ["unreadable"] * 25
    )


def test_transform_assigns_first_matching_outcome_and_is_idempotent(lake, tmp_path):
    files = [
        (YESTERDAY, ".hidden.json", make_envelope("hidden"), "loaded", "hidden"),
        (YESTERDAY, "b.json", make_envelope("a", temperature=5.0), "repeated", None),
        (YESTERDAY, "empty.json", "", "unreadable", None),
        (TODAY, "UPPER.JSON", make_envelope("upper"), "ignored", None),
        (TODAY, "_warmer.json", make_envelope("a", temperature=6.0), "repeated", None),
        (TODAY, "a.json", make_envelope("a", temperature=5.0), "loaded", "a"),
        (
            TODAY,
            "none.json",
            make_envelope("a", temperature=None),
            "no_temperature",
            None,
        ),
    ]
    archive_dir = write_files(
        tmp_path / "archive",
        {f"{day}/{name}": content for day, name, content, *_ in files},
    )
    for _ in range(2):
        outcomes = collect_sorted(
            archive.transform_archive(lake, archive_dir),
            "run_date",
            "file_name",
            "outcome",
            "city",
        )
        assert outcomes == [(day, name, *expected) for day, name, _, *expected in files]
    assert collect_sorted(lake.files.read(), "run_date", "file_name", "outcome") == [
        row[:3] for row in outcomes
    ]
    assert collect_sorted(lake.gold.read(), "city", "avg_temp_c", "reading_count") == [
        ("a", 5.0, 1),
        ("hidden", 18.0, 1),
    ]


def test_archive_without_date_directories_raises_unless_empty(lake, tmp_path):
    (tmp_path / "archive").mkdir()
    assert archive.transform_archive(lake, str(tmp_path / "archive")).isEmpty()
    with pytest.raises(LayoutError):
        archive.transform_archive(
            lake, write_files(tmp_path / "archive", {"a.json": make_envelope()})
        )

"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airshed.plans.lake import Lake
from airshed.session import session_builder
from tests.datasets import write_empty_copy, write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "2g",
        # A small page size and young generation keep the JVM from allocating more memory than the test data needs.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m",
        # Without its native library, Hadoop spawns a process for every file it accesses, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("airshed-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_copy(data, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_copy(small_data, tmp_path_factory.mktemp("empty"))

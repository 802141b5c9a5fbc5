"""Hadoop file system helpers and staging storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# By default, a file stream ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Metadata and temporary files that Spark writers create alongside the data.
_METADATA_FILE_PATTERNS = ("_SUCCESS", "_temporary", ".spark-staging-*", ".*.crc")

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_folders: ContextVar[list[str]] = ContextVar("folders_of_step")


class LayoutError(ValueError):
    """Raised when a folder contains files that are not in the layout a job expects."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified Hadoop path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return file_system.globStatus(glob_path) or ()


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the folder entries that match a glob pattern. Return 0 if the folder does not exist."""
    return len(_glob(spark, folder, pattern))


def list_matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths of the folder entries that match a glob pattern."""
    return [entry.getPath().toString() for entry in _glob(spark, folder, pattern)]


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the folders that match a glob pattern."""
    file_system, glob_path = _resolve_hadoop_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(glob_path) or ()
        if entry.isDirectory()
    ]


def has_unexpected_entries(spark: SparkSession, folder: str, *patterns: str) -> bool:
    """Return whether a folder has entries that match none of the patterns, ignoring Spark metadata files."""
    expected = ",".join([*patterns, *_METADATA_FILE_PATTERNS])
    return count_matches(spark, folder, "*") > count_matches(
        spark, folder, f"{{{expected}}}"
    )


def validate_folder_contents(spark: SparkSession, folder: str, *patterns: str) -> None:
    """Raise `FileExistsError` if `folder` is a file or has unexpected entries, to avoid overwriting unrelated data."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if has_unexpected_entries(spark, folder, *patterns) or file_system.isFile(
        hadoop_path
    ):
        raise FileExistsError(
            f"{folder} is not just a folder of {', '.join(patterns)}, so it is not overwritten"
        )


@cache
def _local_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="airshed-")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_root()


def create_work_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the checkpoint folder. It is deleted when its step or the application ends."""
    path = f"{_shared_root(spark).rstrip('/')}/airshed-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _step_folders.get([]).append(path)
    return path


def _delete_work_folder(spark: SparkSession, work_folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, work_folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is only broadcast if it is actually small.
    """
    spark = rows.sparkSession
    path = create_work_folder(spark)
    rows.write.mode("append").parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = path
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the folders that `stage` created for these DataFrames. Unstaged DataFrames are ignored."""
    for df in dfs:
        if path := _staged_folders.pop(df, None):
            _delete_work_folder(df.sparkSession, path)


def stage_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Run `step` and stage its result, then delete the intermediate work folders it created."""
    work_folders: list[str] = []
    token = _step_folders.set(work_folders)
    try:
        df = step()
    finally:
        _step_folders.reset(token)
    staged_df = stage(df)
    for path in work_folders:
        _delete_work_folder(df.sparkSession, path)
    return staged_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame for the duration of a `with` block."""
    staged_df = stage(rows)
    try:
        yield staged_df
    finally:
        release_staged(staged_df)


class StagingTable:
    """An append-only temporary table. Its query plan is a single scan regardless of the number of parts."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_work_folder(spark)
        self.count = 0

    def add(self, rows: DataFrame) -> DataFrame:
        """Append `rows` as a new part and read that part back."""
        path = f"{self._folder}/{self.count}"
        rows.write.parquet(path)
        self._reader = self._spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.count += 1
        return self._reader.parquet(path)

    def read(self) -> DataFrame:
        """Read all parts. At least one must have been added."""
        return self._reader.parquet(self._folder)


def union_parts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, staging all but the last as they arrive to keep the query plan small."""
    dfs, staging_table = iter(dfs), None
    current_df = next(dfs)
    for next_df in dfs:
        staging_table = staging_table or StagingTable(current_df.sparkSession)
        staging_table.add(current_df)
        current_df = next_df
    return staging_table.read().union(current_df) if staging_table else current_df

"""List, read and copy large numbers of small files on the executors.

Spark's built-in file sources skip empty files and names starting with `_` or `.`. To include every file, tasks
use Arrow file systems, which support mounted folders, HDFS and the common object stores.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from airshed.functions.literals import literal_table

_FILES_PER_BATCH = 256
_COPIES_PER_TASK = 32


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def is_arrow_accessible(path: str) -> bool:
    """Return whether Arrow can find the path. Some schemes and credentials are only available to Hadoop."""
    try:
        file_system, arrow_path = resolve_arrow_path(path)
        return file_system.get_file_info(arrow_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def copy_files(
    spark: SparkSession, relative_paths: Sequence[str], source: str, target: str
) -> None:
    """Copy files from `source` to `target` on the same file system. Each file becomes visible only once complete."""
    (file_system, source), (_, target) = resolve_arrow_path(source), resolve_arrow_path(
        target
    )

    def copy_file(relative_path: str) -> None:
        parent_folder = f"{target}/{relative_path}".rpartition("/")[0]
        temp_path = f"{parent_folder}/.{uuid.uuid4().hex}"
        file_system.create_dir(parent_folder)
        file_system.copy_file(f"{source}/{relative_path}", temp_path)
        file_system.move(temp_path, f"{target}/{relative_path}")

    sc = spark.sparkContext
    num_tasks = max(
        sc.defaultParallelism, math.ceil(len(relative_paths) / _COPIES_PER_TASK)
    )
    sc.parallelize(relative_paths, min(num_tasks, len(relative_paths) or 1)).foreach(
        copy_file
    )


def read_small_files(
    spark: SparkSession, folders: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read files matching `pattern` as `folder`, `file_name` and `content`. Folders must share a file system."""
    file_system = resolve_arrow_path(folders[0])[0] if folders else None

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (row for batch in batches for row in batch.to_pylist()):
            entries = file_system.get_file_info(fs.FileSelector(folder["location"]))
            matches = [
                entry.base_name
                for entry in entries
                if entry.is_file and fnmatchcase(entry.base_name, pattern)
            ]
            if matches:
                yield pa.RecordBatch.from_pylist(
                    [{**folder, "file_name": name} for name in matches]
                )

    def read_content(file: dict) -> bytes:
        with file_system.open_input_stream(
            f"{file['location']}/{file['file_name']}", compression=None
        ) as stream:
            return stream.read()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_batch in pa.table(batch).to_batches(_FILES_PER_BATCH):
                contents = pa.array(
                    map(read_content, file_batch.to_pylist()), pa.binary()
                )
                yield file_batch.select(["folder", "file_name"]).append_column(
                    "content", contents
                )

    parallelism = spark.sparkContext.defaultParallelism
    folder_schema = "folder string, location string"
    records = (
        {"folder": folder, "location": resolve_arrow_path(folder)[1]}
        for folder in folders
    )
    return (
        literal_table(spark, records, folder_schema)
        .repartition(min(parallelism, len(folders) or 1))
        .mapInArrow(list_files, f"{folder_schema}, file_name string")
        .repartition(parallelism, "folder", "file_name")
        .mapInArrow(read_files, "folder string, file_name string, content binary")
        .selectExpr("folder", "file_name", "string(content) AS content")
    )

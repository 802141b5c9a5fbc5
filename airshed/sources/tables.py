"""File-based tables: folders of columnar files with a declared schema, partitioned by one column."""

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit
from pyspark.sql.types import StructType

from airshed.sources import storage
from airshed.sources.small_files import is_arrow_accessible, copy_files

# A partition's name is its value cast to a string. Spark uses this folder name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_name(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


def get_partition_names(df: DataFrame, column: str) -> set[str]:
    """Return the distinct partition names for `column`, collecting only one row per partition."""
    return {
        name
        for (name,) in df.select(column)
        .distinct()
        .select(_partition_name(col(column)))
        .collect()
    }


def shift_date_partitions(
    partitions: Collection[str], day_offsets: Iterable[int]
) -> set[str]:
    """Return the date partition names shifted by each of the given day offsets."""
    # Use NumPy because it supports dates beyond the year 9999, which is common in invalid timestamps.
    return {
        str(np.datetime64(name) + offset) if offset and name != NULL_PARTITION else name
        for offset in day_offsets
        for name in partitions
    }


@dataclass(frozen=True)
class Table:
    """A partitioned table that supports one writer at a time.

    Existing files are only modified after the new rows are fully computed, so a job failure or
    executor loss leaves the table unchanged. The final commit replaces one partition at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return storage.exists(self.spark, self.path)

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate for rows in the given partitions."""
        return _partition_name(col(self.partition_by)).isin(sorted(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others. A missing table reads as empty."""
        if partitions is None:
            folders = [self.path] if self.exists() else []
        else:
            folders = storage.list_matches(
                self.spark, self.path, f"{self.partition_by}={{{','.join(partitions)}}}"
            )
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(
            folders, self.format, self.schema, basePath=self.path
        ).select(self.schema.names)

    def files(self) -> DataFrame:
        """Return the data file count (`files`) and total size (`bytes`) per partition, without opening any file."""
        value = (
            col(self.partition_by)
            .cast(self.schema[self.partition_by].dataType)
            .alias(self.partition_by)
        )
        if storage.count_matches(self.spark, self.path, f"{self.partition_by}=*"):
            files_df = self.spark.read.load(self.path, "binaryFile")
        else:
            files_df = self.read([]).withColumn("length", lit(0))
        return files_df.groupBy(value).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def create(self, df: DataFrame, rebalance: bool = True) -> None:
        """Write a new table. Raise if the folder already exists.

        Data read directly from another partitioned table can skip `rebalance` to avoid a shuffle.
        """
        self._write(
            self._rebalanced(df) if rebalance else df.to(self.schema), "errorifexists"
        )

    def recreate(self, df: DataFrame) -> None:
        """Rewrite the table without a shuffle. The write is not atomic, and `df` must not read from this table."""
        storage.validate_folder_contents(
            self.spark, self.path, f"{self.partition_by}=*"
        )
        self._write(df.to(self.schema), "overwrite", overwriting="static")

    def append(self, df: DataFrame) -> set[str]:
        """Append rows without checking existing data, and return the names of the partitions written."""
        return self._write_and_list(df, "append")

    def replace_partitions(self, df: DataFrame) -> set[str]:
        """Overwrite the partitions present in `df` and return their names. `df` may read from this table."""
        return self._write_and_list(df, "overwrite")

    def replace_as_dealt(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` without rebalancing. Each task writes one file per partition."""
        self._write(df.to(self.schema), "overwrite")

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `partitions`."""
        for name in set(partitions) - self.replace_partitions(df):
            folder = f"{self.path}/{self.partition_by}={name}"
            if storage.exists(self.spark, folder):
                storage.validate_folder_contents(self.spark, folder, "part-*")
                self.read([]).drop(self.partition_by).write.save(
                    folder, self.format, "overwrite"
                )

    def replace_where(
        self, partitions: Collection[str], condition: Column, df: DataFrame
    ) -> None:
        """Replace rows matching `condition` in the given partitions with `df`. If none match, just append."""
        existing_df = self.read(partitions)
        if existing_df.filter(condition).isEmpty():
            self.append(df)
        else:
            self.replace(
                partitions, existing_df.filter(~condition).union(df.to(self.schema))
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Intended for derived tables, which can be rebuilt after a crash.

        Dynamic overwrite cannot drop partitions. In the rare case that an existing partition is absent
        from `df`, the table is rewritten with a static overwrite and is incomplete until that finishes.
        """
        written_partitions = self.replace_partitions(df)
        if storage.count_matches(self.spark, self.path, f"{self.partition_by}=*") > len(
            written_partitions
        ):
            with storage.staged(self.read(written_partitions)) as staged_df:
                self.recreate(staged_df)

    @property
    def spare(self) -> "Table":
        """The recovery table, nested in this table's folder and hidden from readers."""
        return replace(self, path=f"{self.path}/_spare")

    @contextmanager
    def safeguarded(
        self, df_or_partitions: DataFrame | Collection[str]
    ) -> Iterator[DataFrame]:
        """Save new rows or existing partitions to the recovery table, and yield the copy to write to this table.

        The recovery table is cleared only if the block succeeds.
        """
        if isinstance(df_or_partitions, DataFrame):
            self.spare.recreate(df_or_partitions)
        else:
            self._copy_to_spare(df_or_partitions)
        yield self.spare.read()
        self.clear_spare()

    def was_interrupted(self) -> bool:
        """Return whether the recovery table contains rows from a failed `safeguarded` block.

        Saved new rows are always complete. A partition backup may be partial, but only if this table is unmodified.
        """
        return (
            storage.exists(self.spark, f"{self.spare.path}/_SUCCESS")
            and not self.spare.read().isEmpty()
        )

    def clear_spare(self) -> None:
        """Truncate the recovery table. Call this only after its rows are committed to this table."""
        self.spare.recreate(self.read([]))

    def _copy_to_spare(self, partitions: Collection[str]) -> None:
        """Back up partitions by copying their files, falling back to a Spark write if Arrow cannot access them."""
        df = self.read(partitions)
        source, target = (
            storage.qualify_path(self.spark, table.path) for table in (self, self.spare)
        )
        if not is_arrow_accessible(source):
            self.spare.recreate(df)
            return
        if storage.has_unexpected_entries(self.spark, target):
            self.clear_spare()
        relative_paths = [
            file[file.rindex(f"/{self.partition_by}=") + 1 :]
            for file in map(unquote, df.inputFiles())
        ]
        copy_files(self.spark, relative_paths, source, target)
        storage.touch(self.spark, f"{target}/_SUCCESS")

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        # Rebalance to keep the file count per partition low and split skewed partitions across tasks.
        return df.to(self.schema).hint("rebalance", self.partition_by)

    def _write_and_list(self, df: DataFrame, mode: str) -> set[str]:
        observation = Observation()
        value = col(self.partition_by)
        metrics = collect_set(value).cast("array<string>").alias("names"), count_if(
            value.isNull()
        ).alias("nulls")
        self._write(self._rebalanced(df).observe(observation, *metrics), mode)
        return {
            *observation.get["names"],
            *([NULL_PARTITION] if observation.get["nulls"] else []),
        }

    def _write(self, df: DataFrame, mode: str, overwriting: str = "dynamic") -> None:
        writer = (
            df.write.format(self.format)
            .mode(mode)
            .option("partitionOverwriteMode", overwriting)
        )
        writer.partitionBy(self.partition_by).save(self.path)

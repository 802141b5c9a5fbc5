"""Idempotent sinks for writing micro-batches to tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.functions.literals import literal_table
from airshed.operators.keys import anti_join_on
from airshed.sources import storage
from airshed.sources.tables import Table, get_partition_names

# The partitions to overwrite and their complete new contents.
PartitionUpdate = tuple[Collection[str], DataFrame]


@dataclass(frozen=True)
class BatchStore:
    """Persists the output of the last two micro-batches so that a retry sees the same state as the first attempt."""

    spark: SparkSession
    folder: str

    def _slot(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id % 2}"

    def read(self, batch_id: int) -> DataFrame | None:
        """Return a batch's rows, or None if it stored no rows or the write did not complete."""
        batch_path = f"{self._slot(batch_id)}/batch_id={batch_id}"
        is_committed = all(
            storage.exists(self.spark, path)
            for path in (batch_path, f"{self._slot(batch_id)}/_SUCCESS")
        )
        return self.spark.read.parquet(batch_path) if is_committed else None

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's rows and read them back from storage."""
        batch_df = df.withColumn("batch_id", lit(batch_id))
        writer = batch_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._slot(batch_id), "overwrite", partitionBy="batch_id")
        return (
            self.spark.read.schema(batch_df.schema)
            .parquet(self._slot(batch_id))
            .drop("batch_id")
        )


def apply_partition_update(
    table: Table, batch_id: int, compute_update: Callable[[], PartitionUpdate]
) -> None:
    """Overwrite partitions with rows computed from the table's state after the previous batch.

    The rows are first written to a staging directory. If the job fails during the overwrite, the retry
    reads the staged rows instead of recomputing them from a partially updated table.
    """
    staging_store = BatchStore(table.spark, f"{table.path}-pending")
    staged_df = staging_store.read(batch_id)
    if staged_df is None:
        partitions, updated_df = compute_update()
        if not partitions:
            return
        # Add a placeholder row per partition, since the update may leave a partition empty.
        partitions_df = literal_table(
            table.spark, ({"name": name} for name in partitions), "name string"
        )
        partition_col = (
            col("name")
            .try_cast(table.schema[table.partition_by].dataType)
            .alias(table.partition_by)
        )
        data_df = updated_df.to(table.schema).withColumn("is_real", lit(True))
        staged_df = staging_store.write(
            batch_id,
            data_df.unionByName(
                partitions_df.select(partition_col), allowMissingColumns=True
            ),
        )
    else:
        partitions = get_partition_names(staged_df, table.partition_by)
    table.replace(partitions, staged_df.filter("is_real"))


def build_partition_update(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> PartitionUpdate:
    """Build the update that replaces `old_df` rows with `new_df` rows. Rows present in both are left unchanged."""
    columns = table.schema.names
    deletes_df = anti_join_on(old_df, new_df, columns)
    inserts_df = anti_join_on(new_df, old_df, columns)
    changed_partitions = get_partition_names(
        deletes_df.select(columns).union(inserts_df.select(columns)), table.partition_by
    )
    return changed_partitions, anti_join_on(
        table.read(changed_partitions), deletes_df, columns
    ).union(inserts_df.select(columns))


def append_and_refresh_summary(
    log_table: Table,
    batch_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    summary_table: Table,
    reach: Sequence[int] = (0,),
) -> None:
    """Append a batch to `log_table` and recompute the affected periods of `summary_table`.

    Both tables are partitioned by period number. `aggregate` must ignore duplicate log rows, and a period
    that once had a result must always have one. `reach` lists the periods a log row affects, as offsets
    from its own period. The log is append-only, so a retry repairs any partial update left by a failure.
    """
    affected_periods = {
        str(int(period) + offset)
        for period in log_table.append(batch_df)
        for offset in reach
    }
    if affected_periods:
        input_periods = {
            str(int(period) - offset) for period in affected_periods for offset in reach
        }
        summary_table.replace_partitions(
            aggregate(log_table.read(input_periods)).filter(
                summary_table.in_partitions(affected_periods)
            )
        )

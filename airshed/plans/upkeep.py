"""Maintenance jobs that rewrite Silver partitions in place without data loss: compaction and column backfill.

Silver may hold the only copy of a reading, and partition overwrites are not atomic. Rows are therefore first copied
to a backup table in Silver's directory, hidden from readers. A job that finds a leftover backup restores missing rows.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from airshed.functions.literals import literal_table
from airshed.functions.times import DAY, to_micros, period_number
from airshed.functions.values import all_finite, all_not_null
from airshed.operators.keys import join_on
from airshed.operators.refine import at_times_of, flatten
from airshed.schemas import READING_KEY, SILVER, extend_schema
from airshed.sources import storage
from airshed.sources.bronze import BronzeFolder
from airshed.sources.tables import Table, get_partition_names

TARGET_FILE_BYTES = 128 << 20


def _with_merged_schema(table: Table) -> Table:
    """Return the table with its schema extended by any undeclared columns found in its files."""
    if not storage.count_matches(table.spark, table.path, f"{table.partition_by}=*"):
        return table
    merged_schema = table.spark.read.load(
        table.path, table.format, mergeSchema=True
    ).schema
    extra_columns = {
        field.name: field.dataType
        for field in merged_schema
        if field.name not in table.schema.names
    }
    return replace(table, schema=extend_schema(table.schema, **extra_columns))


def _recover_table(silver: Table) -> Table:
    """Restore any rows lost in an interrupted rewrite and return Silver with its merged schema."""
    if silver.was_interrupted():
        backup = _with_merged_schema(silver.spare).read()
        existing = silver.read(get_partition_names(backup, silver.partition_by))
        missing = backup.select(SILVER.names).exceptAll(existing.select(SILVER.names))
        replace(silver, schema=backup.schema).append(
            join_on(missing, backup.dropDuplicates(SILVER.names), SILVER.names)
        )
        silver.clear_spare()
    return _with_merged_schema(silver)


def compact(
    silver: Table, cutoff_date: date, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions before `cutoff_date` into as few files as `target_bytes` allows, skipping compact ones.

    Returns one row per partition with `finished`, `files_before`, `bytes_before` and `files_after`.
    """
    silver, date_col = _recover_table(silver), silver.partition_by
    finished = coalesce(col(date_col) < cutoff_date, lit(False))
    stats = storage.stage(
        silver.files()
        .toDF(date_col, "files_before", "bytes_before")
        .withColumn("finished", finished)
    )
    to_compact = stats.withColumn("files", ceil(col("bytes_before") / target_bytes))
    to_compact = to_compact.filter(
        col("finished") & (col("files_before") > col("files"))
    )

    if dates := get_partition_names(to_compact, date_col):
        # Assign one task per output file. The unpartitioned window processes only one row per date.
        first_task = F.sum("files").over(Window.orderBy(date_col)) - col("files")
        tasks = to_compact.select(date_col, "files", first_task.alias("first_task"))
        task_id = (col("first_task") + pmod(xxhash64(*SILVER.names), "files")).cast(
            "int"
        )
        with silver.safeguarded(dates) as df:
            repartitioned = df.join(tasks, date_col).repartitionById(
                to_compact.agg(F.sum("files")).first()[0], task_id
            )
            silver.replace_as_dealt(
                repartitioned.sortWithinPartitions(date_col, "ingested_at", "city")
            )
    return join_on(
        stats,
        silver.files().select(date_col, col("files").alias("files_after")),
        [date_col],
    )


def _filter_by_epoch_days(df: DataFrame, days: list[int]) -> DataFrame:
    """Return the rows whose timestamp may fall on one of `days`, given as UTC days since the Unix epoch."""
    bounds = (
        {"at": day * to_micros(DAY) + offset}
        for day in days
        for offset in (0, to_micros(DAY) - 1)
    )
    bounds_df = literal_table(df.sparkSession, bounds, "at bigint").select(
        timestamp_micros("at").alias("ingested_at")
    )
    return at_times_of(df, bounds_df)


def backfill_weather_code(bronze: BronzeFolder, silver: Table) -> Table:
    """Backfill each Silver reading with the maximum weather code in Bronze for its city and timestamp.

    Only partitions with new or changed codes are rewritten. Returns Silver with `weather_code` as its last column,
    which reads as null in partitions that have never been backfilled.
    """
    silver = _recover_table(silver)
    if "weather_code" not in silver.schema.names:
        silver = replace(
            silver, schema=extend_schema(silver.schema, weather_code=DoubleType())
        )
    lines = flatten(bronze.read(), keep=["weather_raw.current.weather_code"])
    valid_lines = lines.filter(all_not_null(*READING_KEY) & all_finite("weather_code"))
    max_codes = valid_lines.groupBy(*READING_KEY).agg(
        F.max("weather_code").alias("code")
    )

    # Collect each step's days with an Observation to prune the next step's input without an extra scan.
    source_metrics = Observation()
    update_metrics = Observation()
    days = collect_set(period_number("ingested_at", DAY)).alias("days")
    with storage.staged(max_codes.observe(source_metrics, days)) as codes:
        matched = _filter_by_epoch_days(silver.read(), source_metrics.get["days"]).join(
            codes, list(READING_KEY)
        )
        updates = matched.filter("NOT weather_code <=> code").observe(
            update_metrics, days
        )
        if dates := get_partition_names(updates, silver.partition_by):
            with silver.safeguarded(dates) as df:
                joined = df.join(
                    _filter_by_epoch_days(codes, update_metrics.get["days"]),
                    list(READING_KEY),
                    "left",
                )
                silver.replace_partitions(
                    joined.withColumn("weather_code", coalesce("code", "weather_code"))
                )
    return silver

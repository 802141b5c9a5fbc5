"""Readers for a dataset: a folder of input tables, each stored as `<name>.parquet` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.storage import UNLIMITED_FILE_AGE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning it if it has too few partitions for the available cores.

    JSON compresses well, so a file too small to be split can still be expensive to parse.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table from the dataset as a file stream, oldest file first."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file stream source accepts a folder or a glob but not a single file, so pass the name as a glob.
    return reader.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(f"{data_dir}/{{{name}.parquet}}")

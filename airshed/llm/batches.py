"""Apply Python functions to Arrow batches of text in small chunks."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.arrays import run_starts

# Intermediate arrays are many times larger than the input text. At this size they still fit in the CPU cache.
CHUNK_BYTES = 1 << 19


class PortableBroadcast:
    """Broadcast an object from this package using cloudpickle. A plain broadcast would omit its class definition."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The broadcast object, deserialized once per task."""
        return cloudpickle.loads(self._pickled.value)


def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about `CHUNK_BYTES` of `text`, or one oversized text."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    for start, end in pairwise(
        [*run_starts(sizes.cumsum() // CHUNK_BYTES), len(batch)]
    ):
        yield batch.slice(start, end - start)


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each chunk of rows. The input must have a `text` column."""
    return map_batches(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in iter_chunks(batch)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: pa.Schema,
    **inputs: Column
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF. Only `inputs`, which must include `text`, are sent to Python.

    `func` takes a chunk of inputs and returns one tuple per row.
    """

    def compute_batch(values: pa.Array) -> pa.Array:
        result_batches = (
            rows_to_batch(func(chunk), schema)
            for chunk in iter_chunks(pa.RecordBatch.from_struct_array(values))
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in result_batches])

    input_struct = struct(*(column.alias(name) for name, column in inputs.items()))
    result_struct = arrow_udf(compute_batch, from_arrow_schema(schema))(input_struct)
    # Expand with a generator: a downstream filter would be pushed through a plain projection and re-evaluate the UDF.
    return df.select(df.drop(*schema.names)["*"], inline(array(result_struct)))

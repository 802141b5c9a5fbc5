"""A salted join for skewed keys.

Adaptive query execution splits a skewed partition only by byte size, only between map outputs, and only in some plans.
This module hashes join keys into a fixed number of slots and counts the rows in each. Oversized slots are split into
salt buckets, and the matching lookup rows are replicated to every bucket.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from airshed.functions.literals import literal_array
from airshed.operators.keys import join_on

# Caps the number of counts collected to the driver, regardless of key cardinality.
_SLOTS = 1 << 15

# Each salt bucket holds about 1 / _PARTS of all rows, so fewer than _PARTS slots are split.
_PARTS = 1 << 12


def _salt_count_for_key(
    df: DataFrame, keys: Sequence[str], min_part_rows: int
) -> Column:
    """Return an expression for the number of salt buckets assigned to a join key."""
    typed_keys = (col(key).try_cast(df.schema[key].dataType) for key in keys)
    slot = pmod(xxhash64(*typed_keys), lit(_SLOTS))
    slots, counts = (
        column.to_pylist() for column in df.groupBy(slot).count().toArrow().columns
    )
    target_rows = max(sum(counts) / _PARTS, min_part_rows)
    hot = (
        {"slot": slot_id, "parts": math.ceil(n / target_rows)}
        for slot_id, n in zip(slots, counts)
        if n > target_rows
    )
    return coalesce(
        try_element_at(
            map_from_entries(literal_array(hot, "slot long, parts int")), slot
        ),
        lit(1),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
    min_part_rows: int = 256,
) -> DataFrame:
    """Join like `join_on`, salting hot keys in `df` by a hash of `spread_by` to distribute them across tasks.

    `lookup` should have few rows per key. The keys of `df` are scanned once before the join, so `stage` it if it is
    expensive to compute. A row's salt depends only on its values, so task retries are deterministic.
    Keys with at most `min_part_rows` rows are not worth splitting; lower this threshold for very wide rows.
    """
    salt_count = _salt_count_for_key(df, keys, min_part_rows)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), salt_count))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return join_on(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")

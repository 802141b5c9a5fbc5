"""Bitmap pre-filter that keeps documents out of a shuffle when their ids cannot match the join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# The bitmap is capped at this many 64-bit words regardless of the number of ids, so it is always safe to broadcast.
_BITMAP_WORDS = 1 << 22


def split_by_id_bitmap(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `ids` and rows whose `doc_id` definitely is not.

    The bitmap is a single-hash Bloom filter. It saturates beyond a few hundred million ids, increasing false positives.
    """
    word_idx = pmod(
        shiftright(xxhash64(col("doc_id").cast("long")), 6), lit(_BITMAP_WORDS)
    )
    bit_mask = expr("shiftleft(1L, int(xxhash64(bigint(doc_id)) & 63))")
    bitmap = ids.groupBy(word_idx.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    is_set = (word_idx == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return docs.join(broadcast(bitmap), is_set, "left_semi"), docs.join(
        broadcast(bitmap), is_set, "left_anti"
    )

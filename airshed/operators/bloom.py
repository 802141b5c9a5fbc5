"""Pre-shuffle row filtering against a key set that may be too large to broadcast.

The set is encoded as a split block Bloom filter: each key hashes to one block and sets one bit in each of its words.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from airshed.functions.values import all_of

# 16 bits per key gives a false positive rate of about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32

# Cap the bit array at 64 MiB regardless of key count, so the filter is always safe to broadcast.
_MAX_BLOCKS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose 64-bit `hash_col` occurs in `keys_df`, plus some false positives, without shuffling `df`.

    `keys_df` is counted first, so `stage` it if it is costly to recompute. Above about 30 million keys the filter
    starts to saturate and the false positive rate rises, but there are never false negatives.
    """
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    block = pmod(xxhash64(hash_col), lit(num_blocks))
    masks = {
        f"_word_{word}": expr(
            f"shiftleft(1L, int(shiftright(`{hash_col}`, {6 * word}) & 63))"
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom_df = keys_df.groupBy(block.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    all_bits_set = all_of(
        col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
    )
    return df.join(
        broadcast(bloom_df), (block == col("_block")) & all_bits_set, "left_semi"
    )

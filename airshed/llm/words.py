"""ASCII whitespace tokenization for Spark columns and Arrow batches."""

from collections.abc import Iterable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim
from xxhash import xxh3_64_intdigest

from airshed.llm.arrays import splitmix64, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the result. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " "))


def _combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, token_hash: splitmix64(acc + token_hash), hashes, np.uint64(0)
    )


class TokenizedBatch:
    """Flattened tokens for a batch of texts. Text `i` occupies positions `bounds[i]:bounds[i + 1]`.

    `ids` holds the `vocabulary` index of the token at each position. Null texts have no tokens.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = (
            pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds: np.ndarray = np.concatenate([[0], self.counts.cumsum()])

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of the token at each position. Unlike token IDs, hashes are stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each position. Hashes of n-grams that cross a text boundary are invalid."""
        num_ngrams = max(len(self.ids) - n + 1, 0)
        return _combine_hashes(
            self.hashes[offset : offset + num_ngrams] for offset in range(n)
        )

    def grams_at(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Hash only the n-grams at `starts`. Equivalent to `grams(n)[starts]`, but cheaper for a few positions."""
        return _combine_hashes(self.hashes[starts + offset] for offset in range(n))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every n-gram contained in a single text."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.bounds[:-1], ngram_counts
        )

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode token spans into space-separated strings."""
        tokens = self.vocabulary.cast(pa.string()).take(
            self.ids[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]), tokens),
            " ",
        )

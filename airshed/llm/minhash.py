"""Word shingle sets and MinHash LSH banding, using one-permutation hashing with optimal densification.

Each shingle is hashed once (Li, Owen and Zhang, 2012): the hash range is split into bins, and each bin keeps its
minimum. An empty bin copies the first non-empty bin in its own probe sequence (Shrivastava, 2017), so two sets match
in any given bin with probability equal to their Jaccard similarity, however small the sets are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airshed.llm.arrays import splitmix64, run_starts
from airshed.llm.bands import required_band_count
from airshed.llm.words import TokenizedBatch

# Use the most rows per band for which a pair at the threshold still matches a band with at least this probability.
_BAND_MATCH_PROBABILITY = 0.25
_MAX_ROWS_PER_BAND = 16


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than `shingle_words` words yields a single shingle. A text with no words yields an empty set.
    """
    words = TokenizedBatch(pc.ascii_lower(texts))
    ngram_hashes = words.grams(shingle_words)
    for start, end in pairwise(words.bounds.tolist()):
        if start == end:
            yield np.empty(0, np.uint64)
        elif end - start < shingle_words:
            yield words.grams_at(np.array([start]), end - start)
        else:
            shingles = np.sort(ngram_hashes[start : end - shingle_words + 1])
            yield shingles[run_starts(shingles)]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters for a MinHash signature of `bands` * `rows` bins."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_probability: float) -> "Banding":
        """Choose a banding whose false negative rate for a pair at `threshold` is at most `miss_probability`."""
        rows = max(
            (
                n
                for n in range(1, _MAX_ROWS_PER_BAND + 1)
                if threshold**n >= _BAND_MATCH_PROBABILITY
            ),
            default=1,
        )
        return cls(required_band_count(threshold, rows, miss_probability), rows)

    @property
    def bins(self) -> int:
        """The signature length."""
        return self.bands * self.rows

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe table: entry [source, bin] is `rank * bins + source`, for the source's rank in that bin's probes."""
        hashes = splitmix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64)).reshape(
            self.bins, self.bins
        )
        np.fill_diagonal(hashes, 0)
        probe_ranks = hashes.argsort(axis=0).argsort(axis=0)
        return (probe_ranks * self.bins + np.arange(self.bins)[:, None]).astype(
            np.int32
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the densified MinHash signature of a sorted, non-empty shingle set."""
        bin_ids = (shingles >> 32) * np.uint64(self.bins) >> 32
        bin_starts = run_starts(bin_ids)
        filled_bins = bin_ids[bin_starts]
        min_hashes = np.empty(self.bins, np.uint64)
        min_hashes[filled_bins] = shingles[bin_starts]
        return min_hashes[self._probes[filled_bins].min(axis=0) % self.bins]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band for a sorted shingle set, or no buckets if the set is empty."""
        if not len(shingles):
            return np.empty(0, np.int64)
        positional_hashes = splitmix64(
            self.signature(shingles) + np.arange(self.bins, dtype=np.uint64)
        )
        return (
            positional_hashes.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
        )

"""Detect benchmark contamination using approximate string matching with a pigeonhole filter.

An item allowed k word insertions, deletions or substitutions is split into k + 1 segments. Since k edits cannot affect
every segment, each match contains at least one exactly. The text around each exact hit is then verified with Myers'
bit-parallel edit distance (1999). The filter has no false negatives, and the corpus is scanned without a shuffle.
"""

import math
import unicodedata
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from airshed.llm.arrays import concat_ranges, run_starts, runs
from airshed.llm.batches import PortableBroadcast, with_computed_columns
from airshed.llm.words import TokenizedBatch
from airshed.sources.storage import stage

# Bytes of benchmark text indexed and broadcast per block. Each additional block requires another pass over the corpus.
BLOCK_BYTES = 32 << 20

# Maximum number of words in a segment's lookup key. Keys of this length are selective enough.
_MAX_KEY_LENGTH = 8

# Thousands of items may share a common phrase, so hits are expanded in batches of about this size.
_HIT_BATCH_SIZE = 1 << 18

_NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N} ]+")
# Scripts written without spaces between words: Thai, Lao, kana and the CJK ideographs.
_UNSPACED_SCRIPT_PATTERN = regex.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")

_LEAK_TYPE = pa.struct(
    {
        "distance": pa.int32(),
        "item_id": pa.int64(),
        "item_words": pa.int32(),
        "end_word": pa.int64(),
    }
)
_LEAKS_SCHEMA = pa.schema({"leaks": pa.list_(_LEAK_TYPE), "contaminated": pa.bool_()})


def normalise(text: str | None) -> str:
    """Apply NFKC, case-fold and strip punctuation. In unspaced scripts, each character becomes a separate word."""
    normalised = _NON_WORD_PATTERN.sub(
        " ", unicodedata.normalize("NFKC", text or "").casefold()
    )
    return (
        normalised
        if normalised.isascii()
        else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", normalised)
    )


def _normalise_and_tokenise(texts: pa.Array | pa.ChunkedArray) -> TokenizedBatch:
    return TokenizedBatch(
        pa.array(map(normalise, texts.to_pylist()), pa.large_string())
    )


def find_closest_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and the first such span's end offset.

    Each column of the distance matrix is encoded as two bit masks: the rows with vertical deltas of +1 and of -1.
    """
    masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        best = min(best, (distance, end))
    return best


class _BenchmarkIndex:
    """Hash index over the segments of one block of benchmark items."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        tokens = _normalise_and_tokenise(items["text"])
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = tokens.hashes
        self.bounds = tokens.bounds
        self.sizes = tokens.counts
        self.budgets = np.where(
            self.sizes >= min_words, self.sizes * error_percent // 100, 0
        )

        n_segments = np.where(self.sizes > 0, self.budgets + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), n_segments)
        ordinals = concat_ranges(np.zeros_like(n_segments), n_segments)
        offsets, ends = (
            (ordinals + shift) * self.sizes[item_indices] // n_segments[item_indices]
            for shift in (0, 1)
        )
        lengths = np.minimum(ends - offsets, _MAX_KEY_LENGTH)
        self.key_lengths = np.unique(lengths).tolist()
        keys = np.empty(len(item_indices), np.uint64)
        for length in self.key_lengths:
            keys[lengths == length] = tokens.grams_at(
                (self.bounds[item_indices] + offsets)[lengths == length], length
            )

        order = np.argsort(keys)
        self.piece_items = item_indices[order]
        self.piece_offsets = offsets[order]
        self.first_piece, self.piece_count = runs(keys[order])
        self.keys = pd.Index(keys[order][self.first_piece])

    def _hits(self, tokens: TokenizedBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token positions and segment indices of exact key matches, in batches of bounded size."""
        for length in self.key_lengths:
            key_indices = self.keys.get_indexer(tokens.grams(length))
            hit_positions = np.flatnonzero(key_indices >= 0)
            batch_ids = (
                self.piece_count[key_indices[hit_positions]].cumsum() // _HIT_BATCH_SIZE
            )
            for positions in np.split(hit_positions, run_starts(batch_ids)[1:]):
                counts = self.piece_count[key_indices[positions]]
                yield np.repeat(positions, counts), concat_ranges(
                    self.first_piece[key_indices[positions]], counts
                )

    def _regions(
        self, tokens: TokenizedBatch, positions: np.ndarray, segments: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (document index, item index, start, end) for each merged candidate region around the hits."""
        doc_indices = np.searchsorted(tokens.bounds, positions, side="right") - 1
        alignments = np.stack(
            [
                doc_indices,
                self.piece_items[segments],
                positions - self.piece_offsets[segments],
            ]
        )
        doc_indices, items, aligned_starts = alignments[:, np.lexsort(alignments[::-1])]
        starts = np.maximum(
            aligned_starts - self.budgets[items], tokens.bounds[doc_indices]
        )
        ends = np.minimum(
            aligned_starts + self.sizes[items] + self.budgets[items],
            tokens.bounds[doc_indices + 1],
        )
        first_hits, hit_counts = runs(
            doc_indices, items, np.cumsum(starts > np.roll(ends, 1))
        )
        regions = (
            doc_indices[first_hits],
            items[first_hits],
            starts[first_hits],
            ends[first_hits + hit_counts - 1],
        )
        return zip(*(column.tolist() for column in regions))

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the closest match of every item found within that item's edit budget."""
        tokens = _normalise_and_tokenise(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for doc, item, start, end in chain.from_iterable(
            self._regions(tokens, *hits) for hits in self._hits(tokens)
        ):
            pattern = self.hashes[self.bounds[item] : self.bounds[item + 1]].tolist()
            region = tokens.hashes[start:end].tolist()
            # Each word missing from the region costs at least one edit. This lower bound prunes most false positives.
            if len(set(pattern).difference(region)) > self.budgets[item]:
                continue
            distance, match_end = find_closest_match(pattern, region)
            if distance <= self.budgets[item]:
                leak = (
                    distance,
                    self.item_ids[item],
                    len(pattern),
                    start + match_end - int(tokens.bounds[doc]),
                )
                best_matches[doc][item] = min(leak, best_matches[doc].get(item, leak))
        return [list(matches.values()) for matches in best_matches]


def _accumulate_leaks(
    index: PortableBroadcast, chunk: pa.RecordBatch
) -> Iterator[tuple]:
    previous_by_row = (
        chunk["known"].to_pylist()
        if "known" in chunk.column_names
        else [[]] * len(chunk)
    )
    for previous_leaks, new_leaks in zip(
        previous_by_row, index.value.leaks(chunk["text"])
    ):
        leaks = [*(tuple(leak.values()) for leak in previous_leaks), *new_leaks]
        yield sorted(
            leaks, key=lambda leak: [(field is None, field) for field in leak]
        ), bool(leaks)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    min_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each full `text` for benchmark items (`item_id`, `text`) and add `leaks` and `contaminated` columns.

    An item has leaked if a span of the normalised text is within `error_percent` word edits per 100 item words,
    rounded down. Each leak holds the edit `distance`, the `item_id`, the item's length (`item_words`) and the end
    offset of the first closest span (`end_word`). Leaks are sorted by distance, then by item.

    Items shorter than `min_words` words must match exactly, since near matches occur by chance. Single-word items are
    still searched for; only items with no words never match. Duplicate items count once. Null or empty texts have no
    leaks. Each row is processed independently, regardless of document id.
    """
    if not 0 <= error_percent < 100:
        raise ValueError(f"error_percent must be from 0 to 99, not {error_percent}")
    items_df = benchmark.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block_id in range(n_blocks):
        block = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        index = PortableBroadcast(
            docs.sparkSession, _BenchmarkIndex(block, error_percent, min_words)
        )
        # Materialise the rows between blocks so that only one index is in memory at a time.
        input_df, extra_cols = (
            (stage(docs), {"known": col("leaks")}) if block_id else (docs, {})
        )
        docs = with_computed_columns(
            input_df,
            partial(_accumulate_leaks, index),
            _LEAKS_SCHEMA,
            text=make_valid_utf8("text"),
            **extra_cols,
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20, min_words: int = 8
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated` and return the rest unchanged."""
    flagged_df = flag_contaminated(
        docs.select("text", struct("*").alias("row")),
        benchmark,
        error_percent,
        min_words,
    )
    return flagged_df.where(~col("contaminated")).select("row.*")

"""Per-shard passage deduplication: verify repeats, build an Aho-Corasick automaton, and find all occurrences.

A shard is a set of segments, each a sequence of words with its position in the corpus. The automaton uses one symbol
per word, which keeps it small and aligns every match to word boundaries.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from airshed.llm.arrays import run_starts, runs
from airshed.llm.words import TokenizedBatch

# Sort key for positions in the corpus, earliest first.
POSITION_KEY = ["doc_id", "variant", "start"]
SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)

# An automaton scans its root's children linearly, so many small automata are faster than one large one.
SHARD_BYTES = 1 << 17


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split segments sorted by `group` into shards of about `SHARD_BYTES`, keeping each group in one shard."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_starts(batch["group"].to_numpy())
        cumulative_bytes = pc.binary_length(batch["text"]).to_numpy().cumsum()
        shard_starts = group_starts[
            run_starts(cumulative_bytes[group_starts] // SHARD_BYTES)
        ]
        yield from (
            batch.slice(start, length)
            for start, length in zip(shard_starts, np.diff(shard_starts))
        )
        pending = [batch.slice(start) for start in shard_starts[-1:]]
    yield from pending


def _find_first_occurrences(
    words: TokenizedBatch, starts: np.ndarray, window: int
) -> np.ndarray:
    """For each window, return the position of the first window with exactly the same words."""
    ngrams = np.ascontiguousarray(sliding_window_view(words.ids, window)[starts])
    keys = pa.Array.from_buffers(
        pa.binary(ngrams.itemsize * window), len(starts), [None, pa.py_buffer(ngrams)]
    )
    # Dictionary codes are assigned in order of first appearance, so each new code raises the running maximum.
    codes = keys.dictionary_encode().indices.to_numpy()
    return starts[run_starts(np.maximum.accumulate(codes))][codes]


def _find_repeated_passages(
    words: TokenizedBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of passages that together cover each repeated window once, at its first occurrence.

    Passages are split wherever a duplicate starts or ends, so a window only repeats as part of its entire passage.
    """
    _, starts = words.windows(window)
    source_starts = _find_first_occurrences(words, starts, window)
    duplicate_starts = starts[source_starts != starts]
    source_starts = source_starts[source_starts != starts]
    run_offsets, lengths = runs(
        duplicate_starts - source_starts,
        duplicate_starts - np.arange(len(duplicate_starts)),
    )
    is_boundary = np.zeros(len(words.ids) + 1, bool)
    is_boundary[
        np.concatenate(
            [source_starts[run_offsets], source_starts[run_offsets] + lengths]
        )
    ] = True
    unique_source_starts = np.flatnonzero(np.bincount(source_starts))
    run_offsets, lengths = runs(is_boundary.cumsum()[unique_source_starts])
    return unique_source_starts[run_offsets], lengths + window - 1


def _find_passage_occurrences(
    words: TokenizedBatch, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end position and passage index of every occurrence of the passages."""
    symbols = (
        (words.ids + 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, (start, end) in enumerate(
        zip(starts.tolist(), (starts + lengths).tolist())
    ):
        automaton.add_word(symbols[start:end], index)
    automaton.make_automaton()
    inclusive_ends, passage_ids = np.array(list(automaton.iter(symbols))).T
    return inclusive_ends + 1, passage_ids


def later_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans for all but the first occurrence of each repeated passage. Segments must be sorted by `group`."""
    for shard in _split_into_shards(batches):
        shard = shard.sort_by([(name, "ascending") for name in POSITION_KEY])
        words = TokenizedBatch(shard["text"])
        source_starts, lengths = _find_repeated_passages(words, window)
        if not len(source_starts):
            continue
        ends, passage_ids = _find_passage_occurrences(words, source_starts, lengths)
        starts, source_starts = ends - lengths[passage_ids], source_starts[passage_ids]

        doc_ids, variants, offsets = (shard[name].to_numpy() for name in POSITION_KEY)
        word_to_segment = np.repeat(np.arange(len(shard)), words.counts)
        shifts = offsets - words.bounds[:-1]
        match_segments, source_segments = (
            word_to_segment[starts],
            word_to_segment[source_starts],
        )
        is_source = (doc_ids[match_segments] == doc_ids[source_segments]) & (
            variants[match_segments] == variants[source_segments]
        )
        is_source &= (
            starts + shifts[match_segments] == source_starts + shifts[source_segments]
        )
        is_duplicate = ~is_source & (word_to_segment[ends - 1] == match_segments)
        match_segments, starts, ends = (
            match_segments[is_duplicate],
            starts[is_duplicate],
            ends[is_duplicate],
        )

        # No passage contains another, so matches are sorted by both start and end, and mergeable spans are consecutive.
        run_offsets, run_lengths = runs(
            match_segments, np.cumsum(starts > np.roll(ends, 1))
        )
        match_segments = match_segments[run_offsets]
        span_bounds = (
            (bound + shifts[match_segments]).astype(np.int32)
            for bound in (starts[run_offsets], ends[run_offsets + run_lengths - 1])
        )
        yield pa.record_batch(
            [doc_ids[match_segments], variants[match_segments], *span_bounds],
            SPAN_SCHEMA,
        )

"""Exact substring deduplication across a corpus, using sharded Aho-Corasick automata.

The repeated passages of a corpus do not fit in a single automaton, and scanning the corpus against every shard would
be quadratic. Instead, text is partitioned by content and scanned only by the automaton that can match it:

1. A window's anchor (minimizer) is its word n-gram with the lowest hash. Identical windows have the same anchor, and
   adjacent windows usually share one, so counting anchors filters out most text at a fraction of the cost.
2. Each document is split into segments of consecutive windows with the same repeated anchor, which is the shard key.
3. Each shard verifies its repeated passages word for word, compiles them into an automaton, and scans its segments
   to locate every occurrence (see `automata`).

A hot anchor would skew its shard, so its segments are partitioned by their full text instead, and the windows of the
distinct segments are also partitioned individually. Identical texts are spread over salted groups, and the earliest
rows of those groups are compared with each other, so a passage with n occurrences adds about sqrt(n) rows to any shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.functions.values import evaluate_once
from airshed.llm import automata
from airshed.llm.arrays import runs
from airshed.llm.batches import map_batches, map_chunks, with_computed_columns
from airshed.llm.words import TokenizedBatch, word_count
from airshed.operators.keys import first_per_key
from airshed.operators.skew import salted_join
from airshed.sources.storage import stage, staged

# An anchor whose total weight exceeds this is treated as a hot key. The value does not affect results.
SKEW_THRESHOLD = 512
_MAX_SEGMENT_LENGTH = 1_024

# A hash collision only puts two anchors in the same shard, so 48 bits are enough.
_ANCHOR_MASK = (1 << 48) - 1

_ANCHOR_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "anchor": pa.int64(), "weight": pa.int64()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "text": pa.string(),
    }
    | {"anchor": pa.int64(), "total": pa.int64()}
)
_REMAINDER_SCHEMA = pa.schema(
    {"remainder": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def _sliding_window_reduce(
    ufunc: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    n_windows = max(len(values) - width + 1, 0)
    return reduce(
        ufunc, (values[offset : offset + n_windows] for offset in range(width))
    )


@dataclass(frozen=True)
class _AnchorSegmenter:
    """Computes window anchors and splits documents into segments for sharding."""

    window: int

    @property
    def anchor_words(self) -> int:
        """Anchor length in words. Longer anchors repeat less by chance; shorter ones cover more adjacent windows."""
        return max(self.window * 2 // 5, 1)

    @property
    def choices(self) -> int:
        """Number of candidate n-grams of length `anchor_words` in a window."""
        return self.window - self.anchor_words + 1

    def anchors(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return each n-gram that is the anchor of some window, with a `weight` of 1.

        A run of n identical anchors shares a segment, so it is collapsed into one row with weight ceil(sqrt(n)).
        """
        words = TokenizedBatch(chunk["text"])
        ngram_hashes = words.grams(self.anchor_words)
        _, starts = words.windows(self.window)
        # An n-gram is an anchor if its hash equals the largest minimum among the windows that contain it.
        minima = np.zeros(len(ngram_hashes) + self.choices - 1, np.uint64)
        minima[starts + self.choices - 1] = _sliding_window_reduce(
            np.minimum, ngram_hashes, self.choices
        )[starts]
        positions = np.flatnonzero(
            ngram_hashes == _sliding_window_reduce(np.maximum, minima, self.choices)
        )
        doc_idx = np.searchsorted(words.bounds, positions, side="right") - 1
        anchors = (ngram_hashes[positions] & _ANCHOR_MASK).view(np.int64)
        run_starts, lengths = runs(doc_idx, anchors)
        weights = np.ceil(np.sqrt(lengths)).astype(np.int64)
        return pa.record_batch(
            [chunk["doc_id"].take(doc_idx[run_starts]), anchors[run_starts], weights],
            _ANCHOR_SCHEMA,
        )

    def stretches(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return the segments formed by windows whose anchors are listed in `recurring`."""
        words = TokenizedBatch(chunk["text"])
        doc_idx, starts = words.windows(self.window)
        minima = _sliding_window_reduce(
            np.minimum, words.grams(self.anchor_words), self.choices
        )
        anchors = (minima[starts] & _ANCHOR_MASK).view(np.int64)

        recurring = chunk["recurring"].flatten()
        totals = (
            recurring.field("total")
            .take(pc.index_in(anchors, recurring.field("anchor")))
            .fill_null(0)
            .to_numpy()
        )
        doc_idx, starts, anchors, totals = (
            values[totals > 0] for values in (doc_idx, starts, anchors, totals)
        )

        offsets = starts - words.bounds[doc_idx]
        run_starts, lengths = runs(
            doc_idx,
            anchors,
            starts - np.arange(len(starts)),
            offsets // _MAX_SEGMENT_LENGTH,
        )
        columns = [
            chunk["doc_id"].take(doc_idx[run_starts]),
            chunk["variant"].take(doc_idx[run_starts]),
            offsets[run_starts].astype(np.int32),
            words.spell(starts[run_starts], lengths + self.window - 1),
            anchors[run_starts],
            totals[run_starts],
        ]
        return pa.record_batch(columns, _SEGMENT_SCHEMA)


def _variant_key() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash("text").alias("variant")


def _find_repeated_anchors(texts: DataFrame, segmenter: _AnchorSegmenter) -> DataFrame:
    """Collect each document's anchors that repeat in the corpus, with their `total` weight. Omit documents with none."""
    with staged(map_chunks(texts, segmenter.anchors, _ANCHOR_SCHEMA)) as anchors:
        totals = (
            anchors.groupBy("anchor")
            .agg(F.sum("weight").alias("total"))
            .filter(col("total") > 1)
        )
        recurring = salted_join(
            anchors.drop("weight"), totals, ["anchor"], spread_by=["doc_id"]
        )
        return stage(
            recurring.groupBy("doc_id").agg(
                collect_set(struct("anchor", "total")).alias("recurring")
            )
        )


def _salted_group_key() -> Column:
    """Return the group key for a hot anchor's segment: a hash of its text and one of about sqrt(`total`) salts."""
    return xxhash64("text", pmod(F.hash(*automata.POSITION_KEY), ceil(sqrt("total"))))


def _first_segment_per_group(hot_segments: DataFrame) -> DataFrame:
    """Return the earliest segment of each salted group, with `group` rekeyed by text alone."""
    earliest = first_per_key(
        hot_segments.withColumn("group", _salted_group_key()),
        ["group", "text", "total"],
        automata.POSITION_KEY,
    )
    return earliest.withColumn("group", xxhash64("text"))


def _split_into_distinct_windows(segments: DataFrame, window: int) -> DataFrame:
    """Explode each segment into one segment per distinct window, positioned at its first occurrence."""
    offsets = sequence(lit(1), size("words") - window + 1)
    return (
        segments.withColumn("words", split("text", " "))
        .withColumn(
            "windows",
            evaluate_once(
                transform(
                    offsets, lambda pos: array_join(F.slice("words", pos, window), " ")
                )
            ),
        )
        .withColumn("text", explode(array_distinct("windows")))
        .withColumn(
            "start",
            (col("start") + array_position("windows", col("text")) - 1).cast("int"),
        )
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 50, crowded_above: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the word spans [`start`, `end`) covered by windows that also occur earlier in the corpus.

    Spans for a `doc_id` may overlap. `variant` is a hash of the text they refer to.
    """
    if window < 2:
        raise ValueError(f"a window has at least two words, not {window}")
    segmenter = _AnchorSegmenter(window)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    recurring = _find_repeated_anchors(texts, segmenter)

    def build_segments(anchors: DataFrame) -> DataFrame:
        return map_chunks(
            texts.join(anchors, "doc_id").select("*", _variant_key()),
            segmenter.stretches,
            _SEGMENT_SCHEMA,
        )

    group_key = when(col("total") > crowded_above, _salted_group_key()).otherwise(
        col("anchor")
    )
    hot_anchors = recurring.withColumn(
        "recurring",
        F.filter("recurring", lambda anchor: anchor["total"] > crowded_above),
    )
    first_segments = _first_segment_per_group(
        build_segments(hot_anchors.filter(size("recurring") > 0))
    )
    windows = _split_into_distinct_windows(
        first_per_key(first_segments, ["text"], automata.POSITION_KEY), window
    )
    parts = [
        build_segments(recurring).withColumn("group", group_key),
        first_segments,
        windows.withColumn("group", _salted_group_key()),
        _first_segment_per_group(windows),
    ]
    segments = reduce(
        DataFrame.union,
        (part.select("group", *automata.POSITION_KEY, "text") for part in parts),
    )
    shards = segments.repartition("group").sortWithinPartitions("group")
    return map_batches(
        shards, partial(automata.later_occurrences, window), automata.SPAN_SCHEMA
    )


def _remove_spans(chunk: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each text with its variant's `spans` removed (null if it has none), plus total and removed word counts."""
    variants, span_starts, span_ends = (
        field.to_numpy() for field in chunk["spans"].flatten().flatten()
    )
    doc_idx = np.repeat(
        np.arange(len(chunk)), pc.list_value_length(chunk["spans"]).fill_null(0)
    )
    matches_variant = variants == chunk["variant"].to_numpy()[doc_idx]
    span_starts, span_ends = span_starts[matches_variant], span_ends[matches_variant]
    bounds = np.searchsorted(doc_idx[matches_variant], np.arange(len(chunk) + 1))
    for text, lo, hi in zip(
        chunk["text"].fill_null(b"").to_pylist(), bounds, bounds[1:]
    ):
        data = np.frombuffer(b" " + text, np.uint8)
        is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        n_words = len(word_starts)
        if lo == hi:
            yield None, n_words, 0
            continue
        opened, closed = (
            np.bincount(endpoints[lo:hi], minlength=n_words)
            for endpoints in (span_starts, span_ends)
        )
        is_removed = (opened[:n_words] - closed[:n_words]).cumsum() > 0
        # Removing a word also removes its trailing whitespace.
        keep_mask = np.repeat(
            np.append(True, ~is_removed),
            np.diff(word_starts, prepend=0, append=len(text)),
        )
        remainder = data[1:][keep_mask].tobytes()
        yield remainder.rstrip() if is_removed[-1] else remainder, n_words, int(
            is_removed.sum()
        )


def remove_repeats(
    docs: DataFrame, window: int = 50, crowded_above: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the text. Words are compared exactly, and matches are
    found in the original input, not the deduplicated output. Adds `n_words` (the original count) and `n_removed`.
    Retained text keeps its whitespace, and a text with no repeats, such as a null, empty or short one, is unchanged.

    Rows with the same id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash. Rows with a null id cannot be ordered, so they keep their text and do not affect other rows.
    """
    spans = find_repeated_spans(docs, window, crowded_above)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_set(struct("variant", "start", "end")).alias("spans")
    )

    # Temporarily rename passthrough columns by position to avoid name collisions.
    docs = docs.drop("n_words", "n_removed")
    temp_names = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    renamed = docs.toDF(*temp_names)

    with_spans = renamed.filter(col("doc_id").isNotNull()).join(
        spans_by_doc, "doc_id", "left"
    )
    inputs = {
        "text": col("text").cast("binary"),
        "variant": _variant_key(),
        "spans": col("spans"),
    }
    deduped = with_computed_columns(
        with_spans, _remove_spans, _REMAINDER_SCHEMA, **inputs
    )
    deduped = deduped.withColumn(
        "text", coalesce(col("remainder").cast("string"), "text")
    )
    null_id_docs = renamed.filter(col("doc_id").isNull()).select(
        "*", word_count(col("text")), lit(0)
    )
    return (
        deduped.select(*temp_names, "n_words", "n_removed")
        .union(null_id_docs)
        .toDF(*docs.columns, "n_words", "n_removed")
    )

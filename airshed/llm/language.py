"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's top character n-grams in descending frequency. Each document is assigned the language whose
profile has the smallest out-of-place distance to its own. N-grams are one to three characters of a lower-cased,
space-padded word, and are packed losslessly into one integer as three 21-bit code points.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from airshed.llm.arrays import concat_ranges
from airshed.llm.batches import (
    PortableBroadcast,
    iter_chunks,
    map_batches,
    with_computed_columns,
)
from airshed.operators.keys import first_per_key
from airshed.sources.storage import stage

UNDETERMINED = "und"

# Approximate number of ranked n-grams (16 bytes each) per broadcast block. Each additional block requires another pass.
NGRAMS_PER_BLOCK = 4_000_000

_NON_LETTER_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+")
_LETTER_PATTERN = regex.compile(r"\p{L}")
_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_CHARS_PER_BATCH = 1 << 19
_RANKING_SLICES = 32

_NGRAM_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "count": pa.int64()}
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

NgramCounts = tuple[np.ndarray, np.ndarray]


def _normalise_text(text: str | None) -> str:
    """Lower-case the text and replace all but letters and marks with spaces. Return "" if it has no letters."""
    return (
        _NON_LETTER_PATTERN.sub(" ", text.lower())
        if text and _LETTER_PATTERN.search(text)
        else ""
    )


def _merge_counts(partial_counts: Sequence[NgramCounts]) -> NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams(text: str) -> NgramCounts:
    """Return the distinct n-grams in ascending order and their counts."""
    padded, partial_counts = f" {text}  ", []
    for start in range(0, len(padded) - 2, _CHARS_PER_BATCH):
        segment = padded[start : start + _CHARS_PER_BATCH + 2]
        code_points = np.frombuffer(segment.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        first = code_points[:-2]
        second = code_points[1:-1]
        third = code_points[2:]
        bigrams = first << _CODE_POINT_BITS | second
        trigrams = bigrams << _CODE_POINT_BITS | third
        first_in_word = first != _SPACE
        second_in_word = second != _SPACE
        ngrams = np.concatenate(
            [
                first[first_in_word],
                bigrams[first_in_word | second_in_word],
                trigrams[second_in_word],
            ]
        )
        partial_counts.append(np.unique(ngrams, return_counts=True))
    return _merge_counts(partial_counts)


class LanguageProfiles(NamedTuple):
    """A table of `grams` per `lang` in descending frequency, and the `size` each profile was truncated to."""

    table: DataFrame
    size: int


class _ProfileIndex:
    """Inverted index from n-gram to per-language rank. An n-gram missing from a profile incurs a penalty of `size`."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int):
        self.languages = sorted(profiles)
        self.size = size
        lengths = np.array(
            [len(profiles[language]) for language in self.languages], np.int64
        )
        ngrams = np.concatenate(
            [
                np.empty(0, np.int64),
                *(profiles[language] for language in self.languages),
            ]
        )
        order = np.argsort(ngrams)
        self._grams = ngrams[order]
        self._owners = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
            order
        ]
        self._ranks = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)[
            order
        ]

    def nearest(self, text: str | None, document_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, defined as 1 - distance / maximum possible distance."""
        normalised = _normalise_text(text)
        if not normalised or not self.languages:
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(normalised)
        doc_profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_size, self.size)]
        ]
        match_starts = np.searchsorted(self._grams, doc_profile)
        match_counts = (
            np.searchsorted(self._grams, doc_profile, side="right") - match_starts
        )
        entries = concat_ranges(match_starts, match_counts)
        rank_distances = np.abs(
            self._ranks[entries] - np.repeat(np.arange(len(doc_profile)), match_counts)
        )
        similarities = np.bincount(
            self._owners[entries], self.size - rank_distances, len(self.languages)
        )
        best = similarities.argmax()
        return self.languages[best], float(
            similarities[best] / (self.size * len(doc_profile))
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_language = defaultdict(list)
        for chunk in iter_chunks(batch):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist()
            ):
                texts_by_language[language].append(_normalise_text(text))
            for language, texts in texts_by_language.items():
                counts_by_language[language].append(_count_ngrams(" ".join(texts)))
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = _merge_counts(partial_counts)
            yield pa.record_batch(
                [pa.repeat(language, len(ngrams)), ngrams, counts], _NGRAM_COUNTS_SCHEMA
            )


def learn_profiles(labelled_docs: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile for each `lang` from the `size` most frequent n-grams across all of its `text`.

    Rows with no label or no letters are ignored, and duplicate rows are counted every time. Frequency ties are broken
    by shorter n-gram first, then by lower code points.
    """
    examples_df = labelled_docs.filter(col("lang").isNotNull())
    examples_df = examples_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    counts_df = (
        map_batches(examples_df, _count_ngrams_by_language, _NGRAM_COUNTS_SCHEMA)
        .groupBy("lang", "gram")
        .agg((-F.sum("count")).alias("rarity"))
        .withColumn("slice", pmod(xxhash64("gram"), lit(_RANKING_SLICES)))
    )
    # Take the top n-grams per hash slice first to avoid skew: every language is ranked from a bounded number of rows.
    top_ngrams_df = first_per_key(
        counts_df, ["lang", "slice"], ["rarity", "gram"], size
    )
    ranked_ngrams = F.slice(
        sort_array(collect_list(struct("rarity", "gram"))), 1, size
    )["gram"]
    return LanguageProfiles(
        stage(top_ngrams_df.groupBy("lang").agg(ranked_ngrams.alias("grams"))), size
    )


def _iter_profile_indexes(
    profiles: LanguageProfiles, block_grams: int
) -> Iterator[_ProfileIndex]:
    """Yield one index per block of profiles. An empty index is yielded only if there are no profiles."""
    n_blocks = math.ceil(
        (profiles.table.agg(F.sum(F.size("grams"))).first()[0] or 1) / block_grams
    )
    for block_id in range(n_blocks):
        block = profiles.table.filter(
            pmod(xxhash64("lang"), lit(n_blocks)) == block_id
        ).toArrow()
        if len(block) or n_blocks == 1:
            ngrams = (row.values.to_numpy() for row in block["grams"])
            yield _ProfileIndex(
                dict(zip(block["lang"].to_pylist(), ngrams)), profiles.size
            )


def _predict(
    index: PortableBroadcast, document_size: int, chunk: pa.RecordBatch
) -> Iterator[tuple[str, float]]:
    """For each row, yield the higher-scoring of this block's prediction and the `best` from previous blocks."""
    for row in chunk.to_pylist():
        previous = [tuple(row["best"].values())] if "best" in row else []
        yield min(
            [index.value.nearest(row["text"], document_size), *previous],
            key=lambda pred: (-pred[1], pred[0]),
        )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_size: int = 300,
    block_grams: int = NGRAMS_PER_BLOCK,
) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), based on the `document_size` most frequent n-grams of the full `text`.

    Null texts and texts with no letters get `und` with score 0, as do all texts if there are no profiles. Ties go to
    the first language in code point order. Rows are scored independently with no shuffle, so duplicates score the same.
    """
    for block_id, index in enumerate(_iter_profile_indexes(profiles, block_grams)):
        predict = partial(
            _predict, PortableBroadcast(docs.sparkSession, index), document_size
        )
        # Materialise the rows between blocks so that only one index is in memory at a time.
        input_df, extra_cols = (
            (stage(docs), {"best": struct(*_PREDICTION_SCHEMA.names)})
            if block_id
            else (docs, {})
        )
        docs = with_computed_columns(
            input_df,
            predict,
            _PREDICTION_SCHEMA,
            text=make_valid_utf8("text"),
            **extra_cols,
        )
    return docs

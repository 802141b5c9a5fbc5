"""Quality filters based on word counts, repetition and compression ratio.

The compression ratio of prose falls in a range that depends mostly on its length. Text far below that range is
repetitive, and text far above it is noise or encoded data. Fixed-size chunks are also checked, because a document that
is half of each has a normal overall ratio. Documents are evaluated independently, so the job is a scan with no shuffle.

The default ranges suit any prose. `learn_ratio_thresholds` tightens their lower bounds for a specific corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from airshed.llm.batches import with_computed_columns
from airshed.llm.compression import RatioThresholds, compute_ratio_thresholds
from airshed.llm.words import TokenizedBatch

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 3
ZSTANDARD_LEVEL = 3

# (length in UTF-8 bytes, min ratio, max ratio) for prose, where the ratio is compressed size over uncompressed size.
# The ranges cover scripts with one to three bytes per character. Base64 exceeds them from 1 KiB upwards.
PROSE_RATIO_BANDS = (
    (64, 0.50, 1.30),
    (256, 0.36, 1.05),
    (1_024, 0.27, 0.77),
    (4_096, 0.21, 0.69),
    (16_384, 0.17, 0.62),
    (65_536, 0.14, 0.58),
)

_QUALITY_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "compression_ratio": pa.float64(),
        "odd_chunk_share": pa.float64(),
        "reason": pa.string(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Ratio bounds are interpolated between the lengths in `bands` on a log scale.

    The compression ratio of the full text must also reach the minimum that `floors` sets for its length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_RATIO_BANDS
    floors: RatioThresholds = RatioThresholds()
    chunk_bytes: int = 2_048
    max_odd_chunk_share: float = 0.4

    def limits(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given text sizes in bytes."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(lengths), min_ratios), np.interp(
            log_sizes, np.log(lengths), max_ratios
        )


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    doc_indices, starts = words.windows(REPEAT_WINDOW)
    is_repeated = pd.Index(
        words.grams(REPEAT_WINDOW)[starts] + doc_indices.astype(np.uint64)
    ).duplicated(keep=False)
    covered = np.zeros(len(words.ids), bool)
    covered[starts[is_repeated, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.bounds))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _iter_fixed_size_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield fixed-size chunks of a text longer than `size`. The last may overlap the previous one to stay full-size."""
    if len(text) > size:
        yield from (
            text[start : start + size] for start in range(0, len(text) - size, size)
        )
        yield text[-size:]


def _evaluate_quality(rules: QualityRules, chunk: pa.RecordBatch) -> Iterator[tuple]:
    compress = zstandard.ZstdCompressor(level=ZSTANDARD_LEVEL).compress
    texts = chunk["text"].fill_null("")
    words = TokenizedBatch(texts)
    chunk_min, chunk_max = rules.limits(rules.chunk_bytes)
    for text, n_chars, n_words, n_repeat_words, min_ratio, max_ratio in zip(
        texts.cast(pa.large_binary()).to_pylist(),
        pc.utf8_length(texts).to_pylist(),
        words.counts.tolist(),
        _count_repeated_words(words).tolist(),
        *rules.limits(pc.binary_length(texts).to_numpy()),
    ):
        ratio = len(compress(text)) / len(text) if text else None
        chunk_ratios = [
            len(compress(part)) / len(part)
            for part in _iter_fixed_size_chunks(text, rules.chunk_bytes)
        ]
        outlier_fraction = sum(
            not chunk_min <= r <= chunk_max for r in chunk_ratios
        ) / max(len(chunk_ratios), 1)
        violations = {
            "too_short": n_words < rules.min_words,
            "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
            "repetitive": ratio is not None
            and ratio < max(min_ratio, rules.floors.at(len(text), n_chars)),
            "incompressible": ratio is not None and ratio > max_ratio,
            "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
        }
        reason = next((rule for rule, failed in violations.items() if failed), None)
        yield (
            n_words,
            n_chars - _count_occurrences(text, WHITE_SPACE),
            _count_occurrences(text, SYMBOLS),
            _count_duplicate_lines(text),
            n_repeat_words,
            violations["too_short"] or violations["repeated_words"],
            reason is None,
            ratio,
            outlier_fraction,
            reason,
        )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail result for each document's full text.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (occurrences of `SYMBOLS`), `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words` (words covered by a repeated trigram).
    - `base_failed`: the text has too few words or too many repeated words.
    - `compression_ratio` of the full text, and `odd_chunk_share`, the fraction of chunks with an out-of-range ratio.
    - `kept`, and for rejected documents the first failed rule as `reason`.

    A null text is treated as empty: its counts are 0, its ratio is null, and it fails as too short. Duplicate rows get
    the same result, and a value exactly at a threshold passes.
    """
    return with_computed_columns(
        docs,
        partial(_evaluate_quality, rules),
        _QUALITY_RESULT_SCHEMA,
        text=col("text"),
    )


def learn_ratio_thresholds(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> RatioThresholds:
    """Run `compute_ratio_thresholds` on the texts that pass the rules. If none pass, the thresholds are empty.

    Rejected texts are excluded because they would set the baseline at any length where they outnumber prose.
    """
    return compute_ratio_thresholds(
        judge_quality(docs.select("text"), rules).where("kept")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged."""
    return (
        judge_quality(docs.select("text", struct("*").alias("row")), rules)
        .where("kept")
        .select("row.*")
    )

"""Licence detection using MinHash LSH over sliding windows, implemented with built-in DataFrame functions only.

A licence notice is a tiny part of its document, so their signatures would never match. Instead, the text is split into
short overlapping windows, and each template into segments that fit in one window. Windows and segments that share an
LSH bucket are candidates, verified by the fraction of the full template's shingles found near the window. All of this
runs during the corpus scan, and only verified matches are shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.llm.bands import required_band_count
from airshed.sources.storage import stage

# Approximate number of index entries (16 bytes each) per broadcast block. Each additional block requires another scan.
BLOCK_ENTRIES = 2_000_000


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters, with sizes in shingles. A match must contain `min_containment` of its template's shingles."""

    shingle_words: int = 3
    window: int = 12
    stride: int = 8
    min_containment: float = 0.85
    rows_per_band: int = 1
    miss_probability: float = 1e-4

    def __post_init__(self):
        if not (
            1 <= self.stride <= self.window
            and 0 < self.min_containment <= 1
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(f"no scan is possible with {self}")

    @property
    def piece(self) -> int:
        """Maximum segment length, in shingles, guaranteed to fit inside some window at any offset."""
        return self.window - self.stride + 1

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity of a matching template's best segment-window pair.

        If a template meets the containment threshold, so does some segment. The worst case is a one-shingle notice.
        """
        min_overlaps = {
            size: math.ceil(self.min_containment * size)
            for size in range(1, self.piece + 1)
        }
        return min(
            overlap / (self.window + size - overlap)
            for size, overlap in min_overlaps.items()
        )

    @property
    def bands(self) -> int:
        """Number of LSH bands that keeps the false negative rate at `least_similarity` within `miss_probability`."""
        return required_band_count(
            self.least_similarity, self.rows_per_band, self.miss_probability
        )


def _with_shingles(df: DataFrame, key_col: str, shingle_words: int) -> DataFrame:
    """Return `key_col` and the text's hashed `shingles` in order, ignoring case, punctuation and "licence" spelling."""
    normalised = replace(lower(coalesce("text", lit(""))), lit("licenc"), lit("licens"))
    words_df = df.select(
        key_col, regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0).alias("words")
    )
    first_words = F.slice(
        "words", 1, greatest(F.size("words") - shingle_words + 1, lit(0))
    )

    def hash_shingle(first_word: Column, index: Column) -> Column:
        return xxhash64(
            first_word,
            *(get("words", index + offset) for offset in range(1, shingle_words)),
        )

    return words_df.select(
        key_col, transform(first_words, hash_shingle).alias("shingles")
    )


def _with_lsh_buckets(
    df: DataFrame, width: int, stride: int, settings: ScanSettings
) -> DataFrame:
    """Return one row per band per window of `width` shingles, with the window's `start` and the band's `bucket`.

    Whole-stage codegen compiles both explodes into loops in one function, so these rows are never materialised.
    """
    last_index = F.size("shingles") - 1
    starts = when(last_index >= 0, sequence(lit(0), last_index, lit(stride)))
    shingle_cols = {
        f"member_{i}": get("shingles", least(col("start") + i, last_index))
        for i in range(width)
    }
    salts = array(*(xxhash64(lit(band)) for band in range(settings.bands)))
    banded_df = (
        df.withColumn("start", explode(starts))
        .withColumns(shingle_cols)
        .withColumn("salt", explode(salts))
    )

    def compute_minhash(band_row: int) -> Column:
        hashes = [
            xxhash64(col(name).bitwiseXOR(col("salt").bitwiseXOR(band_row)))
            for name in shingle_cols
        ]
        return least(*hashes) if width > 1 else hashes[0]

    bucket = xxhash64(*map(compute_minhash, range(settings.rows_per_band)))
    return banded_df.select(*df.columns, "start", bucket.alias("bucket"))


def _find_verified_matches(
    windows: DataFrame, templates: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Join windows to a bounded block of templates on LSH bucket, keeping candidates that meet `min_containment`."""
    index_df = (
        _with_lsh_buckets(templates, settings.piece, settings.piece, settings)
        .select("bucket", "template")
        .distinct()
    )
    template_shingles_df = templates.select(
        "template",
        "license",
        array_distinct("shingles").alias("wanted"),
        ceil(F.size("shingles") / settings.min_containment).cast("int").alias("reach"),
    )
    candidates_df = windows.join(broadcast(index_df), "bucket").join(
        broadcast(template_shingles_df), "template"
    )
    span_start = greatest(col("start") - col("reach"), lit(0))
    span_shingles = F.slice(
        "shingles",
        span_start + 1,
        col("start") + settings.window + col("reach") - span_start,
    )
    matched_shingles = array_intersect("wanted", span_shingles)
    containment = (F.size(matched_shingles) / F.size("wanted")).alias("containment")
    scored_df = candidates_df.select(
        "doc_id", "license", containment, matched_shingles.alias("held"), "start"
    )
    return scored_df.filter(col("containment") >= settings.min_containment)


def _keep_best_matches(matches: DataFrame) -> DataFrame:
    """Explode the matched shingles (`held`) and keep the highest-containment matches per document and shingle."""
    deduplicated_df = matches.groupBy("doc_id", "license", "containment", "held").agg(
        F.min("start").alias("start")
    )
    max_containment = F.max("containment").over(Window.partitionBy("doc_id", "held"))
    return (
        deduplicated_df.withColumn("held", explode("held"))
        .withColumn("best", max_containment)
        .filter("containment = best")
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    settings: ScanSettings = ScanSettings(),
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return one row per `doc_id` and `license` whose template `text` matches anywhere in the document's `text`.

    `containment` is the highest fraction of a template's shingles matched, and `near_word` is the start of the first
    matching window. Related licences have near-identical wording, so a match is dropped if higher-containment matches
    in the same document cover all of its shingles. Tied licences are all reported.

    Texts and templates that are null or shorter than one shingle never match, nor do templates with a null licence.
    Rows with the same id, including null, are treated as one document.
    """
    templates_df = _with_shingles(
        templates.filter(col("license").isNotNull()), "license", settings.shingle_words
    )
    templates_df = stage(
        templates_df.distinct().withColumn("template", xxhash64("license", "shingles"))
    )
    n_segments = (
        templates_df.agg(F.sum(ceil(F.size("shingles") / settings.piece))).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_segments * settings.bands / block_entries)
    blocks = (
        templates_df.filter(pmod("template", lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )

    doc_shingles_df = _with_shingles(docs, "doc_id", settings.shingle_words)
    windows_df = _with_lsh_buckets(
        doc_shingles_df, settings.window, settings.stride, settings
    )
    matches_df = reduce(
        DataFrame.union,
        (_find_verified_matches(windows_df, block, settings) for block in blocks),
    )
    return (
        _keep_best_matches(matches_df)
        .groupBy("doc_id", "license")
        .agg(
            F.max("containment").alias("containment"), F.min("start").alias("near_word")
        )
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Return one row per `doc_id` with a sorted, possibly empty array of the `licenses` from `find_licenses`.

    `license` is the match with the highest `containment`, with ties broken by name. Both are null if nothing matches.
    """
    matches_df = find_licenses(docs, templates, settings).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    sort_key = when(col("license").isNotNull(), struct(-col("containment"), "license"))
    return matches_df.groupBy("doc_id").agg(
        F.min(sort_key)["license"].alias("license"),
        F.max("containment").alias("containment"),
        sort_array(collect_list("license")).alias("licenses"),
    )

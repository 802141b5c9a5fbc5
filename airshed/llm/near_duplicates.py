"""Cluster near-duplicates: generate candidate edges with MinHash LSH and verify them on the full shingle sets.

1. Documents with identical shingle sets are reduced to one representative, so exact duplicates add no further work.
2. Each bucket connects its members to one centre, forming a star. This yields at most one edge per document and
   band, regardless of bucket size.
3. Each candidate edge is verified against the full shingle sets.
4. A member that does not match its centre may still match another member. The `strays` module finds those links.

Every join on a bucket, centre, component or set digest is salted, since one hot key may cover much of the corpus.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    min_by,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from airshed.llm.batches import rows_to_batch, map_chunks
from airshed.llm.minhash import Banding, compute_shingle_sets
from airshed.llm.sieve import split_by_id_bitmap
from airshed.llm.strays import TILE_MEMBERS, is_similar, link_unmatched_members
from airshed.operators.components import connected_components
from airshed.operators.keys import first_per_key
from airshed.operators.skew import salted_join
from airshed.sources.storage import stage

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
    }
    | {"buckets": pa.list_(pa.int64())}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "shingles": pa.list_(pa.int64())}
)


def _variant_key() -> Column:
    """Return a text hash used as a deterministic tie-breaker between rows that share an id."""
    return xxhash64("text").alias("variant")


def _build_sketch_batch(
    shingle_words: int, banding: Banding, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    rows = zip(
        chunk["doc_id"].to_pylist(),
        chunk["variant"].to_pylist(),
        compute_shingle_sets(chunk["text"], shingle_words),
    )
    return rows_to_batch(
        (
            (*key, len(shingles), xxh3_128_digest(shingles), banding.buckets(shingles))
            for *key, shingles in rows
        ),
        _SKETCH_SCHEMA,
    )


def _build_shingle_set_batch(
    shingle_words: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = (
        shingles.view(np.int64)
        for shingles in compute_shingle_sets(chunk["text"], shingle_words)
    )
    return rows_to_batch(
        zip(chunk["doc_id"].to_pylist(), shingle_sets), _SHINGLE_SET_SCHEMA
    )


def build_star_edges(sketches: DataFrame) -> DataFrame:
    """Build an edge from each bucket's `centre` to every other `member`, given each `doc_id` and its `buckets`.

    The centre is the member with the most collisions across all its buckets. It is the most representative text in
    its cluster, so few edges fail verification, and bands tend to pick the same centre, so few edges are distinct.
    """
    memberships = sketches.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").count().filter(col("count") > 1)
    n_collisions = F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    with_sizes = salted_join(
        memberships, bucket_sizes, ["bucket"], spread_by=["doc_id"]
    )
    members = stage(
        with_sizes.select("bucket", "doc_id", n_collisions.alias("company"))
    )
    centres = members.groupBy("bucket").agg(
        min_by("doc_id", struct(-col("company"), "doc_id")).alias("centre")
    )
    edges = salted_join(members, centres, ["bucket"], spread_by=["doc_id"]).filter(
        col("centre") != col("doc_id")
    )
    return edges.select("centre", col("doc_id").alias("member")).distinct()


def _verify_edges(
    edges: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Add to each edge the member's set `size`, the sets' symmetric `difference`, and whether they are `linked`."""
    candidate_ids = edges.select(
        explode(array("centre", "member")).alias("doc_id")
    ).distinct()
    texts, _ = split_by_id_bitmap(texts, candidate_ids)
    candidates = first_per_key(
        texts.join(candidate_ids, "doc_id", "left_semi"), ["doc_id"], ["variant"]
    )
    shingle_sets = stage(
        map_chunks(
            candidates,
            partial(_build_shingle_set_batch, shingle_words),
            _SHINGLE_SET_SCHEMA,
        )
    )
    members = edges.join(shingle_sets.toDF("member", "own"), "member")
    pairs = salted_join(
        members,
        shingle_sets.toDF("centre", "central"),
        ["centre"],
        spread_by=["member"],
    )
    compared = pairs.select(
        "centre",
        "member",
        size("own").cast("long").alias("size"),
        size("central").alias("central_size"),
        concat(array_except("own", "central"), array_except("central", "own")).alias(
            "difference"
        ),
    )
    is_linked = is_similar(
        threshold, col("size") + col("central_size"), size("difference").cast("long")
    )
    return compared.withColumn("linked", is_linked).drop("central_size")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Cluster near-duplicates and return one row per `doc_id` with its `n_shingles`, `component_id` and `kept` flag.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`. Each connected
    component is labelled with its smallest id, and that document is kept. Pairs below the threshold are never linked.
    The false negative rate is about `miss_probability` at the threshold and far lower above it.

    A text that is null or has no words has no shingles and is never linked. Rows that share an id count as one
    document, whose text is chosen deterministically. Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    banding = Banding.for_threshold(threshold, miss_probability)

    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text", _variant_key()
    )
    sketches = map_chunks(
        texts, partial(_build_sketch_batch, shingle_words, banding), _SKETCH_SCHEMA
    )
    sketches = stage(first_per_key(sketches, ["doc_id"], ["variant"]))
    non_empty = sketches.filter(col("n_shingles") > 0)

    candidate_edges = stage(
        build_star_edges(first_per_key(non_empty, ["digest"], ["doc_id"]))
    )
    checked_edges = stage(
        _verify_edges(candidate_edges, texts, shingle_words, exact_threshold)
    )
    matches = checked_edges.filter("linked").select(
        col("centre").alias("a"), col("member").alias("b")
    )
    components = stage(
        connected_components(
            matches.union(
                link_unmatched_members(checked_edges, exact_threshold, tile_members)
            )
        )
    )

    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    representatives = non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
    labels = representatives.join(
        salted_join(components, min_ids, ["component"], spread_by=["node"]),
        "node",
        "left",
    )
    component_id = coalesce("smallest", "node", "doc_id")
    return salted_join(
        sketches, labels, ["digest"], spread_by=["doc_id"], how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one unchanged row per document kept by `group_near_duplicates`, plus all rows with a null id."""
    dropped_ids = stage(
        group_near_duplicates(docs, shingle_words, threshold)
        .filter(~col("kept"))
        .select("doc_id")
    )
    rows = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", _variant_key(), struct("*").alias("row")
    )
    duplicate_ids = (
        rows.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    candidates, passthrough = split_by_id_bitmap(rows, dropped_ids.union(duplicate_ids))
    deduplicated = first_per_key(
        candidates.join(dropped_ids, "doc_id", "left_anti"), ["doc_id"], ["variant"]
    )
    return (
        deduplicated.union(passthrough)
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )

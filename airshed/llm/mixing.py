"""Mix sources to target weights with token-level precision, without splitting documents.

Each source's target is split into full passes and a remainder. A knapsack over the histogram of document sizes decides
how many documents of each size fill the remainder (see `budgets`), and a seeded hash selects which ones. A source with
n tokens has fewer than sqrt(2n) distinct sizes, so its histogram fits in one task regardless of its document count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airshed.llm.arrays import splitmix64
from airshed.llm.budgets import allocate_token_budget
from airshed.operators.keys import join_on
from airshed.operators.skew import salted_join
from airshed.sources.storage import stage

# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
_ROW_BITS = 33

# A (source, size) key is common if at least one in this many documents has it, so at most this many keys are common.
_COMMON_SIZES = 100_000


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, in code point order with the null source last."""
    sources = docs.select("source").distinct().orderBy(col("source").asc_nulls_last())
    indexed = stage(sources.withColumn("number", monotonically_increasing_id()))
    indexed = indexed.withColumn("part", shiftright("number", _ROW_BITS))
    n_prior = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        indexed.groupBy("part")
        .count()
        .select("part", (n_prior - shiftleft("part", _ROW_BITS)).alias("shift"))
    )
    index = ((col("number") + col("shift")) % len(weights)).cast("int")
    return join_on(indexed, offsets, ["part"]).select(
        "source", get(lit(list(weights)), index).alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Add each source's `target`: its share of the budget by `weight`, capped at `max_passes` * `source_size`.

    The excess from capped sources is redistributed among the others until no source exceeds its cap.
    """
    cap = max_passes * col("source_size")
    weight = col("weight")
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * tokens_per_weight >= cap
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, cap.cast("double"))
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_quotas(histogram: DataFrame, seed: int) -> DataFrame:
    """Add the number of full `passes` and of `extra` documents to sample for each (source, size)."""

    def allocate_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        doc_counts = group["count"].to_numpy()
        source_size = group["source_size"][0].as_py()
        target = round(group["target"][0].as_py())
        passes, remainder = divmod(target, source_size or 1)
        non_empty = sizes > 0
        extra = np.zeros_like(doc_counts)
        order = np.argsort(splitmix64((sizes[non_empty] + seed).view(np.uint64)))
        extra[non_empty] = allocate_token_budget(
            sizes[non_empty], doc_counts[non_empty], remainder, order
        )
        return group.append_column("passes", [passes * non_empty]).append_column(
            "extra", [extra]
        )

    schema = (
        StructType(histogram.schema.fields.copy())
        .add("passes", "long")
        .add("extra", "long")
    )
    return histogram.groupBy("source").applyInArrow(allocate_source_quotas, schema)


def _compute_sampling_cutoffs(doc_hashes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the slice that exhausts each quota (`last_slice`) and how many rows to sample from it (`in_last_slice`).

    The n documents of each (source, size) are hashed into sqrt(n) slices, so only one slice needs to be ranked.
    """
    sliced_quotas = quotas.withColumn("slices", ceil(sqrt("count"))).withColumnRenamed(
        "count", "documents"
    )
    last_slice = pmod("lot", "slices").alias("last_slice")
    joined = salted_join(
        doc_hashes, sliced_quotas, ["source", "size"], spread_by=["lot"]
    )
    slice_counts = joined.groupBy(*sliced_quotas.columns, last_slice).count()
    n_prior = F.sum("count").over(
        Window.partitionBy("source", "size").orderBy("last_slice")
    ) - col("count")
    remaining_quota = col("extra") - col("before")
    is_cutoff = ((remaining_quota > 0) | (col("before") == 0)) & (
        remaining_quota <= col("count")
    )
    return (
        slice_counts.withColumn("before", n_prior)
        .filter(is_cutoff)
        .withColumn("in_last_slice", remaining_quota)
    )


def _flag_sampled_rows(rows: DataFrame, cutoffs: DataFrame, n_rows: int) -> DataFrame:
    """Join each row to its cutoff and flag whether it is `chosen` as one of the extra documents.

    Broadcasting the cutoffs of common sizes resolves nearly all rows without a shuffle. Only rows with a rare size or
    in a last slice are shuffled, and neither case forms a large group.
    """
    keys = ["source", "size"]
    slice_id = pmod("lot", "slices")
    last_slice = col("last_slice")
    common = cutoffs.filter(col("documents") * _COMMON_SIZES >= n_rows)
    joined = join_on(rows, broadcast(common), keys, "left")
    is_resolved = (slice_id != last_slice).eqNullSafe(True)
    resolved = joined.filter(is_resolved).withColumn("chosen", slice_id < last_slice)

    rank = row_number().over(Window.partitionBy(*keys, slice_id).orderBy("lot"))
    is_chosen = (slice_id < last_slice) | (
        (slice_id == last_slice) & (rank <= col("in_last_slice"))
    )
    ranked = join_on(
        joined.filter(~is_resolved).select(rows.columns), cutoffs, keys
    ).withColumn("chosen", is_chosen)
    return resolved.union(ranked)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, given its `doc_id`, `source` and `size` in tokens.

    `weights` maps each `source` to a `weight`, and `budget` defaults to the total token count. Adds `source_size` and
    `target` per source, and `copies` (at most `max_passes`) and tokens `taken` per document. Copy counts within a
    source differ by at most one. Sampling depends on ids, sizes and the seed, never on row order or partitioning.

    Null or negative sizes become 0, and those documents are never sampled. A null source is treated like any other.
    Sources without a positive weight get no tokens, and multiple weights for one source are summed. Duplicate rows
    count as separate documents. If every source reaches its cap, the remaining budget is left unallocated.
    """
    docs = docs.withColumn("size", greatest(col("size").cast("long"), lit(0)))
    rows = docs.drop("source_size", "target", "copies", "taken").select(
        "source",
        "size",
        xxhash64(lit(seed), "doc_id").alias("lot"),
        struct("*").alias("row"),
    )
    doc_hashes = stage(rows.drop("row"))

    sizes = doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_sums = weights.groupBy("source").agg(
        F.sum(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    sources = stage(
        join_on(sizes, weight_sums, ["source"], "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = compute_source_targets(sources, budget, max_passes).drop("weight")
    histogram = join_on(
        doc_hashes.groupBy("source", "size").count(), targets, ["source"]
    )
    cutoffs = stage(
        _compute_sampling_cutoffs(doc_hashes, _compute_quotas(histogram, seed))
    )

    copies = col("passes") + col("chosen").cast("long")
    return _flag_sampled_rows(rows, cutoffs, doc_hashes.count()).select(
        "row.*",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def expand_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy, with a 1-based `copy` index."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )

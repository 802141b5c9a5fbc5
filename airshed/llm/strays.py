"""Exact recovery of the similarity edges that a star graph misses.

An unmatched member ("stray" in column names) falls below the similarity threshold with its star's centre. The
symmetric difference of two members equals that of their differences from the centre, so those short lists are enough
to compare an unmatched member with the others. A match requires a large overlap between the differences, which is
rare for independent edits of one text, so a count-based filter prunes nearly all members without generating pairs.
The rest are compared in tiles of bounded size, and each tile emits only enough edges to span its connected
components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from airshed.operators.skew import salted_join
from airshed.sources.storage import stage, staged

# Approximate number of members on each side of a tile. Tiles hold fewer when the difference lists are long.
TILE_MEMBERS = 256
_TILE_SHINGLES = 1 << 20
_COLUMN_BATCH_SIZE = 1 << 13


def _excess_difference(threshold: Fraction, size, diff_size):
    """Return the scaled excess of `diff_size` over the limit for sets of this total size. The excess is additive."""
    numerator, denominator = threshold.as_integer_ratio()
    return (denominator + numerator) * diff_size - (denominator - numerator) * size


def is_similar(threshold: Fraction, total_size, diff_size):
    """Check exactly whether two sets meet the Jaccard threshold. Accepts columns or arrays of 64-bit integers."""
    return _excess_difference(threshold, total_size, diff_size) <= 0


def _filter_candidate_spokes(spokes: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the spokes that could be an endpoint of an edge involving an unmatched member.

    Two members are similar if the overlap of their differences offsets their combined excess. If the rarest shared
    shingle is a member's n-th most frequent, the overlap is at most n, which bounds the other's excess (`allowance`).
    """
    spoke_key = ["centre", "member"]
    bucket_key = ["centre", "shingle"]
    is_unmatched = ~col("linked")
    excess = _excess_difference(
        threshold, col("size"), F.size("difference").cast("long")
    ).alias("excess")
    entries = spokes.select(*spoke_key, "linked", excess, "difference")
    entries = entries.select(
        *spoke_key, "linked", "excess", explode("difference").alias("shingle")
    )
    shingle_stats = entries.groupBy(bucket_key).agg(
        count("*").alias("holders"), bool_or(is_unmatched).alias("has_stray")
    )
    rank = (
        row_number()
        .over(Window.partitionBy(spoke_key).orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    allowance = _excess_difference(threshold, 0, 2 * rank) - col("excess")
    shared_entries = salted_join(
        entries,
        shingle_stats.filter("holders > 1 AND has_stray"),
        bucket_key,
        spread_by=["member"],
    )

    def aggregate_bounds(condition: Column) -> Column:
        min_excess = F.min(when(condition, col("excess"))).alias("excess")
        return struct(
            min_excess, F.max(when(condition, col("allowance"))).alias("allowance")
        )

    with staged(shared_entries.withColumn("allowance", allowance)) as ranked:
        bounds = ranked.groupBy(bucket_key).agg(
            aggregate_bounds(is_unmatched).alias("of_strays"),
            aggregate_bounds(lit(True)).alias("of_all"),
        )
        partner_bounds = when(is_unmatched, col("of_all")).otherwise(col("of_strays"))
        is_candidate = (partner_bounds["excess"] <= col("allowance")) & (
            col("excess") <= partner_bounds["allowance"]
        )
        candidates = salted_join(
            ranked, bounds, bucket_key, spread_by=["member"]
        ).filter(is_candidate)
        return stage(spokes.join(candidates, spoke_key, "left_semi"))


def _symmetric_difference_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the symmetric difference size for every pair of a left set and a right set."""
    entries = [
        (sets.value_parent_indices().to_numpy(), sets.flatten().to_numpy())
        for sets in (left, right)
    ]
    shared_values = np.intersect1d(entries[0][1], entries[1][1])
    diff_sizes = np.add.outer(
        left.value_lengths().to_numpy(),
        right.value_lengths().to_numpy(),
        dtype=np.int64,
    )
    for start in range(0, len(shared_values), _COLUMN_BATCH_SIZE):
        columns = shared_values[start : start + _COLUMN_BATCH_SIZE]
        indicators = [
            np.zeros((len(sets), len(columns)), np.float32) for sets in (left, right)
        ]
        for matrix, (row_idx, values) in zip(indicators, entries):
            col_idx = np.searchsorted(columns, values).clip(max=len(columns) - 1)
            found = columns[col_idx] == values
            matrix[row_idx[found], col_idx[found]] = 1
        diff_sizes -= 2 * (indicators[0] @ indicators[1].T).astype(np.int64)
    return diff_sizes


def _build_spanning_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Link each node of a bipartite graph to the smallest node id in its connected component."""
    unreachable = np.iinfo(np.int64).max
    left_labels, right_labels = left, right
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], unreachable).min(axis=0),
        )
        new_left_labels = np.minimum(
            left_labels, np.where(adjacency, right_labels, unreachable).min(axis=1)
        )
        if (new_left_labels == left_labels).all():
            nodes = np.concatenate([left, right])
            labels = np.concatenate([left_labels, right_labels])
            return pa.table({"a": labels[labels != nodes], "b": nodes[labels != nodes]})
        left_labels = new_left_labels


def _build_edges_by_tile(
    spokes: DataFrame, threshold: Fraction, tile_members: int
) -> DataFrame:
    def build_tile_edges(tile: pa.Table) -> pa.Table:
        is_unmatched = tile["as_stray"].to_numpy()
        unmatched = tile.filter(is_unmatched)
        members = tile.filter(~is_unmatched)
        if not len(unmatched) or not len(members):
            return pa.schema({"a": pa.int64(), "b": pa.int64()}).empty_table()
        diff_sizes = _symmetric_difference_sizes(
            unmatched["difference"].combine_chunks(),
            members["difference"].combine_chunks(),
        )
        adjacency = is_similar(
            threshold,
            np.add.outer(unmatched["size"].to_numpy(), members["size"].to_numpy()),
            diff_sizes,
        )
        return _build_spanning_edges(
            adjacency, unmatched["member"].to_numpy(), members["member"].to_numpy()
        )

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("member"), col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    is_unmatched = ~col("linked")
    tile_fraction = greatest(
        lit(1 / tile_members), F.size("difference") / _TILE_SHINGLES
    )
    grid_sizes = spokes.groupBy("centre").agg(
        ceil(F.sum(when(is_unmatched, tile_fraction))).alias("rows"),
        ceil(F.sum(tile_fraction)).alias("columns"),
        count("*").alias("members"),
    )
    candidates = salted_join(
        spokes,
        grid_sizes.filter("rows > 0 AND members > 1"),
        ["centre"],
        spread_by=["member"],
    )
    spoke_cols = ["centre", "member", "size", "difference"]
    unmatched = candidates.filter(is_unmatched).select(
        *spoke_cols, lit(True), assign_block("rows"), explode_blocks("columns")
    )
    members = candidates.select(
        *spoke_cols, lit(False), explode_blocks("rows"), assign_block("columns")
    )
    tiles = unmatched.union(members).toDF(*spoke_cols, "as_stray", "row", "column")
    return tiles.groupBy("centre", "row", "column").applyInArrow(
        build_tile_edges, "a bigint, b bigint"
    )


def link_unmatched_members(
    spokes: DataFrame, threshold: Fraction, tile_members: int = TILE_MEMBERS
) -> DataFrame:
    """Return edges (`a`, `b`) that put each unmatched member in one component with all similar members of its star.

    Each spoke has a `centre`, a `member`, the member's set `size`, their symmetric `difference`, and a `linked` flag.
    """
    return _build_edges_by_tile(
        _filter_candidate_spokes(spokes, threshold), threshold, tile_members
    )

"""Radius aggregation for spatial hotspots that are too dense for a pairwise join.

Places are grouped into hierarchical grid cells. A point within range of all places in a cell, or none of
them, is resolved once for the whole cell. Only points near the radius boundary are propagated to child
cells, until all are resolved. The result is exact, and run time is linear rather than quadratic for hotspots
that are small relative to the radius. Wider hotspots have more boundary points and cost more.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airshed.functions.geo import distance_km, spatial_cell_key, bounding_diameter_km
from airshed.operators.proximity import find_hotspot_places, pairs_within
from airshed.sources.storage import release_staged, stage

# A pairwise join is faster up to this many points per grid cell. Each place probes about four cells.
HOTSPOT_THRESHOLD = 12_000

_PARTS_PER_AXIS = 4

AggregateFn = Callable[[DataFrame, DataFrame, list[str]], DataFrame]
SearchFn = Callable[[DataFrame], DataFrame]


class Hotspots:
    """Routes places near dense point clusters to a cell-based search and all other places to a pairwise search."""

    def __init__(
        self,
        places: DataFrame,
        points: DataFrame,
        radius_km: float,
        sharing: Sequence[str],
        size: int,
    ):
        self._places = stage(
            find_hotspot_places(places, points, radius_km, sharing, size)
        )
        self._exist = not self._places.isEmpty()

    def search(
        self, places: DataFrame, pairwise_search: SearchFn, cell_search: SearchFn
    ) -> DataFrame:
        """Search a subset of the places, choosing each one's strategy by density. Both must return the same columns."""
        if not self._exist:
            return pairwise_search(places)
        dense, sparse = (
            places.join(self._places, self._places.columns, how)
            for how in ("left_semi", "left_anti")
        )
        return pairwise_search(sparse).unionByName(cell_search(stage(dense)))


def aggregate_within_radius(
    places: DataFrame,
    others: DataFrame,
    radius_km: float,
    sharing: Sequence[str],
    aggregate_fn: AggregateFn,
) -> DataFrame:
    """Like `pairs_within`, but return a few rows per place that summarize all `others` within the radius.

    `aggregate_fn(resolved, unresolved, keys)` reduces each cell's `resolved` rows to fewer rows with the same schema:
    `keys` plus the remaining columns of `others`. Any of the cell's `unresolved` rows may still be added later.
    """
    position = col("position")
    distance = col("distance_km")
    diameter = col("spread_km")
    keys = [*sharing, "clump"]
    columns = [
        *keys,
        *(name for name in others.columns if name not in (*sharing, "other")),
    ]

    def cell_key(level: int) -> Column:
        return spatial_cell_key(position, lit(radius_km), _PARTS_PER_AXIS**level)

    def build_cells(level: int) -> DataFrame:
        grouped = places.groupBy(
            *sharing,
            cell_key(level - 1).alias("parent"),
            cell_key(level).alias("clump"),
        )
        return stage(
            grouped.agg(
                F.min(position).alias("position"),
                bounding_diameter_km(position).alias("spread_km"),
            )
        )

    def propagate(df: DataFrame, child_cells: DataFrame) -> DataFrame:
        return df.withColumnRenamed("clump", "parent").join(
            child_cells, [*sharing, "parent"]
        )

    candidates = pairs_within(
        build_cells(1), others, radius_km * (1 + 1 / _PARTS_PER_AXIS), sharing
    )
    inherited, to_release = candidates.limit(0), []
    for level in count(1):
        in_range = (distance + diameter <= radius_km).alias("in_range")
        candidates = stage(
            candidates.filter(distance - diameter <= radius_km).select(
                *columns, "other", in_range
            )
        )
        unresolved = candidates.filter("NOT in_range").drop("in_range")
        resolved = (
            candidates.filter("in_range")
            .select(columns)
            .union(inherited.select(columns))
        )
        resolved = stage(aggregate_fn(resolved, unresolved, keys))
        release_staged(*to_release)
        if unresolved.isEmpty():
            release_staged(candidates)
            return (
                places.withColumn("clump", cell_key(level))
                .join(resolved, keys)
                .drop("clump")
            )
        child_cells = build_cells(level + 1)
        inherited = propagate(resolved, child_cells)
        to_release = [candidates, resolved, child_cells]
        candidates = propagate(unresolved, child_cells).withColumn(
            "distance_km", distance_km(position, col("other"))
        )

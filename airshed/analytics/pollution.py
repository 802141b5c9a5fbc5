"""Detect regional pollution events as connected components of polluted city-days adjacent in space and time.

Positions are bucketed into spatial cells (`patch`) small enough that all points in a cell are within
range of each other. A *block* is one cell on one date. The graph is built between blocks, so the
number of neighbours per block is bounded regardless of city density.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    unix_date,
)

from airshed.analytics.neighbours import (
    DATE_KEY,
    NEIGHBOURHOOD_RADIUS_KM,
    aggregate_daily_with_position,
)
from airshed.functions.exact import rounded_mean
from airshed.functions.geo import spatial_cell_key
from airshed.functions.signals import MODERATE_AQI_LIMIT
from airshed.functions.values import all_plausible
from airshed.operators.components import connected_components
from airshed.operators.crowds import (
    HOTSPOT_THRESHOLD,
    Hotspots,
    aggregate_within_radius,
)
from airshed.operators.keys import join_on
from airshed.operators.proximity import pairs_within
from airshed.schemas import CITY_DAY
from airshed.sources.storage import stage

_BLOCK_KEY = [*DATE_KEY, "patch"]


def _build_blocks(polluted_days: DataFrame) -> DataFrame:
    """Return one row per block with its `first` member, `size` and graph `node` ID.

    Blocks in the same cell on consecutive dates are always connected, so they share a node.
    """
    member = expr(
        "struct(ingestion_date AS event_date, city AS event_city, country AS event_country)"
    )
    streak_id = unix_date("ingestion_date") - row_number().over(
        Window.partitionBy("patch").orderBy("ingestion_date")
    )
    return (
        polluted_days.groupBy(_BLOCK_KEY)
        .agg(F.min(member).alias("first"), count("*").alias("size"))
        .withColumn("stay", streak_id)
        .withColumn("node", monotonically_increasing_id())
        .withColumn("node", F.min("node").over(Window.partitionBy("patch", "stay")))
    )


def _build_block_edges(
    polluted_days: DataFrame, blocks: DataFrame, radius_km: float, crowd: int
) -> DataFrame:
    """Return edges (`a`, `b`) between the nodes of blocks at most one day apart that have members within the radius."""
    sites = stage(
        polluted_days.select(*_BLOCK_KEY, "position")
        .distinct()
        .join(blocks.select(*_BLOCK_KEY, "node"), _BLOCK_KEY)
    )
    candidates = sites.selectExpr(*DATE_KEY, "position AS other", "node AS b")
    same_or_next_day = (
        "explode(array(ingestion_date, ingestion_date + 1)) AS ingestion_date"
    )
    query_sites = sites.selectExpr(same_or_next_day, "position", "node AS a")

    def search_sparse(query_sites: DataFrame) -> DataFrame:
        return pairs_within(query_sites, candidates, radius_km, DATE_KEY).select(
            "a", "b"
        )

    def search_dense(query_sites: DataFrame) -> DataFrame:
        return aggregate_within_radius(
            query_sites,
            candidates,
            radius_km,
            DATE_KEY,
            lambda in_range, *_: in_range.distinct(),
        ).select("a", "b")

    return Hotspots(query_sites, sites, radius_km, DATE_KEY, crowd).search(
        query_sites, search_sparse, search_dense
    )


def group_into_events(
    silver: DataFrame,
    radius_km: float = NEIGHBOURHOOD_RADIUS_KM,
    crowd: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Label each city-day whose mean AQI is worse than moderate with its event's first member, size and end date.

    Two such city-days are connected if they are at most one day and `radius_km` apart.
    """
    polluted_days = stage(
        aggregate_daily_with_position(
            silver.filter(all_plausible("us_aqi")), rounded_mean("us_aqi", 0)
        )
        .filter(col("value") > MODERATE_AQI_LIMIT)
        .select(
            *CITY_DAY,
            "position",
            spatial_cell_key(col("position"), lit(radius_km)).alias("patch")
        )
    )
    # Staging also materializes the node IDs, which are non-deterministic and could change on recomputation.
    blocks = stage(_build_blocks(polluted_days))
    components = connected_components(
        _build_block_edges(polluted_days, blocks, radius_km, crowd)
    )
    labelled_blocks = blocks.join(components, "node", "left").withColumn(
        "event", coalesce("component", "node")
    )
    events = labelled_blocks.groupBy("event").agg(
        F.min("first").alias("first"),
        F.sum("size").alias("event_size"),
        F.max("ingestion_date").alias("event_last_date"),
    )
    block_events = join_on(
        labelled_blocks.select(*_BLOCK_KEY, "event"), events, ["event"]
    )
    return polluted_days.join(block_events, _BLOCK_KEY).select(
        *CITY_DAY, "first.*", "event_size", "event_last_date"
    )

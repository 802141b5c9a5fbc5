"""Spatial outlier detection, imputation and interpolation of daily values using neighbouring cities.

A *site* is a (date, position) pair. Radius searches run per site, so co-located cities share one
search. In dense areas, nearby sites also share most of the search work; see `operators.crowds`.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from airshed.functions.geo import distance_km, max_latitude_delta, max_longitude_delta
from airshed.functions.values import plausible_or_null, all_plausible, all_not_null
from airshed.operators.crowds import (
    HOTSPOT_THRESHOLD,
    Hotspots,
    aggregate_within_radius,
)
from airshed.operators.keys import join_on
from airshed.operators.proximity import nearest, pairs_within
from airshed.operators.ranking import running_totals
from airshed.schemas import CITY_DAY, POSITION
from airshed.sources.storage import StagingTable, stage

NEIGHBOURHOOD_RADIUS_KM = 50.0
DATE_KEY = ["ingestion_date"]
SITE_KEY = [*DATE_KEY, "position"]

# SQL templates for the 1-based lower and upper median ranks among n - 1 sorted values, given a count n.
_MEDIAN_RANK_EXPRS = {"lower": "greatest({} div 2, 1)", "upper": "({} + 1) div 2"}


def aggregate_daily_with_position(silver: DataFrame, agg_expr: Column) -> DataFrame:
    """Return one row per city and date, with `agg_expr` as `value` and the minimum polled `position`."""
    return (
        silver.filter(all_not_null(*CITY_DAY) & all_plausible(*POSITION))
        .groupBy(*CITY_DAY)
        .agg(F.min(struct(*POSITION)).alias("position"), agg_expr.alias("value"))
    )


def _daily_mean_temperatures(silver: DataFrame) -> DataFrame:
    return aggregate_daily_with_position(
        silver.filter(all_plausible("temperature_c")), avg("temperature_c")
    )


def find_nearest_neighbours(
    registry: DataFrame, k: int = 5, max_distance_m: int = 100_000
) -> DataFrame:
    """Return each entry's `k` nearest neighbours within `max_distance_m`, ranked by distance in whole metres, then id."""
    points = registry.filter(all_plausible(*POSITION)).select(
        col("entry_id").alias("id"), struct(*POSITION).alias("position")
    )
    return nearest(points, k, max_distance_m).toDF(
        "entry_id", "neighbour_rank", "neighbour_id", "distance_m"
    )


def _compute_median_bounds(
    sites: DataFrame, others: DataFrame, radius_km: float
) -> DataFrame:
    """Return each site's count of `cities` in range and the values at and just after the `lower` and `upper` median ranks."""
    return (
        pairs_within(sites, others, radius_km, DATE_KEY)
        .groupBy(SITE_KEY)
        .agg(
            count("*").alias("cities"),
            sort_array(collect_list("value")).alias("in_order"),
        )
        .withColumns(
            {
                name: F.slice("in_order", expr(rank_expr.format("cities")), 2)
                for name, rank_expr in _MEDIAN_RANK_EXPRS.items()
            }
        )
        .drop("in_order")
    )


def _build_cumulative_histogram(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    histogram = value_counts.groupBy(*keys, "value").agg(
        F.sum("cities").alias("cities")
    )
    return running_totals(histogram, keys, "value", ["cities"])


def _prune_median_candidates(
    settled: DataFrame, undecided: DataFrame, keys: list[str]
) -> DataFrame:
    """Collapse values that cannot be the median into -inf and +inf bins, preserving only their counts."""
    rank_margin = coalesce("count", lit(0)) + 4
    value = (
        when(2 * col("cities_up_to") < col("cities_total") - rank_margin, -math.inf)
        .when(
            2 * (col("cities_up_to") - col("cities"))
            > col("cities_total") + rank_margin,
            math.inf,
        )
        .otherwise(col("value"))
    )
    return (
        join_on(
            _build_cumulative_histogram(settled, keys),
            undecided.groupBy(keys).count(),
            keys,
            "left",
        )
        .groupBy(*keys, value.alias("value"))
        .agg(F.sum("cities").alias("cities"))
    )


def _compute_dense_median_bounds(
    sites: DataFrame, others: DataFrame, radius_km: float
) -> DataFrame:
    """Compute `_compute_median_bounds` for hotspots, without an all-pairs join or collecting all values into one row."""

    def get_bounds_at_rank(rank_expr: str) -> Column:
        rank_offset = col("cities_up_to") - expr(rank_expr.format("cities_total"))
        return array(
            *(F.min(when(rank_offset >= offset, col("value"))) for offset in (0, 1))
        )

    neighbour_values = aggregate_within_radius(
        sites,
        others.withColumn("cities", lit(1)),
        radius_km,
        DATE_KEY,
        _prune_median_candidates,
    )
    median_bounds = (
        get_bounds_at_rank(rank_expr).alias(name)
        for name, rank_expr in _MEDIAN_RANK_EXPRS.items()
    )
    return (
        _build_cumulative_histogram(stage(neighbour_values), SITE_KEY)
        .groupBy(SITE_KEY)
        .agg(F.sum("cities").alias("cities"), *median_bounds)
    )


def compare_with_neighbours(
    silver: DataFrame,
    radius_km: float = NEIGHBOURHOOD_RADIUS_KM,
    tolerance_c: float = 5.0,
    min_neighbours: int = 3,
    crowd: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Flag a daily mean temperature as `suspect` if it is more than `tolerance_c` from its neighbours' exact median.

    Median bounds are computed once per site, including the site's own cities. Excluding one city shifts the
    median by at most one rank, so the adjacent values give the leave-one-out median for every city at the site.
    """
    city_days = stage(_daily_mean_temperatures(silver))
    sites = city_days.select(SITE_KEY).distinct()
    others = city_days.selectExpr(*DATE_KEY, "position AS other", "value")
    strategies = (
        partial(strategy, others=others, radius_km=radius_km)
        for strategy in (_compute_median_bounds, _compute_dense_median_bounds)
    )
    median_bounds = Hotspots(sites, city_days, radius_km, DATE_KEY, crowd).search(
        sites, *strategies
    )

    def get_leave_one_out_value(bound: str) -> Column:
        return when(get(bound, 0) < col("value"), get(bound, 0)).otherwise(
            get(bound, 1)
        )

    neighbour_count = col("cities") - 1
    median = when(
        neighbour_count >= min_neighbours,
        (get_leave_one_out_value("lower") + get_leave_one_out_value("upper")) / 2,
    )
    return join_on(city_days, median_bounds, SITE_KEY).select(
        *CITY_DAY,
        col("value").alias("mean_temp_c"),
        neighbour_count.alias("neighbour_count"),
        median.alias("neighbour_median_c"),
        (F.round(F.abs(col("value") - median), 6) > tolerance_c).alias("suspect"),
    )


def interpolate_grid(
    silver: DataFrame,
    radius_km: float = NEIGHBOURHOOD_RADIUS_KM,
    nodes_per_degree: int = 2,
) -> DataFrame:
    """Interpolate daily mean temperatures onto a latitude/longitude grid, weighted by inverse squared distance.

    Each city is exploded to the few grid nodes in range, which avoids a join. Distances are floored at 1 km.
    """
    position = col("position")
    radius = lit(radius_km)
    longitude_node_count = 360 * nodes_per_degree

    def explode_grid_indices(centre: Column, max_delta: Column) -> Column:
        first = ceil((centre - max_delta) * nodes_per_degree)
        last = least(
            floor((centre + max_delta) * nodes_per_degree),
            first + longitude_node_count - 1,
        )
        return explode(when(first <= last, sequence(first, last)))

    wrapped_east = (
        pmod(col("east") + longitude_node_count // 2, lit(longitude_node_count))
        - longitude_node_count // 2
    )
    node = struct(
        (col("north") / nodes_per_degree).alias("latitude"),
        (wrapped_east / nodes_per_degree).alias("longitude"),
    )
    weight = F.pow(greatest("distance_km", lit(1.0)), -2)
    return (
        _daily_mean_temperatures(silver)
        .withColumn(
            "north", explode_grid_indices(position.latitude, max_latitude_delta(radius))
        )
        .filter(F.abs("north") < 90 * nodes_per_degree)
        .withColumn(
            "east",
            explode_grid_indices(
                position.longitude, max_longitude_delta(position.latitude, radius)
            ),
        )
        .withColumn("node", node)
        .withColumn("distance_km", distance_km(position, col("node")))
        .filter(col("distance_km") <= radius)
        .groupBy(
            "ingestion_date",
            col("node.latitude").alias("node_latitude"),
            col("node.longitude").alias("node_longitude"),
        )
        .agg(
            count("*").alias("city_count"),
            (F.sum(weight * col("value")) / F.sum(weight)).alias("temperature_c"),
        )
    )


def _aggregate_aqi_totals(sources: DataFrame, keys: list[str]) -> DataFrame:
    return sources.groupBy(keys).agg(
        F.sum("aqi_sum").alias("aqi_sum"), F.sum("cities").alias("cities")
    )


def spread_aqi(
    silver: DataFrame,
    radius_km: float = NEIGHBOURHOOD_RADIUS_KM,
    crowd: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Impute missing daily AQI values by breadth-first propagation from the cities that have one.

    In each round, a city with no value takes the mean of its neighbours that already have one. Those can
    only be in the frontier (the previous round), so each round searches only the cells near it and stages
    only its own results. Any already filled site in range belongs to one of the last two rounds.
    """
    city_days = stage(
        aggregate_daily_with_position(silver, avg(plausible_or_null("us_aqi")))
    )
    missing_aqi = city_days.filter(col("value").isNull())
    target_sites = stage(missing_aqi.groupBy(SITE_KEY).agg(count("*").alias("lacking")))
    hotspots = Hotspots(target_sites, city_days, radius_km, DATE_KEY, crowd)

    def expand_frontier(frontier: DataFrame, unfilled: DataFrame) -> DataFrame:
        def search_sparse(query_sites: DataFrame) -> DataFrame:
            return _aggregate_aqi_totals(
                pairs_within(query_sites, frontier, radius_km, DATE_KEY),
                target_sites.columns,
            )

        def search_dense(query_sites: DataFrame) -> DataFrame:
            partial_totals = aggregate_within_radius(
                query_sites,
                frontier,
                radius_km,
                DATE_KEY,
                lambda settled, _, keys: _aggregate_aqi_totals(settled, keys),
            )
            return _aggregate_aqi_totals(partial_totals, target_sites.columns)

        return hotspots.search(unfilled, search_sparse, search_dense)

    frontier = city_days.filter(all_not_null("value")).selectExpr(
        *DATE_KEY, "position AS other", "value AS aqi_sum", "1L AS cities"
    )
    rounds, unfilled, previous_round = (
        StagingTable(silver.sparkSession),
        target_sites,
        target_sites.limit(0),
    )
    while not rounds.count or not frontier.isEmpty():
        fill_columns = {
            "filled_us_aqi": col("aqi_sum") / col("cities"),
            "fill_round": lit(rounds.count + 1),
        }
        current_round = rounds.add(
            expand_frontier(frontier, unfilled).withColumns(fill_columns)
        )
        frontier = current_round.selectExpr(
            *DATE_KEY,
            "position AS other",
            "filled_us_aqi * lacking AS aqi_sum",
            "lacking AS cities",
        )
        unfilled, previous_round = (
            target_sites.join(
                current_round.select(SITE_KEY).union(previous_round.select(SITE_KEY)),
                SITE_KEY,
                "left_anti",
            ),
            current_round,
        )
    filled = missing_aqi.join(rounds.read(), SITE_KEY, "left")
    return filled.selectExpr(
        *CITY_DAY, "filled_us_aqi", "fill_round", "cities AS source_count"
    )

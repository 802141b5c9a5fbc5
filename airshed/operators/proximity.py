"""Geospatial proximity joins, implemented as equi-joins on grid cells.

Callers first aggregate to one row per position, so a position shared by a million cities is still
a single point here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from airshed.functions.geo import (
    distance_km,
    max_latitude_delta,
    max_longitude_delta,
    spatial_cell_key,
)
from airshed.operators.keys import first_per_key, join_on
from airshed.sources.storage import stage

_METRE_KM = 0.001
_RADIUS_STEP = 8
_CELL_KEY = ["_band", "_column"]

# Target number of places per salt bucket within a grid cell.
_PLACES_PER_SALT = 128


def _columns_in_band(band: Column, band_height: Column) -> Column:
    # The grid divides the globe into latitude bands, and each band into roughly square cells.
    return greatest(
        floor(360 * cos(radians((band + 0.5) * band_height)) / band_height), lit(1)
    )


def _grid_column_index(longitude: Column) -> Column:
    return floor(longitude / 360 * col("_columns"))


def _assign_grid_cell(df: DataFrame, position: Column, radius_km: Column) -> DataFrame:
    band_height = 2 * max_latitude_delta(radius_km)
    return (
        df.withColumn("_band", floor(position.latitude / band_height))
        .withColumn("_columns", _columns_in_band(col("_band"), band_height))
        .withColumn(
            "_column", pmod(_grid_column_index(position.longitude), col("_columns"))
        )
        .drop("_columns")
    )


def _explode_neighbor_cells(
    df: DataFrame, position: Column, radius_km: Column
) -> DataFrame:
    dlat = max_latitude_delta(radius_km)
    dlon = max_longitude_delta(position.latitude, radius_km)
    height = 2 * dlat
    bands = sequence(
        floor((position.latitude - dlat) / height),
        floor((position.latitude + dlat) / height),
    )
    first_column = _grid_column_index(position.longitude - dlon)
    last_column = least(
        _grid_column_index(position.longitude + dlon),
        first_column + col("_columns") - 1,
    )
    return (
        df.withColumn("_band", explode(bands))
        .withColumn("_columns", _columns_in_band(col("_band"), height))
        .withColumn("_column", explode(sequence(first_column, last_column)))
        .withColumn("_column", pmod("_column", "_columns"))
        .drop("_columns")
    )


def pairs_within(
    places: DataFrame,
    others: DataFrame,
    radius_km: Column | float,
    sharing: Sequence[str] = (),
) -> DataFrame:
    """Join `places.position` to every `others.other` within `radius_km`, adding `distance_km`.

    `sharing` lists additional equi-join keys. Each place is matched against the roughly four grid cells
    that its search radius overlaps. Each cell is salted in proportion to the number of places that query it,
    which spreads dense cells across tasks. If `radius_km` is a column, it must depend only on `sharing`.
    """
    radius_km = lit(radius_km)
    position = col("position")
    other = col("other")
    keys = [*sharing, *_CELL_KEY]
    lookups = _explode_neighbor_cells(places, position, radius_km)
    salt_counts = lookups.groupBy(keys).agg(
        ceil(count("*") / _PLACES_PER_SALT).alias("_salts")
    )
    left = join_on(lookups, salt_counts, keys).withColumn(
        "_salt", pmod(xxhash64(position), "_salts")
    )
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    right = join_on(
        _assign_grid_cell(others, other, radius_km), salt_counts, keys
    ).withColumn("_salt", all_salts)
    # Use a sort-merge join: small inputs can produce a huge number of pairs, and a broadcast join
    # would limit parallelism to the few tasks that read the input.
    return (
        left.join(right.hint("merge"), [*keys, "_salt"])
        .withColumn("distance_km", distance_km(position, other))
        .filter(col("distance_km") <= radius_km)
        .drop(*_CELL_KEY, "_salts", "_salt")
    )


def find_hotspot_places(
    places: DataFrame,
    points: DataFrame,
    radius_km: float,
    sharing: Sequence[str],
    min_points: int,
) -> DataFrame:
    """Return the distinct places for which `pairs_within` would query a cell with at least `min_points` points."""
    radius = lit(radius_km)
    position = col("position")
    keys = [*sharing, *_CELL_KEY]
    dense_cells = (
        _assign_grid_cell(points, position, radius)
        .groupBy(keys)
        .count()
        .filter(col("count") >= min_points)
    )
    lookups = _explode_neighbor_cells(
        places.select(*sharing, position), position, radius
    )
    return join_on(lookups, dense_cells, keys, "left_semi").drop(*_CELL_KEY).distinct()


def _search_radii(sites: DataFrame, min_ids: int, max_km: float) -> DataFrame:
    """Return each site's `radius_km`: the diameter of its smallest cell with at least `min_ids` ids, or `max_km`."""
    diameters = [max_km / _RADIUS_STEP]
    while diameters[-1] > _METRE_KM * _RADIUS_STEP:
        diameters.append(diameters[-1] / _RADIUS_STEP)
    cells = sites.withColumn("radius_km", explode(lit(diameters))).withColumn(
        "patch", spatial_cell_key(col("position"), col("radius_km"))
    )
    dense = (
        cells.groupBy("radius_km", "patch")
        .agg(F.sum(size("ids")).alias("held"))
        .filter(col("held") >= min_ids)
    )
    return (
        join_on(cells, dense, ["radius_km", "patch"], "left_semi")
        .select("position", "radius_km")
        .union(sites.select("position", lit(max_km)))
        .groupBy("position")
        .agg(F.min("radius_km").alias("radius_km"))
    )


def nearest(points: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Find the `k` nearest neighbours of each point (`id`, `position`), ordered by distance in whole metres, then id.

    Returns `id`, `rank`, `other_id` and `distance_m`. The result is exact, but each point searches only
    a radius large enough to guarantee `k` neighbours, which avoids a cross join within dense clusters.
    """
    # Only the k + 1 lowest ids per position are needed: k neighbours, plus possibly the point itself.
    lowest_ids = first_per_key(points, ["position"], ["id"], k + 1)
    sites = stage(lowest_ids.groupBy("position").agg(collect_list("id").alias("ids")))
    site_radii = stage(_search_radii(sites, k + 1, max_distance_m * _METRE_KM))
    distinct_radii = site_radii.agg(collect_set("radius_km")).scalar()
    targets = sites.select(
        col("position").alias("other"), "ids", distinct_radii.alias("radii")
    ).withColumn("radius_km", explode("radii"))
    # Pad the radius by one metre to include points that tie with the farthest neighbour after rounding.
    candidates = (
        pairs_within(
            site_radii, targets, col("radius_km") + _METRE_KM, sharing=["radius_km"]
        )
        .select(
            "position",
            F.round(col("distance_km") * 1000).cast("long").alias("distance_m"),
            explode("ids").alias("other_id"),
        )
        .filter(col("distance_m") <= max_distance_m)
    )
    closest = (
        first_per_key(candidates, ["position"], ["distance_m", "other_id"], k + 1)
        .groupBy("position")
        .agg(
            sort_array(collect_list(struct("distance_m", "other_id"))).alias("closest")
        )
    )
    others = F.slice(
        F.filter("closest", lambda candidate: candidate.other_id != col("id")), 1, k
    )
    return (
        join_on(points, closest, ["position"])
        .select("id", posexplode(others).alias("index", "other"))
        .select(
            "id", (col("index") + 1).alias("rank"), "other.other_id", "other.distance_m"
        )
    )

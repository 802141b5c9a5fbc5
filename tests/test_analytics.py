"""Analytics edge cases absent from the regular data: dense clusters, neighbour chains, poles and data skew by city."""

import random

import pyarrow.parquet as pq
import pytest

from airshed.analytics.clipping import sigma_clip_temperatures
from airshed.analytics.neighbours import compare_with_neighbours, spread_aqi
from airshed.analytics.pollution import group_into_events
from airshed.queries import expected_sql
from airshed.queries.catalog import QUERIES
from airshed.sources.dataset import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import noon_plus, collect_sorted, readings


@pytest.fixture(scope="module")
def awkward_map(spark, tmp_path_factory):
    """Write a synthetic history with a chain across the date line, polar and dense clusters, and co-located cities."""
    rng = random.Random(9)
    chain = [(0.0, (177.0 + 0.4 * i + 180) % 360 - 180) for i in range(12)]
    polar = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(25)]
    dense = [(rng.gauss(30, 0.01), rng.gauss(30, 0.01)) for _ in range(60)]
    sparse = [(rng.uniform(29, 32), rng.uniform(29, 32)) for _ in range(60)]
    rows = [
        {
            "city": f"c{index}",
            "latitude": latitude,
            "longitude": longitude,
            "ingested_at": noon_plus(days=day),
            "temperature_c": float(rng.randrange(20)),
            "us_aqi": (
                (150.0 if day or index == 0 else None)
                if index < 12
                else rng.choice([None, 30.0, 120.0])
            ),
        }
        for index, (latitude, longitude) in enumerate(
            [*chain, *polar, *dense, *sparse, *[(30.2, 30.2)] * 80]
        )
        for day in (0, 1, 2, 4)
    ]
    data_dir = tmp_path_factory.mktemp("map")
    pq.write_table(
        readings(spark, *rows).toArrow(), data_dir / "silver_history.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["neighbour_check", "temperature_grid", "neighbour_aqi_fill", "pollution_events"],
)
def test_spatial_queries_match_reference_sql_on_edge_cases(spark, awkward_map, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_map), expected_sql(name), awkward_map
    )


@pytest.mark.parametrize(
    "analysis", [compare_with_neighbours, spread_aqi, group_into_events]
)
def test_dense_cluster_strategy_matches_pairwise_strategy(spark, awkward_map, analysis):
    without_chain_df = read_table(spark, awkward_map, "silver_history").filter(
        "latitude != 0"
    )
    assert_same_rows(analysis(without_chain_df, crowd=60), analysis(without_chain_df))


def test_multi_pass_clipping_matches_in_row_clipping(spark):
    rng = random.Random(10)
    values = [round(rng.uniform(5, 15), 1) for _ in range(200)] + [1e2, 1e4, 1e6]
    df = readings(
        spark, {"city": "single"}, *({"temperature_c": value} for value in values)
    )
    clipped_df = sigma_clip_temperatures(df)
    assert collect_sorted(clipped_df, "city", "discarded_count", "round_count") == [
        ("Aldwick", 3, 3),
        ("single", 0, 0),
    ]
    assert_same_rows(sigma_clip_temperatures(df, max_values_per_row=10), clipped_df)


@pytest.mark.parametrize("max_values_per_row", [1, 100])
def test_clipping_discards_values_whose_sum_would_overflow(spark, max_values_per_row):
    df = readings(
        spark, *({"temperature_c": value} for value in [9.0, 11.0] * 30 + [1e308] * 2)
    )
    clipped = collect_sorted(
        sigma_clip_temperatures(df, max_values_per_row),
        "discarded_count",
        "mean_c",
        "std_c",
        "round_count",
    )
    assert clipped == [(2, pytest.approx(10.0), pytest.approx(1.0), 1)]

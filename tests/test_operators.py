"""Tests for the generic operators against brute-force results, using inputs that trigger their skew handling."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from airshed.operators import bloom
from airshed.operators.components import connected_components
from airshed.operators.keys import join_on, flag_matching_keys, anti_join_on
from airshed.operators.proximity import nearest, pairs_within
from airshed.operators.ranking import rank_descending, running_totals
from airshed.operators.skew import salted_join
from airshed.operators.timeline import Timeline
from airshed.session import settings
from tests.samples import make_df, noon_plus, collect_sorted

POINTS_SCHEMA = "id bigint, position struct<latitude: double, longitude: double>"


def haversine_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point_a), map(math.radians, point_b)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


@pytest.fixture(scope="module")
def positions():
    """Point clusters at both poles and across the antimeridian, a dense cluster, and many duplicates of one point."""
    rng = random.Random(4)

    def sample_near(latitude, longitude, lat_spread, lon_spread):
        wrapped_lon = (
            longitude + rng.uniform(-lon_spread, lon_spread) + 180
        ) % 360 - 180
        return (
            max(-90.0, min(90.0, latitude + rng.uniform(-lat_spread, lat_spread))),
            wrapped_lon,
        )

    clusters = [
        (89.6, 0, 0.6, 180),
        (-89.6, 0, 0.6, 180),
        (68, 180, 1, 3),
        (0, 0, 2, 2),
        (0, 0, 1e-4, 1e-4),
    ]
    return (
        [sample_near(*cluster) for cluster in clusters for _ in range(40)]
        + [(0.01, 0.01)] * 60
        + [(40.0, 40.0)]
    )


def test_pairs_within_radius_are_returned_exactly_once(spark, positions):
    points_df = make_df(spark, POINTS_SCHEMA, enumerate(positions))
    pairs_df = pairs_within(points_df, points_df.toDF("other_id", "other"), 50.0)
    assert collect_sorted(pairs_df, "id", "other_id") == [
        (point_id, other_id)
        for point_id, point in enumerate(positions)
        for other_id, other_point in enumerate(positions)
        if haversine_km(point, other_point) <= 50
    ]


def test_nearest_neighbours_are_exact(spark, positions):
    expected = []
    for point_id, point in enumerate(positions):
        candidates = sorted(
            (round(haversine_km(point, other_point) * 1000), other_id)
            for other_id, other_point in enumerate(positions)
        )
        neighbours = [
            candidate
            for candidate in candidates
            if candidate[1] != point_id and candidate[0] <= 100_000
        ][:5]
        expected += [
            (point_id, rank, *neighbour) for rank, neighbour in enumerate(neighbours, 1)
        ]
    neighbours_df = nearest(
        make_df(spark, POINTS_SCHEMA, enumerate(positions)), 5, 100_000
    )
    assert (
        collect_sorted(neighbours_df, "id", "rank", "distance_m", "other_id")
        == expected
    )


@pytest.mark.parametrize("links_per_batch", ["7", "10000"])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, links_per_batch
):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-2, -1),
        (-1, -2),
        (5, 5),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        labelled_nodes = collect_sorted(
            connected_components(make_df(spark, "a bigint, b bigint", edges)),
            "component",
            "node",
        )
    components = {
        label: [node for _, node in members]
        for label, members in groupby(labelled_nodes, lambda pair: pair[0])
    }
    assert sorted(components.values()) == [
        [-2, -1],
        list(range(300)),
        list(range(1000, 1200)),
    ]
    assert all(label in members for label, members in components.items())


def test_running_totals_and_ranks_are_correct_across_range_buckets(spark):
    rng = random.Random(6)
    values = [
        -math.inf,
        -1e300,
        0.0,
        1e-9,
        1e300,
        math.inf,
        *(round(rng.gauss(20, 0.3), 2) for _ in range(60)),
    ]
    rows = [(rng.choice([None, "a"]), rng.choice(values)) for _ in range(400)]

    histogram_df = make_df(
        spark,
        "key string, value double, n bigint",
        [(*row, n) for row, n in Counter(rows).items()],
    )
    assert set(
        collect_sorted(
            running_totals(histogram_df, ["key"], "value", ["n"]),
            "key",
            "value",
            "n_up_to",
            "n_total",
        )
    ) == {
        (
            key,
            value,
            sum(k == key and v <= value for k, v in rows),
            sum(k == key for k, _ in rows),
        )
        for key, value in rows
    }
    ranked_df = rank_descending(
        make_df(spark, "key string, value double", rows), ["key"], "value", "rank"
    )
    assert Counter(collect_sorted(ranked_df, "key", "value", "rank")) == Counter(
        (key, value, 1 + sum(k == key and v > value for k, v in rows))
        for key, value in rows
    )


def test_joins_are_null_safe_and_flagging_does_not_duplicate_rows(spark):
    left_df = make_df(spark, "key string, n int", [(None, 1), ("a", 2), ("b", 3)])
    right_df = make_df(spark, "key string, m int", [(None, 10), ("a", 20), ("a", 21)])
    assert collect_sorted(anti_join_on(left_df, right_df, ["key"]), "n") == [3]
    assert collect_sorted(
        flag_matching_keys(left_df, right_df, ["key"], "known"), "n", "known"
    ) == [(1, True), (2, True), (3, False)]
    assert collect_sorted(join_on(left_df, right_df, ["key"], "left"), "n", "m") == [
        (1, 10),
        (2, 20),
        (2, 21),
        (3, None),
    ]


@pytest.fixture(scope="module", params=[3, 1000], ids=["crowded days", "whole days"])
def timeline_and_series(request, spark):
    rng = random.Random(7)
    rows = []
    values_by_key_time = defaultdict(list)
    for _ in range(600):
        step = rng.choice([rng.randrange(200), 77])
        value = rng.choice([None, None, step // 40, step // 40, step // 40, 9])
        rows.append((rng.choice("aaab"), noon_plus(minutes=40 * step), value))
        values_by_key_time[rows[-1][:2]].append(value)
    series = defaultdict(list)
    for (key, timestamp), values in sorted(values_by_key_time.items()):
        series[key].append(
            (
                timestamp,
                min((value for value in values if value is not None), default=None),
            )
        )
    input_df = make_df(
        spark,
        "key string, time timestamp, x int",
        [*rows, (None, noon_plus(), 1), ("a", None, 1)],
    )

    def make_timeline(drop_nulls):
        points_df = input_df.filter("x IS NOT NULL") if drop_nulls else input_df
        return Timeline.of(
            points_df, col("x"), ["key"], "time", rows_per_slice=request.param
        )

    non_null_series = {
        key: [point for point in points if point[1] is not None]
        for key, points in series.items()
    }
    return make_timeline, series, non_null_series


def stretches(points):
    return [
        (value, [timestamp for timestamp, _ in run])
        for value, run in groupby(points, lambda point: point[1])
    ]


def test_neighbours_are_found_across_slices(timeline_and_series):
    make_timeline, _, non_null_series = timeline_and_series
    peaks_df = make_timeline(drop_nulls=True).with_neighbours(
        expr("value > previous.value AND value >= next.value")
    )
    assert collect_sorted(peaks_df, "key", "previous.at", "at", "next.at") == [
        (key, prev_point[0], point[0], next_point[0])
        for key, points in non_null_series.items()
        for prev_point, point, next_point in zip(points, points[1:], points[2:])
        if prev_point[1] < point[1] >= next_point[1]
    ]


def test_runs_continue_across_slices(timeline_and_series):
    make_timeline, _, non_null_series = timeline_and_series
    runs_df = make_timeline(drop_nulls=True).runs(col("length") >= 3)
    assert collect_sorted(runs_df, "key", "first_at", "last_at", "length", "value") == [
        (key, times[0], times[-1], len(times), value)
        for key, points in non_null_series.items()
        for value, times in stretches(points)
        if len(times) >= 3
    ]


def test_versions_are_numbered_across_slices(timeline_and_series):
    make_timeline, _, non_null_series = timeline_and_series
    expected = []
    for key, points in non_null_series.items():
        start_times = [times[0] for _, times in stretches(points)]
        expected += [
            (key, version, *interval)
            for version, interval in enumerate(
                zip(start_times, [*start_times[1:], None]), 1
            )
        ]
    assert (
        collect_sorted(
            make_timeline(drop_nulls=True).versions(), "key", "number", "at", "until"
        )
        == expected
    )


def test_gaps_use_last_non_null_value_across_slices(timeline_and_series):
    make_timeline, series, non_null_series = timeline_and_series
    assert collect_sorted(
        make_timeline(drop_nulls=False).gaps(), "key", "at", "latest.at", "latest.value"
    ) == [
        (
            key,
            timestamp,
            *max(
                (point for point in non_null_series[key] if point[0] < timestamp),
                default=(None, None),
            ),
        )
        for key, points in series.items()
        for timestamp, value in points
        if value is None
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(6_000).selectExpr(
        "id % 5000 AS id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(7, "hot"), (7, "twice"), (None, "null"), (4, "cold"), (99, "none")],
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    unsalted_df = join_on(skewed_df, lookup_df, ["key"], how)
    assert salted_df.columns == unsalted_df.columns and Counter(
        salted_df.collect()
    ) == Counter(unsalted_df.collect())
    assert salted_join(skewed_df.limit(0), lookup_df, ["key"], ["id"], how).isEmpty()


def test_salted_join_splits_hot_key_without_aqe_or_broadcast(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    sql_conf = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "30",
    }
    with settings(
        spark, {f"spark.sql.{name}": value for name, value in sql_conf.items()}
    ):
        joined_df = salted_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], ["id"]
        )
        partition_sizes = collect_sorted(
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count(),
            "count",
        )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 6_000


@pytest.mark.parametrize("wanted", [0, 1, 3000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, wanted):
    df = (
        spark.range(40_000)
        .selectExpr("id div 2 as key")
        .withColumn("key_hash", xxhash64("key"))
    )
    matched_key_counts = Counter(
        collect_sorted(
            bloom.apply_bloom_filter(df, df.filter(col("key") < wanted), "key_hash"),
            "key",
        )
    )
    assert all(matched_key_counts[key] == 2 for key in range(wanted))
    assert len(matched_key_counts) <= 1.01 * wanted


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_MAX_BLOCKS", 2)
    df = spark.range(5000).withColumn("key_hash", xxhash64("id"))
    assert set(
        collect_sorted(
            bloom.apply_bloom_filter(df, df.filter("id < 500"), "key_hash"), "id"
        )
    ) > set(range(500))

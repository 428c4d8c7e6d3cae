"""Test operators on skewed data, where one key, location or duplicate group accounts for a large share of rows."""

import random
from collections import Counter
from functools import partial
from itertools import accumulate, combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from gridloom.operators import graphs, proximity, similarity
from gridloom.operators.ordered import exact_medians, with_preceding_aggregates
from gridloom.operators.points import (
    cluster_points,
    isolated_points,
    thin_points,
    track_regions,
)
from gridloom.operators.timing import phase_durations
from tests import brute_force
from tests.figures import noise
from tests.helpers import assert_rows, at, create_df, sorted_rows


def test_running_aggregates_carry_across_buckets(spark):
    rng = random.Random(1)
    values = {
        key: [rng.randrange(-50, 50) for _ in range(n)]
        for key, n in [("hot", 3000), (None, 40), ("one", 1)]
    }
    df = create_df(
        spark,
        "key string, k long, v long",
        [(key, *kv) for key in values for kv in enumerate(values[key])],
    )
    aggregates = {"total": (F.sum, F.col("v")), "highest": (F.max, F.col("v"))}
    expected = [
        (key, k, *row_values)
        for key, series in values.items()
        for k, row_values in enumerate(
            zip(series, [None, *accumulate(series)], [None, *accumulate(series, max)])
        )
    ]
    assert_rows(
        with_preceding_aggregates(df, ["key"], ["k"], F.shiftright("k", 4), aggregates),
        expected,
    )


def test_phase_durations_sum_to_elapsed_time(spark):
    marks_df = create_df(
        spark,
        "run long, ts timestamp_ntz",
        [(1, at(s)) for s in (2.25, 0, None, 2.5, 0.25, 10800)],
    )
    expected = [
        (None, 0),
        (250_000, 250_000),
        (2_000_000, 2_250_000),
        (250_000, 2_500_000),
    ]
    result_df = phase_durations(marks_df, ["run"], "ts").select(
        "phase_us", "elapsed_us"
    )
    assert_rows(result_df, [*expected, (10_797_500_000, 10_800_000_000)])


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        "hot": [int(rng.lognormvariate(12, 2)) for _ in range(5000)],
        "narrow": [10**12 + k for k in range(101)],
        "ties": [5] * 50 + [6] * 50,
        "far apart": [-(10**15), 10**15 + 1],
        "signs": [-7, -1, 0, 0, 3],
        None: [4],
    }
    df = create_df(
        spark,
        "key string, v long",
        [("hot", None), *((key, v) for key in groups for v in groups[key])],
    )
    expected = [
        (key, len(values), float(median(values))) for key, values in groups.items()
    ]
    assert sorted_rows(exact_medians(df, ["key"], "v")) == sorted_rows(expected)


def test_radius_search_is_exact_in_dense_regions(spark, monkeypatch):
    monkeypatch.setattr(proximity, "LEAF_PLACES", 24)
    rng = random.Random(3)
    coordinates = [(rng.gauss(9, 4), rng.gauss(-1, 4)) for _ in range(700)]
    coordinates += [(12 + rng.random() * 1e-9, 3.0) for _ in range(150)]
    coordinates += [(float(x), float(y)) for x in range(40, 52) for y in range(12)]
    coordinates += [(0.0, 0.0)] * 200 + [(61.0, 5.0), (500.0, 500.0)]
    points = [
        (k, *xy) for k, xy in enumerate(rng.sample(coordinates, len(coordinates)))
    ]
    result_df = proximity.points_within_radius(
        create_df(spark, "point_id long, x double, y double", points), 10.0
    )
    assert_rows(result_df, brute_force.find_nearby_points(points, 10.0))


def test_finds_near_duplicates_with_oversized_buckets_and_exact_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "BUCKET_CHUNK", 4)
    base = noise(20, 20, 0.5, seed=4)
    grids = (
        [base] * 12
        + [base - noise(20, 20, 0.1, seed) for seed in range(100, 130)]
        + [noise(20, 20, 0.5, seed=5)]
    )
    pairs = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(grids), 2)
    }
    expected_pairs = {pair for pair in pairs if 0.8 <= pair[3] < 1}
    mask_df = create_df(
        spark,
        "key long, i long, j long",
        [(key, *cell) for key, cells in enumerate(grids) for cell in cells],
    )
    actual_pairs = sorted_rows(similarity.find_similar_grids(mask_df, "key", 0.8))
    assert (
        len(set(actual_pairs)) == len(actual_pairs) >= 0.97 * len(expected_pairs)
        and set(actual_pairs) <= expected_pairs
    )


@pytest.mark.parametrize(
    "operator", [isolated_points, partial(cluster_points, min_points=3)]
)
def test_hot_cell_is_spread_across_partitions(spark, settings, operator):
    coordinate_exprs = ["if(id % 10 < 3, 0D, id * 20) AS x", "0D AS y"]
    points_df = spark.range(20_000).selectExpr(
        "id AS point_id", "'g' AS grid", *coordinate_exprs
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(shuffle_conf):
        point_partitions = sorted_rows(
            operator(points_df, 10.0).select("point_id", F.spark_partition_id())
        )
    hot_points_per_partition = Counter(
        partition_id for point_id, partition_id in point_partitions if point_id % 10 < 3
    )
    assert (
        hot_points_per_partition.total() == 6000
        and max(hot_points_per_partition.values()) < 2400
    )


def test_thousand_day_track_is_partitioned_into_small_tiles(spark, monkeypatch):
    tile_sizes = []
    original_map_tiles = graphs.map_tiles

    def map_tiles_spy(df, *args):
        tile_sizes.append([n for *_, n in sorted_rows(df.groupBy("ti", "tj").count())])
        return original_map_tiles(df, *args)

    monkeypatch.setattr(graphs, "map_tiles", map_tiles_spy)
    monkeypatch.setattr(graphs, "FINISH_LINKS", 0)
    rows = [
        (day, "g", 10.0 * (day % 2), 0.0, at(86_400 * day))
        for day in (*range(1000), 1001)
    ]
    points_df = create_df(
        spark,
        "point_id long, grid string, x double, y double, observed_at timestamp_ntz",
        rows,
    )
    expected = brute_force.tracks(
        "g", [(day, 0, day % 2, observed_at.date()) for day, *_, observed_at in rows]
    )
    assert_rows(track_regions(points_df, 10.0), expected)
    assert len(tile_sizes[0]) > 30 and max(map(max, tile_sizes)) <= 32


def test_sampling_is_independent_of_partitioning(spark):
    rows = [(k, None, k % 97, 0) for k in range(2000)]
    points_df = create_df(spark, "point_id long, grid string, x double, y double", rows)
    repartitioned_df = points_df.union(points_df).repartition(7)
    assert sorted_rows(thin_points(points_df, 10, 3)) == sorted_rows(
        thin_points(repartitioned_df, 10, 3)
    )

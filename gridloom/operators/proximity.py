"""Exact fixed-radius neighbour search that avoids all-pairs comparison in dense areas.

Distinct locations are binned into squares wider than the radius, so only adjacent squares need to be searched. Sparse
squares are compared tile by tile. Dense squares are subdivided recursively, and each candidate pair is checked by its
bounding boxes: it is pruned if they are too far apart and counted in bulk if they are entirely within the radius.
Pairwise distances are computed only for leaf pairs that straddle the radius or may contain a nearest neighbour.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS, explode_range, explode_offsets
from gridloom.kernels.distances import RESULT_SCHEMA, compare_in_tiles, compare_lists
from gridloom.operators.joins import (
    join_on,
    disable_broadcast,
    repartition_for_fanout,
    union_all,
)
from gridloom.operators.tiles import Tiling, map_tiles
from gridloom.sources.scratch import materialize

PLACE = ("x", "y")
PLACE_FIELDS = (*PLACE, "place_id", "n_points")
SIDES = ("own", "other")
# A square with more distinct locations than this is subdivided into SPLIT x SPLIT child squares.
LEAF_PLACES = 256
SPLIT = 4
SQUARE_TILES = Tiling(bits=5)


def points_within_radius(
    points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count the neighbours within ``radius`` of each point in the same grid, and find the nearest one.

    Takes distinct ``(point_id long, by..., x double, y double)`` rows and returns
    ``(point_id, n_near, nearest_id, distance)``. ``n_near`` excludes the point itself, and distance ties are broken by
    lowest id. Points with identical coordinates are aggregated first, so a stuck sensor costs no more than one point.
    """
    if radius <= 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    locations = points.groupBy(*by, *PLACE).agg(
        F.count("*").alias("n_points"), F.min("point_id").alias("place_id")
    )
    locations = materialize(locations, "places")
    shared_locations = locations.filter("n_points > 1").drop("n_points")
    point_locations = join_on(points, shared_locations, [*by, *PLACE], how="left")
    point_locations = point_locations.select(
        "point_id", F.coalesce("place_id", "point_id").alias("place_id")
    )
    second_ids = (
        point_locations.filter("point_id != place_id")
        .groupBy("place_id")
        .agg(F.min("point_id").alias("second_id"))
    )
    results = _search_neighbors(locations, radius, by).join(
        second_ids, "place_id", "left"
    )

    colocated_id = F.when(
        F.col("point_id") == F.col("place_id"), F.col("second_id")
    ).otherwise(F.col("place_id"))
    nearest = F.least(
        F.when(
            colocated_id.isNotNull(),
            F.struct(F.lit(0.0).alias("squared"), colocated_id.alias("id")),
        ),
        "nearest",
    )
    return join_on(point_locations, results, ["place_id"]).select(
        "point_id",
        (F.col("n_found") - 1).alias("n_near"),
        nearest["id"].alias("nearest_id"),
        F.sqrt(nearest["squared"]).alias("distance"),
    )


def _search_neighbors(
    locations: DataFrame, radius: float, by: Sequence[str]
) -> DataFrame:
    """Return ``(place_id, n_found, nearest)`` for each location.

    ``n_found`` counts the points within the radius, including the location's own. ``nearest`` is the nearest other
    location.
    """
    # Division by a power of two is exact, so rounding never puts neighbouring locations two squares apart.
    width = 2.0 ** math.frexp(radius)[1]
    binned = locations.withColumns(
        {"i": F.floor(F.col("y") / width), "j": F.floor(F.col("x") / width)}
    )
    square_counts = binned.groupBy(*by, "i", "j").count()
    dense_squares = materialize(
        square_counts.filter(F.col("count") > LEAF_PLACES), "crowded-squares"
    )

    sparse = SQUARE_TILES.with_halo(
        join_on(binned, dense_squares, by, ["i", "j"], "left_anti"), 1
    )
    kernel = partial(compare_in_tiles, radius * radius)
    input_cols = ["i", "j", "own", *PLACE_FIELDS]
    sparse_results = _limit_to_radius(
        map_tiles(
            sparse.withColumn("own", SQUARE_TILES.is_own()),
            kernel,
            input_cols,
            RESULT_SCHEMA,
            by,
        ),
        radius,
    )
    if dense_squares.isEmpty():
        return sparse_results
    agg_exprs = [F.sum("n_found").alias("n_found"), F.min("nearest").alias("nearest")]
    return (
        union_all([sparse_results, *_search_dense_squares(binned, radius, by)])
        .groupBy("place_id")
        .agg(*agg_exprs)
    )


def _search_dense_squares(
    binned: DataFrame, radius: float, by: Sequence[str]
) -> list[DataFrame]:
    """Return the pairwise comparison results and the bulk counts for pairs that include a dense square."""
    needs_split = _exceeds_leaf_size("own_box") | _exceeds_leaf_size("other_box")
    binned = binned.withColumn("square", F.concat_ws(",", "i", "j")).drop("i", "j")
    squares = materialize(_summarize_squares(binned, by), "squares")
    pairs = _adjacent_pairs(squares, by).filter(needs_split)
    leaves, leaf_pairs, bulk_counts = [], [], []
    while not (dense_squares := squares.filter(_exceeds_leaf_size("box"))).isEmpty():
        leaves.append(join_on(binned, dense_squares, by, ["square"], "left_anti"))
        subdivided = (
            join_on(binned, dense_squares, by, ["square"])
            .withColumn("square", _child_square_id())
            .drop("box")
        )
        binned = materialize(subdivided, "crowded-places")
        squares = materialize(_summarize_squares(binned, by), "squares")
        classified = materialize(
            _classify(_split_pairs(pairs, squares, by), radius, by), "square-pairs"
        )
        bulk_counts.append(
            classified.filter("n_bulk IS NOT NULL").select(
                *by, F.col("own").alias("square"), "n_bulk"
            )
        )
        unresolved_pairs = classified.filter("is_open").select(*pairs.columns)
        leaf_pairs.append(unresolved_pairs.filter(~needs_split))
        pairs = unresolved_pairs.filter(needs_split)

    binned = union_all([*leaves, binned])
    square_locations = binned.groupBy(*by, "square").agg(
        F.collect_list(F.struct(*PLACE_FIELDS)).alias("places")
    )
    pair_locations = repartition_for_fanout(
        union_all(leaf_pairs).select(*by, *SIDES, "counting"), *by, "own"
    )
    for side in SIDES:
        pair_locations = join_on(
            pair_locations,
            square_locations.withColumnRenamed("square", side),
            by,
            [side],
            "left",
        )
        pair_locations = pair_locations.drop(side).withColumnRenamed("places", side)
    comparisons = pair_locations.select(*SIDES, "counting").mapInArrow(
        partial(compare_lists, radius * radius), RESULT_SCHEMA
    )
    return [
        _limit_to_radius(comparisons, radius),
        _propagate_bulk_counts(union_all(bulk_counts), binned, by),
    ]


def _summarize_squares(binned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(by..., square, box)`` with each square's location count, point count and bounding box."""
    counts = "count(*) AS n_places, sum(n_points) AS n_points"
    bounds = "min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max"
    return binned.groupBy(*by, "square").agg(
        F.expr(f"struct({counts}, {bounds}) AS box")
    )


def _exceeds_leaf_size(box_col: str) -> Column:
    return F.col(f"{box_col}.n_places") > LEAF_PLACES


def _adjacent_pairs(squares: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(by..., own, own_box, other, other_box, counting)`` for each square ``i,j`` and its 3x3 neighbourhood."""
    neighbor_id = "concat_ws(',', bigint(split_part(square, ',', 1)) + di, bigint(split_part(square, ',', 2)) + dj)"
    own_squares = squares.select("*", explode_offsets(BLOCK_OFFSETS))
    own_squares = own_squares.selectExpr(
        *by, "square AS own", "box AS own_box", f"{neighbor_id} AS other"
    )
    other_squares = squares.toDF(*by, "other", "other_box")
    return join_on(
        disable_broadcast(own_squares), other_squares, by, ["other"]
    ).withColumn("counting", F.lit(True))


def _child_square_id() -> Column:
    """Return the ``square/index`` id of the child square that contains a location.

    Children subdivide the parent's bounding box, so locations at opposite extremes fall in different children.
    """
    bin_indices = []
    for axis in PLACE:
        fraction = F.expr(
            f"coalesce(try_divide({axis} - box.{axis}_min, box.{axis}_max - box.{axis}_min), 0)"
        )
        bin_indices.append(F.least(F.floor(fraction * SPLIT), F.lit(SPLIT - 1)))
    return F.concat_ws("/", "square", bin_indices[0] * SPLIT + bin_indices[1])


def _split_pairs(
    pairs: DataFrame, child_squares: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each newly subdivided square with its children, on both sides of each pair."""
    parent = F.regexp_replace("square", "/[0-9]+$", "")
    for side in SIDES:
        children = child_squares.select(*by, parent.alias(side), "square", "box")
        child_cols = {
            side: F.coalesce("square", side),
            f"{side}_box": F.coalesce("box", f"{side}_box"),
        }
        pairs = (
            join_on(pairs, children, by, [side], "left")
            .withColumns(child_cols)
            .drop("square", "box")
        )
    return pairs


def _classify(pairs: DataFrame, radius: float, by: Sequence[str]) -> DataFrame:
    """Prune pairs beyond the radius, add the bulk point count ``n_bulk``, and flag unresolved pairs as ``is_open``."""
    gaps = [
        f"greatest(own_box.{a}_min - other_box.{a}_max, other_box.{a}_min - own_box.{a}_max, 0)"
        for a in PLACE
    ]
    spans = [
        f"greatest(own_box.{a}_max - other_box.{a}_min, other_box.{a}_max - own_box.{a}_min)"
        for a in PLACE
    ]
    min_dist_sq, max_dist_sq = (
        F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
        for deltas in (gaps, spans)
    )
    fully_in_radius = F.col("farthest") <= radius * radius
    # Upper bound on the squared nearest-neighbour distance of every location in the ``own`` square.
    nearest_bound = F.expr(
        "min(if(own != other OR own_box.n_places > 1, farthest, NULL))"
    )
    may_be_nearest = F.col("closest") <= nearest_bound.over(
        Window.partitionBy(*by, "own")
    )
    return (
        pairs.withColumns({"closest": min_dist_sq, "farthest": max_dist_sq})
        .filter(F.col("closest") <= radius * radius)
        .withColumn(
            "n_bulk",
            F.when(F.col("counting") & fully_in_radius, F.col("other_box.n_points")),
        )
        .withColumn("counting", F.col("counting") & ~fully_in_radius)
        .withColumn("is_open", F.col("counting") | may_be_nearest)
    )


def _limit_to_radius(comparisons: DataFrame, radius: float) -> DataFrame:
    """Return comparison results as ``(place_id, n_found, nearest)``, with ``nearest`` null if beyond the radius."""
    nearest = F.when(F.col("squared") <= radius * radius, F.struct("squared", "id"))
    return comparisons.select("place_id", "n_found", nearest.alias("nearest"))


def _propagate_bulk_counts(
    bulk_counts: DataFrame, binned: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Propagate each square's bulk count to all locations it contains, returning ``(place_id, n_found)``."""
    totals = bulk_counts.groupBy(*by, "square").agg(F.sum("n_bulk").alias("n_found"))
    levels = binned.withColumn(
        "_level", explode_range(F.lit(1), F.size(F.split("square", "/")))
    )
    ancestors = levels.withColumn(
        "square", F.expr("substring_index(square, '/', _level)")
    )
    return join_on(ancestors, totals, by, ["square"], "left").select(
        "place_id", "n_found"
    )

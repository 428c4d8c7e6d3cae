"""Binning, outlier detection, sampling, clustering and tracking of raw readings ``(point_id, grid, x, y, ...)``.

Rows with the same ``point_id`` are duplicates and are counted once.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS, is_valid_coordinate
from gridloom.operators.graphs import POSITION, connected_components
from gridloom.operators.joins import join_on, join_salted
from gridloom.operators.neighbors import filter_by_neighbors
from gridloom.operators.patches import explode_neighborhoods, is_occupied, weight_at
from gridloom.operators.regions import REGION_KEYS, label_regions
from gridloom.sources.scratch import materialize

GRID_KEYS = ("grid",)
CELL_KEYS = (*GRID_KEYS, *POSITION)
SKETCH_BITS = 14


def has_location() -> Column:
    """Return whether both coordinates of a reading are valid. Never null."""
    return is_valid_coordinate(F.col("x")) & is_valid_coordinate(F.col("y"))


def cell_key_columns(width: Column | float) -> list[Column]:
    """Return the ``i`` and ``j`` columns of the square cell that contains a point."""
    return [
        F.floor(F.col("y") / width).alias("i"),
        F.floor(F.col("x") / width).alias("j"),
    ]


def deduplicate_points(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct ``(point_id, grid, columns...)`` rows of readings with a valid location."""
    return (
        readings.filter(has_location()).select("point_id", "grid", *columns).distinct()
    )


def point_totals() -> list[Column]:
    """Return aggregates for a group's point count and total weight; a null weight counts as 1."""
    return [F.count("*").alias("n_points"), F.sum(F.coalesce("w", F.lit(1))).alias("w")]


def isolated_points(readings: DataFrame, width: float) -> DataFrame:
    """Return ``(point_id, grid, i, j, n_points)`` for the points in cells with no occupied neighbours."""
    points = deduplicate_points(readings, *cell_key_columns(width))
    counts = materialize(points.groupBy(*CELL_KEYS).count(), "cell-counts")
    isolated = filter_by_neighbors(
        counts.withColumnRenamed("count", "w"), {0}, by=GRID_KEYS
    )
    return join_salted(
        points,
        isolated.withColumnRenamed("w", "n_points"),
        CELL_KEYS,
        ["point_id"],
        counts=counts,
    )


def thin_points(
    readings: DataFrame, width: float, per_cell: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample at most ``per_cell`` points from each cell: ``(point_id, grid, i, j, n_points)``.

    Points are ranked by a hash of their id, so the sample is deterministic. Spark also applies the rank limit on the
    map side, so a hot cell shuffles only ``per_cell`` rows per task.
    """
    points = deduplicate_points(readings, *cell_key_columns(width))
    window = Window.partitionBy(*CELL_KEYS).orderBy(
        F.xxhash64("point_id", F.lit(seed)), "point_id"
    )
    sampled = (
        points.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= per_cell)
        .drop("place")
    )
    return join_on(
        sampled,
        points.groupBy(*CELL_KEYS).agg(F.count("*").alias("n_points")),
        GRID_KEYS,
        POSITION,
    )


def estimate_coverage(readings: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Estimate the number of occupied cells with HyperLogLog, to within roughly 1%: ``(grid, width, approx_cells)``."""
    sketch = F.hll_sketch_agg(
        F.xxhash64(*cell_key_columns(F.col("width"))), SKETCH_BITS
    )
    return (
        readings.filter(has_location())
        .withColumn("width", F.explode(F.lit(list(widths)).cast("array<long>")))
        .groupBy("grid", "width")
        .agg(F.hll_sketch_estimate(sketch).alias("approx_cells"))
    )


def cluster_points(readings: DataFrame, width: float, min_points: int) -> DataFrame:
    """Cluster points by density: ``(point_id, cluster_id, role)``.

    Adjacent cells with at least ``min_points`` form a cluster, identified by its lowest point id, and their points are
    ``core``. Points in a cell next to clusters are ``border`` points of the one with the lowest id; the rest are
    ``noise``.
    """
    points = deduplicate_points(readings, *cell_key_columns(width))
    cells = points.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("count"), F.min("point_id").alias("first_id")
    )
    cells = materialize(cells, "cell-counts")
    dense = cells.filter(F.col("count") >= min_points)
    labelled = join_on(
        label_regions(dense, GRID_KEYS).select(*CELL_KEYS, *REGION_KEYS),
        dense.drop("count"),
        GRID_KEYS,
        POSITION,
    )
    labelled = materialize(labelled, "dense-cells")
    cluster_ids = labelled.groupBy(*GRID_KEYS, *REGION_KEYS).agg(
        F.min("first_id").alias("w")
    )
    min_cluster_id = F.least(*(weight_at(di, dj) for di, dj in BLOCK_OFFSETS))
    cluster_cells = explode_neighborhoods(
        join_salted(labelled, cluster_ids, [*GRID_KEYS, *REGION_KEYS], POSITION),
        by=GRID_KEYS,
    )
    cluster_cells = cluster_cells.select(
        *CELL_KEYS, min_cluster_id.alias("cluster_id"), is_occupied().alias("is_dense")
    )
    role = (
        F.when(F.col("is_dense"), "core")
        .when(~F.col("is_dense"), "border")
        .otherwise("noise")
    )
    assignments = join_salted(
        points, cluster_cells, CELL_KEYS, ["point_id"], "left", counts=cells
    )
    return assignments.select("point_id", "cluster_id", role.alias("role"))


def track_regions(readings: DataFrame, width: float) -> DataFrame:
    """Track regions of activity over time: ``(track_id, grid, first_date, last_date, n_points, n_cells)``.

    Points are connected if their cells and their ``observed_at`` dates are equal or adjacent. A track is identified by
    its lowest point id. The graph's nodes are cell-days, not points, so a hot cell adds no extra edges, and tiles
    partition time as well as space.
    """
    node_keys = (*POSITION, "day")
    day = F.unix_date(F.col("observed_at").cast("date")).cast("long").alias("day")
    points = deduplicate_points(
        readings.filter("observed_at IS NOT NULL"), *cell_key_columns(width), day
    )
    cell_days = points.groupBy(*GRID_KEYS, *node_keys).agg(
        F.count("*").alias("n_points"), F.min("point_id").alias("first_id")
    )
    cell_days = materialize(cell_days, "cell-days")

    target_keys = [f"to_{name}" for name in node_keys]
    forward_offsets = [
        offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
    ]
    neighbors = [
        F.struct(
            *(
                (F.col(name) + d).alias(f"to_{name}")
                for name, d in zip(node_keys, offset)
            )
        )
        for offset in forward_offsets
    ]
    nodes = cell_days.select(*GRID_KEYS, *node_keys)
    candidate_edges = nodes.select("*", F.inline(F.array(*neighbors)))
    edges = join_on(
        candidate_edges,
        nodes.toDF(*GRID_KEYS, *target_keys),
        GRID_KEYS,
        target_keys,
        "left_semi",
    )
    return (
        join_on(
            cell_days,
            connected_components(edges, node_keys, GRID_KEYS),
            GRID_KEYS,
            node_keys,
            "left",
        )
        .groupBy(
            *GRID_KEYS,
            *(F.coalesce(target, name) for target, name in zip(target_keys, node_keys)),
        )
        .agg(
            F.min("first_id").alias("track_id"),
            F.date_from_unix_date(F.min("day").cast("int")).alias("first_date"),
            F.date_from_unix_date(F.max("day").cast("int")).alias("last_date"),
            F.sum("n_points").alias("n_points"),
            F.count_distinct(*POSITION).alias("n_cells"),
        )
        .select("track_id", "grid", "first_date", "last_date", "n_points", "n_cells")
    )

"""Queries that bin events, shipments and raw points into grids."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.coordinates import is_valid_coordinate
from gridloom.functions.times import HOUR_US, time_bucket
from gridloom.jobs.heatmaps import update_heatmap
from gridloom.operators import cells, neighbors, points, proximity
from gridloom.operators.points import GRID_KEYS
from gridloom.plans.inputs import BACKFILL_LOADS, CELL_WIDTH, paths
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.tables import read_table


def isolated_event_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find isolated cells in each event type's heatmap, using bins of 10 value units by 6 hours."""
    events = read_table(spark, sf_dir, "events").withColumnRenamed("event_type", "grid")
    events = events.filter(is_valid_coordinate(F.col("value")))
    time_bin = time_bucket(F.col("ts"), 6 * HOUR_US, origin=datetime(2024, 1, 1))
    return neighbors.filter_by_neighbors(
        cells.bin_cells(events, F.col("value") / 10, time_bin, by=GRID_KEYS),
        {0},
        by=GRID_KEYS,
    )


def shipment_heatmap_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute empty price-by-day heatmap cells with at least three occupied neighbours, using their mean count."""
    price = F.col("l_extendedprice")
    shipments = (
        read_table(spark, sf_dir, "lineitem")
        .filter(is_valid_coordinate(price))
        .withColumnRenamed("l_returnflag", "grid")
    )
    heatmap = cells.bin_cells(
        shipments,
        price / 500,
        F.datediff("l_shipdate", F.lit(date(1995, 1, 1))),
        by=GRID_KEYS,
    )
    gaps = neighbors.frontier(heatmap, counts=range(3, 9), by=GRID_KEYS)
    return gaps.selectExpr("grid", "i", "j", "n", "w_sum / n AS estimate")


def bin_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the point count and total weight of each 10x10 cell."""
    deduplicated = points.deduplicate_points(
        _read_grid_points(spark, sf_dir), "x", "y", "w"
    )
    return cells.bin_cells(
        deduplicated,
        F.col("y") / CELL_WIDTH,
        F.col("x") / CELL_WIDTH,
        F.col("w"),
        GRID_KEYS,
    )


def heatmap_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all points into the stored daily heatmap in incremental batches and return the result."""
    output_dir = create_scratch_dir(spark, "daily-heatmap")
    return update_heatmap(
        spark, *paths(sf_dir, "grid_points"), output_dir, CELL_WIDTH, BACKFILL_LOADS
    )


def isolated_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find spatial outliers: points in cells with no occupied neighbours."""
    return points.isolated_points(_read_grid_points(spark, sf_dir), CELL_WIDTH)


def points_within_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's neighbour count and nearest neighbour within a radius of 10."""
    return proximity.points_within_radius(
        points.deduplicate_points(_read_grid_points(spark, sf_dir), "x", "y"),
        10.0,
        GRID_KEYS,
    )


def point_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster cells with at least three points and label each point as core, border or noise."""
    return points.cluster_points(
        _read_grid_points(spark, sf_dir), CELL_WIDTH, min_points=3
    )


def region_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track active regions across daily moves, splits and merges, and return each track's lifetime and size."""
    return points.track_regions(_read_grid_points(spark, sf_dir), CELL_WIDTH)


def approx_grid_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of occupied cells per grid at bin widths of 1, 10 and 100."""
    return points.estimate_coverage(_read_grid_points(spark, sf_dir), (1, 10, 100))


def thin_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a spatially stratified sample of at most three points per cell."""
    return points.thin_points(_read_grid_points(spark, sf_dir), CELL_WIDTH, per_cell=3)


def _read_grid_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "grid_points")

"""Single-pass queries over the 3x3 neighbourhood of each board position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.text import format_comma_separated
from gridloom.jobs import passes
from gridloom.operators import dense, masks, neighbors, patterns, surfaces
from gridloom.operators.boards import BOARD_KEYS
from gridloom.operators.morphology import MAJORITY, NeighborRule
from gridloom.plans.inputs import (
    board_cells,
    read_board_mask,
    read_board_weights,
    read_board_extents,
    paths,
)
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.tables import read_table

# The engines' Game of Life rule: a cell survives with 2 or 3 neighbours and is born with exactly 3.
ENGINE_RULE = NeighborRule(keep=(2, 3), fill=(3,))
SIGNIFICANT_Z = 1.96


def expand_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each cell into one row per adjacent in-bounds position."""
    return neighbors.expand_neighbors(
        board_cells(spark, sf_dir), read_board_extents(spark, sf_dir), BOARD_KEYS
    )


def neighbor_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and total weight of occupied neighbours for every position with at least one."""
    return neighbors.neighbor_sum(
        read_board_weights(spark, sf_dir), read_board_extents(spark, sf_dir), BOARD_KEYS
    )


def with_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cell with the count and total weight of its occupied neighbours."""
    return neighbors.with_neighbors(
        read_board_weights(spark, sf_dir), read_board_extents(spark, sf_dir), BOARD_KEYS
    )


def filter_by_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cells with two or three occupied neighbours."""
    return neighbors.filter_by_neighbors(
        read_board_weights(spark, sf_dir),
        ENGINE_RULE.keep,
        read_board_extents(spark, sf_dir),
        BOARD_KEYS,
    )


def frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return empty positions with exactly three occupied neighbours."""
    return neighbors.frontier(
        read_board_weights(spark, sf_dir),
        read_board_extents(spark, sf_dir),
        ENGINE_RULE.fill,
        BOARD_KEYS,
    )


def classify_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label cells as sparse, balanced or crowded, and adjacent empty positions as gap or fringe."""
    return masks.classify_cells(
        read_board_mask(spark, sf_dir), read_board_extents(spark, sf_dir), by=BOARD_KEYS
    )


def clean_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply one pass of the 3x3 majority filter to each board."""
    return masks.clean_mask(
        read_board_mask(spark, sf_dir),
        *MAJORITY,
        read_board_extents(spark, sf_dir),
        BOARD_KEYS
    )


def board_pass_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply one pass of ``ENGINE_RULE`` to the sparse boards and validate the result against the expected cells."""
    input_paths = paths(sf_dir, "board_cells", "boards", "expected_cells")
    return passes.run_sparse_pass(
        spark, *input_paths, create_scratch_dir(spark, "sparse-pass"), *ENGINE_RULE
    )


def dense_board_pass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply one pass of ``ENGINE_RULE`` to the dense boards and return comma-separated rows with cell counts."""
    input_paths = paths(sf_dir, "board_rows", "boards")
    rows = passes.run_dense_pass(
        spark, *input_paths, create_scratch_dir(spark, "dense-pass"), *ENGINE_RULE
    )
    n_cells = F.size(F.array_remove("vals", 0)).cast("long")
    return rows.withColumns(
        {"vals": format_comma_separated("vals"), "n_cells": n_cells}
    )


def dense_pass_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each dense board's cell counts before and after one pass of ``ENGINE_RULE``, with changes by cause."""
    input_paths = paths(sf_dir, "board_rows", "boards")
    return passes.report_dense_pass(
        spark,
        *input_paths,
        create_scratch_dir(spark, "dense-report"),
        2,
        3,
        ENGINE_RULE.fill
    )


def pattern_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the positions and distinct boards where each 3x3 pattern occurs."""
    return patterns.global_pattern_counts(
        read_board_mask(spark, sf_dir), BOARD_KEYS
    ).withColumnRenamed("n_grids", "n_boards")


def shape_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all isolated occurrences of each catalogue shape."""
    return patterns.match_shapes(
        read_board_mask(spark, sf_dir),
        read_table(spark, sf_dir, "shape_cells"),
        BOARD_KEYS,
    )


def heatmap_smooth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth board weights with a 3x3 weighted mean, normalized over in-bounds positions to avoid edge bias."""
    return surfaces.smooth(
        read_board_weights(spark, sf_dir), read_board_extents(spark, sf_dir), BOARD_KEYS
    )


def top_peaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three local maxima per board, ranked by total neighbourhood weight."""
    return surfaces.top_peaks(read_board_weights(spark, sf_dir), 3, BOARD_KEYS)


def hotspot_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cells whose neighbourhood weight is significantly high or low for their board, by z-score."""
    return surfaces.hotspot_scores(
        board_cells(spark, sf_dir), SIGNIFICANT_Z, BOARD_KEYS
    )


def raster_median_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each dense board entry with its 3x3 median, which also imputes null entries."""
    entries = dense.explode_array_entries(
        read_table(spark, sf_dir, "board_rows"), "i", "vals", by=BOARD_KEYS
    )
    deduplicated = entries.groupBy("board_id", "i", "j").agg(F.max("w").alias("w"))
    return surfaces.median_filter(deduplicated, BOARD_KEYS).withColumnRenamed(
        "w", "val"
    )

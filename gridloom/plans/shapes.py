"""Shape analysis queries for boards: k-cores, skeletons, connected regions, holes, outlines and basins."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.text import format_polygon
from gridloom.jobs import passes, reports
from gridloom.operators import (
    morphology,
    objects,
    outlines,
    regions,
    stretches,
    surfaces,
)
from gridloom.operators.boards import BOARD_KEYS
from gridloom.plans.inputs import (
    board_cells,
    read_board_mask,
    read_board_weights,
    paths,
)
from gridloom.plans.neighborhoods import ENGINE_RULE
from gridloom.sources.scratch import create_scratch_dir


def mask_open_close(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply morphological opening and closing to remove thin spurs and fill narrow gaps."""
    return morphology.open_close(read_board_mask(spark, sf_dir), BOARD_KEYS)


def clean_mask_repeated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ten passes of the 3x3 majority filter to each board."""
    inputs = paths(sf_dir, "board_cells", "boards")
    return passes.repeat_rule(
        spark,
        *inputs,
        create_scratch_dir(spark, "repeated-rule"),
        *morphology.MAJORITY,
        n_passes=10
    )


def mask_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each board's 3-core: the largest subset in which every cell has at least three neighbours."""
    return morphology.mask_core(read_board_mask(spark, sf_dir), 3, BOARD_KEYS)


def mask_skeleton(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Thin each board's mask to its skeleton."""
    return morphology.skeleton(read_board_mask(spark, sf_dir), BOARD_KEYS)


def cell_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance transform: each cell's distance to the nearest empty position."""
    return morphology.cell_depth(read_board_mask(spark, sf_dir), BOARD_KEYS)


def connected_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each cell with the first cell, size and weight of its region (connected component)."""
    return regions.label_regions(board_cells(spark, sf_dir), BOARD_KEYS).drop(
        "i_max", "j_min", "j_max"
    )


def region_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each region's first cell, size, weight and bounding box."""
    return regions.region_summary(board_cells(spark, sf_dir), BOARD_KEYS)


def region_shape_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences and distinct boards per region shape, up to rotation and reflection."""
    return regions.count_region_shapes(
        read_board_mask(spark, sf_dir), BOARD_KEYS
    ).withColumnRenamed("n_grids", "n_boards")


def enclosed_holes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first position and size of each fully enclosed hole."""
    return stretches.enclosed_holes(read_board_mask(spark, sf_dir), BOARD_KEYS)


def region_nesting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each region's enclosing hole, parent region, nesting depth and hole count."""
    return reports.write_region_nesting(
        spark, *paths(sf_dir, "board_cells"), create_scratch_dir(spark, "nesting")
    )


def region_motion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each region as static, oscillating, moving or vanishing over four engine-rule passes in isolation."""
    return objects.region_motion(
        read_board_mask(spark, sf_dir), ENGINE_RULE, 4, BOARD_KEYS
    )


def region_outlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace the outlines of all regions and holes as polygons."""
    return outlines.trace_outlines(
        read_board_mask(spark, sf_dir), BOARD_KEYS
    ).withColumn("corners", format_polygon("corners"))


def peak_basins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each cell to the peak it reaches by steepest ascent."""
    return surfaces.peak_basins(read_board_weights(spark, sf_dir), BOARD_KEYS)

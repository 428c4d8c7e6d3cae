"""Queries that read, clip, aggregate and export boards."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.functions.text import format_comma_separated
from gridloom.jobs import exports
from gridloom.operators import boards, cells, dense, extent, rectangles
from gridloom.operators.boards import BOARD_KEYS
from gridloom.plans.inputs import (
    board_cells,
    read_board_mask,
    read_board_weights,
    paths,
)
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.tables import read_table

CLIP_BOX = extent.Box(i_min=10, i_max=29, j_min=0, j_max=27)


def cells_from_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert dense boards to sparse cells, keeping the largest non-zero value when duplicate rows conflict."""
    return dense.cells_from_rows(read_table(spark, sf_dir, "board_rows"), by=BOARD_KEYS)


def densify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every position of each referenced bounded board, filling empty positions with weight 0."""
    referenced_extents = boards.referenced_board_extents(
        read_table(spark, sf_dir, "boards"), read_board_mask(spark, sf_dir)
    )
    return dense.densify(
        read_board_weights(spark, sf_dir), referenced_extents, BOARD_KEYS
    )


def cells_to_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each referenced bounded board as one array per row and return the rows as comma-separated weights."""
    output_dir = create_scratch_dir(spark, "dense-rows")
    rows = exports.export_dense_rows(
        spark, *paths(sf_dir, "board_cells", "boards"), output_dir
    )
    return rows.withColumn("vals", format_comma_separated("vals"))


def clip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip every board to rows 10 to 29 and columns 0 to 27, inclusive."""
    return boards.sum_cell_rows(extent.clip(read_board_mask(spark, sf_dir), CLIP_BOX))


def grid_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cell count and total weight of each board."""
    return cells.grid_totals(board_cells(spark, sf_dir), BOARD_KEYS)


def board_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, out-of-bounds, valid and duplicate raw rows per board, with the bounding box of the valid rows."""
    return boards.audit_cell_rows(
        read_board_mask(spark, sf_dir), read_table(spark, sf_dir, "boards")
    )


def window_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cell count, total weight and maximum weight in each requested window."""
    windows = read_table(spark, sf_dir, "board_windows")
    return rectangles.rectangle_totals(
        windows, board_cells(spark, sf_dir), "window_id", BOARD_KEYS
    )


def window_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each requested window to text files and return the rendered rows."""
    output_dir = create_scratch_dir(spark, "window-text")
    return exports.export_window_text(
        spark, *paths(sf_dir, "board_windows", "board_cells"), output_dir
    )


def dense_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each full dense board to text files and return the rows read back from them."""
    input_paths = paths(sf_dir, "board_rows", "boards")
    return exports.export_dense_text(
        spark, *input_paths, create_scratch_dir(spark, "dense-text")
    )


def run_length_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export boards run-length encoded as maximal horizontal runs of cells."""
    return exports.export_stretches(
        spark, *paths(sf_dir, "board_cells"), create_scratch_dir(spark, "stretches")
    )


def tile_pyramid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export boards as a pyramid of square tile aggregates, with tile widths from 8 to 1,024 positions."""
    return exports.export_tiles(
        spark, *paths(sf_dir, "board_cells"), create_scratch_dir(spark, "tiles")
    )

"""Queries over boards and their change feed of cell edits."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.edits import (
    apply_edits,
    read_board_changes,
    read_boards_as_of,
    write_edit_history,
)
from gridloom.operators.edits import daily_population
from gridloom.plans.inputs import BACKFILL_LOADS, board_cells, paths
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.tables import read_table

SNAPSHOT_TIME = datetime(2025, 3, 18, 12)


def apply_cell_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all edits into the stored cells in incremental loads, and return each cell with its latest edit ID."""
    input_paths = paths(sf_dir, "board_cells", "cell_edits")
    cells = apply_edits(
        spark, *input_paths, create_scratch_dir(spark, "edited-cells"), BACKFILL_LOADS
    )
    return cells.select("board_id", "i", "j", "w", "edit_id")


def boards_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot of every board as of noon on 18 March 2025, with each cell's latest edit ID at that time."""
    return read_boards_as_of(
        spark, *paths(sf_dir, "board_cells", "cell_edits"), SNAPSHOT_TIME
    )


def board_changes_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cells that were added, removed or reweighted in the week ending at noon on 18 March 2025."""
    input_paths = paths(sf_dir, "board_cells", "cell_edits")
    return read_board_changes(
        spark, *input_paths, SNAPSHOT_TIME - timedelta(weeks=1), SNAPSHOT_TIME
    )


def cell_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weight history of each edited position as validity intervals (SCD Type 2)."""
    return write_edit_history(
        spark, *paths(sf_dir, "cell_edits"), create_scratch_dir(spark, "edit-history")
    )


def daily_board_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each edited board's daily counts of added and removed cells, and its end-of-day cell count."""
    return daily_population(
        board_cells(spark, sf_dir), read_table(spark, sf_dir, "cell_edits")
    )

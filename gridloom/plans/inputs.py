"""Shared helpers for reading query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.boards import board_extents, clean_cell_rows, sum_cell_rows
from gridloom.sources.tables import read_table, table_path

CELL_WIDTH = 10.0
# Number of batches that incremental jobs use to backfill a full table.
BACKFILL_LOADS = 3


def paths(data_dir: str, *tables: str) -> list[str]:
    """Return the paths of the given tables in the data directory."""
    return [table_path(data_dir, table) for table in tables]


def read_board_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw sparse board rows, for operators that only need occupancy."""
    return read_table(spark, data_dir, "board_cells")


def read_board_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unaggregated sparse board rows with weights, for operators that aggregate by position themselves."""
    return clean_cell_rows(read_board_mask(spark, data_dir))


def board_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sparse boards and sum their weights into one row per position."""
    return sum_cell_rows(read_board_mask(spark, data_dir))


def read_board_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extents of boards with a defined side length."""
    return board_extents(read_table(spark, data_dir, "boards"))

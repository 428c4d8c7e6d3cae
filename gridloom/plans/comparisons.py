"""Queries that reconcile boards against their expected cells and compare boards with each other."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import masks, objects, reconcile, similarity
from gridloom.operators.boards import BOARD_KEYS
from gridloom.plans.inputs import read_board_mask
from gridloom.sources.tables import read_table

NEAR_COPY_SIMILARITY = 0.8


def compare_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing and unexpected cells of each board."""
    return reconcile.compare_cells(
        *_read_actual_and_expected(spark, sf_dir), BOARD_KEYS
    )


def merge_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of the actual and expected positions."""
    return masks.merge_cells(*_read_actual_and_expected(spark, sf_dir), by=BOARD_KEYS)


def cell_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positions where the actual and expected boards differ, flagging near misses."""
    return reconcile.cell_diff(*_read_actual_and_expected(spark, sf_dir), BOARD_KEYS)


def board_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the shift of up to two positions per axis that best aligns each board with its expected cells."""
    return reconcile.find_best_shift(
        *_read_actual_and_expected(spark, sf_dir), reach=2, by=BOARD_KEYS
    )


def region_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each actual and expected region with its best match on the other side and their overlap."""
    return objects.match_regions(
        dict(zip(("actual", "expected"), _read_actual_and_expected(spark, sf_dir))),
        BOARD_KEYS,
    )


def duplicate_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each board with the lowest ID and count of the boards that have the same pattern up to translation."""
    groups = similarity.find_duplicate_grids(read_board_mask(spark, sf_dir), "board_id")
    return groups.withColumnsRenamed(
        {"first_grid": "first_board_id", "n_grids": "n_boards"}
    )


def similar_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of non-identical boards with a Jaccard similarity of at least 0.8."""
    pairs = similarity.find_similar_grids(
        read_board_mask(spark, sf_dir), "board_id", NEAR_COPY_SIMILARITY
    )
    return pairs.withColumnsRenamed({"grid_a": "board_a", "grid_b": "board_b"})


def _read_actual_and_expected(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_board_mask(spark, sf_dir), read_table(spark, sf_dir, "expected_cells")

"""Operators for boards: square grids keyed by ``board_id``, with side lengths stored in a boards table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.cells import bin_cells, has_position
from gridloom.operators.extent import (
    BOUND_COLS,
    bounding_box,
    is_in_bounds,
    with_bounds,
)
from gridloom.operators.sizing import repartition_by_size

BOARD_KEYS = ("board_id",)


def board_bounds() -> list[Column]:
    """Return bounds columns spanning ``0..side-1`` on both axes. A ``side`` below 1 gives an empty extent."""
    lower = F.lit(0).cast("long")
    upper = F.col("side") - 1
    return [
        bound.alias(name)
        for name, bound in zip(BOUND_COLS, (lower, upper, lower, upper))
    ]


def board_extents(boards: DataFrame) -> DataFrame:
    """Return the extent of each board with a non-null ``side``."""
    return boards.filter("side IS NOT NULL").select("board_id", *board_bounds())


def referenced_board_extents(boards: DataFrame, df: DataFrame) -> DataFrame:
    """Return the extents of the boards referenced in ``df``."""
    return board_extents(boards).join(
        df.select("board_id").distinct(), "board_id", "left_semi"
    )


def clean_cell_rows(raw_cells: DataFrame) -> DataFrame:
    """Drop rows with a null coordinate and default null weights to 1, leaving duplicates for the caller to sum."""
    return raw_cells.filter(has_position()).withColumn("w", F.coalesce("w", F.lit(1)))


def sum_cell_rows(raw_cells: DataFrame) -> DataFrame:
    """Aggregate raw rows into cells by summing weights per position, treating a null weight as 1.

    Few rows share a position, so a map-side aggregation would hold a whole file split in memory for no benefit.
    """
    partitioned = repartition_by_size(
        raw_cells, *BOARD_KEYS, *(F.floor(axis).cast("long") for axis in ("i", "j"))
    )
    return bin_cells(partitioned, F.col("i"), F.col("j"), F.col("w"), BOARD_KEYS).drop(
        "n_points"
    )


def position_reject_reason() -> Column:
    """Return the reject reason for a row with bounds columns: ``null_coordinate``, ``outside``, or null if valid."""
    return F.when(~has_position(), "null_coordinate").when(~is_in_bounds(), "outside")


def dense_row_reject_reason() -> Column:
    """Return the reject reason for a dense row joined with its board's ``side``, or null if the row is valid."""
    return (
        F.when(F.expr("side IS NULL OR side < 1"), "no_side")
        .when(F.expr("i IS NULL"), "null_index")
        .when(F.expr("i < 0 OR i >= side"), "index_outside")
        .when(F.expr("vals IS NULL"), "null_values")
        .when(F.expr("size(vals) != side"), "wrong_length")
    )


def audit_cell_rows(raw_cells: DataFrame, boards: DataFrame) -> DataFrame:
    """Count the null, out-of-bounds, valid and duplicate rows of each board present in either input.

    The result also includes the bounding box of the valid cells.
    """
    position_counts = raw_cells.groupBy("board_id", "i", "j").agg(
        F.count("*").alias("n")
    )
    is_valid = F.col("fault").isNull()
    validated = (
        with_bounds(position_counts, board_extents(boards), BOARD_KEYS)
        .withColumn("fault", position_reject_reason())
        .withColumns({axis: F.when(is_valid, F.col(axis)) for axis in ("i", "j")})
    )
    count_aggs = {
        "n_rows": F.sum("n"),
        "n_null": F.sum(F.when(F.col("fault") == "null_coordinate", F.col("n"))),
        "n_outside": F.sum(F.when(F.col("fault") == "outside", F.col("n"))),
        "n_cells": F.count_if(is_valid),
        "n_repeated": F.sum(F.when(is_valid, F.col("n") - 1)),
    }
    audit = validated.groupBy("board_id").agg(
        *(agg.alias(name) for name, agg in count_aggs.items()), *bounding_box()
    )
    listed_boards = boards.select("board_id", F.lit(True).alias("listed"))
    return listed_boards.join(audit, "board_id", "full").fillna(
        {"listed": False, **dict.fromkeys(count_aggs, 0)}
    )

"""Operators for binning rows into grid cells and aggregating over cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import is_valid_coordinate


def bin_cells(
    df: DataFrame,
    i: Column,
    j: Column,
    weight: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Bin rows into cells ``(by..., i, j, n_points, w)`` by flooring two coordinate expressions.

    ``w`` is the sum of ``weight``, which defaults to 1 if null or omitted. Rows with a null, NaN or out-of-range
    coordinate are dropped.
    """
    row_weight = F.lit(1) if weight is None else F.coalesce(weight, F.lit(1))
    return (
        df.filter(is_valid_coordinate(i) & is_valid_coordinate(j))
        .groupBy(
            *by, F.floor(i).cast("long").alias("i"), F.floor(j).cast("long").alias("j")
        )
        .agg(F.count("*").alias("n_points"), F.sum(row_weight).alias("w"))
    )


def select_weighted_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select ``(by..., i, j, w)``, defaulting the weight to 1 if the input has no ``w`` column."""
    weight = F.col("w") if "w" in cells.columns else F.lit(1).cast("long")
    return cells.select(
        *by,
        *(F.col(axis).cast("long").alias(axis) for axis in ("i", "j")),
        weight.alias("w"),
    )


def has_position() -> Column:
    """Return whether both coordinates are non-null."""
    return F.col("i").isNotNull() & F.col("j").isNotNull()


def cell_totals() -> list[Column]:
    """Return aggregate expressions for the cell count, total weight and maximum weight."""
    return [
        F.count("*").alias("n_cells"),
        F.sum("w").alias("w_total"),
        F.max("w").alias("w_max"),
    ]


def merge_cell_totals() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`cell_totals`."""
    return [
        F.sum("n_cells").alias("n_cells"),
        F.sum("w_total").alias("w_total"),
        F.max("w_max").alias("w_max"),
    ]


def grid_totals(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the cell count and total weight per grid as ``(by..., n_cells, w_total)``."""
    return (
        select_weighted_cells(cells, by).groupBy(*by).agg(*cell_totals()).drop("w_max")
    )


def tile_pyramid(
    cells: DataFrame, tile_sides: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cells by square tile at several zoom levels: ``(by..., tile_side, ti, tj, n_cells, w_total, w_max)``.

    Tile sides must be powers of two. Only the finest level is aggregated from cells; the others are rolled up from it.
    """
    if not tile_sides or any(side < 1 or side.bit_count() != 1 for side in tile_sides):
        raise ValueError(f"tile sides must be powers of two, not {tile_sides}")
    levels = sorted({side.bit_length() - 1 for side in tile_sides})
    base_tiles = (
        select_weighted_cells(cells, by)
        .groupBy(
            *by,
            F.shiftright("i", levels[0]).alias("i"),
            F.shiftright("j", levels[0]).alias("j"),
        )
        .agg(*cell_totals())
    )
    level_keys = [
        F.struct(
            F.lit(1 << level).cast("long").alias("tile_side"),
            F.shiftright("i", level - levels[0]).alias("ti"),
            F.shiftright("j", level - levels[0]).alias("tj"),
        )
        for level in levels
    ]
    return (
        base_tiles.select("*", F.inline(F.array(*level_keys)))
        .groupBy(*by, "tile_side", "ti", "tj")
        .agg(*merge_cell_totals())
    )

"""Grid extents: one rectangle shared by all grids, a DataFrame with one rectangle per grid, or None for unbounded."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.joins import join_on


class Box(NamedTuple):
    """A rectangle with inclusive bounds."""

    i_min: int
    i_max: int
    j_min: int
    j_max: int


BOUND_COLS = Box._fields
UNBOUNDED = Box(-(2**61), 2**61, -(2**61), 2**61)

# A DataFrame extent has one row (by..., i_min, i_max, j_min, j_max) per grid. Grids missing from it are unbounded.
Extent = Box | tuple[int, int, int, int] | DataFrame | None


def with_bounds(df: DataFrame, extent: Extent, by: Sequence[str] = ()) -> DataFrame:
    """Add the bounds of each row's grid as four non-null columns."""
    if isinstance(extent, DataFrame):
        df = join_on(df, extent.select(*by, *BOUND_COLS), by, how="left")
        return df.withColumns(
            {
                name: F.coalesce(name, F.lit(default))
                for name, default in zip(BOUND_COLS, UNBOUNDED)
            }
        )
    return df.withColumns(
        {
            name: F.lit(bound).cast("long")
            for name, bound in zip(BOUND_COLS, extent or UNBOUNDED)
        }
    )


def is_in_bounds(i: str = "i", j: str = "j") -> Column:
    """Return whether a position lies within the row's bounds."""
    return F.expr(f"{i} >= i_min AND {i} <= i_max AND {j} >= j_min AND {j} <= j_max")


def has_valid_bounds() -> Column:
    """Return whether all bounds are non-null and min <= max on both axes. The result is never null."""
    return F.expr("coalesce(i_min <= i_max AND j_min <= j_max, false)")


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of positions."""
    return [
        F.min("i").alias("i_min"),
        F.max("i").alias("i_max"),
        F.min("j").alias("j_min"),
        F.max("j").alias("j_max"),
    ]


def clip(cells: DataFrame, extent: Extent, by: Sequence[str] = ()) -> DataFrame:
    """Keep the rows inside the extent. For a fixed rectangle, the filter is pushed down to the scan."""
    return with_bounds(cells, extent, by).filter(is_in_bounds()).drop(*BOUND_COLS)

"""Column expressions for grid coordinates and offsets."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

COORDINATE_LIMIT = 10**15

# Offsets of a 3x3 neighbourhood in row-major order, with and without the centre cell.
BLOCK_OFFSETS = tuple((di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1))
NEIGHBOR_OFFSETS = tuple(offset for offset in BLOCK_OFFSETS if offset != (0, 0))


def is_valid_coordinate(coordinate: Column) -> Column:
    """Return false for null, NaN, infinite and out-of-range values, which cannot be binned meaningfully."""
    return coordinate.isNotNull() & (F.abs(coordinate) < COORDINATE_LIMIT)


def explode_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    """Generate one ``(di, dj)`` row per offset."""
    structs = ", ".join(f"named_struct('di', {di}, 'dj', {dj})" for di, dj in offsets)
    return F.inline(F.expr(f"array({structs})"))


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, remaining exact beyond the 53-bit precision of a double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def floor_log2(value: Column) -> Column:
    """Return the largest ``k`` with ``2 ** k <= value`` for a positive integer, without floating-point error."""
    return (F.length(F.bin(value)) - 1).cast("long")

"""The weights in the 3 by 3 neighbourhood of every position, as plain columns.

Exploding each cell to its nine positions would cost nine hash lookups per cell. Instead a tile is split into patches
of 4 by 4 positions, and one aggregation collects each patch and its halo into a frame of 6 by 6 slots. A cell belongs
to about two frames, and every position then reads its neighbourhood directly from its frame.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS
from gridloom.operators.cells import select_weighted_cells
from gridloom.operators.extent import BOUND_COLS, Extent, is_in_bounds, with_bounds
from gridloom.operators.sizing import repartition_by_size
from gridloom.operators.tiles import CELL_TILING, TILE_KEYS

PATCH_BITS = 2
PATCH_SIDE = 1 << PATCH_BITS
FRAME_SIDE = PATCH_SIDE + 2


def explode_neighborhoods(
    cells: DataFrame, extent: Extent = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., i, j, bounds...)`` for every position in the extent whose neighbourhood contains a cell.

    Read the neighbourhood with :func:`weight_at` and :func:`count_cells_at`. Weights at the same position are summed,
    so raw rows need no pre-aggregation. They are shuffled once, by tile; the aggregation runs in the same stage,
    because the tile is part of its grouping key.
    """
    in_extent = F.lit(True) if extent is None else is_in_bounds()
    tiled = _partition_by_tile(select_weighted_cells(cells, by), extent, by).filter(
        in_extent
    )
    origin = CELL_TILING.origin
    tile_shift = CELL_TILING.bits - PATCH_BITS

    def patch_index_sql(axis: str, offset: int) -> str:
        return f"shiftright({axis} + {origin + offset}, {PATCH_BITS})"

    def frame_start_sql(axis: str) -> str:
        return f"(p{axis} * {PATCH_SIDE} - {origin + 1})"

    slot_sums = ", ".join(
        f"sum(w) FILTER (WHERE _slot = {slot})" for slot in range(FRAME_SIDE**2)
    )
    frames = (
        tiled.selectExpr(
            "*",
            *(
                f"explode(sequence({patch_index_sql(axis, -1)}, {patch_index_sql(axis, 1)})) AS p{axis}"
                for axis in "ij"
            ),
        )
        .filter(
            f"shiftright(pi, {tile_shift}) = ti AND shiftright(pj, {tile_shift}) = tj"
        )
        .withColumn(
            "_slot",
            F.expr(
                f"int((i - {frame_start_sql('i')}) * {FRAME_SIDE} + j - {frame_start_sql('j')})"
            ),
        )
        .groupBy("_tile", *by, "pi", "pj")
        .agg(
            F.expr(f"array({slot_sums}) AS frame_weights"),
            F.expr("bit_or(shiftleft(1L, _slot)) AS frame_bits"),
            *(F.max(name).alias(name) for name in BOUND_COLS),
        )
    )
    corner_slots = ", ".join(
        str(row * FRAME_SIDE + column)
        for row, column in product(range(PATCH_SIDE), repeat=2)
    )
    return (
        frames.withColumn("_corner", F.expr(f"explode(array({corner_slots}))"))
        .filter(count_cells_at(BLOCK_OFFSETS) > 0)
        .selectExpr(
            "*",
            f"{frame_start_sql('i')} + 1 + _corner div {FRAME_SIDE} AS i",
            f"{frame_start_sql('j')} + 1 + _corner % {FRAME_SIDE} AS j",
        )
        .filter(in_extent)
    )


def weight_at(di: int, dj: int) -> Column:
    """Return the weight at an offset from the position, or null if empty. Use after :func:`explode_neighborhoods`."""
    return F.expr(_weight_sql(di, dj))


def weight_sum(factors: Mapping[tuple[int, int], int]) -> Column:
    """Sum each offset's weight times its factor; 0 if all are empty. Use after :func:`explode_neighborhoods`."""
    return F.expr(
        " + ".join(
            f"{factor} * coalesce({_weight_sql(*offset)}, 0L)"
            for offset, factor in factors.items()
        )
    )


def count_cells_at(offsets: Iterable[tuple[int, int]]) -> Column:
    """Count the cells at the given offsets from the position. Use after :func:`explode_neighborhoods`."""
    bitmask = sum(1 << _slot(di, dj) for di, dj in offsets)
    return F.expr(f"bigint(bit_count(shiftright(frame_bits, _corner) & {bitmask}))")


def is_occupied() -> Column:
    """Return whether the position itself is occupied. Use after :func:`explode_neighborhoods`."""
    return count_cells_at([(0, 0)]) == 1


def _partition_by_tile(
    cells: DataFrame, extent: Extent, by: Sequence[str]
) -> DataFrame:
    """Repartition cells and their halo copies by ``_tile``, a hash of their grid and tile, and add the grid's bounds.

    An extents DataFrame is joined to the distinct tiles in use, and the result is joined to the cells without
    reshuffling them. Cells are therefore never shuffled on the grid key alone, however many grids there are.
    """
    replicated = CELL_TILING.with_halo(cells, 1).withColumn(
        "_tile", F.xxhash64(*by, *TILE_KEYS)
    )
    tiled = repartition_by_size(replicated, "_tile")
    if not isinstance(extent, DataFrame):
        return with_bounds(tiled, extent)
    tile_bounds = with_bounds(replicated.select("_tile", *by).distinct(), extent, by)
    tile_bounds = tile_bounds.withColumnsRenamed({name: f"_tile_{name}" for name in by})
    # Guard against hash collisions. An equality predicate would become a join key and cost another shuffle.
    same_grid = [
        f"coalesce({k} BETWEEN _tile_{k} AND _tile_{k}, {k} IS NULL AND _tile_{k} IS NULL)"
        for k in by
    ]
    return tiled.join(tile_bounds.hint("shuffle_hash"), "_tile").filter(
        " AND ".join(["true", *same_grid])
    )


def _weight_sql(di: int, dj: int) -> str:
    return f"frame_weights[_corner + {_slot(di, dj)}]"


def _slot(di: int, dj: int) -> int:
    """Return the slot index of an offset, relative to the neighbourhood's upper left corner."""
    return (di + 1) * FRAME_SIDE + dj + 1

"""Batched rectangular range queries over grids. A rectangle is ``(key, by..., i_min, i_max, j_min, j_max)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import explode_range, floor_div, floor_log2
from gridloom.operators.cells import (
    cell_totals,
    merge_cell_totals,
    select_weighted_cells,
)
from gridloom.operators.dense import SEGMENT_COL, explode_row_segments
from gridloom.operators.extent import BOUND_COLS, has_valid_bounds, is_in_bounds
from gridloom.operators.joins import join_on, disable_broadcast, union_all
from gridloom.operators.stretches import WORD_BITS, WORD_WIDTH, pack_row_words
from gridloom.operators.tiles import TILE_KEYS

# Tiles are 16 positions wide at level 1 and 16 times wider at each higher level.
LEVEL_BITS = 4
# Characters used to render occupied and empty positions.
OCCUPIED, EMPTY = "X", "."


def rectangle_totals(
    rectangles: DataFrame, cells: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(key, by..., n_cells, w_total, w_max)`` per rectangle. Null or inverted bounds give null aggregates.

    The range join is implemented as an equi-join on tiles. Each rectangle starts at the level where it spans at most 17
    tiles per axis, uses pre-aggregated totals for fully covered tiles, and descends only into non-empty boundary tiles.
    Its cost therefore scales with its perimeter rather than with the number of cells it contains.
    """
    cells = select_weighted_cells(cells, by)
    span = F.greatest(
        F.expr("i_max - i_min"), F.expr("j_max - j_min"), F.lit(1 << LEVEL_BITS)
    )
    start_level = floor_div(floor_log2(span), LEVEL_BITS)
    valid = rectangles.filter(has_valid_bounds()).select(
        key, *by, *BOUND_COLS, start_level.alias("_level")
    )
    top_level = valid.agg(F.max("_level")).first()[0] or 1

    partial_totals = []
    pending = valid.filter(F.col("_level") == top_level)
    for level in range(top_level, 1, -1):
        bits = level * LEVEL_BITS
        tile_totals = (
            _assign_tiles(cells, bits).groupBy(*by, *TILE_KEYS).agg(*cell_totals())
        )
        intersections = join_on(
            _split_by_tile(pending, bits), tile_totals, by, TILE_KEYS
        )
        covers_tile = (
            F.least(F.expr("i_max - i_min"), F.expr("j_max - j_min")) == (1 << bits) - 1
        )
        partial_totals.append(
            intersections.filter(covers_tile).select(key, "n_cells", "w_total", "w_max")
        )
        pending = (
            intersections.filter(~covers_tile)
            .select(*valid.columns)
            .union(valid.filter(F.col("_level") == level - 1))
        )
    matched_cells = join_on(
        _assign_tiles(cells, LEVEL_BITS),
        _split_by_tile(pending, LEVEL_BITS),
        by,
        TILE_KEYS,
    ).filter(is_in_bounds())
    partial_totals.append(
        matched_cells.selectExpr(key, "1L AS n_cells", "w AS w_total", "w AS w_max")
    )

    totals = union_all(partial_totals).groupBy(key).agg(*merge_cell_totals())
    sums = [
        F.when(has_valid_bounds(), F.coalesce(name, F.lit(0))).alias(name)
        for name in ("n_cells", "w_total")
    ]
    return rectangles.join(totals, key, "left").select(key, *by, *sums, "w_max")


def render_rectangles(
    rectangles: DataFrame, mask: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Render each row of each valid rectangle as ``(key, i, by..., picture)``, with one character per position."""
    bit_string = F.reverse(F.lpad(F.bin(F.coalesce("word", F.lit(0))), WORD_WIDTH, "0"))
    clipped_bits = F.substr(
        bit_string,
        F.expr(f"int(j_first & {WORD_WIDTH - 1}) + 1"),
        F.expr("int(j_last - j_first) + 1"),
    )
    segments = explode_row_segments(
        rectangles.select(key, *by, *BOUND_COLS), [key], WORD_BITS
    )
    return (
        join_on(segments, pack_row_words(mask, by), by, ["i", SEGMENT_COL], "left")
        .withColumn("text", F.translate(clipped_bits, "10", OCCUPIED + EMPTY))
        .groupBy(key, "i", *by)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct(SEGMENT_COL, "text")))["text"], ""
            ).alias("picture")
        )
    )


def _assign_tiles(cells: DataFrame, bits: int) -> DataFrame:
    return cells.withColumns(
        {"ti": F.shiftright("i", bits), "tj": F.shiftright("j", bits)}
    )


def _split_by_tile(rectangles: DataFrame, bits: int) -> DataFrame:
    """Explode each rectangle into one row per overlapping tile, with its bounds clipped to that tile."""

    def clip_bounds(tile_col: str, axis: str) -> dict[str, Column]:
        start = F.shiftleft(tile_col, bits)
        min_col, max_col = f"{axis}_min", f"{axis}_max"
        return {
            min_col: F.greatest(min_col, start),
            max_col: F.least(max_col, start + ((1 << bits) - 1)),
        }

    for tile_col, axis in zip(TILE_KEYS, ("i", "j")):
        tiles = explode_range(
            F.shiftright(f"{axis}_min", bits), F.shiftright(f"{axis}_max", bits)
        )
        rectangles = rectangles.withColumn(tile_col, tiles).withColumns(
            clip_bounds(tile_col, axis)
        )
    return disable_broadcast(rectangles)

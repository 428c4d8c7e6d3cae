"""Masks bit-packed into blocks ``(by..., bi, bj, bits)`` of 8 by 8 positions per 64-bit integer.

Packing is an aggregation with a map-side combine, so it deduplicates rows at no extra cost and reduces downstream
shuffle size by up to 64 times. A single bitwise operation then processes a whole block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS, explode_offsets
from gridloom.functions.words import UInt64Column
from gridloom.kernels import bitboard
from gridloom.operators.cells import has_position
from gridloom.operators.extent import Extent, with_bounds
from gridloom.operators.joins import union_all
from gridloom.operators.sizing import repartition_by_size
from gridloom.operators.tiles import TILE_KEYS, Tiling

BLOCK_KEYS = ("bi", "bj")
BLOCK_TILING = Tiling(bits=5, axes=BLOCK_KEYS)
BITS = UInt64Column("bits")
# Single-bit mask for position (i, j) within its block.
POSITION_BIT = UInt64Column("shiftleft(1L, int((i & 7) * 8 + (j & 7)))")
# Bit planes of each position's neighbour count, least significant first, as added by :func:`count_neighbors`.
COUNT_BIT_PLANES = tuple(UInt64Column(f"digit_{k}") for k in range(4))


def block_key_columns() -> list[Column]:
    """Return the key columns ``bi`` and ``bj`` of the block containing a position."""
    return [
        F.shiftright(F.col(axis).cast("long"), 3).alias(name)
        for axis, name in zip("ij", BLOCK_KEYS)
    ]


def pack_layers(layers: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Pack several masks in a single shuffle, producing one bitmask column named after each layer."""
    position_bits = union_all(
        mask.filter(has_position()).select(
            *by,
            *block_key_columns(),
            *(
                F.expr(POSITION_BIT.sql if layer == name else "0L").alias(layer)
                for layer in layers
            ),
        )
        for name, mask in layers.items()
    )
    return position_bits.groupBy(*by, *BLOCK_KEYS).agg(
        *(F.bit_or(layer).alias(layer) for layer in layers)
    )


def pack(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pack a mask into blocks, deduplicating positions and dropping rows with a null coordinate."""
    return pack_layers({"bits": mask}, by)


def explode_set_bits(blocks: DataFrame, bits: UInt64Column = BITS) -> DataFrame:
    """Return one row per set bit, adding its position ``i, j`` and the index ``bit`` used by :func:`bit_at`."""
    return (
        # If the word were nullable, Catalyst would infer a null check and inline the whole expression into it.
        blocks.withColumn("_chosen", F.coalesce(bits.column, F.lit(0)))
        .withColumn("_row", F.expr("explode(sequence(0, 7))"))
        .filter("shiftright(_chosen, _row * 8) & 255 != 0")
        .withColumn("_column", F.expr("explode(sequence(0, 7))"))
        .filter("shiftright(_chosen, _row * 8 + _column) & 1 = 1")
        .selectExpr(
            "* EXCEPT (_chosen, _row, _column)",
            "_row * 8 + _column AS bit",
            "bi * 8 + _row AS i",
            "bj * 8 + _column AS j",
        )
    )


def bit_at(*words: UInt64Column) -> Column:
    """Combine each word's bit at the current position into an integer, least significant bit first.

    Requires the ``bit`` column added by :func:`explode_set_bits`.
    """
    return F.expr(
        " + ".join(
            (((word >> "bit") & 1) << shift).sql for shift, word in enumerate(words)
        )
    )


def unpack(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpack blocks into a mask with one row per cell."""
    return explode_set_bits(blocks).select(*by, "i", "j")


def count_bits(bits: UInt64Column) -> Column:
    """Return an aggregate expression that counts the set bits in a group of blocks."""
    return F.expr(f"coalesce(sum(bit_count({bits.sql})), 0)")


def in_bounds_bits() -> UInt64Column:
    """Return a bitmask of the block's positions that lie within the row's bounds."""

    def axis_mask(
        prefix_masks: Sequence[int], block_col: str, min_col: str, max_col: str
    ) -> UInt64Column:
        lookup_sql = (
            "array("
            + ", ".join((UInt64Column("0L") | prefix).sql for prefix in prefix_masks)
            + ")"
        )
        through_max, below_min = (
            f"{lookup_sql}[int(greatest(0, least(8, {bound} - {block_col} * 8)))]"
            for bound in (f"{max_col} + 1", min_col)
        )
        return UInt64Column(through_max) & ~UInt64Column(below_min)

    return axis_mask(bitboard.ROW_PREFIX_MASKS, "bi", "i_min", "i_max") & axis_mask(
        bitboard.COLUMN_PREFIX_MASKS, "bj", "j_min", "j_max"
    )


def clip_blocks(blocks: DataFrame, extent: Extent, by: Sequence[str] = ()) -> DataFrame:
    """Clear the bits outside the extent, and add each grid's bounds as columns."""
    return clear_out_of_bounds(with_bounds(blocks, extent, by))


def clear_out_of_bounds(bounded_blocks: DataFrame) -> DataFrame:
    """Clear the out-of-bounds bits of blocks that already have bounds columns."""
    return bounded_blocks.withColumn("bits", (BITS & in_bounds_bits()).column)


def neighbor_block_columns(layer: str = "bits") -> dict[tuple[int, int], UInt64Column]:
    """Map each offset in a layer's 3 by 3 block neighbourhood to its column from :func:`with_neighbor_blocks`."""
    return {
        offset: UInt64Column(layer if offset == (0, 0) else f"{layer}_{k}")
        for k, offset in enumerate(BLOCK_OFFSETS)
    }


def with_neighbor_blocks(
    blocks: DataFrame,
    by: Sequence[str] = (),
    layers: Sequence[str] = ("bits",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the bits of the eight neighbouring blocks to every input block and every adjacent empty block.

    ``carry`` lists pass-through columns, which must be constant within a grid. The blocks are shuffled once, by tile.
    """
    neighbor_aggs = [
        F.expr(
            f"coalesce(bit_or(if(di = {di} AND dj = {dj}, {layer}, 0L)), 0L) AS {word.sql}"
        )
        for layer in layers
        for (di, dj), word in neighbor_block_columns(layer).items()
    ]
    return (
        repartition_by_size(BLOCK_TILING.with_halo(blocks, 1), *by, *TILE_KEYS)
        .select("*", explode_offsets(BLOCK_OFFSETS))
        .withColumns({"bi": F.expr("bi - di"), "bj": F.expr("bj - dj")})
        .filter(BLOCK_TILING.is_own())
        .groupBy(*by, *TILE_KEYS, *BLOCK_KEYS)
        .agg(*neighbor_aggs, *(F.max(name).alias(name) for name in carry))
        .drop(*TILE_KEYS)
    )


def with_word_columns(
    blocks: DataFrame, names: Sequence[UInt64Column], values: Sequence[UInt64Column]
) -> DataFrame:
    """Add word expressions as named columns, so that each is computed once even if it is reused downstream."""
    return blocks.selectExpr(
        "*",
        *(
            f"{value.sql} AS {name.sql}"
            for name, value in zip(names, values, strict=True)
        ),
    )


def count_neighbors(neighborhoods: DataFrame) -> DataFrame:
    """Add the :data:`COUNT_BIT_PLANES` columns to the output of :func:`with_neighbor_blocks`."""
    planes = [UInt64Column(f"neighbor_{k}") for k in range(8)]
    with_planes = with_word_columns(
        neighborhoods, planes, bitboard.neighbor_planes(neighbor_block_columns())
    )
    return with_word_columns(
        with_planes, COUNT_BIT_PLANES, bitboard.sum_bit_planes(planes)
    )

"""The 3 by 3 neighbourhood patterns of a mask, and shape matching based on them.

A position's *code* has bit ``b`` set if the ``b``-th position of its neighbourhood, in row-major order, is occupied.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS
from gridloom.functions.words import UInt64Column
from gridloom.kernels import bitboard
from gridloom.operators import blocks
from gridloom.operators.blocks import BITS, COUNT_BIT_PLANES
from gridloom.operators.joins import broadcast_if_small
from gridloom.operators.sizing import repartition_by_size

BIT_PLANES = tuple(UInt64Column(f"plane_{b}") for b in range(len(BLOCK_OFFSETS)))


def position_codes(
    mask: DataFrame, by: Sequence[str] = (), cells_only: bool = False
) -> DataFrame:
    """Return ``(by..., i, j, code)`` for all positions with a non-zero code; only occupied ones if ``cells_only``."""
    planes = [
        bitboard.shifted_bit_plane(blocks.neighbor_block_columns(), di, dj)
        for di, dj in BLOCK_OFFSETS
    ]
    with_planes = blocks.with_word_columns(
        blocks.with_neighbor_blocks(blocks.pack(mask, by), by), BIT_PLANES, planes
    )
    positions = blocks.explode_set_bits(
        with_planes, BITS if cells_only else reduce(or_, BIT_PLANES)
    )
    return positions.select(*by, "i", "j", blocks.bit_at(*BIT_PLANES).alias("code"))


def pattern_counts(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each code per grid: ``(by..., code, n_positions)``."""
    return (
        position_codes(mask, by)
        .groupBy(*by, "code")
        .agg(F.count("*").alias("n_positions"))
    )


def global_pattern_counts(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(code, n_positions, n_grids)`` over all grids, which shows what any neighbour rule would change."""
    totals = [F.sum("n_positions").alias("n_positions"), F.count("*").alias("n_grids")]
    return pattern_counts(mask, by).groupBy("code").agg(*totals)


def neighbor_count_profiles(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., n_cells, profile)``: the fractions of a grid's cells with 0, 1, ..., 8 occupied neighbours."""
    counts = F.array(
        *(
            blocks.count_bits(BITS & bitboard.match_counts(COUNT_BIT_PLANES, {n}))
            for n in range(9)
        )
    )
    return (
        blocks.count_neighbors(blocks.with_neighbor_blocks(blocks.pack(mask, by), by))
        .groupBy(*by)
        .agg(blocks.count_bits(BITS).alias("n_cells"), counts.alias("counts"))
        .filter("n_cells > 0")
        .select(
            *by,
            "n_cells",
            F.transform("counts", lambda count: count / F.col("n_cells")).alias(
                "profile"
            ),
        )
    )


def match_shapes(
    mask: DataFrame, shapes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., shape, i, j)`` for each anchor where a shape ``(shape, di, dj)`` occurs with no adjacent cells.

    A shape matches if and only if each of its cells has the same code in the mask as within the shape. Joining on the
    code therefore yields only a few candidate anchors per cell, and an anchor is kept if all the shape's cells match.
    """
    shape_codes = position_codes(
        shapes.selectExpr("shape", "di AS i", "dj AS j"), ["shape"], cells_only=True
    )
    shape_sizes = shapes.groupBy("shape").agg(
        F.count_distinct("di", "dj").alias("n_cells")
    )
    templates = shape_codes.withColumnsRenamed({"i": "di", "j": "dj"}).join(
        shape_sizes, "shape"
    )
    candidates = (
        position_codes(mask, by, cells_only=True)
        .join(broadcast_if_small(templates, shapes.count()), "code")
        .select(*by, "shape", F.expr("i - di AS i"), F.expr("j - dj AS j"), "n_cells")
    )
    anchor_keys = [*by, "shape", "i", "j"]
    return (
        repartition_by_size(candidates, *anchor_keys)
        .groupBy(*anchor_keys)
        .agg((F.count("*") == F.max("n_cells")).alias("complete"))
        .filter("complete")
        .drop("complete")
    )

"""Single-pass neighbourhood operations on masks. Weights, duplicates and rows with a null coordinate are ignored."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.kernels import bitboard
from gridloom.operators import blocks
from gridloom.operators.blocks import BITS, BLOCK_KEYS, COUNT_BIT_PLANES
from gridloom.operators.extent import BOUND_COLS, Extent, with_bounds
from gridloom.operators.joins import union_all
from gridloom.operators.neighbors import validate_neighbor_counts


def merge_cells(*masks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union several masks and deduplicate to one row per position."""
    if not masks:
        raise ValueError("at least one mask is needed")
    return blocks.unpack(
        blocks.pack(union_all(mask.select(*by, "i", "j") for mask in masks), by), by
    )


def clean_mask(
    mask: DataFrame,
    keep: Iterable[int],
    fill: Iterable[int],
    extent: Extent = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep the cells whose neighbour count is in ``keep`` and add the empty positions whose count is in ``fill``.

    All counts are computed from the input mask. ``keep=4..8, fill=5..8`` is the 3 by 3 majority filter.
    """
    return blocks.unpack(
        apply_rule_to_blocks(
            with_bounds(blocks.pack(mask, by), extent, by), keep, fill, by
        ),
        by,
    )


def apply_rule_to_blocks(
    bounded_blocks: DataFrame,
    keep: Iterable[int],
    fill: Iterable[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the :func:`clean_mask` rule to blocks with bounds columns, keeping the clipped input as ``before``."""
    next_bits = (
        bitboard.apply_rule(
            BITS,
            COUNT_BIT_PLANES,
            validate_neighbor_counts(keep, 0),
            validate_neighbor_counts(fill, 1),
        )
        & blocks.in_bounds_bits()
    )
    return _with_neighbor_counts(bounded_blocks, by).select(
        *by, *BLOCK_KEYS, BITS.column.alias("before"), next_bits.column.alias("bits")
    )


def classify_cells(
    mask: DataFrame,
    extent: Extent = None,
    low: int = 2,
    high: int = 3,
    gap: Iterable[int] = (3,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Label cells and adjacent empty positions by their neighbour count, returning ``(by..., i, j, n, label)``.

    A cell is ``sparse`` below ``low``, ``crowded`` above ``high`` and otherwise ``balanced``. An empty position is a
    ``gap`` if its count is in ``gap`` and otherwise ``fringe``.
    """
    if low > high:
        raise ValueError(f"low ({low}) must not exceed high ({high})")
    n_neighbors = F.col("n")
    cell_label = (
        F.when(n_neighbors < low, "sparse")
        .when(n_neighbors > high, "crowded")
        .otherwise("balanced")
    )
    empty_label = F.when(
        n_neighbors.isin(validate_neighbor_counts(gap, 1)), "gap"
    ).otherwise("fringe")
    label = F.when(blocks.bit_at(BITS) == 1, cell_label).otherwise(empty_label)
    dilated_bits = (
        BITS | ~bitboard.match_counts(COUNT_BIT_PLANES, {0})
    ) & blocks.in_bounds_bits()
    with_counts = _with_neighbor_counts(
        with_bounds(blocks.pack(mask, by), extent, by), by
    )
    positions = blocks.explode_set_bits(with_counts, dilated_bits).withColumn(
        "n", blocks.bit_at(*COUNT_BIT_PLANES)
    )
    return positions.select(*by, "i", "j", "n", label.alias("label"))


def _with_neighbor_counts(bounded_blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the blocks in and adjacent to the clipped mask, with their bounds and neighbour counts."""
    return blocks.count_neighbors(
        blocks.with_neighbor_blocks(
            blocks.clear_out_of_bounds(bounded_blocks), by, carry=BOUND_COLS
        )
    )

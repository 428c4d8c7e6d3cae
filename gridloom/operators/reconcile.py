"""Reconcile an actual mask against an expected one. Both are packed into the same rows, so no join is needed."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.words import UInt64Column
from gridloom.kernels import bitboard
from gridloom.operators import blocks

ACTUAL = UInt64Column("actual")
EXPECTED = UInt64Column("expected")
LAYERS = ("actual", "expected")


def compare_cells(
    actual: DataFrame, expected: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., n_actual, n_expected, n_missing, n_unexpected, matches)`` for every grid in either mask."""
    counts = (
        _pack_actual_and_expected(actual, expected, by)
        .groupBy(*by)
        .agg(
            blocks.count_bits(ACTUAL).alias("n_actual"),
            blocks.count_bits(EXPECTED).alias("n_expected"),
            blocks.count_bits(EXPECTED & ~ACTUAL).alias("n_missing"),
            blocks.count_bits(ACTUAL & ~EXPECTED).alias("n_unexpected"),
        )
    )
    return counts.withColumn("matches", F.expr("n_missing = 0 AND n_unexpected = 0"))


def cell_diff(
    actual: DataFrame, expected: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the symmetric difference of the masks as ``(by..., i, j, diff, near_miss)``.

    ``diff`` is ``missing`` or ``unexpected``. ``near_miss`` is true if the mask that lacks the position has an adjacent
    cell.
    """
    near_actual, near_expected = (
        reduce(or_, bitboard.neighbor_planes(blocks.neighbor_block_columns(layer)))
        for layer in LAYERS
    )
    mismatched_blocks = blocks.with_neighbor_blocks(
        _pack_actual_and_expected(actual, expected, by), by, LAYERS
    ).filter("actual != expected")
    flagged_blocks = mismatched_blocks.withColumn(
        "near", ((EXPECTED & near_actual) | (ACTUAL & near_expected)).column
    )
    return blocks.explode_set_bits(flagged_blocks, ACTUAL ^ EXPECTED).select(
        *by,
        "i",
        "j",
        F.when(blocks.bit_at(EXPECTED) == 1, "missing")
        .otherwise("unexpected")
        .alias("diff"),
        (blocks.bit_at(UInt64Column("near")) == 1).alias("near_miss"),
    )


def find_best_shift(
    actual: DataFrame, expected: DataFrame, reach: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Find the shift of ``actual``, up to ``reach`` along each axis, that maximizes its overlap with ``expected``.

    Returns ``(by..., di, dj, n_overlap, n_unshifted)`` for each grid with cells in both masks. Ties are broken by
    smallest Manhattan distance, then by lowest ``di`` and ``dj``.
    """
    if not 0 <= reach <= bitboard.BLOCK_SIDE:
        raise ValueError(f"reach must lie in 0..{bitboard.BLOCK_SIDE}, not {reach}")
    shifts = sorted(
        product(range(-reach, reach + 1), repeat=2),
        key=lambda s: (abs(s[0]) + abs(s[1]), s),
    )
    overlaps = [
        blocks.count_bits(
            ACTUAL
            & bitboard.shifted_bit_plane(
                blocks.neighbor_block_columns("expected"), *shift
            )
        )
        for shift in shifts
    ]
    totals = (
        blocks.with_neighbor_blocks(
            _pack_actual_and_expected(actual, expected, by), by, LAYERS
        )
        .groupBy(*by)
        .agg(
            F.array(*overlaps).alias("scores"),
            F.expr("bool_or(actual != 0) AND bool_or(expected != 0) AS in_both"),
        )
        .filter("in_both")
    )
    best_index = F.array_position("scores", F.array_max("scores")).cast("int")
    di, dj = (
        F.element_at(F.lit(list(offsets)), best_index).cast("long")
        for offsets in zip(*shifts)
    )
    return totals.select(
        *by,
        di.alias("di"),
        dj.alias("dj"),
        F.array_max("scores").alias("n_overlap"),
        F.col("scores")[0].alias("n_unshifted"),
    )


def _pack_actual_and_expected(
    actual: DataFrame, expected: DataFrame, by: Sequence[str]
) -> DataFrame:
    return blocks.pack_layers({"actual": actual, "expected": expected}, by)

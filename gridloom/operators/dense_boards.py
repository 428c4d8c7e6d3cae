"""Conversions between dense boards (one array per row) and packed blocks ``(board_id, side, bi, bj, bits)``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.words import UInt64Column
from gridloom.kernels import bitboard
from gridloom.operators import blocks
from gridloom.operators.blocks import BITS, BLOCK_KEYS, COUNT_BIT_PLANES
from gridloom.operators.boards import BOARD_KEYS, board_bounds, dense_row_reject_reason
from gridloom.operators.dense import explode_array_entries
from gridloom.operators.joins import join_on, repartition_for_fanout, union_all
from gridloom.operators.neighbors import validate_neighbor_counts

BOARD_SIDE_KEYS = (*BOARD_KEYS, "side")


def validate_dense_rows(dense_rows: DataFrame, boards: DataFrame) -> DataFrame:
    """Add the board's ``side`` and a reject ``reason`` to each dense row. The reason is null for valid rows."""
    return join_on(
        dense_rows, boards.select(*BOARD_SIDE_KEYS), BOARD_KEYS, how="left"
    ).withColumn("reason", dense_row_reject_reason())


def pack_dense_rows(validated_rows: DataFrame) -> DataFrame:
    """Pack the non-zero entries of valid rows into blocks, merging duplicate rows with a bitwise OR.

    Blocks with ``bj = 0`` are emitted even when empty; their ``rows`` bitmask records which rows were in the input.
    """
    entries = explode_array_entries(
        validated_rows.filter("reason IS NULL"), "i", "vals", by=BOARD_SIDE_KEYS
    ).filter("w != 0 OR j = 0")
    return entries.groupBy(*BOARD_SIDE_KEYS, *blocks.block_key_columns()).agg(
        F.expr(f"bit_or(if(w != 0, {blocks.POSITION_BIT.sql}, 0L)) AS bits"),
        F.expr("bit_or(if(j = 0, shiftleft(1L, int(i & 7)), 0L)) AS rows"),
    )


def unpack_dense_rows(packed: DataFrame, boards: DataFrame) -> DataFrame:
    """Return ``(board_id, i, digits)`` for every row of each distinct ``(board_id, side)``.

    ``digits`` is a string with one 0 or 1 per position. Blocks are shuffled once, by band of eight rows, and the
    strings are built after the shuffle.
    """
    bands = (
        boards.select(*BOARD_SIDE_KEYS)
        .distinct()
        .withColumn("bi", F.expr("explode(sequence(0, (side - 1) >> 3))"))
    )
    zero_padding_sql = (
        "repeat('0', int(8 * (block.bj - coalesce(get(band, k - 1).bj, -1) - 1)))"
    )
    block_digits_sql = (
        "reverse(lpad(bin(shiftright(block.bits, 8 * row) & 255), 8, '0'))"
    )
    row_digits_sql = f"rpad(array_join(transform(band, (block, k) -> {zero_padding_sql} || {block_digits_sql}), ''), int(side), '0')"
    return (
        repartition_for_fanout(
            union_all([packed.select(*BOARD_SIDE_KEYS, *BLOCK_KEYS, "bits"), bands]),
            *BOARD_KEYS,
            "bi",
        )
        .groupBy(*BOARD_SIDE_KEYS, "bi")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(bj, bits)) FILTER (WHERE bits != 0)) AS band"
            )
        )
        .withColumn("row", F.expr("explode(sequence(0, 7))"))
        .filter("bi * 8 + row BETWEEN 0 AND side - 1")
        .selectExpr(*BOARD_KEYS, "bi * 8 + row AS i", f"{row_digits_sql} AS digits")
    )


def apply_rule_to_dense_blocks(
    packed: DataFrame, keep: Iterable[int], fill: Iterable[int]
) -> DataFrame:
    """Apply one pass of a neighbour rule to packed blocks, clipping the result to the board's bounds."""
    next_bits = (
        bitboard.apply_rule(
            BITS,
            COUNT_BIT_PLANES,
            validate_neighbor_counts(keep, 0),
            validate_neighbor_counts(fill, 1),
        )
        & blocks.in_bounds_bits()
    )
    return _with_neighbor_counts(packed).select(
        *BOARD_SIDE_KEYS, *BLOCK_KEYS, next_bits.column.alias("bits")
    )


def pass_changes(
    packed: DataFrame, low: int, high: int, fill: Iterable[int]
) -> DataFrame:
    """Count the changes per board from one rule pass that keeps cells with ``low`` to ``high`` neighbours.

    Returns ``(board_id, side, n_missing_rows, n_before, n_sparse, n_crowded, n_born, n_after)``.
    """
    if not 0 <= low <= high <= 8:
        raise ValueError(f"need 0 <= low <= high <= 8, not {low} and {high}")
    metric_masks = {
        "n_before": BITS,
        "n_sparse": BITS & bitboard.match_counts(COUNT_BIT_PLANES, range(low)),
        "n_crowded": BITS & bitboard.match_counts(COUNT_BIT_PLANES, range(high + 1, 9)),
        "n_born": ~BITS
        & bitboard.match_counts(COUNT_BIT_PLANES, validate_neighbor_counts(fill, 1))
        & blocks.in_bounds_bits(),
    }
    changes = _with_neighbor_counts(packed).select(
        *BOARD_SIDE_KEYS,
        *(bits.column.alias(name) for name, bits in metric_masks.items()),
    )
    n_missing_rows = (F.col("side") - blocks.count_bits(UInt64Column("rows"))).alias(
        "n_missing_rows"
    )
    return (
        union_all([changes, packed.filter("bj = 0").select(*BOARD_SIDE_KEYS, "rows")])
        .groupBy(*BOARD_SIDE_KEYS)
        .agg(
            n_missing_rows,
            *(
                blocks.count_bits(UInt64Column(name)).alias(name)
                for name in metric_masks
            ),
        )
        .withColumn("n_after", F.expr("n_before - n_sparse - n_crowded + n_born"))
    )


def _with_neighbor_counts(packed: DataFrame) -> DataFrame:
    neighborhoods = blocks.with_neighbor_blocks(
        packed.drop("rows").filter("bits != 0"), BOARD_SIDE_KEYS
    )
    return blocks.count_neighbors(neighborhoods).select("*", *board_bounds())

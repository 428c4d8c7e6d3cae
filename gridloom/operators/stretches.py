"""Run-length encoding of masks into stretches (horizontal runs of cells), and detection of the holes between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.cells import has_position
from gridloom.operators.dense import SEGMENT_COL
from gridloom.operators.extent import UNBOUNDED
from gridloom.operators.graphs import POSITION, connected_components
from gridloom.operators.joins import join_on
from gridloom.operators.ordered import with_preceding_aggregates
from gridloom.operators.sizing import size_based_parallelism
from gridloom.sources.scratch import materialize

HOLE_KEYS = ("hole_i", "hole_j")
WORD_BITS = 5
WORD_WIDTH = 1 << WORD_BITS
ROW_SLICE_BITS = 16


def pack_row_words(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pack each row into 32-bit words, least significant bit first, returning ``(by..., i, _segment, word)``."""
    return (
        mask.filter(has_position())
        .groupBy(
            *by,
            F.expr("bigint(i) AS i"),
            F.expr(f"shiftright(bigint(j), {WORD_BITS}) AS {SEGMENT_COL}"),
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, int(j & {WORD_WIDTH - 1}))) AS word"))
    )


def run_lengths(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., i, j_first, j_last)`` for each maximal stretch of consecutive cells in a row.

    Most stretches are extracted from a single word. Only fragments that touch a word boundary are sorted and merged.
    """
    fragments = _extract_word_stretches(mask, by)
    at_boundary = F.expr(
        f"least(j_first & {WORD_WIDTH - 1}, (j_last + 1) & {WORD_WIDTH - 1}) = 0"
    )
    aggs = {"n_before": (F.sum, F.expr("j_last - j_first + 1"))}
    merged = (
        with_preceding_aggregates(
            fragments.filter(at_boundary),
            [*by, "i"],
            ["j_first"],
            F.shiftright("j_first", ROW_SLICE_BITS),
            aggs,
        )
        .groupBy(*by, "i", F.expr("j_first - coalesce(n_before, 0)"))
        .agg(F.min("j_first").alias("j_first"), F.max("j_last").alias("j_last"))
    )
    return fragments.filter(~at_boundary).unionByName(merged.select(*fragments.columns))


def enclosed_holes(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first position and size of every finite empty region as ``(by..., i, j, n_positions)``.

    Empty positions use 4-connectivity. The algorithm operates on the gaps between stretches, so its cost scales with
    the number of cells regardless of hole size.
    """
    return hole_sizes(labelled_gaps(mask, by), by).withColumnsRenamed(
        dict(zip(HOLE_KEYS, POSITION))
    )


def hole_sizes(gaps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., hole_i, hole_j, n_positions)`` for each :func:`labelled_gaps` component with no unbounded gap."""
    aggs = [
        F.sum("length").alias("n_positions"),
        F.bool_and(F.col("length").isNotNull()).alias("is_finite"),
    ]
    return (
        gaps.groupBy(*by, *HOLE_KEYS).agg(*aggs).filter("is_finite").drop("is_finite")
    )


def labelled_gaps(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each gap in a row with the first position of its connected component.

    Returns ``(by..., i, j, length, hole_i, hole_j)``. The unbounded gaps at both ends of a row have a null length.
    """
    with size_based_parallelism(mask):
        sweep = materialize(
            _sweep_row_pairs(_extract_word_stretches(mask, by), by), "row-pairs"
        )
    gaps = sweep.filter("in_upper AND j_first > upper_gap").select(
        *by,
        "i",
        F.col("upper_gap").alias("j"),
        (F.col("j_first") - F.col("upper_gap")).alias("length"),
    )
    edges = sweep.filter(
        F.col("j_first") > F.greatest("upper_gap", "lower_gap")
    ).select(
        *by,
        "i",
        F.coalesce("upper_gap", F.lit(UNBOUNDED.j_min)).alias("j"),
        (F.col("i") + 1).alias("to_i"),
        F.coalesce("lower_gap", F.lit(UNBOUNDED.j_min)).alias("to_j"),
    )
    with size_based_parallelism(mask):
        labelled = join_on(
            gaps, connected_components(edges, by=by), by, POSITION, "full"
        )
    return labelled.selectExpr(
        *by,
        *POSITION,
        "length",
        "coalesce(to_i, i) AS hole_i",
        "coalesce(to_j, j) AS hole_j",
    )


def _extract_word_stretches(mask: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the stretches of a mask, split at word boundaries."""
    j_first = F.expr(f"{SEGMENT_COL} * {WORD_WIDTH} + bit")
    trailing_ones = F.expr("bit_count(rest & ~(rest + 1))")
    return (
        pack_row_words(mask, by)
        .selectExpr("*", "word & ~shiftleft(word, 1) AS starts")
        .withColumn("bit", F.expr(f"explode(sequence(0, {WORD_WIDTH - 1}))"))
        .filter("getbit(starts, bit) = 1")
        .withColumn("rest", F.expr("shiftright(word, bit)"))
        .select(
            *by,
            "i",
            j_first.alias("j_first"),
            (j_first + trailing_ones - 1).alias("j_last"),
        )
    )


def _sweep_row_pairs(stretches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sweep rows ``i`` and ``i + 1`` together, annotating each stretch with the start of the latest gap in each row."""
    row_pairs = stretches.withColumn("in_upper", F.explode(F.lit([True, False])))
    row_pairs = row_pairs.withColumn("i", F.expr("if(in_upper, i, i - 1)"))
    aggs = {
        "upper_gap": (F.max, F.expr("if(in_upper, j_last + 1, NULL)")),
        "lower_gap": (F.max, F.expr("if(in_upper, NULL, j_last + 1)")),
    }
    row_slice = F.shiftright("j_first", ROW_SLICE_BITS)
    return with_preceding_aggregates(
        row_pairs, [*by, "i"], ["j_first", "in_upper"], row_slice, aggs
    ).drop("j_last")

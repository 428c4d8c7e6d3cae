"""Contour tracing: the outlines of regions and their holes as polygons.

A cell is the square between the corners ``(i, j)`` and ``(i + 1, j + 1)``. Outlines are traced with the cells on their
right and turn left at ambiguous corners, so diagonally adjacent cells share one outline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.graphs import resolve_pointers
from gridloom.operators.patterns import position_codes

# The headings east, south, west and north, and for each the code bit of the cell ahead and to the right of a corner.
HEADING_OFFSETS = ((0, 1), (1, 0), (0, -1), (-1, 0))
AHEAD_RIGHT_BITS = (4, 3, 0, 1)
EDGE_KEYS = ("i", "j", "heading")
RING_KEYS = ("to_i", "to_j", "to_heading")


def trace_outlines(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., i, j, is_hole, n_edges, corners)`` for each closed ring.

    ``corners`` is the array of the ring's vertices in traversal order, starting at ``(i, j)``, the first in row-major
    order. Edges are ordered by distributed list ranking; only a ring's vertices are collected into its result row.
    """
    vertices = resolve_pointers(
        _edges(mask, by), EDGE_KEYS, by, carry=["is_turn"]
    ).filter("is_turn")
    rings = (
        vertices.groupBy(*by, *RING_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(n_steps, i, j)), false) AS turns"))
        .withColumn(
            "_path",
            F.expr(
                "CAST(arrays_zip(turns.i, turns.j) AS ARRAY<STRUCT<i: LONG, j: LONG>>)"
            ),
        )
        .withColumn("_start", F.expr("int(array_position(_path, array_min(_path)))"))
        .withColumn(
            "corners",
            F.expr(
                "concat(slice(_path, _start, size(_path)), slice(_path, 1, _start - 1))"
            ),
        )
    )
    # The rank difference gives the path length from the start to the end vertex; one straight side closes the ring.
    start_vertex = F.element_at("turns", 1)
    end_vertex = F.element_at("turns", -1)
    n_edges = sum(
        F.abs(start_vertex[name] - end_vertex[name]) for name in ("n_steps", "i", "j")
    )
    first_corner = F.col("corners")[0]
    second_corner = F.col("corners")[1]
    return rings.select(
        *by,
        first_corner["i"].alias("i"),
        first_corner["j"].alias("j"),
        (first_corner["j"] == second_corner["j"]).alias("is_hole"),
        n_edges.alias("n_edges"),
        "corners",
    )


def _edges(mask: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return every boundary edge, keyed by its end corner and heading, with a pointer to the next edge."""

    def lookup_by_heading(values: Sequence[int], heading: Column) -> Column:
        return F.lit(list(values))[F.pmod(heading, F.lit(4)).cast("int")]

    def is_occupied(quarter_turns: int) -> Column:
        return (
            F.getbit(
                "code",
                lookup_by_heading(AHEAD_RIGHT_BITS, F.col("heading") + quarter_turns),
            )
            == 1
        )

    ahead_left, ahead_right, behind_right, behind_left = (
        is_occupied(turns) for turns in (-1, 0, 1, 2)
    )
    heading_delta = F.when(ahead_left, -1).when(ahead_right, 0).otherwise(1)
    di, dj = (
        lookup_by_heading(offsets, F.col("to_heading"))
        for offsets in zip(*HEADING_OFFSETS)
    )
    return (
        position_codes(mask, by)
        .withColumn("heading", F.expr("explode(sequence(0L, 3L))"))
        .filter(behind_right & ~behind_left)
        .withColumn("to_heading", F.pmod(F.col("heading") + heading_delta, F.lit(4)))
        .withColumns(
            {
                "to_i": F.col("i") + di,
                "to_j": F.col("j") + dj,
                "is_turn": F.expr("heading != to_heading"),
            }
        )
        .drop("code")
    )

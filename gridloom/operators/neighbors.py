"""Counts and weights of the eight neighbours of a position. There is no wrap-around at the edge of an extent."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import NEIGHBOR_OFFSETS, explode_offsets
from gridloom.operators.cells import select_weighted_cells
from gridloom.operators.extent import Extent, is_in_bounds, with_bounds
from gridloom.operators.patches import (
    count_cells_at,
    explode_neighborhoods,
    is_occupied,
    weight_at,
    weight_sum,
)


def validate_neighbor_counts(counts: Iterable[int], min_count: int) -> list[int]:
    """Validate, deduplicate and sort neighbour counts. Empty positions need at least 1, as infinitely many have 0."""
    sorted_counts = sorted(set(counts))
    if any(count not in range(min_count, 9) for count in sorted_counts):
        raise ValueError(
            f"neighbour counts must lie in {min_count}..8, not {sorted_counts}"
        )
    return sorted_counts


def aggregate_neighborhoods(
    cells: DataFrame, extent: Extent = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., i, j, occupied, w, n, w_sum)`` for every cell and adjacent empty position, in one shuffle."""
    return explode_neighborhoods(cells, extent, by).select(
        *by,
        "i",
        "j",
        is_occupied().alias("occupied"),
        weight_at(0, 0).alias("w"),
        count_cells_at(NEIGHBOR_OFFSETS).alias("n"),
        weight_sum(dict.fromkeys(NEIGHBOR_OFFSETS, 1)).alias("w_sum"),
    )


def expand_neighbors(
    cells: DataFrame, extent: Extent = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., i, j, ni, nj, w)`` for each cell and each adjacent position in the extent, occupied or not."""
    return (
        with_bounds(select_weighted_cells(cells, by), extent, by)
        .filter(is_in_bounds())
        .select("*", explode_offsets(NEIGHBOR_OFFSETS))
        .withColumns({"ni": F.col("i") + F.col("di"), "nj": F.col("j") + F.col("dj")})
        .filter(is_in_bounds("ni", "nj"))
        .select(*by, "i", "j", "ni", "nj", "w")
    )


def neighbor_sum(
    cells: DataFrame, extent: Extent = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., i, j, n, w_sum)`` for every position, occupied or not, that has an occupied neighbour."""
    return (
        aggregate_neighborhoods(cells, extent, by)
        .filter("n > 0")
        .select(*by, "i", "j", "n", "w_sum")
    )


def with_neighbors(
    cells: DataFrame, extent: Extent = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., i, j, w, n, w_sum)`` for every cell; ``n`` and ``w_sum`` are 0 for an isolated cell."""
    return (
        aggregate_neighborhoods(cells, extent, by).filter("occupied").drop("occupied")
    )


def filter_by_neighbors(
    cells: DataFrame,
    counts: Iterable[int],
    extent: Extent = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the cells whose number of occupied neighbours is in ``counts``; ``{0}`` finds isolated outliers."""
    return (
        with_neighbors(cells, extent, by)
        .filter(F.col("n").isin(validate_neighbor_counts(counts, 0)))
        .drop("n", "w_sum")
    )


def frontier(
    cells: DataFrame,
    extent: Extent = None,
    counts: Iterable[int] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(by..., i, j, n, w_sum)`` for empty positions adjacent to a cell, with ``n`` in ``counts`` if given."""
    empty = (
        aggregate_neighborhoods(cells, extent, by)
        .filter("NOT occupied")
        .select(*by, "i", "j", "n", "w_sum")
    )
    return (
        empty
        if counts is None
        else empty.filter(F.col("n").isin(validate_neighbor_counts(counts, 1)))
    )

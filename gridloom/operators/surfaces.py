"""Surface analysis of weighted grids: smoothing, denoising, peaks, basins and hot spots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.coordinates import BLOCK_OFFSETS, NEIGHBOR_OFFSETS
from gridloom.operators.cells import select_weighted_cells
from gridloom.operators.extent import Extent
from gridloom.operators.graphs import resolve_pointers
from gridloom.operators.joins import join_on
from gridloom.operators.neighbors import with_neighbors
from gridloom.operators.patches import (
    explode_neighborhoods,
    is_occupied,
    weight_at,
    weight_sum,
)


def smooth(
    cells: DataFrame, extent: Extent = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the 1-2-1 weighted mean of each non-empty 3x3 neighbourhood as ``(by..., i, j, smooth)``.

    Empty positions count as 0. Positions outside the extent are excluded, so edge values are not biased towards 0.
    """

    def sum_in_bounds_weights(axis: str) -> Column:
        return F.expr(f"2 + int({axis} > {axis}_min) + int({axis} < {axis}_max)")

    total = weight_sum(
        {(di, dj): (2 - abs(di)) * (2 - abs(dj)) for di, dj in BLOCK_OFFSETS}
    )
    mean = total / (sum_in_bounds_weights("i") * sum_in_bounds_weights("j"))
    return explode_neighborhoods(cells, extent, by).select(
        *by, "i", "j", mean.alias("smooth")
    )


def median_filter(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the lower median of the non-null weights in each cell's 3x3 neighbourhood.

    Returns ``(by..., i, j, w, filtered)``.
    """
    n_non_null = sum(
        weight_at(di, dj).isNotNull().cast("int") for di, dj in BLOCK_OFFSETS
    )
    lower_median = F.sort_array("block", asc=False)[F.shiftright(n_non_null, 1)]
    return _with_neighborhood_weights(cells, by).select(
        *by, "i", "j", "w", lower_median.alias("filtered")
    )


def top_peaks(cells: DataFrame, top_n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return each grid's ``top_n`` highest-ranked peaks as ``(by..., place, i, j, w, block_w)``.

    A peak is a strict local maximum, and peaks are ranked by the total weight of their 3x3 neighbourhood. Spark also
    applies the rank limit on the map side, so a grid sends at most ``top_n`` rows per task into the final shuffle.
    """
    max_neighbor_weight = F.greatest(
        *(weight_at(di, dj) for di, dj in NEIGHBOR_OFFSETS)
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("block_w"), "i", "j")
    return (
        _with_neighborhood_weights(cells, by)
        .filter(F.coalesce(F.col("w") > max_neighbor_weight, F.col("w").isNotNull()))
        .withColumn("block_w", weight_sum(dict.fromkeys(BLOCK_OFFSETS, 1)))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*by, F.col("place").cast("long"), "i", "j", "w", "block_w")
    )


def hotspot_scores(cells: DataFrame, min_z: float, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., i, j, k, block_w, z)`` for cells whose absolute Getis-Ord z-score is at least ``min_z``.

    The score compares the weight of the ``k`` cells in a 3x3 neighbourhood with ``k`` cells sampled from the whole grid.
    """
    cells = select_weighted_cells(cells, by)
    moments = [
        "count(*) AS n_cells",
        "sum(w) / count(*) AS mean",
        "if(min(w) < max(w), stddev_pop(w), 0) AS deviation",
    ]
    grid_stats = cells.groupBy(*by).agg(*map(F.expr, moments))
    local_stats = with_neighbors(cells, by=by).select(
        *by, "i", "j", F.expr("n + 1 AS k"), F.expr("w + w_sum AS block_w")
    )
    z = F.expr(
        "try_divide(block_w - mean * k, deviation * sqrt(try_divide(k * (n_cells - k), n_cells - 1)))"
    )
    return (
        join_on(local_stats, grid_stats, by)
        .select(*by, "i", "j", "k", "block_w", z.alias("z"))
        .filter(F.abs("z") >= min_z)
    )


def peak_basins(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign each cell to a peak by steepest ascent, returning ``(by..., i, j, peak_i, peak_j, n_steps)``.

    Each cell points to the highest-weight cell in its 3x3 neighbourhood, and a cell that points to itself is a peak.
    Ties are broken by the lowest ``i``, then the lowest ``j``.
    """
    pointers = (
        _with_neighborhood_weights(cells, by)
        .withColumn("best", F.array_position("block", F.array_max("block")) - 1)
        .select(
            *by,
            "i",
            "j",
            F.expr("i + best div 3 - 1 AS to_i"),
            F.expr("j + best % 3 - 1 AS to_j"),
        )
    )
    return resolve_pointers(pointers, by=by).withColumnsRenamed(
        {"to_i": "peak_i", "to_j": "peak_j"}
    )


def _with_neighborhood_weights(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each cell with ``w`` and ``block``, its nine neighbourhood weights in row-major order (null if empty)."""
    weights = F.array(*(weight_at(di, dj) for di, dj in BLOCK_OFFSETS))
    return (
        explode_neighborhoods(cells, by=by)
        .filter(is_occupied())
        .withColumns({"w": weight_at(0, 0), "block": weights})
    )

"""Conversions between sparse cells and dense layouts. Zero-filling is deferred until after the last shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import explode_range
from gridloom.operators.cells import select_weighted_cells
from gridloom.operators.extent import BOUND_COLS, Extent, has_valid_bounds, with_bounds
from gridloom.operators.joins import repartition_for_fanout, union_all

SEGMENT_COL = "_segment"
SEGMENT_BITS = 5
BAND_BITS = 6


def explode_array_entries(
    dense_rows: DataFrame, i: str, vals: str, j_min: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Explode arrays into ``(by..., i, j, w)``, including zero and null entries. ``j`` starts at ``j_min``."""
    entries = dense_rows.filter(F.col(i).isNotNull()).select(
        *by, F.col(i).alias("i"), F.posexplode(vals).alias("j", "w")
    )
    return entries.withColumn("j", F.col("j").cast("long") + j_min)


def cells_from_rows(
    dense_rows: DataFrame,
    i: str = "i",
    vals: str = "vals",
    j_min: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Convert a raster with one array per row to sparse cells, keeping the largest non-zero value per position."""
    return (
        explode_array_entries(dense_rows, i, vals, j_min, by)
        .filter("w != 0")
        .groupBy(*by, "i", "j")
        .agg(F.max("w").alias("w"))
    )


def densify(cells: DataFrame, extent: Extent, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., i, j, w)`` for every position in a finite extent, filling empty positions with 0.

    Weights at the same position are summed. A fixed rectangle applies to every grid that has a cell; a DataFrame of
    extents determines which grids are returned.
    """
    segments = _densify_segments(cells, extent, by, together=["i", SEGMENT_COL])
    positions = segments.select(
        *by, "i", "j_first", F.posexplode("vals").alias("_place", "w")
    )
    return positions.select(*by, "i", F.expr("j_first + _place AS j"), "w")


def cells_to_rows(
    cells: DataFrame, extent: Extent, by: Sequence[str] = ()
) -> DataFrame:
    """Return the same values as :func:`densify` as ``(by..., i, vals)``, with one array per row in column order.

    Only segments inside the extent are collected, so no group is larger than its output array.
    """
    vals = F.flatten(F.sort_array(F.collect_list(F.struct("j_first", "vals")))["vals"])
    return (
        _densify_segments(cells, extent, by, together=["i"])
        .groupBy(*by, "i")
        .agg(vals.alias("vals"))
    )


def explode_box_rows(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode rectangles into one row per ``i``, first repartitioning by row band so large ones span many tasks."""
    bands = repartition_for_fanout(
        _split_along_axis(boxes.filter(has_valid_bounds()), "i", "_band", BAND_BITS),
        *keys,
        "_band",
    )
    return bands.withColumn("i", explode_range(F.col("i_first"), F.col("i_last"))).drop(
        "_band", "i_first", "i_last"
    )


def explode_row_segments(
    boxes: DataFrame, keys: Sequence[str], segment_bits: int
) -> DataFrame:
    """Split each rectangle's rows at multiples of ``2 ** segment_bits``, adding ``i, _segment, j_first, j_last``."""
    return _split_along_axis(
        explode_box_rows(boxes, keys), "j", SEGMENT_COL, segment_bits
    )


def _densify_segments(
    cells: DataFrame, extent: Extent, by: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Return ``(by..., i, j_first, vals)`` for every row segment in the extent.

    Cells are unioned with marker rows holding each segment's bounds and shuffled once, on the ``by`` and ``together``
    columns. A single aggregation in that stage sums each position's weights into its array slot.
    """
    cells = select_weighted_cells(cells, by)
    markers = explode_row_segments(
        _grid_bounds(cells, extent, by), by, SEGMENT_BITS
    ).select(*by, "i", SEGMENT_COL, "j_first", "j_last")
    width = 1 << SEGMENT_BITS
    entries = cells.selectExpr(
        *by,
        "i",
        f"j >> {SEGMENT_BITS} AS {SEGMENT_COL}",
        f"int(j & {width - 1}) AS _slot",
        "w",
    )
    slot_sums_sql = ", ".join(
        f"coalesce(sum(w) FILTER (WHERE _slot = {slot}), 0)" for slot in range(width)
    )
    vals_sql = f"slice(array({slot_sums_sql}), int(max(j_first) & {width - 1}) + 1, int(max(j_last) - max(j_first)) + 1)"
    return (
        repartition_for_fanout(union_all([markers, entries]), *by, *together)
        .groupBy(*by, "i", SEGMENT_COL)
        .agg(F.max("j_first").alias("j_first"), F.expr(vals_sql).alias("vals"))
        .filter("j_first IS NOT NULL")
    )


def _split_along_axis(
    boxes: DataFrame, axis: str, chunk_col: str, chunk_bits: int
) -> DataFrame:
    """Split rectangles along an axis into one row per chunk, with the chunk's index and first and last coordinates."""
    chunk_index = explode_range(
        F.shiftright(f"{axis}_min", chunk_bits), F.shiftright(f"{axis}_max", chunk_bits)
    )
    start = F.shiftleft(chunk_col, chunk_bits)
    first = F.greatest(f"{axis}_min", start)
    last = F.least(f"{axis}_max", start + ((1 << chunk_bits) - 1))
    return boxes.withColumn(chunk_col, chunk_index).withColumns(
        {f"{axis}_first": first, f"{axis}_last": last}
    )


def _grid_bounds(cells: DataFrame, extent: Extent, by: Sequence[str]) -> DataFrame:
    """Return ``(by..., bounds...)`` for each grid to densify."""
    if extent is None:
        raise ValueError("a dense layout needs a finite extent")
    if isinstance(extent, DataFrame):
        return extent.select(*by, *BOUND_COLS)
    return with_bounds(cells.groupBy(*by).count().drop("count"), extent)

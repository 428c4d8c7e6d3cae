"""Connected-component labelling. A region is a maximal set of cells connected by edges or corners (8-connectivity)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gridloom.kernels.bitboard import BLOCK_SIDE
from gridloom.kernels.graphs import label_cells
from gridloom.operators import blocks
from gridloom.operators.cells import select_weighted_cells
from gridloom.operators.digests import mask_digests
from gridloom.operators.graphs import merge_tile_components
from gridloom.operators.joins import join_on
from gridloom.operators.masks import merge_cells
from gridloom.operators.sizing import size_based_parallelism
from gridloom.operators.tiles import CELL_TILING, map_tiles
from gridloom.sources.scratch import materialize

REGION_KEYS = ("region_i", "region_j")
ROOT_COLS = ("to_i", "to_j")
PIECE_KEYS = ("piece_i", "piece_j")
# The aggregate function that merges the partial values of each region measure.
MEASURE_AGGS = {
    "region_cells": F.sum,
    "region_w": F.sum,
    "i_max": F.max,
    "j_min": F.min,
    "j_max": F.max,
}


def label_regions(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each cell with its region and that region's measures.

    Returns ``(by..., i, j, region_i, region_j, region_cells, region_w, i_max, j_min, j_max)``. A region is identified
    by its first cell in row-major order, so ``region_i`` is also its minimum row. Regions within one tile are resolved
    locally. Only pieces of regions that cross a tile boundary are merged, and their cells are joined by piece rather
    than by region, so that a very large region does not become a hot key.
    """
    single_tile_cells, cross_tile_cells, pieces = _label_within_tiles(cells, by)
    regions = join_on(
        pieces.select(*by, *PIECE_KEYS, *ROOT_COLS),
        pieces.groupBy(*by, *ROOT_COLS).agg(*_merge_measures()),
        by,
        ROOT_COLS,
    )
    labelled = single_tile_cells.unionByName(
        join_on(cross_tile_cells, regions, by, PIECE_KEYS).select(
            *single_tile_cells.columns
        )
    )
    return labelled.withColumnsRenamed(dict(zip(ROOT_COLS, REGION_KEYS)))


def region_summary(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., i, j, n_cells, w_total, i_min, i_max, j_min, j_max)`` per region, keyed by its first cell."""
    single_tile_cells, _, pieces = _label_within_tiles(cells, by)
    cross_tile_regions = pieces.groupBy(*by, *ROOT_COLS).agg(*_merge_measures())
    regions = (
        single_tile_cells.filter("i = to_i AND j = to_j")
        .drop("i", "j")
        .unionByName(cross_tile_regions)
    )
    totals = ["region_cells AS n_cells", "region_w AS w_total"]
    return regions.selectExpr(
        *by,
        "to_i AS i",
        "to_j AS j",
        *totals,
        "to_i AS i_min",
        "i_max",
        "j_min",
        "j_max",
    )


def count_region_shapes(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count regions by shape across all grids, ignoring translation, rotation and reflection.

    Returns ``(by..., i, j, n_cells, n_regions, n_grids)``, where the position is the first cell of the first region
    with that shape. A shape's canonical form is the minimum over its eight orientations, encoded as a bitmap if it fits
    in one block and as a digest otherwise.
    """
    region_keys = [*by, *REGION_KEYS]
    row_offsets = (F.expr("i - region_i"), F.expr("i_max - i"))
    column_offsets = (F.expr("j - j_min"), F.expr("j_max - j"))
    orientations = [
        pair for u in row_offsets for v in column_offsets for pair in ((u, v), (v, u))
    ]
    cells = label_regions(merge_cells(mask, by=by), by)
    fits_in_block = F.expr(f"greatest(i_max - region_i, j_max - j_min) < {BLOCK_SIDE}")

    bitmaps = (
        F.bit_or(F.call_function("shiftleft", F.expr("1L"), (u * 8 + v).cast("int")))
        for u, v in orientations
    )
    small_shapes = (
        cells.filter(fits_in_block)
        .groupBy(*region_keys)
        .agg(F.count("*"), F.hex(F.least(*bitmaps)))
    )
    positions = F.array(
        *(F.struct(u.alias("i"), v.alias("j")) for u, v in orientations)
    )
    oriented = cells.filter(~fits_in_block).select(
        *region_keys, F.posexplode(positions).alias("_turn", "_place")
    )
    oriented = blocks.pack(
        oriented.select(*region_keys, "_turn", "_place.*"), [*region_keys, "_turn"]
    )
    large_shapes = (
        mask_digests(oriented, [*region_keys, "_turn"])
        .groupBy(*region_keys)
        .agg(F.max("n_cells"), F.min("digest"))
    )
    with size_based_parallelism(mask):
        shapes = materialize(
            small_shapes.union(large_shapes).toDF(*region_keys, "n_cells", "_shape"),
            "shapes",
        )
    return (
        shapes.groupBy(*by, "n_cells", "_shape")
        .agg(
            F.count("*").alias("n_regions"),
            F.min(F.struct(*region_keys)).alias("first"),
        )
        .groupBy("n_cells", "_shape")
        .agg(
            F.sum("n_regions").alias("n_regions"),
            F.count("*").alias("n_grids"),
            F.min("first").alias("first"),
        )
        .select("first.*", "n_cells", "n_regions", "n_grids")
        .withColumnsRenamed(dict(zip(REGION_KEYS, ("i", "j"))))
    )


def _label_within_tiles(
    cells: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the labelled cells of single-tile regions, the other cells with their piece keys, and each piece's root."""
    cells = select_weighted_cells(cells, by)
    weight_type = (
        "long" if isinstance(cells.schema["w"].dataType, IntegralType) else "double"
    )
    tiled = CELL_TILING.with_halo(cells, 1).withColumns(
        {
            "own": CELL_TILING.is_own(),
            "w": F.coalesce(F.col("w").cast(weight_type), F.lit(0)),
        }
    )
    output_schema = (
        f"i long, j long, w {weight_type}, own boolean, is_cut boolean, to_i long, to_j long, "
        f"region_cells long, region_w {weight_type}, i_max long, j_min long, j_max long"
    )
    local_labels = materialize(
        map_tiles(tiled, label_cells, ["i", "j", "w", "own"], output_schema, by),
        "pieces",
    )

    cross_tile_cells = (
        local_labels.filter("own AND is_cut")
        .select(*by, "i", "j", "w", *ROOT_COLS)
        .withColumnsRenamed(dict(zip(ROOT_COLS, PIECE_KEYS)))
    )
    cell_measures = dict(
        zip(MEASURE_AGGS, (F.lit(1), F.col("w"), F.col("i"), F.col("j"), F.col("j")))
    )
    pieces = (
        cross_tile_cells.withColumns(cell_measures)
        .groupBy(*by, *PIECE_KEYS)
        .agg(*_merge_measures())
    )
    boundary_cells = local_labels.filter(F.col("is_cut") & CELL_TILING.at_seam())
    pieces = merge_tile_components(
        pieces.withColumns(dict(zip(ROOT_COLS, map(F.col, PIECE_KEYS)))),
        boundary_cells,
        by,
    )
    return (
        local_labels.filter("NOT is_cut").select(
            *by, "i", "j", *ROOT_COLS, *MEASURE_AGGS
        ),
        cross_tile_cells,
        materialize(pieces, "joined-pieces"),
    )


def _merge_measures() -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in MEASURE_AGGS.items()]

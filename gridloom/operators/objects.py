"""Region analysis: containment hierarchy, motion under a neighbour rule, and matching between two layers.

A region is an 8-connected component of cells, and a hole is a finite, 4-connected component of empty positions. Each
is identified by its first position in row-major order.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.words import UInt64Column
from gridloom.operators import blocks
from gridloom.operators.blocks import BITS, BLOCK_KEYS
from gridloom.operators.graphs import POSITION
from gridloom.operators.joins import join_on, join_salted, union_all
from gridloom.operators.masks import merge_cells
from gridloom.operators.morphology import NeighborRule, apply_rules
from gridloom.operators.ordered import with_preceding_aggregates
from gridloom.operators.regions import REGION_KEYS, label_regions
from gridloom.operators.sizing import size_based_parallelism
from gridloom.operators.stretches import (
    HOLE_KEYS,
    ROW_SLICE_BITS,
    hole_sizes,
    labelled_gaps,
)
from gridloom.sources.scratch import materialize

OWNER_COLS = ("owner_i", "owner_j")


class RegionHierarchy(NamedTuple):
    """``regions`` has columns ``(by..., region_i, region_j, hole_i, hole_j, parent_i, parent_j, depth, n_holes)``.

    ``holes`` has columns ``(by..., hole_i, hole_j, n_positions, owner_i, owner_j)``.
    """

    regions: DataFrame
    holes: DataFrame


def build_region_hierarchy(mask: DataFrame, by: Sequence[str] = ()) -> RegionHierarchy:
    """Return every hole with its enclosing region (its owner), and every region with its enclosing hole, if any.

    A region's parent is the owner of its enclosing hole, and its depth is the number of its ancestors. No recursive
    traversal is needed: along a grid row, the depth increases when crossing from a region into one of its own holes and
    decreases when crossing back, so it is a running sum regardless of the nesting depth.
    """

    def with_region_at(
        df: DataFrame, i_expr: str, j_expr: str, output_cols: Sequence[str]
    ) -> DataFrame:
        join_keys = {"_i": F.expr(i_expr), "_j": F.expr(j_expr)}
        return join_on(
            df.withColumns(join_keys),
            cells.toDF(*by, *join_keys, *output_cols),
            by,
            list(join_keys),
        ).drop(*join_keys)

    with size_based_parallelism(mask):
        labelled = label_regions(merge_cells(mask, by=by), by)
        cells = materialize(
            labelled.select(*by, *POSITION, *REGION_KEYS), "labelled-cells"
        )
        gaps = materialize(labelled_gaps(mask, by), "labelled-gaps")
        holes = materialize(
            with_region_at(hole_sizes(gaps, by), "hole_i - 1", "hole_j", OWNER_COLS),
            "holes",
        )
        crossings = join_salted(
            gaps, holes.drop("n_positions"), [*by, *HOLE_KEYS], POSITION
        )
        crossings = with_region_at(crossings, "i", "j - 1", ("left_i", "left_j"))
        crossings = materialize(
            with_region_at(crossings, "i", "j + length", REGION_KEYS), "crossings"
        )
    depth_delta = F.expr(
        "int(left_i = owner_i AND left_j = owner_j) - int(region_i = owner_i AND region_j = owner_j)"
    )
    nested_regions = (
        with_preceding_aggregates(
            crossings,
            [*by, "i"],
            ["j"],
            F.shiftright("j", ROW_SLICE_BITS),
            {"before": (F.sum, depth_delta)},
        )
        .filter("i = region_i AND j + length = region_j")
        .select(
            *by,
            *REGION_KEYS,
            *HOLE_KEYS,
            *OWNER_COLS,
            (F.coalesce("before", F.lit(0)) + depth_delta).alias("depth"),
        )
        .withColumnsRenamed(dict(zip(OWNER_COLS, ("parent_i", "parent_j"))))
    )
    regions = cells.filter("i = region_i AND j = region_j").select(*by, *REGION_KEYS)
    for region_attrs in (
        nested_regions,
        holes.groupBy(*by, *OWNER_COLS).count().toDF(*by, *REGION_KEYS, "n_holes"),
    ):
        regions = join_on(regions, region_attrs, by, REGION_KEYS, "left")
    return RegionHierarchy(regions.fillna({"depth": 0, "n_holes": 0}), holes)


def region_motion(
    mask: DataFrame, rule: NeighborRule, n_passes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Classify each region by evolving it in isolation on an unbounded grid for up to eight passes of a rule.

    Returns ``(by..., region_i, region_j, n_cells, n_after, period, di, dj, kind)``. ``period`` is the fewest passes
    after which the exact shape recurs, translated by ``(di, dj)``. ``kind`` is ``vanished``, ``changing`` if the shape
    does not recur, ``moving``, ``still`` or ``oscillating``.
    """
    group_keys = [*by, *REGION_KEYS]
    cells = label_regions(merge_cells(mask, by=by), by).select(*group_keys, *POSITION)
    initial_blocks = materialize(blocks.pack(cells, group_keys), "figures")
    pass_results = apply_rules(
        blocks.clip_blocks(initial_blocks, None), [rule] * n_passes, group_keys
    )
    pass_structs = F.array(
        *(
            F.expr(f"struct({k + 1}L AS period, pass_{k} AS bits)")
            for k in range(n_passes)
        )
    )
    states = pass_results.select(
        *group_keys, *BLOCK_KEYS, F.inline(pass_structs)
    ).filter("bits != 0")
    states = materialize(states, "later-figures")

    # A state can only match the initial shape if the cell counts are equal; its first cell then gives the offset.
    n_cells = blocks.count_bits(BITS)
    initial_counts = initial_blocks.groupBy(*group_keys).agg(n_cells.alias("n_cells"))
    state_stats = states.groupBy(*group_keys, "period").agg(
        n_cells.alias("n"), _first_cell_agg().alias("first")
    )
    outcomes = join_on(initial_counts, state_stats, by, REGION_KEYS, "left")
    outcomes = outcomes.selectExpr(
        "* EXCEPT (first)", "first.i - region_i AS di", "first.j - region_j AS dj"
    )
    outcomes = materialize(outcomes, "outcomes")
    state_keys = [*group_keys, "period"]
    sizes = outcomes.withColumnRenamed("n", "count")
    shifted = blocks.explode_set_bits(
        join_salted(
            states, outcomes.filter("n = n_cells"), state_keys, BLOCK_KEYS, counts=sizes
        )
    )
    aligned_blocks = blocks.pack(
        shifted.withColumns({"i": F.expr("i - di"), "j": F.expr("j - dj")}), state_keys
    )
    overlaps = (
        join_on(
            aligned_blocks,
            initial_blocks.withColumnRenamed("bits", "original"),
            group_keys,
            BLOCK_KEYS,
        )
        .groupBy(*group_keys, "period")
        .agg(blocks.count_bits(BITS & UInt64Column("original")).alias("n_shared"))
    )
    kind = (
        F.when(F.col("n_after") == 0, "vanished")
        .when(F.col("period").isNull(), "changing")
        .when(F.expr("di != 0 OR dj != 0"), "moving")
        .when(F.col("period") == 1, "still")
        .otherwise("oscillating")
    )
    return (
        join_on(outcomes, overlaps, group_keys, ["period"], "left")
        .groupBy(*group_keys, "n_cells")
        .agg(
            F.expr(f"max(if(period = {n_passes}, n, 0)) AS n_after"),
            F.expr(
                "min(struct(period, di, dj)) FILTER (WHERE n_shared = n_cells) AS back"
            ),
        )
        .select(*group_keys, "n_cells", "n_after", "back.*")
        .withColumn("kind", kind)
    )


def match_regions(layers: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Match each region of two named masks to the region of the other mask with the largest intersection.

    Returns ``(by..., layer, region_i, region_j, n_cells, n_partners, match_i, match_j, overlap)``. ``n_partners``
    counts intersecting regions, ties are broken in row-major order, and ``overlap`` is the match's Jaccard similarity.
    """
    layer_a, layer_b = layers
    layer_keys = [*by, "layer"]
    combined = union_all(
        mask.select(*by, F.lit(name).alias("layer"), *POSITION)
        for name, mask in layers.items()
    )
    region = F.struct(*REGION_KEYS, F.col("region_cells").alias("n_cells"))
    overlaps = (
        label_regions(merge_cells(combined, by=layer_keys), layer_keys)
        .groupBy(*by, *POSITION)
        .agg(
            *(
                F.max(F.when(F.col("layer") == name, region)).alias(side)
                for side, name in zip("ab", layers)
            )
        )
        .groupBy(*by, "a", "b")
        .agg(F.count("*").alias("n_shared"))
    )
    directed_pairs = [
        F.struct(
            F.lit(name).alias("layer"),
            F.col(own_col).alias("own"),
            F.col(other_col).alias("other"),
        )
        for name, own_col, other_col in ((layer_a, "a", "b"), (layer_b, "b", "a"))
    ]
    jaccard_sql = "n_shared / (own.n_cells + other.n_cells - n_shared)"
    match_sql = f"struct(-n_shared, other.region_i AS match_i, other.region_j AS match_j, {jaccard_sql} AS overlap)"
    return (
        overlaps.select(*by, "n_shared", F.inline(F.array(*directed_pairs)))
        .filter("own IS NOT NULL")
        .groupBy(*layer_keys, "own")
        .agg(
            F.count("other").alias("n_partners"),
            F.expr(f"min({match_sql}) FILTER (WHERE other IS NOT NULL) AS best"),
        )
        .select(
            *layer_keys,
            "own.*",
            "n_partners",
            "best.match_i",
            "best.match_j",
            "best.overlap",
        )
    )


def _first_cell_agg() -> Column:
    """Return an aggregate over non-empty blocks that finds their first cell in row-major order."""
    # Count trailing zeros. A word with only the sign bit set is special-cased, since subtracting 1 would overflow.
    trailing_zeros = "bit_count(~bits & (if(bits = shiftleft(1L, 63), 0, bits) - 1))"
    return F.expr(
        f"min(struct(bi * 8 + {trailing_zeros} div 8 AS i, bj * 8 + {trailing_zeros} % 8 AS j))"
    )

"""Morphological operations on masks that require many neighbour passes.

A shuffle per pass would dominate the runtime. Instead each tile of packed blocks gets a halo wide enough for many
passes and runs them within one task, so tiles only exchange halos between batches of passes.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import chain, repeat
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import explode_offsets
from gridloom.functions.words import UInt64Column
from gridloom.kernels import passes
from gridloom.kernels.bitboard import BLOCK_SIDE
from gridloom.operators import blocks
from gridloom.operators.blocks import BLOCK_KEYS, COUNT_BIT_PLANES
from gridloom.operators.extent import BOUND_COLS
from gridloom.operators.joins import join_on, union_all
from gridloom.operators.neighbors import validate_neighbor_counts
from gridloom.operators.tiles import TILE_KEYS, Kernel, Tiling, map_tiles
from gridloom.sources.scratch import materialize

MAX_VERSIONS = 8
DIAGONALS = ((-1, -1), (-1, 1), (1, -1), (1, 1))


class Exchange(NamedTuple):
    """A halo exchange configuration: the tiling and the halo width in blocks."""

    tiles: Tiling
    halo: int

    @property
    def n_passes(self) -> int:
        """The number of passes for which the halo guarantees exact results within a tile."""
        return self.halo * BLOCK_SIDE

    def share(self, packed: DataFrame) -> DataFrame:
        return self.tiles.with_halo(packed, self.halo)

    def run(
        self,
        tiled: DataFrame,
        kernel: Kernel,
        input_cols: Sequence[str],
        output_schema: str,
        by: Sequence[str],
    ) -> DataFrame:
        """Run a kernel on each tile's blocks and drop the halo rows from the result."""
        key_cols = [*TILE_KEYS, *BLOCK_KEYS]
        schema = ", ".join([*(f"{name} long" for name in key_cols), output_schema])
        return (
            map_tiles(tiled, kernel, [*key_cols, "bits", *input_cols], schema, by)
            .filter(self.tiles.is_own())
            .drop(*TILE_KEYS)
        )


RULE_EXCHANGE = Exchange(Tiling(bits=6, axes=BLOCK_KEYS), halo=1)
# Most masks converge in the first exchange. The remaining regions are thick or long, so they get larger tiles and more
# passes. The last exchange is repeated until convergence.
FIRST_EXCHANGE = Exchange(Tiling(bits=6, axes=BLOCK_KEYS), halo=4)
LATER_EXCHANGES = (
    Exchange(Tiling(bits=8, axes=BLOCK_KEYS), halo=16),
    Exchange(Tiling(bits=10, axes=BLOCK_KEYS), halo=64),
)


class NeighborRule(NamedTuple):
    """The neighbour counts at which a pass keeps a cell, and at which it fills an empty position."""

    keep: Iterable[int]
    fill: Iterable[int]


MAJORITY = NeighborRule(keep=range(4, 9), fill=range(5, 9))
SHRINK = NeighborRule(keep=(8,), fill=())
GROW = NeighborRule(keep=range(9), fill=range(1, 9))


def apply_rules(
    bounded_blocks: DataFrame, rules: Sequence[NeighborRule], by: Sequence[str] = ()
) -> DataFrame:
    """Apply up to eight rules in order, with one shuffle, to blocks from :func:`~gridloom.operators.blocks.clip_blocks`.

    Returns blocks in the same format, with additional columns ``pass_0, pass_1, ...`` for the bits after each rule.
    """
    if not 1 <= len(rules) <= BLOCK_SIDE:
        raise ValueError(
            f"one exchange covers 1 to {BLOCK_SIDE} passes, not {len(rules)}"
        )
    rule_counts = [
        (validate_neighbor_counts(keep, 0), validate_neighbor_counts(fill, 1))
        for keep, fill in rules
    ]
    pass_cols = [f"pass_{k}" for k in range(len(rules))]
    tiled = RULE_EXCHANGE.share(bounded_blocks.filter("bits != 0"))
    output_schema = ", ".join(f"{name} long" for name in (*BOUND_COLS, *pass_cols))
    pass_results = RULE_EXCHANGE.run(
        tiled, partial(passes.apply_rules, rule_counts), BOUND_COLS, output_schema, by
    )
    return pass_results.filter(f"({' | '.join(pass_cols)}) != 0").withColumn(
        "bits", F.col(pass_cols[-1])
    )


def open_close(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Apply a 3 by 3 opening then closing to an unbounded mask, removing thin features and filling narrow gaps."""
    packed = blocks.clip_blocks(blocks.pack(mask, by), None)
    return blocks.unpack(apply_rules(packed, (SHRINK, GROW, GROW, SHRINK), by), by)


def mask_core(mask: DataFrame, min_neighbors: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the k-core ``(by..., i, j, n)``: the largest subset in which every cell has at least ``min_neighbors``."""
    peel_kernel = partial(passes.peel, *validate_neighbor_counts([min_neighbors], 0))
    core = _remove_until_stable(blocks.pack(mask, by), lambda _: peel_kernel, by)
    neighbor_counts = blocks.count_neighbors(blocks.with_neighbor_blocks(core, by))
    return blocks.explode_set_bits(neighbor_counts).select(
        *by, "i", "j", blocks.bit_at(*COUNT_BIT_PLANES).alias("n")
    )


def skeleton(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce a mask to its centre lines using Zhang-Suen thinning (1984)."""
    thinned = _remove_until_stable(
        blocks.pack(mask, by),
        lambda exchange: partial(passes.thin, exchange.n_passes),
        by,
    )
    return blocks.unpack(thinned, by)


def cell_depth(mask: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., i, j, depth)``: the Chebyshev distance from each cell to the nearest empty position.

    One exchange computes depths up to the halo width. A cell at least ``2 * s`` deep is exactly ``s`` deeper than the
    shallowest of the four cells ``s`` away on its diagonals, so each further iteration extends the range by half and
    only processes the deep cells.
    """
    limit = FIRST_EXCHANGE.n_passes
    bit_planes = [UInt64Column(f"depth_{k}") for k in range(limit.bit_length())]
    tiled = FIRST_EXCHANGE.share(blocks.pack(mask, by))
    output_schema = ", ".join(f"{plane.sql} long" for plane in bit_planes)
    layers = materialize(
        FIRST_EXCHANGE.run(
            tiled, partial(passes.count_layers, limit), (), output_schema, by
        ),
        "depths",
    )
    occupied = reduce(or_, bit_planes)
    cells = blocks.explode_set_bits(layers, occupied).select(
        *by, "i", "j", blocks.bit_at(*bit_planes).alias("depth")
    )

    resolved = []
    at_limit = layers.filter(bit_planes[-1].column != 0)
    while not at_limit.isEmpty():
        step = limit // 2
        resolved.append(cells.filter(F.col("depth") < limit - step))
        cells = materialize(
            _extend_depths(
                cells.filter(F.col("depth") >= limit - step), limit, step, by
            ),
            "depths",
        )
        limit += step
        at_limit = cells.filter(F.col("depth") == limit)
    return union_all([*resolved, cells])


def _extend_depths(
    cells: DataFrame, limit: int, step: int, by: Sequence[str]
) -> DataFrame:
    """Extend depths capped at ``limit`` to depths capped at ``limit + step``."""
    neighbor_depths = (
        cells.select(
            "*",
            explode_offsets(
                [(0, 0), *((di * step, dj * step) for di, dj in DIAGONALS)]
            ),
        )
        .groupBy(*by, F.expr("i + di AS i"), F.expr("j + dj AS j"))
        .agg(
            F.expr("max(if(di = 0, depth, NULL)) AS own"),
            F.expr("min(if(di = 0, NULL, depth)) AS diagonal"),
        )
        .filter("own IS NOT NULL")
    )
    depth = F.when(F.col("own") < limit, F.col("own")).otherwise(
        F.col("diagonal") + step
    )
    return neighbor_depths.select(*by, "i", "j", depth.alias("depth"))


def _remove_until_stable(
    packed: DataFrame, kernel_factory: Callable[[Exchange], Kernel], by: Sequence[str]
) -> DataFrame:
    """Run a kernel that only removes cells until every tile has converged.

    After the first exchange only the tiles near an unconverged block are rerun, and only changed blocks are written.
    The current state of a block is the bitwise AND of its versions.
    """

    def remove_cells(exchange: Exchange, tiled_blocks: DataFrame) -> DataFrame:
        flags = {
            "outermost": ~exchange.tiles.is_own(margin=exchange.halo - 1),
            "at_seam": exchange.tiles.at_seam(),
        }
        output_schema = "bits long, changed boolean, unsettled boolean"
        return exchange.run(
            tiled_blocks.withColumns(flags),
            kernel_factory(exchange),
            list(flags),
            output_schema,
            by,
        )

    def merge_versions(versions: Sequence[DataFrame]) -> DataFrame:
        if len(versions) == 1:
            return versions[0].select(*by, *BLOCK_KEYS, "bits").filter("bits != 0")
        return (
            union_all(versions)
            .groupBy(*by, *BLOCK_KEYS)
            .agg(F.bit_and("bits").alias("bits"))
            .filter("bits != 0")
        )

    versions = [
        materialize(
            remove_cells(FIRST_EXCHANGE, FIRST_EXCHANGE.share(packed)), "blocks"
        )
    ]
    exchanges = chain(LATER_EXCHANGES, repeat(LATER_EXCHANGES[-1]))
    while not (unconverged := versions[-1].filter("unsettled")).isEmpty():
        exchange = next(exchanges)
        if len(versions) >= MAX_VERSIONS:
            versions = [materialize(merge_versions(versions), "blocks")]
        active_tiles = exchange.share(unconverged).select(*by, *TILE_KEYS).distinct()
        tiled = join_on(
            exchange.share(union_all(versions)),
            active_tiles,
            by,
            TILE_KEYS,
            "left_semi",
        )
        versions.append(
            materialize(
                remove_cells(exchange, tiled).filter("changed"), "changed-blocks"
            )
        )
    return merge_versions(versions)

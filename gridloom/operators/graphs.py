"""Connected components and path resolution for grid graphs, using contraction over progressively larger tiles.

A node is a position ``(i, j)``, optionally with additional integer columns. An edge (link) or pointer goes from the
columns listed in ``node`` to the same names prefixed with ``to_``. Each tile is solved locally, and only edges that
cross a tile boundary (seam) are passed to the next level. The work per level therefore shrinks with the total boundary
length, and the number of levels is logarithmic in the grid's width, regardless of the length or shape of its regions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.kernels.graphs import label_links, shorten_pointers
from gridloom.operators.joins import join_on
from gridloom.operators.tiles import CELL_TILING, TILE_KEYS, Tiling, map_tiles
from gridloom.sources.scratch import materialize

POSITION = ("i", "j")
# A first-level tile has at most 2 ** FIRST_TILE_BITS nodes.
FIRST_TILE_BITS = 15
LEVEL_BITS = 2
# Once every grid has at most this many edges left, each grid is processed as a single tile.
FINISH_LINKS = 100_000
WHOLE_GRID_BITS = 62


def connected_components(
    edges: DataFrame, node: Sequence[str] = POSITION, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per node that has an edge, pointing to the minimum node of its component.

    Tiles are split along every column of ``node``, so more columns give a smaller initial tile side.
    """
    return _label_components(edges, node, by, FIRST_TILE_BITS // len(node))


def merge_tile_components(
    local_components: DataFrame, shared_nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Remap ``local_components`` from tile-local roots to the minimum node of each global component.

    For each node seen by multiple tiles, ``shared_nodes`` has one row per tile, pointing to its root in that tile.
    """
    return _merge_roots(
        local_components,
        _with_min_root(shared_nodes, POSITION, by),
        POSITION,
        by,
        CELL_TILING.bits,
    )


def resolve_pointers(
    pointers: DataFrame,
    node: Sequence[str] = POSITION,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Resolve every node to the terminal node of its path, and add the path length as ``n_steps``.

    Each node must have exactly one pointer, to a node at the same or an adjacent position. A path ends at a node that
    points to itself, and all paths entering a cycle end at the same node of that cycle. ``carry`` lists pass-through
    columns, which must be numeric or boolean and non-null.
    """
    initial_paths = pointers.withColumns(
        {"n_steps": F.lit(1).cast("long"), "arrived": F.lit(False)}
    )
    return _resolve_paths(initial_paths, node, by, CELL_TILING.bits, carry).drop(
        "arrived"
    )


def _label_components(
    edges: DataFrame, node: Sequence[str], by: Sequence[str], tile_bits: int
) -> DataFrame:
    columns = [*node, *_target_columns(node)]
    tiled = _assign_tiles(
        edges, [f"greatest({name}, to_{name})" for name in node], tile_bits
    )
    labels = map_tiles(
        tiled, partial(label_links, node), columns, _schema_ddl(edges, columns), by
    )
    if tile_bits >= WHOLE_GRID_BITS:
        return labels
    labels = materialize(_with_min_root(labels, node, by), "component-labels")
    return _merge_roots(
        labels.filter("is_first").select(*by, *columns), labels, node, by, tile_bits
    )


def _with_min_root(
    labels: DataFrame, node: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add each node's minimum root across tiles, and flag one row with that root as ``is_first``."""
    node_window = Window.partitionBy(*by, *node).orderBy(*_target_columns(node))
    min_root_cols = {
        f"lowest_{name}": F.first(f"to_{name}").over(node_window) for name in node
    }
    return labels.withColumns(
        {**min_root_cols, "is_first": F.row_number().over(node_window) == 1}
    )


def _merge_roots(
    df: DataFrame,
    labels: DataFrame,
    node: Sequence[str],
    by: Sequence[str],
    tile_bits: int,
) -> DataFrame:
    """Connect roots that share a node, label the contracted graph at the next level, and remap the roots in ``df``."""
    target_cols = _target_columns(node)
    edges = labels.select(
        *by, *(F.col(f"lowest_{name}").alias(name) for name in node), *target_cols
    )
    edges = materialize(
        edges.filter(F.array(*node) != F.array(*target_cols)).distinct(), "seam-links"
    )
    next_bits = _next_tile_bits(edges, by, tile_bits)
    if next_bits is None:
        return df
    root_mapping = _rename_for_next_hop(
        _label_components(edges, node, by, next_bits), node, by
    )
    resolved_targets = {
        f"to_{name}": F.coalesce(f"end_{name}", f"to_{name}") for name in node
    }
    return (
        join_on(df, root_mapping, by, target_cols, "left")
        .withColumns(resolved_targets)
        .select(*df.columns)
    )


def _resolve_paths(
    pointers: DataFrame,
    node: Sequence[str],
    by: Sequence[str],
    tile_bits: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    target_cols = _target_columns(node)
    columns = [*node, *target_cols, "n_steps", "arrived", *carry]
    tiled = _assign_tiles(pointers, POSITION, tile_bits)
    paths = map_tiles(
        tiled,
        partial(shorten_pointers, node),
        columns,
        _schema_ddl(pointers, columns),
        by,
    )
    if tile_bits >= WHOLE_GRID_BITS:
        return paths
    paths = materialize(paths, "paths")
    unresolved_paths = paths.filter("NOT arrived")
    entry_nodes = unresolved_paths.select(*by, *target_cols).distinct().toDF(*by, *node)
    boundary_paths = paths.filter(Tiling(tile_bits).at_seam())
    entry_pointers = materialize(
        join_on(boundary_paths, entry_nodes, by, node, "left_semi"), "seam-pointers"
    )
    next_bits = _next_tile_bits(entry_pointers, by, tile_bits)
    if next_bits is None:
        return paths
    path_suffixes = _rename_for_next_hop(
        _resolve_paths(entry_pointers, node, by, next_bits),
        node,
        by,
        F.col("n_steps").alias("more_steps"),
    )
    n_steps = F.when(F.array(*node) == F.array(*target_cols), 0).otherwise(
        F.col("n_steps") + F.col("more_steps")
    )
    resolved_paths = (
        join_on(unresolved_paths, path_suffixes, by, target_cols)
        .withColumns({f"to_{name}": F.col(f"end_{name}") for name in node})
        .withColumns({"n_steps": n_steps, "arrived": F.lit(True)})
    )
    return paths.filter("arrived").unionByName(resolved_paths.select(*paths.columns))


def _next_tile_bits(df: DataFrame, by: Sequence[str], tile_bits: int) -> int | None:
    """Return ``tile_bits`` for the next level, or None if no rows remain."""
    max_rows_per_grid = df.groupBy(*by).count().agg(F.max("count")).first()[0]
    if not max_rows_per_grid:
        return None
    return (
        WHOLE_GRID_BITS if max_rows_per_grid <= FINISH_LINKS else tile_bits + LEVEL_BITS
    )


def _assign_tiles(df: DataFrame, place: Sequence[str], tile_bits: int) -> DataFrame:
    """Add the tile keys. Coordinates beyond the second are hashed into ``ti``; a collision only merges two tiles."""
    if tile_bits >= WHOLE_GRID_BITS:
        return df.withColumns(dict.fromkeys(TILE_KEYS, F.lit(0)))
    tiling = Tiling(tile_bits, (place[0], place[1]))
    extra_indices = [F.expr(tiling.index(axis)) for axis in place[2:]]
    return tiling.assign(df).withColumn(
        "ti", F.xxhash64("ti", *extra_indices) if extra_indices else F.col("ti")
    )


def _rename_for_next_hop(
    pointers: DataFrame, node: Sequence[str], by: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Rename source columns to ``to_*`` and target columns to ``end_*``, for joining with incoming pointers."""
    join_keys = [F.col(name).alias(f"to_{name}") for name in node]
    return pointers.select(
        *by,
        *join_keys,
        *(F.col(f"to_{name}").alias(f"end_{name}") for name in node),
        *extra_cols,
    )


def _target_columns(node: Sequence[str]) -> list[str]:
    return [f"to_{name}" for name in node]


def _schema_ddl(df: DataFrame, columns: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in columns
    )

"""Tile-local graph contraction. Nodes are integer tuples, ordered lexicographically."""

import numpy as np

from gridloom.kernels.positions import position_key_delta, locate, encode_position_keys

# Offsets of the four neighbours that follow a position in row-major order.
FORWARD_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_cells(tile, **cells):
    """Label each cell with its 8-connected component within the tile and that component's aggregates.

    ``to_i, to_j`` is the component's first cell. ``is_cut`` marks components that extend into the halo; any other
    component is a complete region, so its totals and bounds are final.
    """
    keys = encode_position_keys(tile, cells["i"], cells["j"])
    order = np.argsort(keys)
    keys, cells = keys[order], {name: values[order] for name, values in cells.items()}
    targets = np.concatenate(
        [locate(keys, keys + position_key_delta(di, dj)) for di, dj in FORWARD_OFFSETS]
    )
    edge_indices = np.flatnonzero(targets >= 0)
    root = find_component_roots(
        len(keys), edge_indices % len(keys), targets[edge_indices]
    )
    is_child = root != np.arange(len(root))

    def aggregate_by_component(ufunc, values):
        aggregates = values.copy()
        ufunc.at(aggregates, root[is_child], values[is_child])
        return aggregates[root]

    return {
        "tile": tile,
        **cells,
        "to_i": cells["i"][root],
        "to_j": cells["j"][root],
        "is_cut": aggregate_by_component(np.logical_or, ~cells["own"]),
        "region_cells": np.bincount(root)[root],
        "region_w": aggregate_by_component(np.add, cells["w"]),
        "i_max": aggregate_by_component(np.maximum, cells["i"]),
        "j_min": aggregate_by_component(np.minimum, cells["j"]),
        "j_max": aggregate_by_component(np.maximum, cells["j"]),
    }


def label_links(node, tile, **links):
    """Replace a tile's edges with one edge from each node to the smallest node in its connected component."""
    nodes, source, target = _index_nodes(node, tile, links)
    root = find_component_roots(len(nodes["tile"]), source, target)
    return {**nodes, **{f"to_{name}": nodes[name][root] for name in node}}


def shorten_pointers(node, tile, n_steps, arrived, **pointers):
    """Apply pointer jumping until each pointer leaves the tile or reaches a terminal node.

    A terminal node is either a known endpoint or the smallest node of a cycle.
    """
    nodes, source, target = _index_nodes(node, tile, pointers)
    node_ids = np.arange(len(nodes["tile"]))
    successor, steps, is_terminal = (
        node_ids.copy(),
        np.zeros_like(node_ids),
        np.zeros(len(node_ids), bool),
    )
    successor[source], steps[source] = target, n_steps

    # Once the step count exceeds the tile's node count, every path has entered and fully traversed its cycle.
    jump, min_visited = successor, node_ids
    for _ in range(int(np.bincount(tile).max()).bit_length()):
        jump, min_visited = jump[jump], np.minimum(min_visited, min_visited[jump])
    is_terminal[source] = min_visited[jump[source]] == source
    is_terminal[target[arrived]] = True
    successor[is_terminal], steps[is_terminal] = node_ids[is_terminal], 0

    while (successor[successor] != successor).any():
        successor, steps = successor[successor], steps + steps[successor]
    endpoints = {f"to_{name}": nodes[name][successor[source]] for name in node}
    return {
        "tile": tile,
        **pointers,
        **endpoints,
        "n_steps": steps[source],
        "arrived": is_terminal[successor[source]],
    }


def _index_nodes(node, tile, links):
    """Return each tile's distinct nodes in ascending order, and every edge's source and target index into them."""
    endpoints = {
        "tile": np.tile(tile, 2),
        **{name: np.concatenate([links[name], links[f"to_{name}"]]) for name in node},
    }
    order = np.lexsort(list(endpoints.values())[::-1])
    ordered = {name: values[order] for name, values in endpoints.items()}
    is_new = np.r_[
        True, np.any([values[1:] != values[:-1] for values in ordered.values()], axis=0)
    ]
    index = np.empty_like(order)
    index[order] = np.cumsum(is_new) - 1
    return (
        {name: values[is_new] for name, values in ordered.items()},
        index[: len(tile)],
        index[len(tile) :],
    )


def find_component_roots(n_nodes, src, dst):
    """Return the smallest node in each node's connected component, using union-find with path compression."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root

"""Sortable position keys for neighbour lookups in a batch of tiles."""

import numpy as np

LOCAL_BITS = 20


def encode_position_keys(tile, i, j):
    """Encode ``(tile, i, j)`` as order-preserving integer keys, regardless of a tile's distance from the origin."""
    tile_start = np.searchsorted(tile, tile)
    bias = 1 << (LOCAL_BITS - 1)
    return (tile << 2 * LOCAL_BITS) + position_key_delta(
        i - i[tile_start] + bias, j - j[tile_start] + bias
    )


def position_key_delta(di, dj):
    """Return the change in a position key for an offset of ``(di, dj)``."""
    return (di << LOCAL_BITS) + dj


def locate(keys, lookup_keys):
    """Return the index of each lookup key in the sorted ``keys``, or -1 if it is missing."""
    index = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[index] == lookup_keys, index, -1)

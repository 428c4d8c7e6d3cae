"""Multi-pass neighbourhood kernels over the bit-packed blocks of a tile and its halo.

Data beyond the halo is unavailable, and the resulting boundary error propagates inward by one position per pass.
A halo of ``h`` blocks therefore keeps the tile itself exact for ``8 * h`` passes.
"""

from functools import reduce
from operator import and_

import numpy as np

from gridloom.kernels import bitboard
from gridloom.kernels.positions import position_key_delta, locate, encode_position_keys

OFFSETS = ((0, 0), *bitboard.COMPASS_OFFSETS)


class TileBlocks:
    """Deduplicated blocks for a batch of tiles. Multiple versions of a block are merged with bitwise AND."""

    def __init__(self, tile, bits, **columns):
        keys = encode_position_keys(tile, columns["bi"], columns["bj"])
        order = np.argsort(keys)
        keys, starts = np.unique(keys[order], return_index=True)
        self.bits = np.bitwise_and.reduceat(bits.view(np.uint64)[order], starts)
        self.columns = {
            name: values[order[starts]]
            for name, values in {"tile": tile, **columns}.items()
        }
        self._index(keys)

    def _index(self, keys):
        self._keys = keys
        self._around = {
            offset: locate(keys, keys + position_key_delta(*offset))
            for offset in OFFSETS
        }

    def add_empty_ring(self):
        """Pad the existing blocks with empty neighbours so that a mask can grow by up to eight positions."""
        keys, first_index = np.unique(
            np.concatenate(
                [self._keys + position_key_delta(*offset) for offset in OFFSETS]
            ),
            return_index=True,
        )
        offset_index, source_index = np.divmod(first_index, len(self._keys))
        self.bits = np.where(offset_index == 0, self.bits[source_index], 0)
        self.columns = {
            name: values[source_index] for name, values in self.columns.items()
        }
        for axis, deltas in zip(("bi", "bj"), np.array(OFFSETS).T):
            self.columns[axis] += deltas[offset_index]
        self._index(keys)

    def neighbors(self, bits, selected=slice(None)):
        """Return the eight neighbour bit planes, clockwise from north, for the selected blocks (all by default)."""
        padded = np.append(bits, np.uint64(0))
        return bitboard.neighbor_planes(
            {offset: padded[index[selected]] for offset, index in self._around.items()}
        )

    def next_to(self, selected):
        """Return the indices of the selected blocks and their neighbours."""
        indices = np.unique([index[selected] for index in self._around.values()])
        return indices[indices >= 0]

    def inside(self):
        """Return a mask per block of the positions within its ``i_min..i_max`` and ``j_min..j_max`` bounds."""

        def build_axis_mask(prefix_masks, axis):
            table = np.array(prefix_masks, np.uint64)
            start = self.columns[f"b{axis}"] * bitboard.BLOCK_SIDE
            upper_mask = table.take(
                self.columns[f"{axis}_max"] + 1 - start, mode="clip"
            )
            return upper_mask & ~table.take(
                self.columns[f"{axis}_min"] - start, mode="clip"
            )

        return build_axis_mask(bitboard.ROW_PREFIX_MASKS, "i") & build_axis_mask(
            bitboard.COLUMN_PREFIX_MASKS, "j"
        )

    def outcome(self, bits, unsettled):
        """Build the output of a cell-removal kernel. ``unsettled`` marks blocks that may cause more removals nearby."""
        return {
            **self.columns,
            "bits": bits.view(np.int64),
            "changed": bits != self.bits,
            "unsettled": unsettled,
        }


def apply_rules(rules, tile, **columns):
    """Apply up to eight ``(keep, fill)`` rules in sequence. Column ``pass_k`` holds the bits after rule ``k``."""
    blocks = TileBlocks(tile, **columns)
    blocks.add_empty_ring()
    bits = blocks.bits
    bounds_mask = blocks.inside()
    results = {}
    for k, (keep, fill) in enumerate(rules):
        bits = (
            bitboard.apply_rule(
                bits, bitboard.sum_bit_planes(blocks.neighbors(bits)), keep, fill
            )
            & bounds_mask
        )
        results[f"pass_{k}"] = bits.view(np.int64)
    return {**blocks.columns, **results}


def peel(min_neighbors, tile, **columns):
    """Remove cells with fewer than ``min_neighbors`` neighbours until convergence (k-core peeling).

    The ``outermost`` halo blocks are skipped because some of their neighbours are missing. This ensures that no cell
    is removed that would survive on the full grid.
    """
    blocks = TileBlocks(tile, **columns)
    bits = blocks.bits.copy()
    active = np.arange(len(blocks.bits))
    while len(active):
        active = active[~blocks.columns["outermost"][active]]
        counts = bitboard.sum_bit_planes(blocks.neighbors(bits, active))
        removed = bits[active] & bitboard.match_counts(counts, range(min_neighbors))
        bits[active] ^= removed
        active = blocks.next_to(active[removed != 0])
    return blocks.outcome(bits, (bits != blocks.bits) & blocks.columns["at_seam"])


def thin(n_passes, tile, **columns):
    """Run an even number of Zhang-Suen thinning passes, revisiting only just-changed blocks and their neighbours."""
    blocks = TileBlocks(tile, **columns)
    bits = blocks.bits.copy()
    active = np.arange(len(blocks.bits))
    for _ in range(n_passes // 2):
        prev_bits = bits.copy()
        for from_south_east in (True, False):
            removed = bits[active] & _removable_mask(
                blocks.neighbors(bits, active), from_south_east
            )
            bits[active] ^= removed
            active = np.union1d(active, blocks.next_to(active[removed != 0]))
        active = blocks.next_to(active[bits[active] != prev_bits[active]])
        if not len(active):
            break
    return blocks.outcome(bits, bits != prev_bits)


def count_layers(n_layers, tile, **columns):
    """Compute each cell's erosion depth, capped at ``n_layers`` (a power of two), as binary digits ``depth_k``."""
    blocks = TileBlocks(tile, **columns)
    layers = [blocks.bits]
    while len(layers) < n_layers:
        layers.append(
            reduce(and_, blocks.neighbors(layers[-1]), layers[-1])
            if layers[-1].any()
            else layers[-1]
        )
    digits = {
        f"depth_{k}": digit.view(np.int64)
        for k, digit in enumerate(bitboard.sum_bit_planes(layers))
    }
    return {**blocks.columns, **digits}


def _removable_mask(neighbors, from_south_east):
    """Return a mask of positions with 2 to 6 neighbours in a single arc that are exposed on the side being thinned."""
    transitions = [~neighbors[k - 1] & neighbors[k] for k in range(8)]
    single_transition = bitboard.match_counts(bitboard.sum_bit_planes(transitions), {1})
    north, east, south, west = neighbors[::2]
    covered = (
        east & south & (north | west)
        if from_south_east
        else north & west & (east | south)
    )
    return (
        bitboard.match_counts(bitboard.sum_bit_planes(neighbors), range(2, 7))
        & single_transition
        & ~covered
    )

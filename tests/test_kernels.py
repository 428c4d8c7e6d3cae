"""Properties of the steps that run inside tasks, on generated inputs."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.kernels import graphs, passes
from gridloom.kernels.batches import run_kernel
from tests import brute_force
from tests.figures import moved, noise

deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)

offsets = st.integers(-20, 20)
noise_masks = st.builds(
    noise,
    st.integers(1, 20),
    st.integers(1, 20),
    st.floats(0.2, 1),
    st.integers(0, 1000),
)
masks = st.builds(moved, noise_masks, offsets, offsets).filter(bool)
rules = st.tuples(st.sets(st.integers(0, 8)), st.sets(st.integers(1, 8)))


def single_tile_args(cells, **constants):
    """The arguments of a kernel for a single tile with the blocks of a mask."""
    blocks = defaultdict(int)
    for i, j in cells:
        blocks[i // 8, j // 8] |= 1 << (i % 8 * 8 + j % 8)
    bi, bj = np.array(list(blocks)).T
    bits = np.array(list(blocks.values()), np.uint64).view(np.int64)
    filled = {
        name: np.full(len(blocks), value)
        for name, value in {"tile": 0, **constants}.items()
    }
    return {"bi": bi, "bj": bj, "bits": bits, **filled}


def decode_cells(result, column="bits"):
    blocks = zip(result["bi"].tolist(), result["bj"].tolist(), result[column].tolist())
    return {
        (bi * 8 + bit // 8, bj * 8 + bit % 8)
        for bi, bj, bits in blocks
        for bit in range(64)
        if bits >> bit & 1
    }


@deterministic_settings
@given(masks, st.lists(rules, min_size=1, max_size=8), offsets, offsets)
def test_any_chain_of_rules(cells, chain, top, left):
    box = (top, top + 30, left, left + 30)
    cells = expected = brute_force.apply_rule(cells, range(9), (), box) | {(top, left)}
    for keep, fill in chain:
        expected = brute_force.apply_rule(expected, keep, fill, box)
    result = passes.apply_rules(
        chain,
        **single_tile_args(
            cells, **dict(zip(("i_min", "i_max", "j_min", "j_max"), box))
        ),
    )
    assert decode_cells(result, f"pass_{len(chain) - 1}") == expected


@deterministic_settings
@given(masks, st.integers(0, 5))
def test_peeling(cells, least):
    result = passes.peel(
        least, **single_tile_args(cells, outermost=False, at_seam=False)
    )
    assert decode_cells(result) == {row[:2] for row in brute_force.core(cells, least)}


@deterministic_settings
@given(masks)
def test_thinning(cells):
    result = passes.thin(200, **single_tile_args(cells))
    assert (
        decode_cells(result) == brute_force.skeleton(cells)
        and not result["unsettled"].any()
    )


@deterministic_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=40))
def test_pointers_end_outside_or_at_the_lowest_node_of_their_cycle(targets):
    n = len(targets)
    columns = {
        "i": np.arange(n),
        "to_i": np.array(targets),
        "n_steps": np.ones(n, int),
        "arrived": np.zeros(n, bool),
    }
    result = graphs.shorten_pointers(["i"], np.zeros(n, int), **columns)
    for start in range(n):
        path = [start]
        while path[-1] < n and targets[path[-1]] not in path:
            path.append(targets[path[-1]])
        end = path[-1] if path[-1] >= n else min(path[path.index(targets[path[-1]]) :])
        assert [result[name][start] for name in ("to_i", "n_steps", "arrived")] == [
            end,
            path.index(end),
            end < n,
        ]


@deterministic_settings
@given(st.lists(st.integers(1, 9), min_size=1, max_size=9), st.integers(1, 12))
def test_a_kernel_sees_whole_tiles_however_the_batches_are_cut(sizes, batch_size):
    def count_rows(tile):
        return {"tile": np.unique(tile), "n": np.bincount(tile)}

    tiles = [
        {"grid": None if k % 4 < 2 else "a", "ti": (k + 1) // 2}
        for k in range(len(sizes))
    ]
    schema = pa.schema({"grid": pa.string(), "ti": pa.int64()})
    rows = pa.Table.from_pylist(
        [tile for tile, size in zip(tiles, sizes) for _ in range(size)], schema
    )
    result = pa.Table.from_batches(
        run_kernel(count_rows, ["grid"], ["ti"], [], ["n"], rows.to_batches(batch_size))
    )
    assert result.to_pylist() == [
        {"grid": tile["grid"], "n": size} for tile, size in zip(tiles, sizes)
    ]

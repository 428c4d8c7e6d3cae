"""Steps over the Arrow batches of a task."""

import numpy as np
import pyarrow as pa


def run_kernel(kernel, grid_keys, tile_keys, inputs, outputs, batches):
    """Feed batches that are sorted by tile to a kernel in whole tiles, and put the grid's keys before its results."""
    keys = [*grid_keys, *tile_keys]
    for batch in _rebatch_by_tile(batches, keys):
        starts = _tile_start_mask(batch, keys)
        result = kernel(
            np.cumsum(starts) - 1,
            **{name: batch.column(name).to_numpy(False) for name in inputs}
        )
        first_rows = np.flatnonzero(starts)[result["tile"]]
        columns = [
            *(batch.column(key).take(first_rows) for key in grid_keys),
            *(result[name] for name in outputs),
        ]
        yield pa.record_batch(columns, names=[*grid_keys, *outputs])


def _rebatch_by_tile(batches, keys):
    """Cut the batches anew, holding each one's last tile back until it is complete."""
    held = []
    for batch in filter(len, batches):
        cut = int(np.flatnonzero(_tile_start_mask(batch, keys))[-1])
        if cut:
            yield pa.concat_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
    if held:
        yield pa.concat_batches(held)


def _tile_start_mask(batch, keys):
    codes = [
        batch.column(key).dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in keys
    ]
    return np.r_[True, np.diff(codes).any(axis=0)]

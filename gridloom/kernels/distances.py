"""Radius counts and nearest-neighbour search for places ``(x, y, place_id, n_points)`` in sparse grid squares."""

import numpy as np
import pyarrow as pa

from gridloom.kernels.positions import position_key_delta, encode_position_keys

# Per place: the number of points within the radius, and the squared distance and id of its nearest neighbour.
RESULT_SCHEMA = "place_id long, n_found long, squared double, id long"


def compare_in_tiles(squared_radius, tile, i, j, own, **places):
    """Compare each place owned by a tile with the candidates in the 3x3 squares centred on its square ``(i, j)``."""
    keys = encode_position_keys(tile, i, j)
    order = np.argsort(keys)
    ranges = [
        np.searchsorted(
            keys[order], [keys[own] + position_key_delta(di, dj) for dj in (-1, 2)]
        )
        for di in (-1, 0, 1)
    ]
    queries, candidates = (
        {name: values[selector] for name, values in places.items()}
        for selector in (own, order)
    )
    return {
        "tile": tile[own],
        **_scan_candidate_ranges(queries, candidates, ranges, squared_radius),
    }


def compare_lists(squared_radius, batches):
    """Compare each place in a row's ``own`` list with the candidates in its ``other`` list.

    Points are only counted for rows where ``counting`` is true.
    """
    for batch in filter(len, batches):
        queries = batch.column("own")
        candidates = batch.column("other")
        row = queries.value_parent_indices().to_numpy()
        sizes = candidates.value_lengths().to_numpy()
        ends = np.cumsum(sizes)[row]
        result = _scan_candidate_ranges(
            _fields(queries),
            _fields(candidates),
            [(ends - sizes[row], ends)],
            squared_radius,
        )
        result["n_found"] *= batch.column("counting").to_numpy(False)[row]
        yield pa.record_batch(result)


def _fields(list_array):
    places = list_array.flatten()
    return {field.name: places.field(field.name).to_numpy() for field in places.type}


def _scan_candidate_ranges(queries, candidates, ranges, squared_radius):
    """Compute each query's radius count and nearest neighbour over its ``(starts, ends)`` candidate ranges.

    All queries advance one candidate per iteration, which avoids materializing every pair in memory.
    """
    place_id = queries["place_id"]
    n_found = np.zeros_like(place_id)
    best_sq = np.full(len(place_id), np.inf)
    best_id = np.zeros_like(place_id)
    for starts, ends in ranges:
        active, index = np.arange(len(place_id)), starts
        while (in_range := index < ends[active]).any():
            active, index = active[in_range], index[in_range]
            dx, dy = (queries[axis][active] - candidates[axis][index] for axis in "xy")
            dist_sq = dx * dx + dy * dy
            ids = candidates["place_id"][index]
            prev_sq = best_sq[active]
            n_found[active] += candidates["n_points"][index] * (
                dist_sq <= squared_radius
            )
            is_best = (
                (dist_sq < prev_sq) | ((dist_sq == prev_sq) & (ids < best_id[active]))
            ) & (ids != place_id[active])
            best_sq[active[is_best]], best_id[active[is_best]] = (
                dist_sq[is_best],
                ids[is_best],
            )
            index = index + 1
    return {"place_id": place_id, "n_found": n_found, "squared": best_sq, "id": best_id}

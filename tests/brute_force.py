"""Brute-force reference implementations over Python sets of positions, used to verify the distributed operators."""

import math
from collections import Counter, defaultdict
from itertools import product

CLOCKWISE_OFFSETS = [
    (-1, 0),
    (-1, 1),
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
    (0, -1),
    (-1, -1),
]


def around(cell):
    return [(cell[0] + di, cell[1] + dj) for di, dj in CLOCKWISE_OFFSETS]


def apply_rule(cells, keep, fill, bounds=None):
    def in_bounds(cell):
        return bounds is None or (
            bounds[0] <= cell[0] <= bounds[1] and bounds[2] <= cell[1] <= bounds[3]
        )

    cells = set(filter(in_bounds, cells))
    counts = Counter(neighbor for cell in cells for neighbor in around(cell))
    return {
        cell
        for cell in cells | set(counts)
        if in_bounds(cell) and counts[cell] in (keep if cell in cells else fill)
    }


def components(nodes, get_neighbors=around):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = unvisited.intersection(get_neighbors(node))
            unvisited -= neighbors
            component.extend(neighbors)
        yield set(component)


def regions(weights):
    for region in components(weights):
        anchor, total_weight = min(region), sum(weights[cell] for cell in region)
        yield from ((*cell, *anchor, len(region), total_weight) for cell in region)


def region_summaries(weights):
    for region in components(weights):
        rows, columns = zip(*region)
        total_weight = sum(weights[cell] for cell in region)
        yield *min(region), len(region), total_weight, min(rows), max(rows), min(
            columns
        ), max(columns)


def shape_census(grids):
    def canonicalize(region):
        variants = []
        for flip_i, flip_j, axis_order in product((1, -1), repeat=3):
            transformed = [(i * flip_i, j * flip_j)[::axis_order] for i, j in region]
            top, left = min(transformed)
            variants.append(tuple(sorted((i - top, j - left) for i, j in transformed)))
        return min(variants)

    occurrences = defaultdict(list)
    for name, cells in grids.items():
        for region in components(cells):
            occurrences[canonicalize(region)].append((name, *min(region)))
    return [
        (
            *min(locations),
            len(shape),
            len(locations),
            len({loc[0] for loc in locations}),
        )
        for shape, locations in occurrences.items()
    ]


def core(cells, min_neighbors):
    cells, worklist = set(cells), list(cells)
    while worklist:
        cell = worklist.pop()
        if cell in cells and len(cells.intersection(around(cell))) < min_neighbors:
            cells.remove(cell)
            worklist.extend(around(cell))
    return [(*cell, len(cells.intersection(around(cell)))) for cell in cells]


def skeleton(cells):
    def is_removable(cell, triples):
        ring = [neighbor in cells for neighbor in around(cell)]
        n_transitions = sum(not ring[k - 1] and ring[k] for k in range(8))
        return (
            2 <= sum(ring) <= 6
            and n_transitions == 1
            and not any(all(ring[k] for k in triple) for triple in triples)
        )

    north, east, south, west = 0, 2, 4, 6
    cells, prev_count = set(cells), None
    while len(cells) != prev_count:
        prev_count = len(cells)
        for triples in (
            [(north, east, south), (east, south, west)],
            [(north, east, west), (north, south, west)],
        ):
            cells -= {cell for cell in cells if is_removable(cell, triples)}
    return cells


def depths(cells):
    remaining, depth = set(cells), 1
    layer = {cell for cell in remaining if not remaining.issuperset(around(cell))}
    while layer:
        yield from ((*cell, depth) for cell in layer)
        remaining -= layer
        layer, depth = (
            remaining.intersection(
                neighbor for cell in layer for neighbor in around(cell)
            ),
            depth + 1,
        )


def holes(cells):
    return [(*anchor, size) for anchor, size, _ in _find_holes_compressed(cells)]


def _find_holes_compressed(cells):
    """Find holes by flood fill, using coordinate compression to collapse runs of empty rows and columns."""
    cells = set(cells)
    rows, columns = (
        sorted({cell[axis] + step for cell in cells for step in (-1, 0, 1)})
        for axis in (0, 1)
    )
    empty_cells = {
        (r, c)
        for r, i in enumerate(rows)
        for c, j in enumerate(columns)
        if (i, j) not in cells
    }
    for component in components(empty_cells, lambda position: around(position)[::2]):
        if all(
            0 < r < len(rows) - 1 and 0 < c < len(columns) - 1 for r, c in component
        ):
            top, left = min(component)
            size = sum(
                (rows[r + 1] - rows[r]) * (columns[c + 1] - columns[c])
                for r, c in component
            )
            yield (rows[top], columns[left]), size, [
                (rows[r], columns[c]) for r, c in component
            ]


def outlines(cells):
    cells, edges = set(cells), set()
    for i, j in cells:
        corners = [(i, j), (i, j + 1), (i + 1, j + 1), (i + 1, j)]
        for k, neighbor in enumerate(around((i, j))[::2]):
            if neighbor not in cells:
                edges.add((corners[k], CLOCKWISE_OFFSETS[(2 * k + 2) % 8]))
    seen = set()
    for edge in sorted(edges):
        ring = []
        while edge not in seen:
            seen.add(edge)
            ring.append(edge)
            (i, j), (di, dj) = edge
            candidates = [
                ((i + di, j + dj), step) for step in ((-dj, di), (di, dj), (dj, -di))
            ]
            edge = next(candidate for candidate in candidates if candidate in edges)
        if ring:
            vertices = [
                corner
                for k, (corner, step) in enumerate(ring)
                if step != ring[k - 1][1]
            ]
            yield *vertices[0], ring[0][1] == (1, 0), len(ring), ",".join(
                f"{i} {j}" for i, j in vertices
            )


def basins(weights):
    next_cell = {
        cell: min(
            (other for other in (cell, *around(cell)) if other in weights),
            key=lambda c: (-weights[c], c),
        )
        for cell in weights
    }
    for cell in weights:
        current, n_steps = cell, 0
        while next_cell[current] != current:
            current, n_steps = next_cell[current], n_steps + 1
        yield *cell, *current, n_steps


def clusters(points, min_points):
    """Yield each point's density-based cluster and role, given the ``(point_id, i, j)`` tuples of one grid."""
    ids_by_cell = defaultdict(list)
    for point_id, i, j in points:
        ids_by_cell[i, j].append(point_id)
    cluster_ids = {}
    for cluster in components(
        cell for cell, ids in ids_by_cell.items() if len(ids) >= min_points
    ):
        cluster_ids.update(
            dict.fromkeys(cluster, min(min(ids_by_cell[cell]) for cell in cluster))
        )
    for point_id, i, j in points:
        adjacent_clusters = [
            cluster_ids[cell] for cell in around((i, j)) if cell in cluster_ids
        ]
        if (i, j) in cluster_ids:
            yield point_id, cluster_ids[i, j], "core"
        else:
            yield point_id, min(adjacent_clusters, default=None), (
                "border" if adjacent_clusters else "noise"
            )


def tracks(grid, points):
    """Yield a summary of each spatiotemporal track, given the ``(point_id, i, j, date)`` tuples of one grid."""
    points_by_node = defaultdict(list)
    for point_id, i, j, day in points:
        points_by_node[i, j, day.toordinal()].append((point_id, day))
    for track in components(
        points_by_node,
        lambda node: product(*(range(value - 1, value + 2) for value in node)),
    ):
        ids, days = zip(*(point for node in track for point in points_by_node[node]))
        yield min(ids), grid, min(days), max(days), len(ids), len(
            {node[:2] for node in track}
        )


def find_nearby_points(points, radius):
    """Yield the neighbour count and nearest neighbour within ``radius`` for each ``(point_id, x, y)`` of one grid."""
    for point_id, x, y in points:
        sq_distances = (
            ((x - u) * (x - u) + (y - v) * (y - v), other_id)
            for other_id, u, v in points
            if other_id != point_id
        )
        neighbors = [pair for pair in sq_distances if pair[0] <= radius * radius]
        yield (
            (point_id, len(neighbors), min(neighbors)[1], math.sqrt(min(neighbors)[0]))
            if neighbors
            else (point_id, 0, None, None)
        )


def nesting(cells):
    """Yield each region's enclosing hole, parent, depth and hole count, using flood fill on a compressed grid."""
    region_by_cell = {}
    for region in components(cells):
        region_by_cell |= dict.fromkeys(region, min(region))
    hole_by_cell = {
        cell: anchor
        for anchor, _, hole_cells in _find_holes_compressed(cells)
        for cell in hole_cells
    }
    region_by_hole = {
        hole: region_by_cell[hole[0] - 1, hole[1]] for hole in hole_by_cell.values()
    }
    n_holes = Counter(region_by_hole.values())
    depth = {None: -1}
    for region in sorted(set(region_by_cell.values())):
        hole = hole_by_cell.get((region[0] - 1, region[1]))
        depth[region] = depth[region_by_hole.get(hole)] + 1
        yield *region, *(hole or (None, None)), *region_by_hole.get(
            hole, (None, None)
        ), depth[region], n_holes[region]


def motions(cells):
    for region in components(cells):
        state, (top, left), recurrences = region, min(region), []
        for period in range(1, 5):
            state = apply_rule(state, (2, 3), (3,))
            di, dj = (min(state)[0] - top, min(state)[1] - left) if state else (0, 0)
            if state == {(i + di, j + dj) for i, j in region}:
                recurrences.append((period, di, dj))
        period, di, dj = min(recurrences, default=(None, None, None))
        kinds = {
            "vanished": not state,
            "changing": not period,
            "moving": di or dj,
            "still": period == 1,
        }
        yield top, left, len(region), len(state), period, di, dj, next(
            filter(kinds.get, kinds), "oscillating"
        )


def matches(cells, other_cells):
    other_regions = [
        (min(region), len(region), region) for region in components(other_cells)
    ]
    other_region_by_cell = {
        cell: (anchor, size)
        for anchor, size, region in other_regions
        for cell in region
    }
    for region in components(cells):
        overlaps = Counter(
            other_region_by_cell[cell]
            for cell in region
            if cell in other_region_by_cell
        )
        candidates = [
            (-n, *anchor, n / (len(region) + size - n))
            for (anchor, size), n in overlaps.items()
        ]
        yield *min(region), len(region), len(overlaps), *min(
            candidates, default=(None,) * 4
        )[1:]

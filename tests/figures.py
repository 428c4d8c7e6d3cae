"""Test patterns: sets of cell positions with known properties."""

import random

# Game of Life glider: a five-cell pattern that moves one cell down and right every four generations.
GLIDER = {(0, 1), (1, 2), (2, 0), (2, 1), (2, 2)}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def moved(cells, di, dj):
    return {(i + di, j + dj) for i, j in cells}


def filled_rectangle(height, width):
    return {(i, j) for i in range(height) for j in range(width)}


def ring(height, width):
    horizontal_edges = {(i, j) for i in (0, height - 1) for j in range(width)}
    return horizontal_edges | {(i, j) for i in range(height) for j in (0, width - 1)}


def noise(height, width, share, seed):
    rng = random.Random(seed)
    return {
        cell for cell in sorted(filled_rectangle(height, width)) if rng.random() < share
    }


def snake(n_lanes, width):
    """Return a serpentine path as a list of cells ordered from one end to the other."""
    path = []
    for lane in range(n_lanes):
        path += [(3 * lane, j) for j in range(width)][:: -1 if lane % 2 else 1]
        path += [(3 * lane + 1, path[-1][1]), (3 * lane + 2, path[-1][1])]
    return path


def staircase(n_steps):
    """Return a diagonal band whose interior cells have four neighbours, so k-core peeling proceeds only from its ends."""
    return {(k, k + offset) for k in range(n_steps) for offset in (0, 1)}

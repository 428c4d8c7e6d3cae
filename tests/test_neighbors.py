"""Test binning, clipping and single-pass neighbor operators."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from gridloom.operators.cells import bin_cells, grid_totals, tile_pyramid
from gridloom.operators.extent import Box, clip
from gridloom.operators.masks import classify_cells, clean_mask, merge_cells
from gridloom.operators.neighbors import (
    expand_neighbors,
    filter_by_neighbors,
    frontier,
    neighbor_sum,
    with_neighbors,
)
from gridloom.operators.reconcile import find_best_shift, compare_cells
from tests import brute_force
from tests.figures import GLIDER, moved, noise, ring, filled_rectangle
from tests.helpers import (
    assert_rows,
    create_df,
    group_by_first_column,
    create_mask_df,
    sorted_rows,
)

BOX_8X8 = Box(0, 7, 0, 7)


def create_cells_df(spark, cells):
    return create_df(spark, "i long, j long", cells)


def test_glider_neighbor_counts(spark):
    counts = [[1, 1, 2, 1], [3, 5, 3, 2], [1, 3, 2, 2], [2, 3, 2, 1]]
    expected = [(i, j, n, n) for i, row in enumerate(counts) for j, n in enumerate(row)]
    assert_rows(neighbor_sum(create_cells_df(spark, GLIDER), BOX_8X8), expected)
    assert (
        expand_neighbors(create_cells_df(spark, GLIDER), BOX_8X8).count()
        == sum(map(sum, counts))
        == 34
    )


def test_clean_mask_equals_union_of_retained_and_filled_cells(spark):
    cells = create_cells_df(spark, GLIDER)
    retained_df = filter_by_neighbors(cells, {2, 3}, BOX_8X8)
    filled_df = frontier(cells, BOX_8X8, {3})
    expected = [(1, 0), (1, 2), (2, 1), (2, 2), (3, 1)]
    assert_rows(filled_df, [(1, 0, 3, 3), (3, 1, 3, 3)])
    assert_rows(merge_cells(retained_df, filled_df), expected)
    assert_rows(clean_mask(cells, {2, 3}, {3}, BOX_8X8), expected)
    assert_rows(clean_mask(cells, {2, 3}, {3}, (0, 2, 0, 2)), expected[:-1])


def test_clean_mask_at_corner_matches_expected_cells(spark):
    result = clean_mask(
        create_cells_df(spark, [(5, 5), (6, 6), (6, 7), (7, 5), (7, 6)]),
        {2, 3},
        {3},
        BOX_8X8,
    )
    assert_rows(
        compare_cells(result, create_cells_df(spark, moved(GLIDER, 5, 5))),
        [(5, 5, 0, 0, True)],
    )


def test_classify_cells_labels_by_density(spark):
    label_counts = (
        classify_cells(create_cells_df(spark, GLIDER), BOX_8X8).groupBy("label").count()
    )
    assert_rows(
        label_counts, [("sparse", 2), ("balanced", 3), ("gap", 2), ("fringe", 9)]
    )


@pytest.mark.parametrize(
    "keep, fill, n_centres", [({2, 3}, {3}, 140), (range(4, 9), range(5, 9), 256)]
)
def test_clean_mask_on_all_3x3_patterns(spark, keep, fill, n_centres):
    grids = {
        str(bitmask): {divmod(bit, 3) for bit in range(9) if bitmask >> bit & 1}
        for bitmask in range(512)
    }
    result = sorted_rows(
        clean_mask(create_mask_df(spark, grids), keep, fill, by=["grid"])
    )
    assert sum(row[1:] == (1, 1) for row in result) == n_centres
    assert_rows(
        result,
        [
            (name, *cell)
            for name in grids
            for cell in brute_force.apply_rule(grids[name], keep, fill)
        ],
    )


def test_grids_are_processed_independently_including_null_key(spark):
    noisy_cells = moved(ring(3, 3), 1, 1) | {(6, 6)}
    shifts = {None: 0, "same place": 0, "negative": -10}
    mask = create_mask_df(
        spark, {name: moved(noisy_cells, d, d) for name, d in shifts.items()}
    )
    assert_rows(
        filter_by_neighbors(mask, {0}, by=["grid"]),
        [(name, 6 + d, 6 + d, 1) for name, d in shifts.items()],
    )
    expected = [
        (name, *cell)
        for name, d in shifts.items()
        for cell in moved(filled_rectangle(3, 3), 1 + d, 1 + d)
    ]
    assert_rows(clean_mask(mask, range(1, 9), {8}, by=["grid"]), expected)


def test_weights_and_extents_across_tile_boundaries(spark):
    weights = {
        (i, j): (i * 7 + j) % 11 - 3.5
        for i, j in moved(noise(170, 170, 0.3, seed=2), -60, -60)
    }
    boxes = {
        None: Box(-43, 86, -42, 85),
        "narrow": Box(79, 80, -100, 100),
        "no area": Box(5, 4, 0, 9),
        "free": None,
    }
    rows = [(name, *cell, w) for name in boxes for cell, w in weights.items()]
    cells = create_df(spark, "grid string, i int, j int, w double", rows).repartition(5)
    extent_schema = "grid string, i_min long, i_max long, j_min long, j_max long"
    extents = create_df(
        spark, extent_schema, [(name, *box) for name, box in boxes.items() if box]
    )

    expected_totals, expected_mask = [], []
    for name, box in boxes.items():
        in_bounds = brute_force.apply_rule(weights, range(9), (), box)
        for cell in in_bounds:
            neighbor_weights = [
                weights[neighbor]
                for neighbor in brute_force.around(cell)
                if neighbor in in_bounds
            ]
            expected_totals.append(
                (
                    name,
                    *cell,
                    weights[cell],
                    len(neighbor_weights),
                    float(sum(neighbor_weights)),
                )
            )
        expected_mask += [
            (name, *cell)
            for cell in brute_force.apply_rule(weights, {0, 2, 5}, {1, 3}, box)
        ]
    assert_rows(with_neighbors(cells, extents, ["grid"]), expected_totals)
    assert_rows(clean_mask(cells, {0, 2, 5}, {1, 3}, extents, ["grid"]), expected_mask)


def test_binning_rounds_down_and_drops_invalid_coordinates(spark):
    invalid_rows = [(y, 0.0, 1) for y in (None, float("nan"), float("inf"), -1e300)]
    points = create_df(
        spark,
        "y double, x double, w long",
        [(-1, 9.9, 2), (-10, 0, None), (10, 0, 0), *invalid_rows],
    )
    cells = bin_cells(points, F.col("y") / 10, F.col("x") / 10, F.col("w"))
    assert_rows(cells, [(-1, 0, 2, 3), (1, 0, 1, 0)])
    assert_rows(grid_totals(clip(cells, (-1, 0, 0, 0))), [(1, 3)])


def test_find_best_shift_recovers_every_shift_within_search_radius(spark):
    cells = moved(noise(20, 20, 0.4, seed=3), 165, -90)
    shifts = {f"{di} {dj}": (di, dj) for di, dj in product(range(-2, 3), repeat=2)}
    actual = create_mask_df(spark, dict.fromkeys(shifts, cells))
    expected = create_mask_df(
        spark, {name: moved(cells, *shift) for name, shift in shifts.items()}
    )
    best_shifts = group_by_first_column(
        sorted_rows(find_best_shift(actual, expected, by=["grid"]).drop("n_unshifted"))
    )
    assert best_shifts == {
        name: [(*shift, len(cells))] for name, shift in shifts.items()
    }


@pytest.mark.parametrize(
    "call",
    [
        lambda cells: clean_mask(cells, {2}, {0}),
        lambda cells: clean_mask(cells, {9}, {3}),
        lambda cells: frontier(cells, counts={0}),
        lambda cells: classify_cells(cells, gap={0}),
        lambda cells: classify_cells(cells, low=4, high=3),
        lambda cells: tile_pyramid(cells, [12]),
        lambda cells: find_best_shift(cells, cells, reach=9),
        lambda cells: merge_cells(),
    ],
)
def test_invalid_arguments_raise_value_error(spark, call):
    with pytest.raises(ValueError):
        call(create_cells_df(spark, GLIDER))

"""Test dense layouts, run-length encoding and rectangle aggregations."""

import random
from datetime import date
from functools import partial

import pytest

from gridloom.operators.dense import cells_from_rows, cells_to_rows, densify
from gridloom.operators.morphology import skeleton
from gridloom.operators.neighbors import neighbor_sum
from gridloom.operators.rectangles import rectangle_totals
from gridloom.operators.stretches import run_lengths
from tests.figures import INT_MAX, INT_MIN, GLIDER, moved, noise
from tests.helpers import assert_rows, create_df, sorted_rows

CELLS_SCHEMA = "grid string, i long, j long, w long"


def test_cells_to_rows_on_glider(spark):
    rows = cells_to_rows(create_df(spark, "i long, j long", GLIDER), (0, 3, 0, 2))
    assert_rows(rows, [(0, [0, 1, 0]), (1, [0, 0, 1]), (2, [1, 1, 1]), (3, [0, 0, 0])])


def test_wide_rows_round_trip_losslessly(spark):
    box = (-70, 70, -1500, 1100)
    coords = moved(noise(141, 2601, 0.004, seed=4), -70, -1500) | {
        (0, j) for j in (-1500, -1025, -1024, -1, 0, 1100)
    }
    in_bounds = [(grid, i, j, i * j or 7) for grid in (None, "a") for i, j in coords]
    cells = create_df(
        spark,
        CELLS_SCHEMA,
        [*in_bounds, ("a", 0, 1101, 5), ("a", 71, 0, 5), ("only outside", 0, -1501, 5)],
    )
    assert_rows(
        cells_from_rows(cells_to_rows(cells, box, ["grid"]), j_min=-1500, by=["grid"]),
        in_bounds,
    )
    dense_df = densify(cells, box, ["grid"])
    assert dense_df.count() == 3 * 141 * 2601
    assert_rows(dense_df.filter("w != 0"), in_bounds)


def test_densify_requires_extent(spark):
    with pytest.raises(ValueError):
        densify(create_df(spark, CELLS_SCHEMA, []), None)


def test_run_lengths_across_word_and_slice_boundaries(spark):
    runs = [
        (0, -70_000, 70_000),
        (0, 70_002, 70_002),
        (1, -32, -1),
        (1, 31, 32),
        (1, 64, 95),
        (1, 128, 128),
    ]
    runs += [(2, INT_MIN, INT_MIN + 40), (2, INT_MAX - 1, INT_MAX)]
    cells = [(i, j) for i, first, last in runs for j in range(first, last + 1)]
    assert_rows(
        run_lengths(create_df(spark, "i long, j long", [*cells, (1, 31), (None, 3)])),
        runs,
    )


def test_rectangle_totals_across_sizes(spark):
    rng = random.Random(5)

    def sample_coord():
        return rng.choice((-1, 1)) * rng.randrange(2 ** rng.randrange(1, 32))

    weights = {
        (sample_coord(), sample_coord()): rng.randrange(-9, 99) for _ in range(3000)
    }
    boxes = [
        (
            *sorted((sample_coord(), sample_coord())),
            *sorted((sample_coord(), sample_coord())),
        )
        for _ in range(60)
    ]
    boxes += [(INT_MIN, INT_MAX, INT_MIN, INT_MAX), (0, 0, INT_MIN, INT_MAX)]
    boxes += [(0, 255, 0, 255), (0, 256, 0, 4095), (1, 1, 1, 1)]
    expected = []
    for key, (top, bottom, left, right) in enumerate(boxes):
        box_weights = [
            w
            for (i, j), w in weights.items()
            if top <= i <= bottom and left <= j <= right
        ]
        expected.append(
            (key, len(box_weights), sum(box_weights), max(box_weights, default=None))
        )
    rows = [(key, *box) for key, box in enumerate(boxes)]
    rectangles = create_df(
        spark,
        "key long, i_min long, i_max long, j_min long, j_max long",
        [*rows, (-1, 1, 0, 0, 0)],
    )
    cells = create_df(
        spark, "i long, j long, w long", [(*cell, w) for cell, w in weights.items()]
    )
    assert_rows(
        rectangle_totals(rectangles, cells, "key"), [*expected, (-1, None, None, None)]
    )


@pytest.mark.parametrize(
    "operator",
    [partial(densify, extent=(0, 2, 0, 2)), neighbor_sum, run_lengths, skeleton],
)
def test_operators_support_composite_grid_keys_of_mixed_types(spark, operator):
    grid_key = {
        "band": 3,
        "segment": None,
        "slot": 0.5,
        "level": "top",
        "day": date(2025, 3, 9),
    }
    schema = (
        "band int, segment string, slot double, level string, day date, i long, j long"
    )
    keyed_df = create_df(
        spark, schema, [(*grid_key.values(), *cell) for cell in GLIDER]
    )
    unkeyed_rows = sorted_rows(operator(create_df(spark, "i long, j long", GLIDER)))
    assert_rows(
        operator(keyed_df, by=list(grid_key)),
        [(*grid_key.values(), *row) for row in unkeyed_rows],
    )

"""Tests for cross-tile operators, using shapes that exercise every merge level and halo exchange."""

import pytest

from gridloom.functions.text import format_polygon
from gridloom.operators import graphs, morphology, objects
from gridloom.operators.blocks import BLOCK_KEYS
from gridloom.operators.outlines import trace_outlines
from gridloom.operators.regions import label_regions, count_region_shapes
from gridloom.operators.stretches import enclosed_holes
from gridloom.operators.surfaces import peak_basins
from gridloom.operators.tiles import Tiling
from tests import brute_force
from tests.figures import (
    INT_MAX,
    INT_MIN,
    moved,
    noise,
    ring,
    snake,
    filled_rectangle,
    staircase,
)
from tests.helpers import assert_rows, create_df, create_mask_df

LARGE_MASKS = {
    None: set(snake(4, 1600)),
    "noise": moved(noise(70, 70, 0.5, seed=6), 300, 50),
    "nested": ring(400, 1500)
    | moved(ring(300, 300), 50, 50)
    | {(200, 200), (200, INT_MAX), (201, INT_MIN)},
    "leaking": ring(400, 400) - {(399, 350)},
}


def expected_rows_per_grid(grids, reference_fn):
    return [
        (name, *row) for name, cells in grids.items() for row in reference_fn(cells)
    ]


@pytest.fixture
def all_levels(monkeypatch, settings):
    """Disable early termination and shrink Arrow batches so that tiles span many of them."""
    monkeypatch.setattr(graphs, "FINISH_LINKS", 0)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        yield


@pytest.fixture
def small_tiles(monkeypatch):
    """Use tile sizes of 16 or 32 with halos for 8 or 16 passes, so small shapes need many halo exchanges."""
    small_exchange, large_exchange = (
        morphology.Exchange(Tiling(size, BLOCK_KEYS), halo=size) for size in (1, 2)
    )
    monkeypatch.setattr(morphology, "RULE_EXCHANGE", small_exchange)
    monkeypatch.setattr(morphology, "FIRST_EXCHANGE", small_exchange)
    monkeypatch.setattr(morphology, "LATER_EXCHANGES", (small_exchange, large_exchange))
    monkeypatch.setattr(morphology, "MAX_VERSIONS", 3)


def test_label_regions(spark, all_levels):
    result = label_regions(create_mask_df(spark, LARGE_MASKS), ["grid"]).drop(
        "i_max", "j_min", "j_max"
    )
    assert_rows(
        result,
        expected_rows_per_grid(
            LARGE_MASKS, lambda cells: brute_force.regions(dict.fromkeys(cells, 1))
        ),
    )


def test_label_regions_on_single_grid_with_fractional_weights(spark):
    weights = dict.fromkeys([*snake(2, 200), (50, 50)], 0.25)
    result = label_regions(
        create_df(
            spark, "i int, j int, w double", [(*cell, w) for cell, w in weights.items()]
        )
    )
    assert_rows(result.drop("i_max", "j_min", "j_max"), brute_force.regions(weights))


def test_enclosed_holes(spark, all_levels):
    assert_rows(
        enclosed_holes(create_mask_df(spark, LARGE_MASKS), ["grid"]),
        expected_rows_per_grid(LARGE_MASKS, brute_force.holes),
    )


def test_deep_and_wide_region_hierarchies(spark):
    concentric_rings = set().union(
        *(moved(ring(161 - 4 * k, 161 - 4 * k), 2 * k, 2 * k) for k in range(41))
    )
    grids = {
        **LARGE_MASKS,
        "onion": concentric_rings,
        "islands": noise(90, 90, 0.42, seed=1) | moved(ring(94, 94), -2, -2),
    }
    hierarchy = objects.build_region_hierarchy(create_mask_df(spark, grids), ["grid"])
    assert_rows(hierarchy.regions, expected_rows_per_grid(grids, brute_force.nesting))
    assert_rows(
        hierarchy.holes.drop(*objects.OWNER_COLS),
        expected_rows_per_grid(grids, brute_force.holes),
    )


def test_region_motion_for_still_life_spanning_many_tiles(spark):
    barge = {cell for k in range(900) for cell in ((k, k + 1), (k + 1, k))}
    grids = {
        None: barge,
        "chipped": barge - {(700, 701)},
        "noise": noise(60, 60, 0.25, seed=3),
    }
    result = objects.region_motion(
        create_mask_df(spark, grids), morphology.NeighborRule((2, 3), (3,)), 4, ["grid"]
    )
    assert_rows(result, expected_rows_per_grid(grids, brute_force.motions))


def test_trace_outlines(spark, all_levels):
    result = trace_outlines(create_mask_df(spark, LARGE_MASKS), ["grid"]).withColumn(
        "corners", format_polygon("corners")
    )
    assert_rows(result, expected_rows_per_grid(LARGE_MASKS, brute_force.outlines))


def test_trace_outlines_of_diagonally_adjacent_cells(spark):
    result = trace_outlines(
        create_df(spark, "i long, j long", [(0, 1), (1, 0), (1, 2), (2, 1)])
    )
    outer_polygon = "0 1,0 2,1 2,1 3,2 3,2 2,3 2,3 1,2 1,2 0,1 0,1 1"
    expected = [(0, 1, False, 12, outer_polygon), (1, 1, True, 4, "1 1,2 1,2 2,1 2")]
    assert_rows(result.withColumn("corners", format_polygon("corners")), expected)


def test_peak_basins_with_long_ascent_paths(spark, all_levels):
    weights = {cell: k // 2 for k, cell in enumerate(snake(3, 420))} | {
        (20, j): j for j in range(1400)
    }
    cells_df = create_df(
        spark, "i long, j long, w long", [(*cell, w) for cell, w in weights.items()]
    )
    assert_rows(peak_basins(cells_df), brute_force.basins(weights))


def test_large_shapes_match_regardless_of_orientation(spark):
    shape = set(snake(2, 300))
    grids = {
        "a": shape | moved({(j, i) for i, j in shape}, 40, 80),
        "b": {(-i, 1000 - j) for i, j in shape},
        "c": shape | {(-1, 150)},
        "d": shape | {(-1, 151)},
    }
    assert_rows(
        count_region_shapes(create_mask_df(spark, grids), ["grid"]),
        brute_force.shape_census(grids),
    )


def test_k_core_pruning_propagates_across_tiles(spark, small_tiles):
    grids = {
        None: staircase(150) | moved(filled_rectangle(4, 4), -3, -3),
        "noise": noise(90, 90, 0.5, seed=7),
    }
    result = morphology.mask_core(create_mask_df(spark, grids), 3, ["grid"])
    assert_rows(
        result, expected_rows_per_grid(grids, lambda cells: brute_force.core(cells, 3))
    )


def test_thinning_beyond_halo_width(spark, small_tiles):
    grids = {
        None: filled_rectangle(41, 70) - {(30, 9)},
        "noise": noise(70, 70, 0.85, seed=8),
        "square": filled_rectangle(2, 2),
    }
    assert_rows(
        morphology.skeleton(create_mask_df(spark, grids), ["grid"]),
        expected_rows_per_grid(grids, brute_force.skeleton),
    )


def test_cell_depth_beyond_halo_width(spark):
    disc = {
        (i, j)
        for i, j in moved(filled_rectangle(201, 201), -100, -100)
        if i * i + j * j <= 100**2
    }
    grids = {
        None: moved(disc, 342, -170),
        "pierced": filled_rectangle(150, 260) - {(70, 200)},
        "exactly": filled_rectangle(63, 63),
    }
    assert_rows(
        morphology.cell_depth(create_mask_df(spark, grids), ["grid"]),
        expected_rows_per_grid(grids, brute_force.depths),
    )


def test_open_close_is_idempotent(spark, small_tiles):
    cells = expected = noise(80, 80, 0.8, seed=9)
    for rule in (
        morphology.SHRINK,
        morphology.GROW,
        morphology.GROW,
        morphology.SHRINK,
    ):
        expected = brute_force.apply_rule(expected, *rule)
    first_pass_df = morphology.open_close(create_df(spark, "i long, j long", cells))
    assert_rows(first_pass_df, expected)
    assert_rows(morphology.open_close(first_pass_df), expected)

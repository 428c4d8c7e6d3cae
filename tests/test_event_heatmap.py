"""Test the core operators against known row counts on heatmaps of the smallest events sample."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridloom.functions.times import HOUR_US, time_bucket
from gridloom.operators.cells import bin_cells, grid_totals
from gridloom.operators.dense import cells_to_rows, densify
from gridloom.operators.extent import Box, clip
from gridloom.operators.masks import classify_cells, clean_mask, merge_cells
from gridloom.operators.neighbors import (
    expand_neighbors,
    filter_by_neighbors,
    frontier,
    neighbor_sum,
    with_neighbors,
)
from gridloom.operators.reconcile import compare_cells
from gridloom.sources.tables import read_table
from tests.helpers import assert_rows

GRID_KEYS = ["grid"]
JANUARY_BOX = Box(0, 59, 0, 119)


@pytest.fixture(scope="module")
def heatmap(spark):
    events = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "events"
    )
    bucket = time_bucket(F.col("ts"), 6 * HOUR_US, origin=datetime(2024, 1, 1))
    return bin_cells(
        events.withColumnRenamed("event_type", "grid"),
        F.col("value") / 10,
        bucket,
        by=GRID_KEYS,
    )


@pytest.mark.parametrize(
    "operator, arguments, n_rows",
    [
        (grid_totals, (), 5),
        (clip, (Box(10, 29, 0, 27),), 35),
        (densify, (JANUARY_BOX,), 36_000),
        (cells_to_rows, (JANUARY_BOX,), 300),
        (expand_neighbors, (JANUARY_BOX,), 6868),
        (neighbor_sum, (JANUARY_BOX,), 4655),
        (with_neighbors, (JANUARY_BOX,), 918),
        (filter_by_neighbors, (range(2, 9), JANUARY_BOX), 231),
        (frontier, (JANUARY_BOX,), 4080),
        (clean_mask, (range(4, 9), range(5, 9), JANUARY_BOX), 33),
    ],
)
def test_operator_row_counts(heatmap, operator, arguments, n_rows):
    assert operator(heatmap, *arguments, by=GRID_KEYS).count() == n_rows


def test_classify_cells_label_counts(heatmap):
    expected_counts = {
        "sparse": 687,
        "balanced": 213,
        "crowded": 18,
        "gap": 322,
        "fringe": 3758,
    }
    assert_rows(
        classify_cells(heatmap, JANUARY_BOX, by=GRID_KEYS).groupBy("label").count(),
        expected_counts.items(),
    )


def test_merge_and_compare_click_and_view_cells(heatmap):
    clicks, views = (
        heatmap.filter(F.col("grid") == name) for name in ("click", "view")
    )
    assert merge_cells(clicks, views).count() == 338
    assert_rows(
        compare_cells(clicks, views).select("n_missing", "n_unexpected"), [(143, 166)]
    )

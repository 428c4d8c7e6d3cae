"""Test that task counts scale with input size, regardless of the session's partition count, without changing results."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from gridloom.operators.sizing import (
    MAX_TASKS,
    DEFAULT_TASK_BYTES,
    TASK_BYTES_CONF_KEY,
    estimate_task_count,
)
from gridloom.plans.catalog import all_queries
from tests.figures import GLIDER, moved, ring
from tests.helpers import (
    assert_rows,
    at,
    append_parquet_file,
    get_executed_plan,
    sorted_rows,
)

N_BOARDS = 600


@pytest.fixture(scope="module")
def boards_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("boards")
    board_ids = range(N_BOARDS)
    shape = ring(9, 9) | moved(GLIDER, 3, 3)
    append_parquet_file(
        input_dir,
        "board_cells",
        [
            (board_id, i, j, i * j + board_id % 3)
            for board_id in board_ids
            for i, j in shape
        ],
    )
    append_parquet_file(
        input_dir, "boards", [(board_id, 10, None, at(0)) for board_id in board_ids]
    )
    append_parquet_file(
        input_dir,
        "cell_edits",
        [
            (board_id, board_id, 0, board_id % 12, "clear", None, at(board_id))
            for board_id in board_ids
        ],
    )
    append_parquet_file(input_dir, "shape_cells", [("mover", *cell) for cell in GLIDER])
    return input_dir


@pytest.fixture
def wide_steps(spark, settings, boards_dir):
    """Return a function that runs a query with a small target task size.

    The function returns the shuffle keys and written table names that have a high partition count.
    """
    min_partitions = 2 * max(spark.sparkContext.defaultParallelism, 8)
    input_bytes = sum(
        file.stat().st_size for file in (boards_dir / "board_cells.parquet").iterdir()
    )
    small_task_conf = {
        TASK_BYTES_CONF_KEY: str(input_bytes // (min_partitions * 3 // 2)),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }

    def run_query(query_name):
        query = all_queries()[query_name]
        original_write = DataFrameWriter.parquet
        expected = sorted_rows(query(spark, str(boards_dir)))
        with settings(small_task_conf), patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=original_write
        ) as write_spy:
            result = query(spark, str(boards_dir))
            shuffles = re.findall(
                r"Exchange hashpartitioning\((.*), (\d+)\),", get_executed_plan(result)
            )
            assert expected
            assert_rows(result, expected)
        table_paths = [
            Path(call.args[1].removeprefix("file:"))
            for call in write_spy.call_args_list
        ]
        table_names = {
            path.parent.name.rpartition("-")[0]
            for path in table_paths
            if len(list(path.glob("part-*"))) >= min_partitions
        }
        return table_names | {
            re.sub(r"#\w+", "", keys)
            for keys, n_partitions in shuffles
            if int(n_partitions) >= min_partitions
        }

    return run_query


def test_task_count_scales_with_input_size(spark):
    assert [
        estimate_task_count(spark.range(n * DEFAULT_TASK_BYTES // 8))
        for n in (0, 10, 1000, 10**6)
    ] == [1, 11, 1001, MAX_TASKS]
    assert (
        estimate_task_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "i long")
        )
        == 1
    )


def test_peak_basins_scales_partitions(wide_steps):
    assert wide_steps("peak_basins") >= {"paths"}


def test_top_peaks_scales_partitions(wide_steps):
    assert wide_steps("top_peaks") >= {"_tile"}


def test_filter_by_neighbors_scales_partitions(wide_steps):
    assert wide_steps("filter_by_neighbors") >= {"_tile"}


def test_frontier_scales_partitions(wide_steps):
    assert wide_steps("frontier") >= {"_tile"}


def test_heatmap_smooth_scales_partitions(wide_steps):
    assert wide_steps("heatmap_smooth") >= {"_tile"}


def test_neighbor_sum_scales_partitions(wide_steps):
    assert wide_steps("neighbor_sum") >= {"_tile"}


def test_with_neighbors_scales_partitions(wide_steps):
    assert wide_steps("with_neighbors") >= {"_tile"}


def test_shape_matches_scales_partitions(wide_steps):
    assert wide_steps("shape_matches") >= {"board_id, ti, tj", "board_id, shape, i, j"}


def test_region_shape_census_scales_partitions(wide_steps):
    assert wide_steps("region_shape_census") >= {"pieces", "shapes"}


def test_region_nesting_scales_partitions(wide_steps):
    assert wide_steps("region_nesting") >= {"pieces", "row-pairs", "labelled-gaps"}


def test_daily_board_population_scales_partitions(wide_steps):
    assert wide_steps("daily_board_population") >= {"board_id, FLOOR(i), FLOOR(j)"}

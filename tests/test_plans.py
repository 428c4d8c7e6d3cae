"""Test the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridloom.jobs.passes import run_dense_pass
from gridloom.operators.boards import BOARD_KEYS, referenced_board_extents
from gridloom.operators.dense import cells_to_rows, densify
from gridloom.operators.joins import join_on
from gridloom.operators.neighbors import neighbor_sum
from gridloom.operators.surfaces import smooth
from gridloom.operators.tiles import CELL_TILING, TILE_KEYS
from gridloom.plans.catalog import all_queries
from gridloom.plans.inputs import read_board_mask, read_board_weights, paths
from gridloom.sources.tables import read_table
from tests.helpers import get_executed_plan


def find_shuffles(plan):
    return re.findall(r"- Exchange \w+partitioning\((.*)", plan)


def get_query_plan(spark, data_dir, name):
    return get_executed_plan(all_queries()[name](spark, data_dir))


def test_neighbor_sum_uses_one_shuffle(spark):
    cells = spark.range(1000).selectExpr("id div 40 AS i", "id % 40 AS j")
    assert (
        len(find_shuffles(get_executed_plan(neighbor_sum(cells, (0, 99, 0, 99))))) == 1
    )


@pytest.mark.parametrize(
    "name", ["isolated_event_cells", "clean_mask", "classify_cells", "cell_diff"]
)
def test_single_pass_queries_run_in_jvm_with_one_extra_shuffle_to_merge_raw_rows(
    spark, data_dir, name
):
    plan = get_query_plan(spark, data_dir, name)
    assert len(find_shuffles(plan)) == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "clean_mask",
        "board_alignment",
        "heatmap_smooth",
        "top_peaks",
        "validate_records",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, capsys, name):
    result = all_queries()[name](spark, data_dir)
    result.collect()
    result.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert method_sizes and all(0 < size < 8000 for size in method_sizes)


@pytest.mark.parametrize("operator", [neighbor_sum, smooth, densify, cells_to_rows])
@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_raw_rows_are_shuffled_once_and_never_by_board_id_alone(
    spark, data_dir, settings, operator, broadcast_bytes
):
    extents = referenced_board_extents(
        read_table(spark, data_dir, "boards"), read_board_mask(spark, data_dir)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result = operator(read_board_weights(spark, data_dir), extents, BOARD_KEYS)
        plan = spark._jvm.PythonSQLUtils.explainString(
            result._jdf.queryExecution(), "formatted"
        )
    (shuffle_keys,) = re.findall(
        r"\) Exchange\nInput .*\b(?:w|sum)#.*\nArguments: hashpartitioning\((.*), \d+\)",
        plan,
    )
    assert not re.fullmatch(r"board_id#\w+", shuffle_keys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_dense_pass_scans_board_rows_twice(spark, data_dir, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    run_dense_pass(
        spark, *paths(data_dir, "board_rows", "boards"), str(tmp_path), (2, 3), (3,)
    )
    assert len(re.findall(r"Relation \[.*vals#", "\n".join(plans))) == 2


def test_predicate_pushdown_and_column_pruning(spark, data_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(i,10), LessThanOrEqual(i,29)" in get_query_plan(
            spark, data_dir, "clip"
        )
        pruned_schema = "struct<ts:timestamp_ntz,event_type:string,value:double>"
        assert pruned_schema in get_query_plan(spark, data_dir, "isolated_event_cells")
        assert "w:bigint" not in get_query_plan(spark, data_dir, "compare_cells")


def test_validation_parses_once_and_does_not_shuffle(spark, data_dir):
    plan = get_executed_plan(
        all_queries()["validate_records"](spark, data_dir).filter("status = 'ok'")
    )
    assert plan.count("parseJson") == 1 and not find_shuffles(plan)


def test_top_peaks_applies_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(spark, data_dir, "top_peaks")
    )


def test_large_grid_is_partitioned_into_bounded_tiles(spark):
    cells = spark.range(1_000_000).selectExpr("id div 1000 AS i", "id % 1000 AS j")
    max_tile_rows, total_rows = (
        CELL_TILING.with_halo(cells, 1)
        .groupBy(*TILE_KEYS)
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert max_tile_rows == 130 * 130 and total_rows < 1_040_000


def test_skew_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(
    spark, settings
):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 5000) AS key", "hash(id) AS v"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(skew_join_conf):
        joined_df = join_on(
            skewed_df,
            skewed_df.groupBy("key").agg(F.max("v").alias("top")),
            ["key"],
            how="left",
        )
        plan = get_executed_plan(
            joined_df.groupBy("key").agg(F.count_if(F.col("v") < F.col("top")))
        )
    assert "skew=true" in plan

"""Test training job outputs, and held-out accuracy on tables large enough to measure it."""

import os
from datetime import datetime

import pytest

from gridloom.models import failures, run_time, textures
from gridloom.plans.inputs import paths
from gridloom.plans.models import CUTOFF
from tests.expectations import check_query
from tests.figures import noise, filled_rectangle
from tests.helpers import (
    assert_rows,
    at,
    append_parquet_file,
    create_df,
    sorted_rows,
    stored,
)

LATER_TIMESTAMP = datetime(2025, 3, 25)
MODEL_QUERIES = (
    "run_time_model",
    "request_failure_model",
    "board_kind_model",
    "board_texture_clusters",
)


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_accuracy(spark, name):
    check_query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), name)


def test_predict_run_times_uses_latest_saved_model(spark, tmp_path):
    sizes = [
        (side, generations)
        for side in (8, 16, 32, 64, 128, 256, 512)
        for generations in (1, 10)
    ]
    runs_path = append_parquet_file(
        tmp_path,
        "runs",
        [(k, "serial", None, None, *size, 1, at(0)) for k, size in enumerate(sizes)],
    )
    new_run = create_df(
        spark,
        "engine string, side long, generations long, workers long",
        [("serial", 100, 7, 1)],
    )
    for us_per_update in (1, 50):
        rows = [
            (k, seq, mark, at(seq * side * side * generations * us_per_update / 1e6))
            for k, (side, generations) in enumerate(sizes)
            for seq, mark in enumerate(["init", "comp"])
        ]
        marks_path = append_parquet_file(
            tmp_path / str(us_per_update), "run_marks", rows
        )
        run_time.train_run_time_model(
            spark, runs_path, marks_path, str(tmp_path), CUTOFF
        )
    predicted_us = (
        run_time.predict_run_times(new_run, str(tmp_path)).first().predicted_us
    )
    assert predicted_us == pytest.approx(100 * 100 * 7 * 50, rel=0.02)


def test_kind_model_classifies_held_out_boards_without_label_leakage(spark, tmp_path):
    masks = [noise(12, 12, 0.1, seed) for seed in range(4)] + [
        filled_rectangle(side, side) for side in range(6, 10)
    ]
    train_rows = [
        (k, None, "dust" if k < 4 else "slab", at(0)) for k in (0, 1, 2, 4, 5, 6)
    ]
    boards_path = append_parquet_file(
        tmp_path,
        "boards",
        [
            *train_rows,
            (3, None, "slab", LATER_TIMESTAMP),
            (7, None, "unheard of", LATER_TIMESTAMP),
        ],
    )
    cells_path = append_parquet_file(
        tmp_path,
        "board_cells",
        [(k, *cell, 1) for k, mask in enumerate(masks) for cell in mask],
    )
    textures.train_kind_model(spark, boards_path, cells_path, str(tmp_path), CUTOFF)
    assert_rows(
        stored(spark, tmp_path / "evaluation"),
        [("slab", "dust", 1), ("unheard of", "slab", 1)],
    )


def test_training_on_a_single_example(spark, tmp_path):
    times = list(enumerate([at(0), LATER_TIMESTAMP]))
    append_parquet_file(tmp_path, "boards", [(k, 8, "only", time) for k, time in times])
    append_parquet_file(tmp_path, "board_cells", [(k, 0, 0, 1) for k, _ in times])
    append_parquet_file(
        tmp_path,
        "requests",
        [(k, "gw", None, time, None, '{"engine":"mpi"}') for k, time in times],
    )
    append_parquet_file(tmp_path, "replies", [(0, 0, at(1), "{}")])
    append_parquet_file(
        tmp_path,
        "runs",
        [
            (k, f"e{k}", None, None, 8 + k * 2**30, 1, 1 + k * 2**30, time)
            for k, time in times
        ],
    )
    append_parquet_file(
        tmp_path, "run_marks", [(0, 0, "init", at(0)), (0, 1, "comp", at(1))]
    )
    for name in MODEL_QUERIES:
        check_query(spark, tmp_path, name)


def test_auc_counts_ties_as_half(spark):
    scores = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    assert_rows(
        failures.compute_auc(create_df(spark, "p_fail double, failed boolean", scores)),
        [(2, 2, 3.5 / 4)],
    )


def test_cluster_textures_writes_sizes_and_mean_profiles(spark, odd_dir, tmp_path):
    assignments = textures.cluster_textures(
        spark, *paths(odd_dir, "board_cells"), str(tmp_path), n_clusters=3
    )
    clusters = sorted_rows(stored(spark, tmp_path / "clusters"))
    assert_rows(
        assignments.groupBy("cluster_id").count(), [row[:2] for row in clusters]
    )
    assert all(sum(profile) == pytest.approx(1) for _, _, profile in clusters)


@pytest.mark.parametrize("n_textures", [1, 2, 4])
def test_one_cluster_per_texture_when_fewer_textures_than_clusters(
    spark, tmp_path, n_textures
):
    line_cells = [
        (board_id, 0, j, 1)
        for board_id in range(2 * n_textures)
        for j in range(board_id // 2 + 1)
    ]
    result = textures.cluster_textures(
        spark,
        append_parquet_file(tmp_path, "board_cells", line_cells),
        f"{tmp_path}/out",
    )
    assert result.select("cluster_id").distinct().count() == n_textures
    assert result.select("cluster_id", "n_cells").distinct().count() == n_textures

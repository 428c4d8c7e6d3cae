"""Tests for streaming jobs with out-of-order data, multiple micro-batches and restarts."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from gridloom.plans import gateway_sql, streams_sql
from gridloom.plans.gateway import ROUTED_COLUMNS
from gridloom.sources.stored import StoredTable
from gridloom.streaming import gateway, grids, routing, runs, sinks
from tests.expectations import check_responses
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    append_parquet_file,
    opened_partitions,
    sorted_rows,
    stop_before_writing,
    stored,
)
from tests.odd_tables import SECONDS_PER_DAY, build_edge_case_tables

CELL_STATE_SQL = f"SELECT board_id, i, j, edited_at, edit_id, w FROM ({streams_sql.STREAM_CELL_STATE})"
STREAMS = {
    "heatmap": (grids.follow_heatmap, ["grid_points"], streams_sql.STREAM_HEATMAP),
    "cells": (grids.follow_cell_state, ["cell_edits"], CELL_STATE_SQL),
    "alerts": (
        grids.follow_isolated_cells,
        ["cell_edits"],
        streams_sql.STREAM_ISOLATED_CELLS,
    ),
    "rates": (
        gateway.follow_request_rates,
        ["requests"],
        streams_sql.STREAM_REQUEST_RATES,
    ),
    "overdue": (
        gateway.follow_reply_timeouts,
        ["requests", "replies"],
        streams_sql.STREAM_REPLY_TIMEOUTS,
    ),
    "sessions": (
        gateway.follow_client_sessions,
        ["requests"],
        streams_sql.STREAM_CLIENT_SESSIONS,
    ),
    "responses": (gateway.follow_responses, ["requests", "replies"], None),
    "progress": (
        runs.follow_run_progress,
        ["run_marks"],
        streams_sql.STREAM_RUN_PROGRESS,
    ),
}


@pytest.mark.parametrize("table", STREAMS)
def test_result_is_unaffected_by_batching_and_crash_recovery(
    spark, odd_dir, tmp_path, monkeypatch, table
):
    monkeypatch.setattr("gridloom.sources.stored.MAX_FOLDERS", 2)
    start_stream, input_tables, reference_sql = STREAMS[table]
    rows_by_table = build_edge_case_tables()
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        source_paths = [
            append_parquet_file(tmp_path, name, rows_by_table[name][batch_index::3])
            for name in input_tables
        ]
        if batch_index == 1:
            with stop_before_writing(table):
                start_stream(spark, *source_paths, str(output_dir)).awaitTermination()
        start_stream(spark, *source_paths, str(output_dir)).awaitTermination()
    result = stored(spark, output_dir / table).drop("days", "id_range")
    if reference_sql:
        assert_matches_sql(result, odd_dir, reference_sql)
    else:
        check_responses(result, odd_dir)
    assert (
        max(
            map(
                len,
                StoredTable(spark, str(output_dir / table))
                .manifest()
                .by_partition()
                .values(),
            )
        )
        <= 2
    )


@contextmanager
def stop_after_upsert():
    original_upsert = StoredTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with patch.object(StoredTable, "upsert", upsert_then_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def test_batch_replay_after_write_is_idempotent(spark, tmp_path):
    points_path = append_parquet_file(
        tmp_path, "grid_points", [(1, "g", 1.0, 1.0, 5, None, at(0))]
    )
    with stop_after_upsert():
        grids.follow_heatmap(spark, points_path, str(tmp_path)).awaitTermination()
    query = grids.follow_heatmap(spark, points_path, str(tmp_path))
    query.awaitTermination()
    assert len(StoredTable(spark, f"{tmp_path}/heatmap").folders()) == 2
    assert_rows(stored(spark, tmp_path / "heatmap"), [("g", 0, 0, 1, 5, None)])
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in sinks.STATE_SETTINGS)


def test_routing_is_exactly_once_across_restarts(spark, odd_dir, tmp_path):
    rows = build_edge_case_tables()["requests"]
    for batch_rows in (rows[:150], rows[150:], []):
        routing.route_arriving_requests(
            spark, append_parquet_file(tmp_path, "requests", batch_rows), str(tmp_path)
        ).awaitTermination()
    routed_df = spark.read.parquet(f"{tmp_path}/routed")
    assert_matches_sql(
        routed_df.select(*ROUTED_COLUMNS), odd_dir, gateway_sql.ROUTE_RECORDS
    )
    rejected_rows = sorted_rows(
        routed_df.filter("dest = 'rejected'").select("record_id", "payload")
    )
    assert rejected_rows and set(rejected_rows) <= {(row[0], row[5]) for row in rows}


def test_running_stream_raises_and_clears_alerts(spark, tmp_path):
    steps = [
        ((1, 1, 0, 0, "set", 1, at(10)), [(1, 0, 0, 1)]),
        ((2, 1, 1, 1, "set", 1, at(20)), []),
        ((3, 1, 0, 0, "clear", None, at(30)), [(1, 1, 1, 2)]),
        ((4, 1, 0, 0, "set", 1, at(25)), [(1, 1, 1, 2)]),
        ((5, 1, 1, 1, "clear", None, at(40)), []),
    ]
    query = grids.follow_isolated_cells(
        spark,
        append_parquet_file(tmp_path, "cell_edits", []),
        str(tmp_path),
        "100 milliseconds",
    )
    try:
        for edit, expected_alerts in steps:
            append_parquet_file(tmp_path, "cell_edits", [edit])
            query.processAllAvailable()
            assert_rows(stored(spark, tmp_path / "alerts"), expected_alerts)
    finally:
        query.stop()


def test_late_request_merges_two_sessions(spark, tmp_path):
    def ingest_and_read_sessions(*seconds):
        requests_path = append_parquet_file(
            tmp_path, "requests", [(s, "gw", "ana", at(s), None, None) for s in seconds]
        )
        gateway.follow_client_sessions(
            spark, requests_path, str(tmp_path)
        ).awaitTermination()
        return stored(spark, tmp_path / "sessions").select(
            "started_at", "ended_at", "n_requests"
        )

    assert_rows(
        ingest_and_read_sessions(100, 3700),
        [(at(100), at(100), 1), (at(3700), at(3700), 1)],
    )
    assert_rows(ingest_and_read_sessions(1900, 100), [(at(100), at(3700), 3)])


def test_session_batch_prunes_partitions_and_replays_idempotently(spark, tmp_path):
    def ingest_requests(*seconds):
        requests_path = append_parquet_file(
            tmp_path, "requests", [(s, "gw", "ana", at(s), None, None) for s in seconds]
        )
        gateway.follow_client_sessions(
            spark, requests_path, str(tmp_path)
        ).awaitTermination()

    ingest_requests(
        0,
        *range(2 * SECONDS_PER_DAY, 4 * SECONDS_PER_DAY + 1, 1800),
        9 * SECONDS_PER_DAY,
    )
    with opened_partitions() as scanned_partitions, stop_after_upsert():
        ingest_requests(3 * SECONDS_PER_DAY + 40_000)
    ingest_requests()
    assert scanned_partitions == {"days=20158_20160"}
    expected = [
        (at(0), at(0), 1),
        (at(2 * SECONDS_PER_DAY), at(4 * SECONDS_PER_DAY), 98),
        (at(9 * SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY), 1),
    ]
    assert_rows(
        stored(spark, tmp_path / "sessions").select(
            "started_at", "ended_at", "n_requests"
        ),
        expected,
    )

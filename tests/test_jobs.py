"""Test batch job outputs, rejected records, idempotency and recovery from interrupted runs."""

import json
from datetime import date
from functools import partial

import pytest

from gridloom import cli
from gridloom.jobs import edits, exports, heatmaps, ledger, passes, reports, results
from gridloom.plans import edits_sql, gateway_sql, heatmaps_sql
from gridloom.plans.inputs import paths
from gridloom.sources.stored import StoredTable
from tests.figures import GLIDER, moved
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    at,
    append_parquet_file,
    create_df,
    opened_partitions,
    sorted_rows,
    stop_before_writing,
    stored,
)
from tests.odd_tables import SECONDS_PER_DAY, build_edge_case_tables


def parts(tmp_path, table, n_parts):
    """Split a table's shuffled edge-case rows across several files and return a separate path for each."""
    rows = build_edge_case_tables()[table]
    return [
        append_parquet_file(tmp_path / f"part{k}", table, rows[k::n_parts])
        for k in range(n_parts)
    ]


def test_routing_is_idempotent_and_writes_plain_partition_directories(spark, tmp_path):
    payloads = [
        '{"to":"big"}',
        '{"to":"big"}',
        '{"to":"nowhere"}',
        '{"to":"small","n":2}',
        '{"to":"big"}',
    ]
    rows = [(0, "gw", None, at(0), None, payload) for payload in payloads]

    def run_routing_job(requests_path, default=64):
        routes = json.dumps(
            {"big": {"n": ["long", default]}, "small": {"n": ["long", 1]}}
        )
        options = [
            "--requests",
            requests_path,
            "--output",
            f"{tmp_path}/out",
            "--routes",
            routes,
            "--route-key",
            "to",
        ]
        cli.run(
            spark,
            cli.build_parser().parse_args(["--show", "0", "route-requests", *options]),
        )

    for batch in (rows[:3], [], rows[3:], []):
        run_routing_job(append_parquet_file(tmp_path, "requests", batch))
    with pytest.raises(FileExistsError):
        run_routing_job(append_parquet_file(tmp_path, "requests", []), default=8)
    expected = [("big", "ok", 64, None)] * 3 + [("small", "ok", 2, None)]
    expected += [("rejected", "unknown_route", None, payloads[2])]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/routed").select(
            "dest", "status", "n", "payload"
        ),
        expected,
    )
    directories = {
        entry.name for entry in (tmp_path / "out").rglob("*") if entry.is_dir()
    }
    assert directories == {"routed", "dest=big", "dest=small", "dest=rejected"}


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_update_ledger_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    output = tmp_path / "out"
    first_batch, second_batch = zip(
        parts(tmp_path, "requests", 2), parts(tmp_path, "replies", 2)
    )
    ledger.update_ledger(spark, *first_batch, str(output))
    with stop_before_writing("ledger"):
        ledger.update_ledger(spark, *second_batch, str(output))
    for batch in (second_batch, first_batch):
        result = ledger.update_ledger(spark, *batch, str(output))
    assert_matches_sql(result, odd_dir, gateway_sql.REQUEST_LEDGER)
    unmatched_replies = {
        row[:2] for row in build_edge_case_tables()["replies"] if row[1] in (None, 999)
    }
    assert_rows(
        stored(spark, output / "unmatched_replies").select("reply_id", "record_id"),
        unmatched_replies,
    )


def test_apply_edits_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    (cells_path,), output = paths(odd_dir, "board_cells"), tmp_path / "out"
    first_batch, second_batch = parts(tmp_path, "cell_edits", 2)
    before = sorted_rows(edits.apply_edits(spark, cells_path, first_batch, str(output)))
    with stop_before_writing("cells"):
        edits.apply_edits(spark, cells_path, second_batch, str(output))
    assert_rows(stored(spark, output / "cells"), before)
    for batch in (second_batch, first_batch):
        result = edits.apply_edits(spark, cells_path, batch, str(output))
    assert_matches_sql(
        result.select("board_id", "i", "j", "w", "edit_id"),
        odd_dir,
        edits_sql.APPLY_CELL_EDITS,
    )
    invalid_ids = {
        row[:1]
        for row in build_edge_case_tables()["cell_edits"]
        if row[2] is None or row[4] not in ("set", "clear")
    }
    assert_rows(stored(spark, output / "rejected_edits").select("edit_id"), invalid_ids)


def test_update_heatmap_deduplicates_points_across_batches(spark, odd_dir, tmp_path):
    output = tmp_path / "out"
    first_batch, second_batch = parts(tmp_path, "grid_points", 2)
    heatmaps.update_heatmap(spark, first_batch, str(output))
    with stop_before_writing("heatmap"):
        heatmaps.update_heatmap(spark, second_batch, str(output))
    for batch in (second_batch, first_batch):
        result = heatmaps.update_heatmap(spark, batch, str(output))
    assert_matches_sql(result, odd_dir, heatmaps_sql.HEATMAP_INCREMENTAL_LOAD)
    assert stored(spark, output / "rejected_points").count() == 12

    before = sorted_rows(result)
    late_df = create_df(
        spark,
        "grid_points",
        [(-1, "new", 5.0, 5.0, 2, at(SECONDS_PER_DAY), at(9 * SECONDS_PER_DAY))],
    )
    for table in ("points", "heatmap"):
        StoredTable(spark, str(output / table)).compact()
    with opened_partitions() as scanned_partitions:
        heatmaps.merge_points(late_df, str(output), 10.0)
    assert scanned_partitions == {"obs_date=2025-03-10"}
    after = stored(spark, output / "heatmap").select(*result.columns)
    assert_rows(after, [*before, ("new", date(2025, 3, 10), 0, 0, 1, 2)])


def test_ledger_merge_reads_only_affected_id_range_partitions(spark, tmp_path):
    def merge_batch(requests, replies):
        ledger.merge_round_trips(
            create_df(spark, "requests", requests),
            create_df(spark, "replies", replies),
            str(tmp_path),
        )

    record_ids = [k << ledger.ID_RANGE_BITS for k in range(4)]
    merge_batch(
        [
            (record_id, "gw", None, at(0), None, '{"engine":"mpi"}')
            for record_id in record_ids
        ],
        [],
    )
    merge_batch(
        [], [(0, record_ids[0], at(1), "{}"), (1, record_ids[1] + 1, at(1), "{}")]
    )
    StoredTable(spark, f"{tmp_path}/messages").compact()
    with opened_partitions() as scanned_partitions:
        merge_batch([], [(2, record_ids[2], at(1), '{"error":1}')])
    assert scanned_partitions == {"id_range=2"}
    outcomes = stored(spark, tmp_path / "ledger").select("record_id", "outcome")
    assert_rows(outcomes, zip(record_ids, ["ok", "unanswered", "error", "unanswered"]))


def test_reply_loads_are_idempotent_and_quarantine_unparseable_records(spark, tmp_path):
    # The reply bodies are synthetic.
    sweep_output = "**RESULTADO ERRADO**\nwarning\n\ntam=8; tempos: init=0.5, comp=1.0, fim=0.5, tot=2.0 \n"
    bodies = [
        json.dumps({"status": "ok", "message": sweep_output}),
        '{"engine":"spark"}',
        "<html>",
        None,
    ]
    replies_path = append_parquet_file(
        tmp_path, "replies", [(k, 7, at(0), body) for k, body in enumerate(bodies)] * 2
    )
    for _ in range(2):
        parsed_df = results.load_engine_results(spark, replies_path, str(tmp_path))
        timings_df = results.load_sweep_output(spark, replies_path, str(tmp_path))
    assert_rows(parsed_df.select("reply_id", "status"), [(1, "incomplete")])
    assert_rows(
        stored(spark, tmp_path / "unreadable").select("body"), [("<html>",), (None,)]
    )
    assert_rows(timings_df, [(0, 4, 7, 8, False, 0.5, 1.0, 0.5, 2.0)])
    assert_rows(stored(spark, tmp_path / "stray_lines"), [(0, 2, 7, "warning")])


def test_timing_report_preserves_engine_names_in_separate_partitions(spark, tmp_path):
    engines = ["mpi", "mpi+omp", "mpi omp", "x" * 100 + "a", "x" * 100 + "b", ""]
    runs_path = append_parquet_file(
        tmp_path,
        "runs",
        [(k, name, *[None] * 5, at(0)) for k, name in enumerate(engines)],
    )
    reports.write_timing_report(
        spark,
        runs_path,
        append_parquet_file(tmp_path, "run_marks", []),
        f"{tmp_path}/out",
    )
    assert_rows(
        stored(spark, tmp_path / "out").select("run_id", "engine"), enumerate(engines)
    )
    partition_dirs = {
        directory.name for directory in tmp_path.glob("out/*/engine_key=*")
    }
    assert len(partition_dirs) == len(engines) and "engine_key=mpi" in partition_dirs


def test_sparse_pass_writes_cells_rejected_rows_and_timings(spark, odd_dir, tmp_path):
    input_paths = paths(odd_dir, "board_cells", "boards", "expected_cells")
    report = passes.run_sparse_pass(
        spark, *input_paths, str(tmp_path), keep=[2, 3], fill=[3]
    )
    assert_rows(report.filter("board_id = 1"), [(1, 8, 5, 5, 2, 0, 0, True)])
    assert stored(spark, tmp_path / "cells").filter("board_id = 1").count() == 5
    rejected_df = (
        stored(spark, tmp_path / "rejected_rows")
        .filter("board_id = 1")
        .select("i", "j", "reason")
        .distinct()
    )
    out_of_bounds = [(-1, 1, "outside"), (8, 8, "outside")]
    assert_rows(
        rejected_df,
        [*out_of_bounds, (None, 1, "null_coordinate"), (1, None, "null_coordinate")],
    )
    *phase_times, total_time = stored(spark, tmp_path / "timings").first()
    assert min(phase_times) > 0 and sum(phase_times) == pytest.approx(total_time)


@pytest.mark.parametrize(
    "job",
    [
        partial(passes.run_dense_pass, keep=[2, 3], fill=[3]),
        passes.report_dense_pass,
        exports.export_dense_text,
    ],
)
def test_dense_jobs_record_rejection_reason_for_each_invalid_row(
    spark, odd_dir, tmp_path, job
):
    job(spark, *paths(odd_dir, "board_rows", "boards"), str(tmp_path))
    reason_counts = {
        "no_side": 3,
        "null_index": 1,
        "index_outside": 2,
        "null_values": 1,
        "wrong_length": 1,
    }
    assert_rows(
        stored(spark, tmp_path / "rejected_rows").groupBy("reason").count(),
        reason_counts.items(),
    )


def test_repeat_rule_resumes_from_checkpoint_and_moves_glider_to_opposite_corner(
    spark, tmp_path
):
    side, output = 10, tmp_path / "out"
    cells_path = append_parquet_file(
        tmp_path, "board_cells", [(1, *cell, 1) for cell in GLIDER]
    )
    boards_path = append_parquet_file(tmp_path, "boards", [(1, side, None, at(0))])

    def run_job(n_passes=4 * (side - 3), fill=(3,)):
        return passes.repeat_rule(
            spark, cells_path, boards_path, str(output), (2, 3), fill, n_passes
        )

    with stop_before_writing("pass_24"):
        run_job()
    assert stored(spark, output / "cell_counts").count() == 16
    assert_rows(run_job(), [(1, *cell) for cell in moved(GLIDER, side - 3, side - 3)])
    assert_rows(stored(spark, output / "cell_counts"), [(k + 1, 5) for k in range(28)])
    assert not StoredTable(spark, f"{output}/saved/pass_16").stale_folders()
    with pytest.raises(ValueError, match="settings"):
        run_job(fill=(4,))
    with pytest.raises(ValueError, match="go back"):
        run_job(n_passes=3)


@pytest.fixture
def file_per_partition(settings):
    """Disable AQE partition coalescing so small outputs are split into files wherever large ones could be."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def read_text_files(output):
    return [
        text
        for file in sorted(output.glob("text/**/part-*"))
        if (text := file.read_text())
    ]


def test_window_export_renders_each_window_once_with_header_and_separators(
    spark, tmp_path, file_per_partition
):
    cells_path = append_parquet_file(
        tmp_path, "board_cells", [(1, *cell, 1) for cell in GLIDER]
    )
    rows = [
        (8, 1, 2, 2, -1, 0, None),
        (7, 1, 0, 2, 0, 2, "two\nlines; window 3 [9:"),
        (9, 1, 1, 0, 0, 0, "inverted"),
    ]
    for batch in (rows[:1], rows[1:], []):
        exports.export_window_text(
            spark,
            append_parquet_file(tmp_path, "board_windows", batch),
            cells_path,
            str(tmp_path),
        )
    assert sorted(read_text_files(tmp_path)) == [
        "two lines; window 3 [9:; window 7 of board 1 [0:2, 0:2], 3 by 3\n====\n.X.\n..X\nXXX\n====\n\n",
        "window 8 of board 1 [2:2, -1:0], 1 by 2\n===\n.X\n===\n\n",
    ]
    assert_rows(stored(spark, tmp_path / "rejected_windows"), rows[2:])


def test_dense_export_splits_large_board_into_numbered_parts(
    spark, tmp_path, file_per_partition
):
    rows_path = append_parquet_file(
        tmp_path,
        "board_rows",
        [(-7, i, [int(i == j) for j in range(50)]) for i in range(50)],
    )
    boards_path = append_parquet_file(tmp_path, "boards", [(-7, 50, None, at(0))])
    for _ in range(2):
        result = exports.export_dense_text(
            spark, rows_path, boards_path, str(tmp_path), part_bytes=20 * 51
        )
    lines = ["." * i + "X" + "." * (49 - i) for i in range(50)]
    assert_rows(result, [(-7, *row) for row in enumerate(lines)])
    headers = [
        f"board -7 [0:49, 0:49], 50 by 50, part {k + 1} of 3 from row {20 * k}"
        for k in range(3)
    ]
    expected_parts = [
        [header, "=" * 51, *lines[20 * k :][:20], "=" * 51, ""]
        for k, header in enumerate(headers)
    ]
    assert [text.splitlines() for text in read_text_files(tmp_path)] == expected_parts

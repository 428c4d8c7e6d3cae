"""Test catalog queries on small inputs against hand-computed results. All payloads and bodies are synthetic."""

import json
from datetime import date, datetime

import pytest

from gridloom.plans.catalog import all_queries
from tests.figures import GLIDER, moved, ring, filled_rectangle
from tests.helpers import assert_rows, at, append_parquet_file, sorted_rows

SECOND, DAY = 1_000_000, 86_400
FIRST_DATE = date(2025, 3, 9)
SECOND_DATE = date(2025, 3, 10)
FOUR_NULLS = (None,) * 4


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            append_parquet_file(tmp_path, table, rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def board(cells):
    return [(1, *cell, 1) for cell in cells]


def test_hotspot_scores(run):
    # Two of ten cells have weight 10: mean 2, standard deviation 4, and z = (20 - 2 * 2) / (4 * sqrt(2 * 8 / 9)) = 3.
    cells = [
        (1, 0, 0, 10),
        (1, 0, 1, 4),
        (1, 0, 1, 6),
        *((1, 5, 3 * k, 0) for k in range(8)),
    ]
    assert_rows(
        run("hotspot_scores", board_cells=cells),
        [(1, 0, 0, 2, 20, 3.0), (1, 0, 1, 2, 20, 3.0)],
    )


def test_heatmap_smooth(run):
    # The in-bounds kernel weights sum to 9 at a corner, 12 on an edge and 16 in the interior.
    cells = [(1, 0, 0, 71), (1, 0, 0, None), (1, -1, 0, 999)]
    result = run("heatmap_smooth", board_cells=cells, boards=[(1, 3, None, at(0))])
    assert_rows(
        result, [(1, 0, 0, 32.0), (1, 0, 1, 12.0), (1, 1, 0, 12.0), (1, 1, 1, 4.5)]
    )


def test_shape_matches(run):
    isolated = {(5, 5), (5, 6)}
    with_neighbor = {(9, 0), (9, 1), (10, 2)}
    vertical = {(20, 0), (21, 0)}
    shapes = [("pair", 1, 0), ("pair", 1, 1)]
    result = run(
        "shape_matches",
        board_cells=board(isolated | with_neighbor | vertical),
        shape_cells=shapes,
    )
    assert_rows(result, [(1, "pair", 4, 5)])


def test_cell_history(run):
    operations = [
        ("clear", None),
        ("set", None),
        ("set", 1),
        ("set", 5),
        ("clear", None),
        ("touch", 7),
        ("set", 5),
    ]
    edits = [
        (k, 1, 0, 0, *operation, at(10 * k)) for k, operation in enumerate(operations)
    ]
    expected = [
        (1, 1, 0, 0, 1, at(10), at(30)),
        (3, 1, 0, 0, 5, at(30), at(40)),
        (6, 1, 0, 0, 5, at(60), None),
    ]
    assert_rows(run("cell_history", cell_edits=edits[::-1]), expected)


def test_boards_as_of(run):
    cutoff = datetime(2025, 3, 18, 12)
    after_cutoff = datetime(2025, 3, 18, 12, 0, 0, 1)
    edits = [
        (1, 1, 0, 0, "clear", None, cutoff),
        (2, 1, 0, 1, "clear", None, after_cutoff),
        (4, 2, 3, 3, "set", None, at(0)),
        (3, 2, 3, 3, "set", 9, at(0)),
    ]
    result = run(
        "boards_as_of",
        board_cells=[(1, 0, 0, 5), (1, 0, 1, 2), (1, 0, 1, None)],
        cell_edits=edits,
    )
    assert_rows(result, [(1, 0, 1, 3, None), (2, 3, 3, 1, 4)])


def test_daily_board_population(run):
    operations = [
        (0, "clear", 0),
        (5, "set", 1),
        (6, "set", 2),
        (7, "set", 3),
        (7, "clear", 4),
        (5, "clear", DAY),
    ]
    edits = [
        (k, 1, 0, j, op, 1, at(seconds))
        for k, (j, op, seconds) in enumerate(operations)
    ]
    result = run(
        "daily_board_population", board_cells=board({(0, 0), (0, 1)}), cell_edits=edits
    )
    assert_rows(result, [(1, FIRST_DATE, 2, 1, 3), (1, SECOND_DATE, 0, 1, 2)])


def test_request_retries(run):
    attempts = [
        ("ana", 0, "x"),
        ("ana", 300, "x"),
        ("ana", 600, "x"),
        ("ana", 901, "x"),
        ("ana", 1, "y"),
        ("bo", 2, "x"),
    ]
    attempts += [(None, 3, "x"), (None, 4, "x")]
    requests = [
        (k, "gw", client, at(seconds), None, payload)
        for k, (client, seconds, payload) in enumerate(attempts)
    ]
    expected = [(0, 0, 1), (1, 0, 2), (2, 0, 3), *((k, k, 1) for k in range(3, 8))]
    assert_rows(run("request_retries", requests=requests * 2), expected)


def test_active_connections(run):
    intervals = [
        ("a", 0, 5000),
        ("a", 10, 20),
        ("a", 20, 30),
        ("a", 20, None),
        ("a", 4999, 6000),
        ("b", 15, 16),
    ]
    requests = [
        (k, gateway, None, at(start), at(end), None)
        for k, (gateway, start, end) in enumerate(intervals)
    ]
    expected = [
        (0, "a", 1),
        (1, "a", 2),
        (2, "a", 2),
        (3, "a", 3),
        (4, "a", 2),
        (5, "b", 1),
    ]
    assert_rows(run("active_connections", requests=requests), expected)


def test_node_busy_time(run):
    intervals = [(DAY - 30, DAY + 10), (DAY - 40, DAY - 20), (DAY + 10, DAY + 15)]
    runs = [(k, "mpi", "n1", *FOUR_NULLS, at(0)) for k in range(3)]
    marks = [
        (k, seq, "tick", at(seconds))
        for k, bounds in enumerate(intervals)
        for seq, seconds in enumerate(bounds)
    ]
    expected = [
        ("n1", FIRST_DATE, 2, 50 * SECOND, 40 * SECOND, 2),
        ("n1", SECOND_DATE, 2, 15 * SECOND, 15 * SECOND, 1),
    ]
    assert_rows(run("node_busy_time", runs=runs, run_marks=marks), expected)


def test_build_regressions(run):
    # The medians go from 2 to 4 and from 1 to 8; the geometric mean of the ratios 2 and 8 is 4.
    timings = [
        ("a", 8, 1),
        ("a", 8, 3),
        ("b", 8, 4),
        ("a", 16, 1),
        ("b", 16, 8),
        ("c", 32, 1),
    ]
    runs = [
        (k, "mpi", None, build, side, 1, 1, at(0))
        for k, (build, side, _) in enumerate(timings)
    ]
    marks = [
        mark
        for k, row in enumerate(timings)
        for mark in ((k, 0, "init", at(0)), (k, 1, "comp", at(row[2])))
    ]
    expected = [("mpi", "b", "a", 2, 4.0), ("mpi", "c", "b", 0, None)]
    assert_rows(run("build_regressions", runs=runs, run_marks=marks), expected)


def test_sweep_throughput(run):
    # 20 generations of 64 cells in a median of 2 seconds.
    sweeps = [("CORRETO", 1.0), ("CORRETO", 3.0), ("ERRADO", 50.0)]
    lines = [
        f"**RESULTADO {verdict}**\ntam=8; tempos: init=0.0, comp={s}, fim=0.0, tot={s}"
        for verdict, s in sweeps
    ]
    body = json.dumps({"status": "ok", "message": "\n".join(lines)})
    assert_rows(
        run("sweep_throughput", replies=[(1, 1, at(0), body)] * 2), [(8, 2, 2.0, 640.0)]
    )


def test_gateway_overhead(run):
    result = {
        "engine": "spark",
        "tamanho_tabuleiro": 8,
        "numero_geracoes": 1,
        "celulas_vivas": 5,
        "correto": True,
    }
    body = json.dumps(
        result
        | {
            "init_time_s": 0.5,
            "comp_time_s": 1.0,
            "finish_time_s": 0.5,
            "total_time_s": 2.0,
        }
    )
    requests = [(k, "gw", None, at(0), None, None) for k in range(3)]
    replies = [
        (0, 0, at(2.5), body),
        (1, 1, at(3.5), body),
        (2, 2, at(99), '{"engine": "spark"}'),
    ]
    assert_rows(
        run("gateway_overhead", requests=requests, replies=replies),
        [("gw", FIRST_DATE, 2, 1.0)],
    )


def test_gateway_responses(run):
    payloads = (
        ['{"engine":"mpi"}'] * 2
        + ['{"engine":"spark"}'] * 3
        + ['{"engine":"gpu"}', "{", ""]
    )
    requests = [
        (k, "gw", None, at(10), None, payload) for k, payload in enumerate(payloads)
    ]
    reply_data = [
        (0, 9, "{}"),
        (0, 310, ' { "n": 1e400 }'),
        (1, 311, "{}"),
        (2, 999, '{"duration": "x", "a": [null]}'),
    ]
    reply_data += [(3, 10, "[]"), (5, 11, "{}")]
    replies = [
        (k, record_id, at(seconds), body)
        for k, (record_id, seconds, body) in enumerate(reply_data)
    ]
    assert sorted_rows(
        run("stream_gateway_responses", requests=requests, replies=replies)
    ) == [
        (0, "relayed", 1, 300.0, '{"duration": 300.0,  "n": 1e400 }'),
        (1, "mpi_failed", None, None, '{"error": "falha ao contatar a engine mpi"}'),
        (2, "relayed", 3, 989.0, '{"duration": 989.0, "a":[null]}'),
        (3, "not_object", 4, 0.0, '{"error": "json nao e um objeto"}'),
        (4, "waiting", None, None, None),
        (5, "unknown_route", None, None, '{"error": "engine invalido"}'),
        (6, "invalid_json", None, None, '{"error": "json invalido"}'),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "dense_text_export",
            [(1, 0, "XXX."), (1, 1, "XX.."), (1, 2, "...."), (1, 3, "...X")],
        ),
        # The isolated cell is sparse, (0, 1) and (1, 1) are crowded, and (1, 2) is born.
        ("dense_pass_report", [(1, 4, 1, 6, 1, 2, 1, 4)]),
    ],
)
def test_dense_boards(run, name, expected):
    rows = [
        (1, 0, [1, 1, 0, 0]),
        (1, 0, [0, 7, -1, None]),
        (1, 1, [1, 1, 0, 0]),
        (1, 2, [1]),
        (1, 3, [0, 0, 0, 1]),
    ]
    assert_rows(
        run(name, board_rows=[*rows, (2, 0, [1])], boards=[(1, 4, None, at(0))]),
        expected,
    )


def test_region_nesting(run):
    region_with_two_holes = ring(9, 13) | {(i, 8) for i in range(9)}
    cells = region_with_two_holes | moved(ring(5, 5), 2, 2) | {(4, 4), (4, 10), (4, 15)}
    expected = [
        (2, 2, 1, 1, 0, 0, 1, 1),
        (4, 4, 3, 3, 2, 2, 2, 0),
        (4, 10, 1, 9, 0, 0, 1, 0),
    ]
    expected += [(0, 0, *FOUR_NULLS, 0, 2), (4, 15, *FOUR_NULLS, 0, 0)]
    assert_rows(
        run("region_nesting", board_cells=board(cells)).drop("board_id"), expected
    )


def test_region_motion(run):
    l_shape = {(40, 0), (40, 1), (41, 0)}
    cells = (
        moved(GLIDER, 6, 5)
        | moved(filled_rectangle(2, 2), 23, 7)
        | moved(filled_rectangle(1, 3), 31, -1)
        | l_shape
        | {(50, 50)}
    )
    assert_rows(
        run("region_motion", board_cells=board(cells)).drop("board_id"),
        [
            (6, 6, 5, 5, 4, 1, 1, "moving"),
            (23, 7, 4, 4, 1, 0, 0, "still"),
            (31, -1, 3, 3, 2, 0, 0, "oscillating"),
            (40, 0, 3, 4, None, None, None, "changing"),
            (50, 50, 1, 0, None, None, None, "vanished"),
        ],
    )


def test_region_matching(run):
    expected_cells = [(1, 0, j) for j in (-1, 0, 1, 3, 4)] + [(2, 0, 0)]
    assert_rows(
        run(
            "region_matching",
            board_cells=board(filled_rectangle(1, 5)),
            expected_cells=expected_cells,
        ),
        [
            (1, "actual", 0, 0, 5, 2, 0, -1, 2 / 6),
            (1, "expected", 0, -1, 3, 1, 0, 0, 2 / 6),
            (1, "expected", 0, 3, 2, 1, 0, 0, 2 / 5),
            (2, "expected", 0, 0, 1, 0, None, None, None),
        ],
    )


def test_board_changes_between(run):
    start_ts, mid_ts, end_ts, after_end_ts = (
        datetime(2025, 3, day, 12) for day in (11, 14, 18, 19)
    )
    cells = [(1, 0, j, 5) for j in (0, 1, 1, 2, 3)]
    edits = [
        (1, 1, 0, 0, "clear", None, end_ts),
        (2, 1, 0, 1, "set", 7, mid_ts),
        (3, 1, 0, 1, "set", 8, after_end_ts),
        # Cleared, then restored to its original weight.
        (4, 1, 0, 2, "clear", None, mid_ts),
        (5, 1, 0, 2, "set", 5, mid_ts),
        # Already empty at the start of the interval.
        (6, 1, 0, 3, "clear", None, start_ts),
        (7, 1, 0, 3, "set", None, mid_ts),
        (8, 1, 0, 4, "set", 2, start_ts),
        (9, 1, 0, 5, "clear", None, mid_ts),
    ]
    expected = [
        (1, 0, 0, "lost", 5, None, 1),
        (1, 0, 1, "reweighted", 10, 7, 2),
        (1, 0, 3, "gained", None, 1, 7),
    ]
    assert_rows(
        run("board_changes_between", board_cells=cells, cell_edits=edits * 2), expected
    )

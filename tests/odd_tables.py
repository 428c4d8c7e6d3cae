"""A small edge-case dataset covering every table. All rows, including malformed text, are synthetic test data."""

import json
import random
from datetime import datetime

from gridloom.sources.tables import SCHEMAS
from tests.figures import (
    INT_MAX,
    INT_MIN,
    GLIDER,
    moved,
    noise,
    ring,
    filled_rectangle,
    staircase,
)
from tests.helpers import at, append_parquet_file

SECONDS_PER_DAY = 86400
NAN, INFINITY = float("nan"), float("inf")
EXTREME_TIMESTAMPS = [datetime(1, 1, 2), datetime(1582, 10, 10), datetime(9999, 12, 20)]
INVALID_VALUES = [None, NAN, INFINITY, -INFINITY, 1e15, -1e300]

PAYLOADS = [
    *['{"engine":"mpi","tamanho":2}', '{"engine":"spark","tamanho":3,"geracoes":1}']
    * 8,
    '{"engine":"spark"}',
    '\n { "\\u0065ngine" : "m\\u0070i", "powmin": "not checked on this route" } ',
    '{"engine":"mpi","tamanho":null,"geracoes":-9223372036854775808}',
    '{"engine":"mpi","tamanho":"7"}',
    '{"engine":"spark","tamanho":16.0,"geracoes":1e2,"powmin":true,"powmax":9223372036854775808}',
    '{"engine":"spark","tamanho":[8],"powmax":{"n":1}}',
    '{"engine":"spark","powmin":0,"powmax":9223372036854775807,"Tamanho":"x"}',
    '{"engine":"MPI","":1,"a.b":null,"gerações":[],"it\'s \\"quoted\\"":",}"}',
    '{"engine":["mpi"]}',
    '{"options":{"engine":"mpi"}}',
    '[{"engine":"mpi"}]',
    '"{\\"engine\\":\\"mpi\\"}"',
    "{'engine':'mpi'}",
    '{"engine":"mpi",}',
    '{"engine":"mpi","tamanho":007}',
    '{"engine":',
    *["{}", "null", "7", " ", "", None],
]

RESULT = {
    "engine": "spark",
    "tamanho_tabuleiro": 8,
    "numero_geracoes": 1,
    "celulas_vivas": 5,
    "correto": False,
    "init_time_s": 1,
    "comp_time_s": 2.5e-7,
    "finish_time_s": 0.25,
    "total_time_s": 1.25,
}
TIMING_LINE = "tam=8; tempos: init=0.0000010, comp=0.25, fim=1.0, tot=1.2500010"
STDOUT_LINES = [
    TIMING_LINE,
    "**RESULTADO CORRETO**",
    "warning: made-up noise",
    "",
    TIMING_LINE + "   ",
    TIMING_LINE.replace("=8", "=" + "9" * 18),
    "**RESULTADO ERRADO**",
    TIMING_LINE.replace("=8", "=0016"),
    "**RESULTADO CORRETO** ",
    TIMING_LINE,
    "**RESULTADO CORRETO**",
    TIMING_LINE[:20],
    TIMING_LINE,
    TIMING_LINE + "\r",
    TIMING_LINE.replace("=8", "=" + "9" * 19),
    TIMING_LINE.replace("=8", "=٨"),
]
REPLY_BODIES = [
    json.dumps(RESULT),
    json.dumps({**RESULT, "total_time_s": 1.2515, "tamanho_tabuleiro": 3}),
    json.dumps(
        {**RESULT, "correto": "true", "init_time_s": "1", "numero_geracoes": 2.0}
    ),
    json.dumps({"engine": "spark", "numero_geracoes": 4}),
    json.dumps({"status": "ok", "message": "\n".join(STDOUT_LINES)}),
    json.dumps({"status": "OK", "message": TIMING_LINE}),
    json.dumps({"status": "ok", "message": [TIMING_LINE]}),
    json.dumps({"error": "failed", "details": "rank 12 of 345\nsecond line"}),
    json.dumps(
        {"error": "failed", "details": {"stderr": "signal 9"}, "stderr": "other"}
    ),
    json.dumps({"error": "failed", "details": {"stderr": 5}, "stderr": ""}),
    *[
        '{"error":""}',
        '{"error":null}',
        '["error"]',
        "<html>502</html>",
        '{"error":"cut',
        "",
        None,
    ],
]

MASKS = {
    1: GLIDER | {(-1, 1), (8, 8)},
    2: moved(GLIDER, INT_MAX - 2, INT_MIN),
    3: moved(noise(30, 30, 0.55, seed=1), 70, -55),
    4: moved(noise(30, 30, 0.5, seed=1), 70, -55),
    5: moved(noise(30, 30, 0.5, seed=1), 70, -55),
    6: ring(9, 9) | moved(ring(5, 5), 2, 2) | {(4, 4), (4, INT_MAX), (5, INT_MIN)},
    7: filled_rectangle(12, 12),
    8: {(0, 0), (0, 1)},
    9: {(0, 0)},
    10: {(j, -i) for i, j in GLIDER}
    | moved(staircase(12), 20, 20)
    | {(50, 51), (51, 50), (51, 52), (52, 51)},
    11: {(0, 0), (0, 1000), (3, 3), (3, 1003), (4, 1003)},
    12: {(0, 0)},
}
SIDES = {
    1: 8,
    3: None,
    6: 9,
    7: 10,
    8: 1,
    9: 0,
    12: -3,
    13: 3,
    14: 5,
    20: 4,
    21: 1,
    22: None,
    23: 0,
}


def write_edge_case_tables(data_dir):
    for table, rows in build_edge_case_tables().items():
        append_parquet_file(data_dir, table, rows)
    return str(data_dir)


def write_empty_tables(data_dir):
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, [])
    return str(data_dir)


def build_edge_case_tables():
    rng = random.Random(7)
    return {
        **_build_board_tables(rng),
        **_build_point_tables(rng),
        **_build_traffic_tables(rng),
        **_build_run_tables(rng),
    }


def _shuffle_with_duplicates(rows, rng):
    """Return the rows in random order with 10% of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _build_board_tables(rng):
    choice = rng.choice
    weights = [None, 0, 1, 1, 1, 2, 5, -4, INT_MAX]
    cells = [
        (board_id, *cell, 3 if board_id == 7 else choice(weights))
        for board_id in MASKS
        for cell in sorted(MASKS[board_id])
    ]
    next_generation = {(1, 0), (1, 2), (2, 1), (2, 2), (3, 1)}
    expected = {
        1: next_generation,
        2: MASKS[2],
        3: moved(MASKS[3], -2, 1),
        9: {(9, 9)},
        15: GLIDER,
    }
    windows = [
        (1, 0, 7, 0, 7, "two\nlines"),
        (1, 2, 2, 2, 2, None),
        (2, INT_MAX - 3, INT_MAX, INT_MIN, INT_MIN + 3, "far corner"),
        (3, 60, 135, -70, 1, "über"),
        (3, 60, 135, -70, 1, "again"),
        (11, 0, 0, -5, 1005, ""),
        (99, -1, 1, -1, 1, "no such board"),
        (1, 5, 4, 0, 1, "inverted"),
        (1, 0, 1, None, 1, "open"),
    ]
    shapes = {
        "mover": GLIDER,
        "alias": moved(GLIDER, -5, 9),
        "dot": {(0, 0)},
        "far apart": {(0, 0), (0, 1000)},
    }
    edits = [
        (
            k,
            choice([1, 7, 30]),
            choice([None, -1, 0, 1, 3, 6, 9]),
            choice([0, 1, 3, INT_MAX]),
        )
        + (choice(["set", "set", "clear", "clear", "SET", None]), choice([None, 1, 0]))
        + (at(choice([0, 1, 599, 600, 9000, SECONDS_PER_DAY])),)
        for k in range(400)
    ]
    return {
        "boards": [
            (
                board_id,
                side,
                choice(["a", "b", "", None]),
                at(board_id % 2 * 20 * SECONDS_PER_DAY),
            )
            for board_id, side in SIDES.items()
        ],
        "board_cells": _shuffle_with_duplicates(
            [row for row in cells if row[0] != 7], rng
        )
        + [row for row in cells if row[0] == 7]
        + [(1, None, 1, 1), (1, 1, None, 1), (13, None, None, None)],
        "expected_cells": _shuffle_with_duplicates(
            [
                (board_id, *cell)
                for board_id in expected
                for cell in sorted(expected[board_id])
            ],
            rng,
        )
        + [(16, None, 0)],
        "board_rows": [
            *[(20, 0, [1, 1, 1, 0])] * 2,
            (20, 1, [0, None, -2, 0]),
            (20, 1, [7, None, 0, -1]),
            (20, 3, [1, 1, 1]),
            (20, 4, [1, 1, 1, 1]),
            (20, -1, [1, 1, 1, 1, 1]),
            (20, None, [1, 1, 1, 1]),
            (20, 2, None),
            (21, 0, [0]),
            (22, 0, [None, None, None, 4]),
            (23, 0, []),
            (24, INT_MAX, [INT_MAX, INT_MIN]),
        ],
        "board_windows": [(k, *window) for k, window in enumerate(windows)],
        "shape_cells": [
            (name, *cell) for name, shape in shapes.items() for cell in shape
        ],
        "cell_edits": _shuffle_with_duplicates(edits, rng),
    }


def _build_point_tables(rng):
    choice = rng.choice
    coordinates = [(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(300)]
    coordinates += [(0.0, 0.0), (-0.0, 0.0)] * 10 + [
        (-1e-20, 500),
        (10, 500),
        (9.9e14, -9.9e14),
        (9.9e14 + 8, -9.9e14),
    ] * 5
    coordinates += [(invalid, 1) for invalid in INVALID_VALUES] + [
        (1, invalid) for invalid in INVALID_VALUES
    ]
    time_offsets = [None, -0.000001, 0, 9000, SECONDS_PER_DAY, 4 * SECONDS_PER_DAY]
    points = [
        (
            k,
            choice([None, "", "pátio"]),
            x,
            y,
            choice([None, 0, -2, 5]),
            at(choice(time_offsets)),
            at(choice(time_offsets[1:])),
        )
        for k, (x, y) in enumerate(coordinates)
    ]
    points += [
        (-2 - k, "timeless", 1.0, 1.0, 1, ts, ts)
        for k, ts in enumerate(EXTREME_TIMESTAMPS)
    ]
    values = [
        *INVALID_VALUES,
        -500.0,
        -10.0,
        -0.5,
        0.0,
        10.0,
        45.0,
        499.99,
        500.0,
        1000.0,
        9.9e14,
    ]
    event_times = [
        None,
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1, 6),
        datetime(2024, 7, 1, 6),
        at(9000),
    ]
    dates = [
        None,
        datetime(1994, 12, 31, 23, 59),
        *(datetime(1995, 1, day) for day in range(1, 5)),
    ]
    return {
        "grid_points": _shuffle_with_duplicates(points, rng),
        "events": [
            (
                k // 2,
                choice(event_times),
                1,
                choice([None, "", "click"]),
                choice(values),
                None,
            )
            for k in range(120)
        ],
        "lineitem": [
            (choice(values), choice([None, "A"]), choice(dates)) for _ in range(120)
        ],
    }


def _build_traffic_tables(rng):
    choice = rng.choice
    time_offsets = [
        0,
        1,
        299.999999,
        300,
        600.000001,
        2400.000001,
        4200.000002,
        7199,
        9000,
        SECONDS_PER_DAY,
        7 * SECONDS_PER_DAY,
        14 * SECONDS_PER_DAY,
        -1.8e9,
    ]
    request_times = {k: choice(time_offsets) for k in range(400)}

    def add_random_delay(start, delays):
        delay = choice(delays)
        return None if delay is None else at(start) + (at(delay) - at(0))

    requests = [
        (k, choice(["gw", "GW"]), choice([None, "", "ana", "ana", "bo"]), at(start))
        + (
            add_random_delay(
                start, [None, -1, 0, 0.000001, 1, 1.048576, 300, 30 * SECONDS_PER_DAY]
            ),
            choice(PAYLOADS),
        )
        for k, start in request_times.items()
    ]
    requests += [
        (-1 - k, "gw", "ana", ts, at(0), PAYLOADS[0])
        for k, ts in enumerate(EXTREME_TIMESTAMPS)
    ]
    reply_request_ids = [choice([*request_times, None, None, 999]) for _ in range(500)]
    delays = [
        -0.000001,
        0,
        5,
        300,
        300.000001,
        10 * SECONDS_PER_DAY,
        -10 * SECONDS_PER_DAY,
    ]
    replies = [
        (
            k,
            request_id,
            add_random_delay(request_times.get(request_id, 0), delays),
            choice(REPLY_BODIES),
        )
        for k, request_id in enumerate([*reply_request_ids, None, 999])
    ]
    return {
        "requests": _shuffle_with_duplicates(requests, rng),
        "replies": _shuffle_with_duplicates(replies, rng),
    }


def _build_run_tables(rng):
    choice = rng.choice
    engines = ["serial", "serial", "mpi", "mpi", "mpi", "", "a/b=ç " + "x" * 300]
    runs = [
        (
            k,
            choice(engines),
            choice([None, "n1", "n2"]),
            choice([None, "v10", "v2", "V3"]),
        )
        + (
            choice([None, 0, 8, 8, 16, INT_MAX]),
            choice([0, 1, 4, 4, 4]),
            choice([None, 1, 1, 2]),
            at(choice([0, 0, 20 * SECONDS_PER_DAY])),
        )
        for k in range(300)
    ]
    runs += [
        (400 + k, "equal work", None, None, *size, 1, at(0))
        for k, size in enumerate([(3, 25), (5, 9)])
    ]
    marks = [
        (400 + k, seq, mark, at(seq * (k + 1)))
        for k in range(2)
        for seq, mark in enumerate(["init", "comp"])
    ]
    for run_id in range(10, 310):
        now = choice([7190, 9000, SECONDS_PER_DAY - 20, SECONDS_PER_DAY - 10, -1.8e9])
        for seq, mark in enumerate(
            ["start", "init", "tick", "comp", "Finish", "finish"]
        ):
            now += choice(
                [
                    -1,
                    0,
                    5,
                    5,
                    10,
                    rng.randrange(60),
                    rng.randrange(60),
                    2 * SECONDS_PER_DAY * (run_id % 50 == 0),
                ]
            )
            for delay in choice([[], [None], [0, 3], *[[0]] * 9]):
                marks.append(
                    (
                        run_id,
                        min(seq, 4),
                        mark,
                        None if delay is None else at(now + delay),
                    )
                )
    return {
        "runs": runs,
        "run_marks": _shuffle_with_duplicates([*marks, (500, 0, "start", None)], rng),
    }

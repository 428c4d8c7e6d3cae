"""Checks that validate each catalog query on any dataset against reference SQL, brute force or an error bound."""

import json
import math
from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from statistics import fmean, median

import numpy as np

from gridloom.plans import comparisons_sql, gateway_sql, runs_sql
from gridloom.plans.catalog import all_queries
from gridloom.plans.inputs_sql import (
    CELLS_CTE,
    DECLARED_CTE,
    POINTS_CTE,
    REPLIES_CTE,
    REQUESTS_CTE,
)
from gridloom.plans.models import CUTOFF
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    group_by_first_column,
    sorted_rows,
    run_sql,
)


def get_reference_sql(name):
    """Return a query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module = f"{all_queries()[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def check_query(spark, data_dir, name):
    result = all_queries()[name](spark, str(data_dir))
    if sql := get_reference_sql(name):
        assert_matches_sql(result, data_dir, sql)
    else:
        CHECKS[name](result, data_dir)


def load_board_weights(data_dir):
    boards = group_by_first_column(run_sql(data_dir, f"WITH {CELLS_CTE} FROM cells"))
    return {board: {(i, j): w for i, j, w in cells} for board, cells in boards.items()}


def make_per_board_check(reference_func):
    def check(result, data_dir):
        boards = load_board_weights(data_dir)
        assert_rows(
            result,
            [
                (board, *row)
                for board, weights in boards.items()
                for row in reference_func(weights)
            ],
        )

    return check


def check_route_stream(result, data_dir):
    assert_matches_sql(result, data_dir, gateway_sql.ROUTE_RECORDS)


def check_shape_census(result, data_dir):
    assert_rows(result, brute_force.shape_census(load_board_weights(data_dir)))


def check_region_matching(result, data_dir):
    stored, declared = load_board_weights(data_dir), group_by_first_column(
        run_sql(data_dir, f"WITH {DECLARED_CTE} FROM declared")
    )
    expected = [
        (board, layer, *row)
        for layer, boards, other_boards in (
            ("actual", stored, declared),
            ("expected", declared, stored),
        )
        for board, cells in boards.items()
        for row in brute_force.matches(cells, other_boards.get(board, ()))
    ]
    assert_rows(result, expected)


def check_responses(result, data_dir):
    errors = {
        "mpi_failed": "falha ao contatar a engine mpi",
        "invalid_json": "json invalido",
    }
    errors |= {"unknown_route": "engine invalido", "not_object": "json nao e um objeto"}

    def try_parse_json(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return ValueError

    replies = group_by_first_column(
        run_sql(data_dir, "SELECT record_id, sent_at, reply_id, body FROM replies")
    )
    expected = []
    requests = run_sql(
        data_dir,
        "SELECT DISTINCT record_id, received_at, payload FROM requests WHERE payload <> ''",
    )
    for record_id, received_at, payload in sorted(requests):
        request = try_parse_json(payload)
        engine = request.get("engine") if isinstance(request, dict) else None
        timeout = 300 if engine == "mpi" else math.inf if engine == "spark" else -1
        candidates = [
            ((sent_at - received_at).total_seconds(), *reply)
            for sent_at, *reply in replies[record_id]
        ]
        duration, reply_id, body = min(
            (reply for reply in candidates if 0 <= reply[0] <= timeout),
            default=(None,) * 3,
        )
        message = request if reply_id is None else try_parse_json(body)
        status_conditions = {
            "mpi_failed": engine == "mpi"
            and (reply_id is None or message is ValueError),
            "invalid_json": message is ValueError,
            "not_object": not isinstance(message, dict),
            "relayed": reply_id is not None,
            "waiting": engine == "spark",
        }
        status = next(filter(status_conditions.get, status_conditions), "unknown_route")
        error = {"error": errors[status]} if status in errors else None
        response = {**message, "duration": duration} if status == "relayed" else error
        expected.append((record_id, status, reply_id, duration, response))
    assert [
        (*row[:4], row[4] and json.loads(row[4])) for row in sorted_rows(result)
    ] == expected


def check_clusters(result, data_dir):
    grids = group_by_first_column(
        run_sql(data_dir, f"WITH {POINTS_CTE} SELECT grid, point_id, i, j FROM points")
    )
    assert_rows(
        result,
        [row for points in grids.values() for row in brute_force.clusters(points, 3)],
    )


def check_tracks(result, data_dir):
    sql = f"WITH {POINTS_CTE} SELECT grid, point_id, i, j, observed_at::DATE FROM points WHERE observed_at IS NOT NULL"
    grids = group_by_first_column(run_sql(data_dir, sql))
    assert_rows(
        result,
        [
            row
            for grid, points in grids.items()
            for row in brute_force.tracks(grid, points)
        ],
    )


def check_similar_boards(result, data_dir):
    actual = sorted_rows(result)
    expected = set(run_sql(data_dir, comparisons_sql.ALL_SIMILAR_BOARDS))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.9 * len(expected)


def make_approx_distinct_check(sql):
    """Build a check that the two key columns match the SQL and each estimated count is within 5% or 3 of it."""

    def check(result, data_dir):
        for estimated, exact in zip(
            sorted_rows(result), sorted_rows(run_sql(data_dir, sql)), strict=True
        ):
            assert estimated[:2] == exact[:2]
            assert all(
                a >= 1 and abs(a - b) <= max(3, 0.05 * b)
                for a, b in zip(estimated[2:], exact[2:], strict=True)
            )

    return check


def check_latency_quantiles(result, data_dir):
    sql = f"""WITH {REQUESTS_CTE}
    SELECT engine, received_at::DATE, list_sort(list(epoch_us(closed_at) - epoch_us(received_at)))
    FROM asked WHERE engine IS NOT NULL AND closed_at >= received_at GROUP BY ALL"""
    for row, (engine, day, durations) in zip(
        sorted_rows(result), sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        n = len(durations)
        assert row[:3] == (engine, day, n) and row[3] <= row[4] <= row[5]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in [
                value
                for k, value in enumerate(durations, 1)
                if abs(k - quantile * n) <= 0.005 * n + 1
            ]


def check_thinned_points(result, data_dir):
    sql = f"WITH {POINTS_CTE} SELECT grid, i, j, list(point_id ORDER BY point_id) FROM points GROUP BY ALL"
    ids_by_cell = {row[:3]: row[3] for row in run_sql(data_dir, sql)}
    sampled_rows = sorted_rows(result)
    assert len({row[0] for row in sampled_rows}) == len(sampled_rows)
    assert Counter(row[1:4] for row in sampled_rows) == {
        cell: min(3, len(ids)) for cell, ids in ids_by_cell.items()
    }
    assert all(
        row[0] in ids_by_cell[row[1:4]] and row[4] == len(ids_by_cell[row[1:4]])
        for row in sampled_rows
    )
    relative_ranks = [
        (ids_by_cell[row[1:4]].index(row[0]) + 0.5) / row[4]
        for row in sampled_rows
        if row[4] > 3
    ]
    assert not relative_ranks or abs(fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def check_run_time_model(result, data_dir):
    sql = f"""WITH {runs_sql.READINGS}
    SELECT submitted_at < '{CUTOFF}', run_id, coalesce(computed - prepared, 0)
    FROM runs LEFT JOIN readings USING (run_id) WHERE side > 0 AND generations > 0 AND workers > 0"""
    runs = group_by_first_column(run_sql(data_dir, sql))
    train_times = [time for _, time in runs[True] if time > 0]
    predictions = _to_unique_key_dict(result, runs[False])
    assert all(
        0 < value < math.inf if train_times else value is None
        for value in predictions.values()
    )
    test_runs = [(run, time) for run, time in runs[False] if time > 0]
    if len(train_times) >= 500 and len(test_runs) >= 100:
        baseline = median(train_times)
        error = fmean(abs(math.log(predictions[run] / time)) for run, time in test_runs)
        assert (
            error <= fmean(abs(math.log(baseline / time)) for _, time in test_runs) / 5
        )


def check_failure_model(result, data_dir):
    sql = f"""WITH {REQUESTS_CTE}, {REPLIES_CTE}
    SELECT received_at < '{CUTOFF}', record_id,
        bool_or(coalesce(json_exists(a.doc, '$.error'), false)) FILTER (reply_id IS NOT NULL)
    FROM asked LEFT JOIN answers a USING (record_id) WHERE engine IS NOT NULL GROUP BY ALL"""
    requests = group_by_first_column(run_sql(data_dir, sql))
    n_train = sum(failed is not None for _, failed in requests[True])
    scores = _to_unique_key_dict(result, requests[False])
    assert all(
        0 <= score <= 1 if n_train else score is None for score in scores.values()
    )
    positive_scores, negative_scores = (
        [scores[key] for key, failed in requests[False] if failed is label]
        for label in (True, False)
    )
    if n_train >= 1000 and min(len(positive_scores), len(negative_scores)) >= 50:
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 >= 0.7


def check_kind_model(result, data_dir):
    sql = f"""WITH {CELLS_CTE}
    SELECT created_at < '{CUTOFF}', board_id, kind FROM boards WHERE board_id IN (SELECT board_id FROM cells)"""
    boards = group_by_first_column(run_sql(data_dir, sql))
    train_labels = [kind for _, kind in boards[True] if kind is not None]
    predictions = _to_unique_key_dict(result, boards[False])
    assert set(predictions.values()) <= (set(train_labels) or {None})
    test_labels = {board: kind for board, kind in boards[False] if kind is not None}
    if len(train_labels) >= 100 and len(test_labels) >= 50:
        n_correct = sum(
            predictions[board] == kind for board, kind in test_labels.items()
        )
        assert n_correct - max(Counter(test_labels.values()).values()) >= 0.3 * len(
            test_labels
        )


def check_texture_clusters(result, data_dir):
    def neighbor_histogram(cells):
        counts = [
            sum(neighbor in cells for neighbor in brute_force.around(cell))
            for cell in cells
        ]
        return tuple(np.bincount(counts, minlength=9) / len(cells))

    def inertia(histograms):
        return np.var(histograms, axis=0).sum() * len(histograms) if histograms else 0

    boards = load_board_weights(data_dir)
    assignments = sorted_rows(result)
    assert [row[:2] for row in assignments] == sorted(
        (board, len(cells)) for board, cells in boards.items()
    )
    clusters = group_by_first_column(
        (cluster, *neighbor_histogram(boards[board]))
        for board, _, cluster in assignments
    )
    all_histograms = [member for members in clusters.values() for member in members]
    assert set(clusters) <= set(range(5))
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(all_histograms)
    )
    assert sum(map(inertia, clusters.values())) <= 0.4 * inertia(all_histograms) + 1e-12


def _to_unique_key_dict(result, expected_rows):
    rows = sorted_rows(result)
    assert [row[0] for row in rows] == sorted(row[0] for row in expected_rows)
    return dict(rows)


CHECKS = {
    "route_stream": check_route_stream,
    "mask_core": make_per_board_check(lambda cells: brute_force.core(cells, 3)),
    "mask_skeleton": make_per_board_check(brute_force.skeleton),
    "connected_regions": make_per_board_check(brute_force.regions),
    "region_summary": make_per_board_check(brute_force.region_summaries),
    "enclosed_holes": make_per_board_check(brute_force.holes),
    "region_outlines": make_per_board_check(brute_force.outlines),
    "region_nesting": make_per_board_check(brute_force.nesting),
    "region_motion": make_per_board_check(brute_force.motions),
    "region_matching": check_region_matching,
    "stream_gateway_responses": check_responses,
    "region_shape_census": check_shape_census,
    "point_clusters": check_clusters,
    "region_tracks": check_tracks,
    "similar_boards": check_similar_boards,
    "approx_grid_coverage": make_approx_distinct_check(f"""WITH {POINTS_CTE}
        SELECT grid, width, count(DISTINCT (floor(y / width), floor(x / width)))
        FROM points, (VALUES (1), (10), (100)) widths(width) GROUP BY ALL"""),
    "approx_weekly_clients": make_approx_distinct_check(
        """WITH visits AS (SELECT DISTINCT gateway, received_at::DATE AS day, client FROM requests WHERE client NOTNULL)
        SELECT d.gateway, d.day, count(*) FILTER (v.day = d.day), count(DISTINCT client)
        FROM (SELECT DISTINCT gateway, day FROM visits) d
        JOIN visits v ON v.gateway = d.gateway AND v.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
    ),
    "approx_latency_quantiles": check_latency_quantiles,
    "thin_points": check_thinned_points,
    "run_time_model": check_run_time_model,
    "request_failure_model": check_failure_model,
    "board_kind_model": check_kind_model,
    "board_texture_clusters": check_texture_clusters,
}

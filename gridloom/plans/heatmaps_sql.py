"""DuckDB SQL equivalents of the queries in :mod:`gridloom.plans.heatmaps` that are simple to express in SQL."""

from gridloom.plans.inputs_sql import OFFSETS_CTE, POINTS_CTE, neighborhood_sql

ISOLATED_EVENT_CELLS = f"""
WITH {OFFSETS_CTE},
heatmap AS (
    SELECT event_type AS grid, floor(value / 10)::BIGINT AS i,
        floor((epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-01')) / 21600000000)::BIGINT AS j, count(*) AS w
    FROM events WHERE ts IS NOT NULL AND abs(value) < 1e15 GROUP BY ALL)
SELECT grid, i, j, w FROM ({neighborhood_sql("heatmap", "grid")}) WHERE n = 0"""

SHIPMENT_HEATMAP_GAPS = f"""
WITH {OFFSETS_CTE},
heatmap AS (
    SELECT l_returnflag AS grid, floor(l_extendedprice / 500)::BIGINT AS i,
        l_shipdate::DATE - DATE '1995-01-01' AS j, count(*) AS w
    FROM lineitem WHERE l_shipdate IS NOT NULL AND abs(l_extendedprice) < 1e15 GROUP BY ALL)
SELECT grid, i, j, n, w_sum / n AS estimate FROM ({neighborhood_sql("heatmap", "grid")}) WHERE w IS NULL AND n >= 3"""

BIN_CELLS = f"""
WITH {POINTS_CTE}
SELECT grid, i, j, count(*) AS n_points, sum(coalesce(w, 1))::BIGINT AS w FROM points GROUP BY ALL"""

HEATMAP_INCREMENTAL_LOAD = f"""
WITH {POINTS_CTE}
SELECT grid, coalesce(observed_at, received_at)::DATE AS obs_date, i, j,
    count(*) AS n_points, sum(coalesce(w, 1))::BIGINT AS w
FROM points GROUP BY ALL"""

ISOLATED_POINTS = f"""
WITH {POINTS_CTE}
SELECT point_id, grid, i, j, count(*) OVER (PARTITION BY grid, i, j) AS n_points
FROM points p
WHERE NOT EXISTS (
    SELECT 1 FROM points o WHERE o.grid IS NOT DISTINCT FROM p.grid AND greatest(abs(o.i - p.i), abs(o.j - p.j)) = 1)"""

POINTS_WITHIN_RADIUS = f"""
WITH {POINTS_CTE},
pairs AS (
    SELECT p.point_id, o.point_id AS other_id, (p.x - o.x) * (p.x - o.x) + (p.y - o.y) * (p.y - o.y) AS squared
    FROM points p JOIN points o ON o.grid IS NOT DISTINCT FROM p.grid AND o.point_id <> p.point_id
    WHERE squared <= 100)
SELECT point_id, count(other_id) AS n_near, first(other_id ORDER BY squared, other_id) AS nearest_id,
    sqrt(min(squared)) AS distance
FROM points LEFT JOIN pairs USING (point_id) GROUP BY ALL"""

"""DuckDB SQL equivalents of the queries in :mod:`gridloom.plans.layouts`."""

from gridloom.plans.inputs_sql import CELLS_CTE, DENSE_POSITIONS_CTE, inside

CELLS_FROM_ROWS = """
SELECT board_id, i, j, max(w) AS w
FROM (SELECT board_id, i, unnest(range(len(vals))) AS j, unnest(vals) AS w FROM board_rows WHERE i IS NOT NULL)
WHERE w <> 0 GROUP BY ALL"""

DENSIFY = f"""
WITH {CELLS_CTE},
numbered AS (
    SELECT board_id, side, unnest(range(side * side)) AS k
    FROM boards WHERE side >= 1 AND board_id IN (SELECT board_id FROM board_cells))
SELECT board_id, i, j, coalesce(w, 0) AS w
FROM (SELECT board_id, k // side AS i, k % side AS j FROM numbered) LEFT JOIN cells USING (board_id, i, j)"""

CELLS_TO_ROWS = f"SELECT board_id, i, string_agg(w::VARCHAR, ',' ORDER BY j) AS vals FROM ({DENSIFY}) GROUP BY ALL"

CLIP = f"WITH {CELLS_CTE} SELECT * FROM cells WHERE i BETWEEN 10 AND 29 AND j BETWEEN 0 AND 27"

GRID_TOTALS = f"WITH {CELLS_CTE} SELECT board_id, count(*) AS n_cells, sum(w)::BIGINT AS w_total FROM cells GROUP BY ALL"

BOARD_LOAD_AUDIT = f"""
WITH checked AS (
    SELECT board_id, b.board_id IS NOT NULL AS listed, c.board_id IS NOT NULL AS is_row, i, j,
        i IS NULL OR j IS NULL AS is_null, NOT is_null AND {inside()} AS usable
    FROM boards b FULL JOIN board_cells c USING (board_id))
SELECT board_id, listed,
    count(*) FILTER (is_row) AS n_rows,
    count(*) FILTER (is_row AND is_null) AS n_null,
    count(*) FILTER (NOT is_null AND NOT usable) AS n_outside,
    count(DISTINCT (i, j)) FILTER (usable) AS n_cells,
    count(*) FILTER (usable) - n_cells AS n_repeated,
    min(i) FILTER (usable) AS i_min, max(i) FILTER (usable) AS i_max,
    min(j) FILTER (usable) AS j_min, max(j) FILTER (usable) AS j_max
FROM checked GROUP BY board_id, listed"""

WINDOW_TOTALS = f"""
WITH {CELLS_CTE}
SELECT window_id, v.board_id,
    CASE WHEN bool_and(i_min <= i_max AND j_min <= j_max) THEN count(w) END AS n_cells,
    CASE WHEN n_cells IS NOT NULL THEN coalesce(sum(w), 0)::BIGINT END AS w_total,
    max(w) AS w_max
FROM board_windows v
LEFT JOIN cells c ON c.board_id = v.board_id AND i BETWEEN i_min AND i_max AND j BETWEEN j_min AND j_max
GROUP BY 1, 2"""

WINDOW_TEXT_EXPORT = f"""
WITH {CELLS_CTE},
window_rows AS (SELECT *, unnest(range(i_min, i_max + 1)) AS i FROM board_windows WHERE j_min <= j_max),
positions AS (SELECT *, unnest(range(j_min, j_max + 1)) AS j FROM window_rows)
SELECT window_id, i, board_id, string_agg(CASE WHEN w IS NULL THEN '.' ELSE 'X' END, '' ORDER BY j) AS picture
FROM positions LEFT JOIN cells USING (board_id, i, j) GROUP BY ALL"""

DENSE_TEXT_EXPORT = f"""
WITH {DENSE_POSITIONS_CTE}
SELECT board_id, i, string_agg(if(state = 1, 'X', '.'), '' ORDER BY j) AS picture FROM positions GROUP BY ALL"""

RUN_LENGTH_EXPORT = f"""
WITH {CELLS_CTE}
SELECT board_id, i, min(j) AS j_first, max(j) AS j_last
FROM (SELECT *, j - row_number() OVER (PARTITION BY board_id, i ORDER BY j) AS stretch FROM cells)
GROUP BY board_id, i, stretch"""

TILE_PYRAMID = f"""
WITH {CELLS_CTE}
SELECT board_id, tile_side, floor(i / tile_side)::BIGINT AS ti, floor(j / tile_side)::BIGINT AS tj,
    count(*) AS n_cells, sum(w)::BIGINT AS w_total, max(w) AS w_max
FROM cells, (SELECT 1::BIGINT << level AS tile_side FROM range(3, 11) levels(level)) GROUP BY ALL"""

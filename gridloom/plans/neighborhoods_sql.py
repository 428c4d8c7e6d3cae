"""DuckDB SQL equivalents of the queries in :mod:`gridloom.plans.neighborhoods`."""

from gridloom.plans.inputs_sql import (
    CELLS_CTE,
    DECLARED_CTE,
    DENSE_POSITIONS_CTE,
    OFFSETS_CTE,
    neighborhood_sql,
    inside,
)

BOUNDED_CTE = f"""{OFFSETS_CTE}, {CELLS_CTE},
on_board AS (SELECT cells.*, side FROM cells LEFT JOIN boards USING (board_id) WHERE {inside()}),
around AS (SELECT f.* FROM ({neighborhood_sql("on_board")}) f LEFT JOIN boards USING (board_id) WHERE {inside()})"""

EXPAND_NEIGHBORS = f"""
WITH {BOUNDED_CTE}
SELECT board_id, i, j, i + di AS ni, j + dj AS nj, w
FROM on_board, offsets WHERE (di <> 0 OR dj <> 0) AND {inside("i + di", "j + dj")}"""

NEIGHBOR_SUM = (
    f"WITH {BOUNDED_CTE} SELECT board_id, i, j, n, w_sum FROM around WHERE n > 0"
)

WITH_NEIGHBORS = f"WITH {BOUNDED_CTE} SELECT * FROM around WHERE w IS NOT NULL"

FILTER_BY_NEIGHBORS = f"WITH {BOUNDED_CTE} SELECT board_id, i, j, w FROM around WHERE w IS NOT NULL AND n IN (2, 3)"

FRONTIER = f"WITH {BOUNDED_CTE} SELECT board_id, i, j, n, w_sum FROM around WHERE w IS NULL AND n = 3"

CLASSIFY_CELLS = f"""
WITH {BOUNDED_CTE}
SELECT board_id, i, j, n,
    CASE WHEN w IS NULL THEN if(n = 3, 'gap', 'fringe') WHEN n < 2 THEN 'sparse' WHEN n > 3 THEN 'crowded'
        ELSE 'balanced' END AS label
FROM around"""

CLEAN_MASK = f"WITH {BOUNDED_CTE} SELECT board_id, i, j FROM around WHERE n >= if(w IS NULL, 5, 4)"

BOARD_PASS_REPORT = f"""
WITH {BOUNDED_CTE}, {DECLARED_CTE},
states AS (
    SELECT board_id, w IS NOT NULL AS was, coalesce(n = 3 OR (n = 2 AND w IS NOT NULL), false) AS now,
        d.i IS NOT NULL AS wanted
    FROM around FULL JOIN declared d USING (board_id, i, j))
SELECT board_id, side,
    count(*) FILTER (was) AS n_before, count(*) FILTER (now) AS n_after, count(*) FILTER (now AND NOT was) AS n_born,
    count(*) FILTER (wanted AND NOT now) AS n_missing, count(*) FILTER (now AND NOT wanted) AS n_unexpected,
    n_missing = 0 AND n_unexpected = 0 AS correct
FROM (SELECT board_id FROM board_cells UNION SELECT board_id FROM expected_cells)
LEFT JOIN boards USING (board_id) LEFT JOIN states USING (board_id)
GROUP BY 1, 2"""

DENSE_PASS = f"""{DENSE_POSITIONS_CTE},
across AS (
    SELECT *, count(state) OVER (PARTITION BY board_id, i ORDER BY j ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS three
    FROM positions),
passed AS (
    SELECT *, sum(three) OVER (PARTITION BY board_id, j ORDER BY i ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS nine,
        if(nine = 3 OR (nine = 4 AND state = 1), 1, 0) AS result
    FROM across)"""

DENSE_BOARD_PASS = f"""
WITH {DENSE_PASS}
SELECT board_id, i, string_agg(result::VARCHAR, ',' ORDER BY j) AS vals, sum(result)::BIGINT AS n_cells
FROM passed GROUP BY ALL"""

DENSE_PASS_REPORT = f"""
WITH {DENSE_PASS}
SELECT board_id, side, side - n_rows AS n_missing_rows, count(state) AS n_before,
    count(state) FILTER (nine < 3) AS n_sparse, count(state) FILTER (nine > 4) AS n_crowded,
    count(*) FILTER (state IS NULL AND nine = 3) AS n_born, sum(result)::BIGINT AS n_after
FROM passed JOIN (SELECT board_id, side, count(DISTINCT i) AS n_rows FROM valid GROUP BY ALL) USING (board_id)
GROUP BY ALL"""

PATTERN_CENSUS = f"""
WITH {OFFSETS_CTE}, {CELLS_CTE}
SELECT code, count(*) AS n_positions, count(DISTINCT board_id) AS n_boards
FROM (
    SELECT board_id, sum(1 << (3 * di + dj + 4))::BIGINT AS code FROM cells, offsets GROUP BY board_id, i - di, j - dj)
GROUP BY code"""

SHAPE_MATCHES = f"""
WITH {OFFSETS_CTE}, {CELLS_CTE},
parts AS (SELECT *, count(*) OVER (PARTITION BY shape) AS size FROM (SELECT DISTINCT * FROM shape_cells)),
surroundings AS (SELECT DISTINCT shape, p.di + o.di AS di, p.dj + o.dj AS dj FROM parts p, offsets o),
covered AS (
    SELECT board_id, shape, c.i - di AS i, c.j - dj AS j, size FROM cells c, parts GROUP BY ALL HAVING count(*) = size),
watched AS (SELECT covered.*, i + di AS ni, j + dj AS nj FROM covered JOIN surroundings USING (shape))
SELECT a.board_id, shape, a.i, a.j
FROM watched a JOIN cells c ON c.board_id = a.board_id AND c.i = ni AND c.j = nj
GROUP BY ALL HAVING count(*) = max(size)"""

HEATMAP_SMOOTH = f"""
WITH {BOUNDED_CTE},
blocks AS (
    SELECT board_id, i, j, i + di AS ni, j + dj AS nj, 4 >> (abs(di) + abs(dj)) AS factor
    FROM around LEFT JOIN boards USING (board_id), offsets WHERE {inside("i + di", "j + dj")})
SELECT b.board_id, b.i, b.j, sum(factor * coalesce(w, 0)) / sum(factor) AS smooth
FROM blocks b LEFT JOIN on_board c ON c.board_id = b.board_id AND c.i = ni AND c.j = nj GROUP BY ALL"""

TOP_PEAKS = f"""
WITH {OFFSETS_CTE}, {CELLS_CTE},
peaks AS (
    SELECT c.board_id, c.i, c.j, c.w, sum(o.w)::BIGINT AS block_w
    FROM (SELECT *, i + di AS ni, j + dj AS nj FROM cells, offsets) c
    JOIN cells o ON o.board_id = c.board_id AND o.i = ni AND o.j = nj
    GROUP BY ALL HAVING count(*) FILTER (o.w >= c.w) = 1)
SELECT board_id, row_number() OVER (PARTITION BY board_id ORDER BY block_w DESC, i, j) AS place, i, j, w, block_w
FROM peaks QUALIFY place <= 3"""

HOTSPOT_SCORES = f"""
WITH {OFFSETS_CTE}, {CELLS_CTE},
moments AS (
    SELECT board_id, count(*) AS total, avg(w) AS m, stddev_pop(w) AS s FROM cells GROUP BY ALL HAVING min(w) < max(w)),
scores AS (
    SELECT board_id, i, j, n + 1 AS k, w + w_sum AS block_w,
        (block_w - m * k) / (s * sqrt(k * (total - k) / (total - 1))) AS z
    FROM ({neighborhood_sql("cells")}) JOIN moments USING (board_id) WHERE w IS NOT NULL AND n + 1 < total)
SELECT * FROM scores WHERE abs(z) >= 1.96"""

RASTER_MEDIAN_FILTER = f"""
WITH {OFFSETS_CTE},
entries AS (
    SELECT board_id, i, j, max(val) AS val
    FROM (SELECT board_id, i, unnest(range(len(vals))) AS j, unnest(vals) AS val FROM board_rows WHERE i IS NOT NULL)
    GROUP BY ALL),
medians AS (
    SELECT board_id, e.i + di AS i, e.j + dj AS j, quantile_disc(val, 0.5) AS filtered
    FROM entries e, offsets GROUP BY 1, 2, 3)
SELECT * FROM entries JOIN medians USING (board_id, i, j)"""

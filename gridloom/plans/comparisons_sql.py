"""The exact queries of :mod:`gridloom.plans.comparisons` in DuckDB SQL."""

from gridloom.plans.inputs_sql import CELLS_CTE, DECLARED_CTE, OFFSETS_CTE

PAIRED_CTE = f"""{CELLS_CTE}, {DECLARED_CTE},
paired AS (
    SELECT board_id, i, j, c.i IS NOT NULL AS actual, d.i IS NOT NULL AS expected
    FROM cells c FULL JOIN declared d USING (board_id, i, j))"""

COMPARE_CELLS = f"""
WITH {PAIRED_CTE}
SELECT board_id, count(*) FILTER (actual) AS n_actual, count(*) FILTER (expected) AS n_expected,
    count(*) FILTER (NOT actual) AS n_missing, count(*) FILTER (NOT expected) AS n_unexpected,
    bool_and(actual AND expected) AS matches
FROM paired GROUP BY board_id"""

MERGE_CELLS = f"WITH {PAIRED_CTE} SELECT board_id, i, j FROM paired"

CELL_DIFF = f"""
WITH {OFFSETS_CTE}, {PAIRED_CTE}
SELECT p.board_id, p.i, p.j, if(p.expected, 'missing', 'unexpected') AS diff,
    bool_or(if(p.expected, o.actual, o.expected)) AS near_miss
FROM (SELECT *, i + di AS ni, j + dj AS nj FROM paired, offsets WHERE actual <> expected) p
JOIN paired o ON o.board_id = p.board_id AND o.i = ni AND o.j = nj
GROUP BY ALL"""

BOARD_ALIGNMENT = f"""
WITH {CELLS_CTE}, {DECLARED_CTE},
moved AS (
    SELECT board_id, di, dj, c.i + di AS i, c.j + dj AS j FROM cells c, range(-2, 3) a(di), range(-2, 3) b(dj)
    WHERE board_id IN (SELECT board_id FROM declared)),
scores AS (
    SELECT board_id, di, dj, count(d.i) AS n_overlap
    FROM moved LEFT JOIN declared d USING (board_id, i, j) GROUP BY ALL)
SELECT *, max(n_overlap) FILTER (di = 0 AND dj = 0) OVER (PARTITION BY board_id) AS n_unshifted
FROM scores
QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY n_overlap DESC, abs(di) + abs(dj), di, dj) = 1"""

DUPLICATE_BOARDS = f"""
WITH {CELLS_CTE},
moved AS (
    SELECT board_id, i - min(i) OVER board AS i, j - min(j) OVER board AS j
    FROM cells WINDOW board AS (PARTITION BY board_id)),
patterns AS (
    SELECT board_id, count(*) AS n_cells, string_agg(i || ' ' || j, ',' ORDER BY i, j) AS pattern
    FROM moved GROUP BY ALL)
SELECT board_id, n_cells, min(board_id) OVER alike AS first_board_id, count(*) OVER alike AS n_boards
FROM patterns WINDOW alike AS (PARTITION BY pattern)"""

# All pairs, of which the query may miss a few.
ALL_SIMILAR_BOARDS = f"""
WITH {CELLS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY board_id) AS size FROM cells)
SELECT a.board_id AS board_a, b.board_id AS board_b, count(*) AS n_shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.i = b.i AND a.j = b.j AND a.board_id < b.board_id
GROUP BY a.board_id, b.board_id, a.size, b.size HAVING similarity >= 0.8 AND similarity < 1"""

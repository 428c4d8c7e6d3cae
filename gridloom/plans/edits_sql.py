"""DuckDB reference SQL for the queries in :mod:`gridloom.plans.edits`."""

from gridloom.plans.inputs_sql import CELLS_CTE, EDITS_CTE

APPLY_CELL_EDITS = f"""
WITH {CELLS_CTE}, {EDITS_CTE}
SELECT board_id, i, j, coalesce(e.w, c.w) AS w, edit_id
FROM cells c FULL JOIN last_edits e USING (board_id, i, j) WHERE edit_id IS NULL OR e.w IS NOT NULL"""

BOARDS_AS_OF = f"""
WITH cell_edits AS (FROM main.cell_edits WHERE edited_at <= '2025-03-18 12:00:00') FROM ({APPLY_CELL_EDITS})"""

BOARD_CHANGES_BETWEEN = f"""
WITH earlier AS (
    WITH cell_edits AS (FROM main.cell_edits WHERE edited_at <= '2025-03-11 12:00:00') FROM ({APPLY_CELL_EDITS})),
later AS ({BOARDS_AS_OF}),
deciding AS (
    SELECT board_id, i, j, last(edit_id ORDER BY edited_at, edit_id) AS edit_id FROM cell_edits
    WHERE op IN ('set', 'clear') AND edited_at <= '2025-03-18 12:00:00' GROUP BY ALL)
SELECT board_id, i, j,
    CASE WHEN earlier.w IS NULL THEN 'gained' WHEN later.w IS NULL THEN 'lost' ELSE 'reweighted' END AS change,
    earlier.w AS w_before, later.w AS w_after, deciding.edit_id
FROM earlier FULL JOIN later USING (board_id, i, j) LEFT JOIN deciding USING (board_id, i, j)
WHERE earlier.w IS DISTINCT FROM later.w"""

CELL_HISTORY = f"""
WITH {EDITS_CTE},
changes AS (
    SELECT * FROM edits
    QUALIFY w IS DISTINCT FROM lag(w) OVER (PARTITION BY board_id, i, j ORDER BY edited_at, edit_id))
SELECT edit_id, board_id, i, j, w, edited_at AS valid_from,
    lead(edited_at) OVER (PARTITION BY board_id, i, j ORDER BY edited_at, edit_id) AS valid_to
FROM changes QUALIFY w IS NOT NULL"""

DAILY_BOARD_POPULATION = f"""
WITH {CELLS_CTE}, {EDITS_CTE},
facts AS (
    SELECT board_id, i, j, edited_at, edit_id, w IS NOT NULL AS occupied FROM edits
    UNION ALL SELECT board_id, i, j, TIMESTAMP '-infinity', 0, true FROM cells),
states AS (
    SELECT board_id, edit_date, last(occupied ORDER BY edited_at, edit_id) AS now,
        coalesce(last(occupied ORDER BY edited_at, edit_id) FILTER (edited_at::DATE < edit_date), false) AS was
    FROM (SELECT DISTINCT board_id, edited_at::DATE AS edit_date FROM edits) JOIN facts USING (board_id)
    WHERE edited_at::DATE <= edit_date GROUP BY board_id, edit_date, i, j)
SELECT board_id, edit_date, count(*) FILTER (now AND NOT was) AS n_gained, count(*) FILTER (was AND NOT now) AS n_lost,
    count(*) FILTER (now) AS n_cells
FROM states GROUP BY ALL"""

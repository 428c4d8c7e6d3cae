"""DuckDB SQL equivalents of the :mod:`gridloom.plans.shapes` queries that are straightforward to express in SQL."""

from gridloom.plans.inputs_sql import CELLS_CTE, OFFSETS_CTE, neighborhood_sql, inside


def _passes(initial_query: str, conditions: list[str]) -> str:
    """Build a query that chains one neighbourhood pass per condition, keeping the positions that satisfy it."""
    pass_ctes = [
        f"""pass_{k + 1} AS MATERIALIZED (
        SELECT board_id, i, j, 1 AS w
        FROM ({neighborhood_sql(f"pass_{k}")}) LEFT JOIN boards USING (board_id) WHERE {condition})"""
        for k, condition in enumerate(conditions)
    ]
    ctes = ", ".join(
        [OFFSETS_CTE, CELLS_CTE, f"pass_0 AS ({initial_query})", *pass_ctes]
    )
    return f"WITH {ctes} SELECT board_id, i, j FROM pass_{len(pass_ctes)}"


MASK_OPEN_CLOSE = _passes(
    "FROM cells", ["w IS NOT NULL AND n = 8", "true", "true", "w IS NOT NULL AND n = 8"]
)

CLEAN_MASK_REPEATED = _passes(
    f"SELECT cells.* FROM cells LEFT JOIN boards USING (board_id) WHERE {inside()}",
    [f"n >= if(w IS NULL, 5, 4) AND {inside()}"] * 10,
)

CELL_DEPTH = f"""
WITH RECURSIVE {OFFSETS_CTE}, {CELLS_CTE},
layers AS (
    SELECT board_id, i, j, 1::BIGINT AS depth FROM cells
    UNION ALL
    SELECT board_id, i + di, j + dj, depth + 1 FROM layers, offsets GROUP BY 1, 2, 3, 4 HAVING count(*) = 9)
SELECT board_id, i, j, max(depth) AS depth FROM layers GROUP BY ALL"""

PEAK_BASINS = f"""
WITH RECURSIVE {OFFSETS_CTE}, {CELLS_CTE},
pointers AS MATERIALIZED (
    SELECT c.board_id, c.i, c.j, ni, nj
    FROM (SELECT *, i + di AS ni, j + dj AS nj FROM cells, offsets) c
    JOIN cells o ON o.board_id = c.board_id AND o.i = ni AND o.j = nj
    QUALIFY row_number() OVER (PARTITION BY c.board_id, c.i, c.j ORDER BY o.w DESC, ni, nj) = 1),
basins AS (
    SELECT board_id, i, j, i AS peak_i, j AS peak_j, 0::BIGINT AS n_steps FROM pointers WHERE i = ni AND j = nj
    UNION ALL
    SELECT p.board_id, p.i, p.j, peak_i, peak_j, n_steps + 1
    FROM basins b JOIN pointers p ON p.board_id = b.board_id AND ni = b.i AND nj = b.j WHERE p.i <> ni OR p.j <> nj)
SELECT * FROM basins"""

"""Shared fragments for the DuckDB SQL queries, mostly common table expressions (CTEs)."""

OFFSETS_CTE = "offsets AS (SELECT di, dj FROM range(-1, 2) a(di), range(-1, 2) b(dj))"

CELLS_CTE = """cells AS (
    SELECT board_id, i, j, sum(coalesce(w, 1))::BIGINT AS w
    FROM board_cells WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY ALL)"""

DECLARED_CTE = "declared AS (SELECT DISTINCT * FROM expected_cells WHERE i IS NOT NULL AND j IS NOT NULL)"

DENSE_POSITIONS_CTE = """valid AS (
    SELECT * FROM board_rows JOIN boards USING (board_id) WHERE i BETWEEN 0 AND side - 1 AND len(vals) = side),
occupied AS (
    SELECT DISTINCT board_id, i, j, 1 AS state
    FROM (SELECT board_id, i, unnest(range(side)) AS j, unnest(vals) AS val FROM valid) WHERE val <> 0),
places AS (
    SELECT board_id, k // side AS i, k % side AS j
    FROM (SELECT *, unnest(range(side * side)) AS k FROM (SELECT DISTINCT board_id, side FROM valid))),
positions AS (FROM places LEFT JOIN occupied USING (board_id, i, j))"""

POINTS_CTE = """points AS (
    SELECT DISTINCT *, floor(y / 10)::BIGINT AS i, floor(x / 10)::BIGINT AS j
    FROM grid_points WHERE abs(x) < 1e15 AND abs(y) < 1e15)"""

EDITS_CTE = """edits AS (
    SELECT DISTINCT edit_id, board_id, i, j, edited_at, CASE WHEN op = 'set' THEN coalesce(w, 1) END AS w
    FROM cell_edits WHERE i IS NOT NULL AND j IS NOT NULL AND op IN ('set', 'clear')),
last_edits AS (
    SELECT * FROM edits
    QUALIFY row_number() OVER (PARTITION BY board_id, i, j ORDER BY edited_at DESC, edit_id DESC) = 1)"""


def inside(i: str = "i", j: str = "j") -> str:
    """Build a predicate that checks whether a position is within board bounds. Requires ``side`` in scope."""
    return (
        f"(side IS NULL OR ({i} BETWEEN 0 AND side - 1 AND {j} BETWEEN 0 AND side - 1))"
    )


def neighborhood_sql(source: str, grid_key: str = "board_id") -> str:
    """Build a query that aggregates the neighbourhoods of the cells in ``source``.

    The query returns the grid key and ``(i, j, w, n, w_sum)``; ``w`` is null at empty positions.
    """
    return f"""
    SELECT {grid_key}, c.i + di AS i, c.j + dj AS j,
        max(c.w) FILTER (di = 0 AND dj = 0) AS w,
        count(*) FILTER (di <> 0 OR dj <> 0) AS n,
        coalesce(sum(c.w) FILTER (di <> 0 OR dj <> 0), 0)::BIGINT AS w_sum
    FROM {source} c, offsets GROUP BY 1, 2, 3"""


def strict_json(text: str) -> str:
    """Build SQL that parses text as JSON, or null if invalid. Rejects trailing commas, which DuckDB would accept."""
    without_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    has_trailing_comma = rf"regexp_matches({without_strings}, ',\s*[\]}}]')"
    return f"CASE WHEN json_valid({text}) AND NOT {has_trailing_comma} THEN {text}::JSON END"


def json_string(path: str) -> str:
    """Build SQL that extracts the string at ``path`` in the JSON column ``doc``, or null for any other type."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def json_integer(path: str, default: int | str = "NULL") -> str:
    """Build SQL that extracts the 64-bit integer at ``path`` in the JSON column ``doc``.

    The expression returns ``default`` if the path is missing, and null for any other type.
    """
    return f"""CASE WHEN NOT json_exists(doc, '$.{path}') THEN {default}
        WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"""


REQUESTS_CTE = f"""all_requests AS (
    SELECT *,
        CASE WHEN {json_string("engine")} IN ('mpi', 'spark') THEN doc ->> '$.engine' END AS engine,
        CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN engine IS NULL THEN 'unknown_route' END AS refusal
    FROM (SELECT *, {strict_json("payload")} AS doc FROM requests)),
asked AS (SELECT DISTINCT * FROM all_requests)"""

REPLIES_CTE = f"""answers AS (SELECT *, {strict_json("body")} AS doc FROM (SELECT DISTINCT * FROM replies))"""

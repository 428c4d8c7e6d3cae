"""DuckDB SQL for the final results of :mod:`gridloom.plans.streams`. Routing output matches its batch equivalent."""

from gridloom.plans.inputs_sql import EDITS_CTE, POINTS_CTE, REQUESTS_CTE

STREAM_HEATMAP = f"""
WITH {POINTS_CTE}
SELECT grid, i, j, count(*) AS n_points, sum(coalesce(w, 1))::BIGINT AS w, max(observed_at) AS last_observed_at
FROM points GROUP BY ALL"""

STREAM_CELL_STATE = f"""
WITH {EDITS_CTE} SELECT board_id, i, j, w IS NOT NULL AS occupied, w, edit_id, edited_at FROM last_edits"""

STREAM_ISOLATED_CELLS = f"""
WITH {EDITS_CTE}, occupied AS (SELECT * FROM last_edits WHERE w IS NOT NULL)
SELECT board_id, i, j, edit_id FROM occupied c
WHERE NOT EXISTS (
    SELECT 1 FROM occupied o WHERE o.board_id = c.board_id AND greatest(abs(o.i - c.i), abs(o.j - c.j)) = 1)"""

STREAM_REQUEST_RATES = f"""
WITH {REQUESTS_CTE}
SELECT gateway, time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
    count(*) FILTER (engine = 'mpi') AS n_mpi, count(*) FILTER (engine = 'spark') AS n_spark,
    count(*) FILTER (engine IS NULL) AS n_rejected
FROM asked GROUP BY ALL"""

STREAM_REPLY_TIMEOUTS = f"""
WITH {REQUESTS_CTE}
SELECT record_id, gateway, received_at + INTERVAL 300 SECOND AS deadline
FROM asked q
WHERE engine = 'mpi' AND NOT EXISTS (
    SELECT 1 FROM replies r
    WHERE r.record_id = q.record_id AND sent_at BETWEEN received_at AND received_at + INTERVAL 300 SECOND)"""

STREAM_CLIENT_SESSIONS = """
WITH sent AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY client ORDER BY received_at) + INTERVAL 30 MINUTE AS new
    FROM (SELECT DISTINCT record_id, client, received_at FROM requests WHERE client IS NOT NULL))
SELECT client, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_requests
FROM (SELECT *, count(*) FILTER (new) OVER (PARTITION BY client ORDER BY received_at) AS pauses FROM sent)
GROUP BY client, pauses"""

STREAM_RUN_PROGRESS = """
SELECT run_id, count(DISTINCT seq) AS n_readings, max(seq) AS last_seq, last(mark ORDER BY seq, mark) AS last_mark,
    epoch_us(max(ts)) - epoch_us(min(ts)) AS elapsed_us, bool_or(mark = 'finish') AS finished
FROM run_marks GROUP BY run_id"""

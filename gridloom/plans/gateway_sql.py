"""DuckDB SQL equivalents of the queries in :mod:`gridloom.plans.gateway` that have exact results."""

from gridloom.plans.inputs_sql import (
    REPLIES_CTE,
    REQUESTS_CTE,
    json_integer,
    json_string,
)


def _invalid_field_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') <> 'NULL' AND ({json_integer(field)}) IS NULL THEN '{field}' END"


def _seconds_sql(field: str) -> str:
    is_number = f"json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (doc ->> '{field}')::DOUBLE END"


CHECKED_CTE = f"""{REQUESTS_CTE},
checked AS (
    SELECT *,
        nullif(CASE engine
            WHEN 'mpi' THEN concat_ws(',', {_invalid_field_sql("geracoes")}, {_invalid_field_sql("tamanho")})
            WHEN 'spark' THEN concat_ws(',', {_invalid_field_sql("geracoes")}, {_invalid_field_sql("powmax")}, {_invalid_field_sql("powmin")}, {_invalid_field_sql("tamanho")})
        END, '') AS bad_fields,
        coalesce(refusal, if(bad_fields IS NULL, 'ok', 'bad_field')) AS status
    FROM all_requests)"""

VALIDATE_RECORDS = f"WITH {CHECKED_CTE} SELECT record_id, engine AS route, status, bad_fields FROM checked"

ROUTE_RECORDS = f"""
WITH {CHECKED_CTE}
SELECT record_id, if(status = 'ok', engine, 'rejected') AS dest, status,
    CASE dest WHEN 'mpi' THEN {json_integer("tamanho", 10)} WHEN 'spark' THEN {json_integer("tamanho", 8)} END
        AS tamanho,
    CASE dest WHEN 'mpi' THEN {json_integer("geracoes", 10)} WHEN 'spark' THEN {json_integer("geracoes", 1)} END
        AS geracoes,
    CASE dest WHEN 'spark' THEN {json_integer("powmin")} END AS powmin,
    CASE dest WHEN 'spark' THEN {json_integer("powmax")} END AS powmax
FROM checked"""

REQUEST_LEDGER = f"""
WITH {REQUESTS_CTE}, {REPLIES_CTE},
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS n FROM answers
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY sent_at, reply_id) = 1)
SELECT record_id, engine, coalesce(n, 0) AS n_replies, reply_id,
    epoch_us(sent_at) - epoch_us(received_at) AS duration_us,
    CASE WHEN engine IS NULL THEN 'rejected'
        WHEN reply_id IS NULL THEN 'unanswered'
        WHEN engine = 'mpi' AND duration_us > 300000000 THEN 'timeout'
        WHEN json_type(f.doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_exists(f.doc, '$.error') THEN 'error'
        ELSE 'ok' END AS outcome
FROM asked LEFT JOIN firsts f USING (record_id)"""

ENGINE_RESULTS_LOAD = f"""
WITH {REPLIES_CTE},
results AS (
    SELECT reply_id, record_id,
        {json_integer("tamanho_tabuleiro")} AS side,
        {json_integer("numero_geracoes")} AS generations,
        {json_integer("celulas_vivas")} AS live_cells,
        CASE WHEN json_type(doc, '$.correto') = 'BOOLEAN' THEN (doc ->> 'correto') = 'true' END AS correct,
        {_seconds_sql("init_time_s")} AS init_s, {_seconds_sql("comp_time_s")} AS comp_s,
        {_seconds_sql("finish_time_s")} AS finish_s, {_seconds_sql("total_time_s")} AS total_s
    FROM answers WHERE {json_string("engine")} = 'spark')
SELECT *,
    CASE WHEN side IS NULL OR generations IS NULL OR live_cells IS NULL OR correct IS NULL
            OR init_s + comp_s + finish_s + total_s IS NULL THEN 'incomplete'
        WHEN abs(total_s - (init_s + comp_s + finish_s)) > 0.001 THEN 'inconsistent'
        ELSE 'ok' END AS status
FROM results"""

SWEEP_OUTPUT_LOAD = rf"""
WITH {REPLIES_CTE},
outputs AS (
    SELECT reply_id, record_id, string_split({json_string("message")}, chr(10)) AS lines
    FROM answers WHERE {json_string("status")} = 'ok'),
marked AS (
    SELECT *, lag(line) OVER (PARTITION BY reply_id ORDER BY line_no) AS previous,
        regexp_extract_all(line, '[0-9.]+') AS numbers
    FROM (SELECT reply_id, record_id, unnest(range(len(lines))) + 1 AS line_no, unnest(lines) AS line FROM outputs)
    WHERE starts_with(line, '**RESULTADO') OR starts_with(line, 'tam='))
SELECT reply_id, line_no, record_id, numbers[1]::BIGINT AS side,
    CASE previous WHEN '**RESULTADO CORRETO**' THEN true WHEN '**RESULTADO ERRADO**' THEN false END AS correct,
    numbers[2]::DOUBLE AS init_s, numbers[3]::DOUBLE AS comp_s, numbers[4]::DOUBLE AS finish_s,
    numbers[5]::DOUBLE AS total_s
FROM marked
WHERE regexp_full_match(line, 'tam=\d{{1,18}}; tempos: init=\d+\.\d+, comp=\d+\.\d+, fim=\d+\.\d+, tot=\d+\.\d+ *')"""

SWEEP_THROUGHPUT = f"""
SELECT side, count(*) AS n_timings, median(comp_s) AS median_comp_s,
    side::DOUBLE * side * 4 * (side - 3) / nullif(median_comp_s, 0) AS updates_per_s
FROM ({SWEEP_OUTPUT_LOAD}) WHERE correct AND side > 3 GROUP BY side"""

GATEWAY_OVERHEAD = f"""
SELECT gateway, received_at::DATE AS request_date, count(*) AS n_replies,
    median((epoch_us(sent_at) - epoch_us(received_at)) / 1000000 - total_s) AS median_overhead_s
FROM ({ENGINE_RESULTS_LOAD})
JOIN (SELECT DISTINCT reply_id, sent_at FROM replies) USING (reply_id)
JOIN (SELECT DISTINCT record_id, gateway, received_at FROM requests) USING (record_id)
WHERE status = 'ok' GROUP BY ALL"""

ENGINE_ERROR_SUMMARY = f"""
WITH {REQUESTS_CTE}, {REPLIES_CTE},
failures AS (
    SELECT record_id, sent_at, {json_string("error")} AS error,
        coalesce({json_string("details")}, {json_string("details.stderr")}, {json_string("stderr")}) AS details
    FROM answers)
SELECT engine, error, regexp_replace(string_split(details, chr(10))[1], '[0-9]+', '#', 'g') AS cause,
    count(*) AS n_replies, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM failures LEFT JOIN asked USING (record_id) WHERE error IS NOT NULL GROUP BY ALL"""

IGNORED_PARAMETERS = f"""
WITH {REQUESTS_CTE}, {REPLIES_CTE},
wishes AS (
    SELECT record_id, {json_integer("tamanho", 8)} AS asked_side, {json_integer("geracoes", 1)} AS asked_generations
    FROM asked WHERE engine = 'spark'),
results AS (
    SELECT reply_id, record_id,
        {json_integer("tamanho_tabuleiro")} AS ran_side, {json_integer("numero_geracoes")} AS ran_generations
    FROM answers WHERE {json_string("engine")} = 'spark')
SELECT reply_id, record_id, asked_side, asked_generations, ran_side, ran_generations
FROM wishes JOIN results USING (record_id) WHERE asked_side <> ran_side OR asked_generations <> ran_generations"""

LATENCY_HEATMAP_OUTLIERS = f"""
WITH {REQUESTS_CTE},
placed AS (
    SELECT record_id, gateway, engine, epoch_us(closed_at) - epoch_us(received_at) AS duration_us,
        floor(log2(duration_us + 0.5))::BIGINT AS i, floor(epoch_us(received_at) / 21600000000)::BIGINT AS j
    FROM asked WHERE engine IS NOT NULL AND closed_at > received_at)
SELECT p.*, count(*) - 1 AS n
FROM placed p JOIN (SELECT DISTINCT gateway, engine, i, j FROM placed) o
    ON o.gateway = p.gateway AND o.engine = p.engine AND abs(o.i - p.i) <= 1 AND abs(o.j - p.j) <= 1
GROUP BY ALL HAVING n < 2"""

CLIENT_FAULT_SUMMARY = f"""
WITH {REQUESTS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY client ORDER BY received_at, record_id) AS place FROM asked),
streaks AS (
    SELECT *, place - max(if(refusal IS NULL, place, 0)) OVER (PARTITION BY client ORDER BY place) AS streak
    FROM numbered)
SELECT client, count(*) AS n_requests,
    count(*) FILTER (refusal = 'empty') AS n_empty, count(*) FILTER (refusal = 'invalid_json') AS n_invalid_json,
    count(*) FILTER (refusal = 'not_object') AS n_not_object,
    count(*) FILTER (refusal = 'unknown_route') AS n_unknown_route, max(streak) AS longest_streak
FROM streaks GROUP BY client"""

PAYLOAD_KEY_PROFILE = f"""
WITH {REQUESTS_CTE},
members AS (
    SELECT received_at, unnest(json_keys(doc)) AS json_key, unnest(json_type(doc, '$.*')) AS kind
    FROM asked WHERE json_type(doc) = 'OBJECT')
SELECT json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members GROUP BY ALL"""

REQUEST_RETRIES = """
WITH sent AS (
    SELECT *, client IS NULL OR payload IS NULL OR coalesce(
        epoch_us(received_at) - epoch_us(lag(received_at) OVER resends) > 300000000, true) AS starts
    FROM (SELECT DISTINCT * FROM requests)
    WINDOW resends AS (PARTITION BY client, payload ORDER BY received_at, record_id)),
chained AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY client, payload ORDER BY received_at, record_id) AS chain FROM sent)
SELECT record_id, first(record_id) OVER attempts AS first_record_id, row_number() OVER attempts AS attempt
FROM chained WINDOW attempts AS (PARTITION BY client, payload, chain ORDER BY received_at, record_id)"""

ACTIVE_CONNECTIONS = """
WITH connections AS (SELECT DISTINCT record_id, gateway, received_at, closed_at FROM requests)
SELECT c.record_id, c.gateway, 1 + count(o.record_id) AS n_active
FROM connections c LEFT JOIN connections o
    ON o.gateway = c.gateway AND o.record_id <> c.record_id
    AND o.received_at <= c.received_at AND c.received_at < o.closed_at
GROUP BY ALL"""

FREQUENT_PAYLOADS = """
SELECT payload, count(*) AS approx_rows FROM requests WHERE payload IS NOT NULL
GROUP BY payload HAVING count(*) >= 0.0015::DOUBLE * (SELECT count(payload) FROM requests)"""

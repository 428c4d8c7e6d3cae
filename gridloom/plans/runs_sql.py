"""DuckDB SQL equivalents of the queries in :mod:`gridloom.plans.runs`."""

READINGS = """readings AS (
    SELECT run_id,
        min(epoch_us(ts)) FILTER (mark = 'start') AS started, min(epoch_us(ts)) FILTER (mark = 'init') AS prepared,
        min(epoch_us(ts)) FILTER (mark = 'comp') AS computed, min(epoch_us(ts)) FILTER (mark = 'finish') AS finished
    FROM run_marks GROUP BY run_id)"""

TIMED = f"""{READINGS},
timed AS (
    SELECT runs.*, computed - prepared AS comp_us FROM runs JOIN readings USING (run_id)
    WHERE comp_us > 0 AND side > 0 AND generations > 0 AND workers > 0)"""

PHASE_DURATIONS = """
SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER run) AS phase_us,
    epoch_us(ts) - epoch_us(first(ts) OVER run) AS elapsed_us
FROM (SELECT DISTINCT * FROM run_marks WHERE ts IS NOT NULL)
WINDOW run AS (PARTITION BY run_id ORDER BY ts, seq, mark)"""

RUN_TIMING_REPORT = f"""
WITH {READINGS}
SELECT run_id, engine, side, prepared - started AS init_us, computed - prepared AS comp_us,
    finished - computed AS finish_us, finished - started AS total_us,
    CASE WHEN init_us + finish_us IS NULL THEN 'incomplete'
        WHEN init_us < 0 OR comp_us < 0 OR finish_us < 0 THEN 'disordered' ELSE 'ok' END AS status
FROM runs FULL JOIN readings USING (run_id)"""

ENGINE_SPEEDUP = f"""
WITH {TIMED},
baselines AS (SELECT side, generations, median(comp_us) AS serial_us FROM timed WHERE engine = 'serial' GROUP BY ALL)
SELECT engine, workers, side, generations, count(*) AS n_runs, median(comp_us) AS median_us,
    max(serial_us) / median_us AS speedup, speedup / workers AS efficiency
FROM timed LEFT JOIN baselines USING (side, generations) GROUP BY 1, 2, 3, 4"""

SLOW_RUNS = f"""
WITH {TIMED}
SELECT run_id, engine, node, comp_us, count(*) OVER peers AS n_peers, median(comp_us) OVER peers AS median_us
FROM timed WINDOW peers AS (PARTITION BY engine, workers, side, generations) QUALIFY comp_us > 2 * median_us"""

BUILD_REGRESSIONS = f"""
WITH {TIMED},
medians AS (
    SELECT engine, build, (side, generations, workers) AS setting, median(comp_us) AS median_us
    FROM timed WHERE build IS NOT NULL GROUP BY ALL),
successions AS (
    SELECT a.engine, a.build, max(b.build) AS previous_build
    FROM medians a JOIN medians b ON b.engine = a.engine AND b.build < a.build GROUP BY ALL)
SELECT s.*, count(b.median_us) AS n_settings, geomean(a.median_us / b.median_us) AS ratio
FROM successions s JOIN medians a USING (engine, build)
LEFT JOIN medians b ON b.engine = s.engine AND b.build = s.previous_build AND b.setting = a.setting
GROUP BY ALL"""

ENGINE_SCALING_FIT = f"""
WITH {TIMED}
SELECT engine, workers, count(*) AS n_runs, regr_slope(ln(comp_us), ln(updates)) AS exponent,
    exp(regr_intercept(ln(comp_us), ln(updates))) AS unit_us
FROM (SELECT *, side::HUGEINT * side * generations AS updates FROM timed)
GROUP BY ALL HAVING count(DISTINCT updates) > 1"""

NODE_BUSY_TIME = """
WITH spans AS (
    SELECT run_id, node, min(ts) AS began, max(ts) AS ended FROM runs JOIN run_marks USING (run_id)
    WHERE node IS NOT NULL GROUP BY ALL),
pieces AS (
    SELECT run_id, node, midnight::DATE AS busy_date, epoch_us(greatest(began, midnight)) AS from_us,
        epoch_us(least(ended, midnight + INTERVAL 1 DAY)) AS to_us
    FROM (SELECT *, unnest(generate_series(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM spans)
    WHERE from_us < to_us),
swept AS (
    SELECT *,
        max(to_us) OVER (
            PARTITION BY node, busy_date ORDER BY from_us, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_us,
        (SELECT count(*) FROM pieces o WHERE o.node = p.node AND p.from_us BETWEEN o.from_us AND o.to_us - 1) AS level
    FROM pieces p)
SELECT node, busy_date, count(*) AS n_runs, sum(to_us - from_us)::BIGINT AS run_us,
    sum(greatest(to_us - greatest(from_us, covered_us), 0))::BIGINT AS busy_us, max(level) AS peak_runs
FROM swept GROUP BY ALL"""

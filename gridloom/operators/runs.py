"""Performance metrics for engine runs, derived from their wall-clock timing marks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.times import micros_between
from gridloom.operators.joins import join_on
from gridloom.operators.ordered import exact_medians
from gridloom.operators.timing import daily_load

# A run's four timing marks, in order. Each mark after the first ends the phase of the same name.
MARK_NAMES = ("start", "init", "comp", "finish")
BASELINE_ENGINE = "serial"
WORKLOAD_COLS = ("side", "generations")
RUN_CONFIG_COLS = ("workers", *WORKLOAD_COLS)


def pivot_marks(marks: DataFrame, names: Sequence[str] = MARK_NAMES) -> DataFrame:
    """Pivot to one row per run, with the earliest timestamp of each named mark."""
    min_ts_cols = [
        F.min(F.when(F.col("mark") == name, F.col("ts"))).alias(name) for name in names
    ]
    return marks.groupBy("run_id").agg(*min_ts_cols)


def timing_report(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each run's phase and total durations in microseconds.

    The ``status`` column is ``incomplete``, ``disordered`` or ``ok``.
    """
    phases = {
        f"{end}_us": micros_between(F.col(start), F.col(end))
        for start, end in zip(MARK_NAMES, MARK_NAMES[1:])
    }
    total = micros_between(F.col(MARK_NAMES[0]), F.col(MARK_NAMES[-1]))
    status = (
        F.when(F.greatest(*map(F.isnull, MARK_NAMES)), "incomplete")
        .when(F.least(*phases) < 0, "disordered")
        .otherwise("ok")
    )
    timings = runs.join(pivot_marks(marks), "run_id", "full").withColumns(phases)
    return timings.select(
        "run_id",
        "engine",
        "side",
        *phases,
        total.alias("total_us"),
        status.alias("status"),
    )


def with_compute_time(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep runs with positive side, generations and workers, and add ``comp_us`` (null if a mark is missing)."""
    boundary_marks = ("init", "comp")
    mark_times = pivot_marks(
        marks.filter(F.col("mark").isin(*boundary_marks)), boundary_marks
    )
    durations = mark_times.select(
        "run_id", micros_between(*map(F.col, boundary_marks)).alias("comp_us")
    )
    return runs.filter("side > 0 AND generations > 0 AND workers > 0").join(
        durations, "run_id", "left"
    )


def timed_runs(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the runs from :func:`with_compute_time` that have a positive compute time."""
    return with_compute_time(runs, marks).filter("comp_us > 0")


def engine_speedup(timings: DataFrame) -> DataFrame:
    """Return the median compute time, speedup over serial and speedup per worker for each engine and configuration."""
    # Duplicate serial runs with null workers, so the same pass also computes each workload's baseline.
    worker_counts = F.when(
        F.col("engine") == BASELINE_ENGINE, F.array("workers", F.lit(None))
    ).otherwise(F.array("workers"))
    medians = exact_medians(
        timings.withColumn("workers", F.explode(worker_counts)),
        ["engine", *RUN_CONFIG_COLS],
        "comp_us",
    )
    baselines = medians.filter("workers IS NULL").select(
        *WORKLOAD_COLS, F.col("median").alias("baseline_us")
    )
    return join_on(
        medians.filter("workers IS NOT NULL"), baselines, WORKLOAD_COLS, how="left"
    ).selectExpr(
        "engine",
        *RUN_CONFIG_COLS,
        "n_rows AS n_runs",
        "median AS median_us",
        "baseline_us / median AS speedup",
        "baseline_us / median / workers AS efficiency",
    )


def find_slow_runs(timings: DataFrame, factor: float) -> DataFrame:
    """Return runs whose compute time exceeds ``factor`` times the median for their engine and configuration."""
    group_keys = ["engine", *RUN_CONFIG_COLS]
    return (
        join_on(timings, exact_medians(timings, group_keys, "comp_us"), group_keys)
        .filter(F.col("comp_us") > F.col("median") * factor)
        .selectExpr(
            "run_id",
            "engine",
            "node",
            "comp_us",
            "n_rows AS n_peers",
            "median AS median_us",
        )
    )


def build_regressions(timings: DataFrame) -> DataFrame:
    """Compare each engine build with the previous one, returning ``(engine, build, previous_build, n_settings, ratio)``.

    ``ratio`` is the geometric mean of the median time ratios over the configurations that both builds ran. A value
    above 1 means the newer build is slower.
    """
    timings = timings.filter("build IS NOT NULL")
    medians = exact_medians(
        timings, ["engine", "build", *RUN_CONFIG_COLS], "comp_us"
    ).drop("n_rows")
    build_pairs = (
        timings.select("engine", "build")
        .distinct()
        .withColumn(
            "previous_build",
            F.lag("build").over(Window.partitionBy("engine").orderBy("build")),
        )
        .filter("previous_build IS NOT NULL")
    )
    previous = medians.withColumnsRenamed(
        {"build": "previous_build", "median": "previous_median"}
    )
    current = join_on(medians, build_pairs, ["engine", "build"])
    return (
        join_on(
            current,
            previous,
            ["engine", "previous_build", *RUN_CONFIG_COLS],
            how="left",
        )
        .groupBy("engine", "build", "previous_build")
        .agg(
            F.count("previous_median").alias("n_settings"),
            F.expr("exp(avg(ln(median / previous_median))) AS ratio"),
        )
    )


def fit_scaling_model(timings: DataFrame) -> DataFrame:
    """Fit ``comp_us = unit_us * work ** exponent`` per engine and worker count, using log-log least squares.

    ``work`` is the number of cell updates, ``side ** 2 * generations``. Groups with only one distinct value of ``work``
    cannot be fitted and are dropped.
    """
    side, generations = (F.col(name).cast("decimal(19)") for name in WORKLOAD_COLS)
    work = F.try_multiply(side * side, generations)
    x = 2 * F.log("side") + F.log("generations")
    y = F.log("comp_us")
    return (
        timings.groupBy("engine", "workers")
        .agg(
            F.count("*").alias("n_runs"),
            F.regr_slope(y, x).alias("exponent"),
            F.exp(F.regr_intercept(y, x)).alias("unit_us"),
            (F.min(work) < F.max(work)).alias("varied"),
        )
        .filter("varied")
        .drop("varied")
    )


def node_busy_time(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return daily node utilisation as ``(node, busy_date, n_runs, run_us, busy_us, peak_runs)``.

    A run lasts from its first mark to its last.
    """
    intervals = marks.groupBy("run_id").agg(
        F.min("ts").alias("began"), F.max("ts").alias("ended")
    )
    load = daily_load(
        runs.filter("node IS NOT NULL").join(intervals, "run_id"),
        ["node"],
        "began",
        "ended",
    )
    return load.toDF("node", "busy_date", "n_runs", "run_us", "busy_us", "peak_runs")

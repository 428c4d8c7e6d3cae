"""Queries over engine run timings."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.reports import write_timing_report
from gridloom.operators import runs, timing
from gridloom.plans.inputs import paths
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.tables import read_table


def phase_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate timing marks and compute the elapsed time since the previous and first marks of each run."""
    return timing.phase_durations(
        read_table(spark, sf_dir, "run_marks").distinct(),
        ["run_id"],
        "ts",
        ["seq", "mark"],
    )


def run_timing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's init, compute, finish and total time, flagging runs with missing or out-of-order marks."""
    return write_timing_report(
        spark,
        *paths(sf_dir, "runs", "run_marks"),
        create_scratch_dir(spark, "timing-report")
    )


def engine_speedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare engines on the same workload by median time, speedup over the serial engine and parallel efficiency."""
    return runs.engine_speedup(_timed_runs(spark, sf_dir))


def slow_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return runs whose compute time exceeds twice the median of comparable runs, along with their nodes."""
    return runs.find_slow_runs(_timed_runs(spark, sf_dir), factor=2)


def build_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each engine build's compute-time slowdown relative to the previous build."""
    return runs.build_regressions(_timed_runs(spark, sf_dir))


def engine_scaling_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law of compute time against the number of cell updates for each engine."""
    return runs.fit_scaling_model(_timed_runs(spark, sf_dir))


def node_busy_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute busy time and run concurrency per node and date."""
    return runs.node_busy_time(
        read_table(spark, sf_dir, "runs"), read_table(spark, sf_dir, "run_marks")
    )


def _timed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return runs.timed_runs(
        read_table(spark, sf_dir, "runs"), read_table(spark, sf_dir, "run_marks")
    )

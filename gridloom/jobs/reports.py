"""Reporting jobs for runs, traffic and boards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.boards import BOARD_KEYS
from gridloom.operators.objects import build_region_hierarchy
from gridloom.operators.runs import timing_report
from gridloom.operators.traffic import daily_client_sketches
from gridloom.sources.stored import overwrite_table
from gridloom.sources.tables import read_files

SAFE_NAME_PATTERN = r"\A[a-z0-9_-]{1,64}\z"


def write_timing_report(
    spark: SparkSession, runs: str, marks: str, output: str
) -> DataFrame:
    """Write each run's init, compute, finish and total durations, partitioned by engine.

    The ``engine_key`` partition value is the engine name or, if that is not path-safe, ``~`` plus its SHA-256 hash.
    """
    report_df = timing_report(
        read_files(spark, runs, "runs"), read_files(spark, marks, "run_marks")
    )
    engine = F.col("engine")
    key = F.when(engine.rlike(SAFE_NAME_PATTERN), engine).otherwise(
        F.concat(F.lit("~"), F.sha2(engine, 256))
    )
    return overwrite_table(
        report_df.withColumn("engine_key", key), output, partition_by=["engine_key"]
    ).drop("engine_key")


def write_region_nesting(spark: SparkSession, cells: str, output: str) -> DataFrame:
    """Write ``holes`` with their enclosing regions and ``regions`` with their enclosing holes."""
    hierarchy = build_region_hierarchy(
        read_files(spark, cells, "board_cells"), BOARD_KEYS
    )
    overwrite_table(hierarchy.holes, f"{output}/holes")
    return overwrite_table(hierarchy.regions, f"{output}/regions")


def write_client_sketches(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Write one sketch per gateway and date for estimating distinct clients over any date range."""
    return overwrite_table(
        daily_client_sketches(read_files(spark, requests, "requests")), output
    )

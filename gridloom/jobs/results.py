"""Load engine replies into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.jobs.steps import run_concurrently
from gridloom.operators.replies import (
    engine_results,
    explode_output_lines,
    stray_lines,
    parse_sweep_timings,
    get_unparseable_replies,
)
from gridloom.sources.stored import StoredTable, overwrite_table
from gridloom.sources.tables import read_files


def load_engine_results(spark: SparkSession, replies: str, output: str) -> DataFrame:
    """Upsert sparse engine results into ``results``, and replies that are not JSON objects into ``unreadable``."""
    replies_df = read_files(spark, replies, "replies")
    results_table = StoredTable(spark, f"{output}/results")
    run_concurrently(
        spark,
        lambda: results_table.upsert(engine_results(replies_df), keys=["reply_id"]),
        lambda: StoredTable(spark, f"{output}/unreadable").upsert(
            get_unparseable_replies(replies_df), keys=["reply_id"]
        ),
    )
    return results_table.read()


def load_sweep_output(spark: SparkSession, replies: str, output: str) -> DataFrame:
    """Parse the dense engine's console output into ``timings`` and write all other lines to ``stray_lines``."""
    lines_df = explode_output_lines(read_files(spark, replies, "replies"))
    timings_df, _ = run_concurrently(
        spark,
        lambda: overwrite_table(parse_sweep_timings(lines_df), f"{output}/timings"),
        lambda: overwrite_table(stray_lines(lines_df), f"{output}/stray_lines"),
    )
    return timings_df

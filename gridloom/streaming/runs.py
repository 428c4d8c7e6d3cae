"""Streaming view of engine run progress."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.times import micros_between
from gridloom.operators.joins import union_all
from gridloom.operators.runs import MARK_NAMES
from gridloom.sources.tables import stream_files
from gridloom.streaming.sinks import start_upserts


def follow_run_progress(
    spark: SparkSession, marks: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``progress`` table: reading count, latest mark, elapsed time and completion status per run."""
    mark_stream = stream_files(spark, marks, "run_marks")
    # Streaming doesn't support distinct counts, so union in one null-mark row per distinct reading and count those.
    distinct_readings = mark_stream.select("run_id", "seq").dropDuplicates()
    latest_reading = F.max(F.struct("seq", "mark"))
    progress = (
        union_all([mark_stream, distinct_readings])
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("mark").isNull()).alias("n_readings"),
            latest_reading["seq"].alias("last_seq"),
            latest_reading["mark"].alias("last_mark"),
            micros_between(F.min("ts"), F.max("ts")).alias("elapsed_us"),
            F.bool_or(F.col("mark") == MARK_NAMES[-1]).alias("finished"),
        )
    )
    return start_upserts(progress, ["run_id"], output, "progress", interval)

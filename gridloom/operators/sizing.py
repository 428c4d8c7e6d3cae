"""Partition sizing that keeps the number of rows per task small as the input grows.

Adaptive query execution (AQE) sizes tasks by the compressed bytes they read. Cell data compresses so well, and expands
so much in an aggregate or sort, that such a task can need gigabytes of memory. These helpers derive the task count from
the stored input size instead.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame

from gridloom.session import filled_in, default_num_partitions

TASK_BYTES_CONF_KEY = "spark.gridloom.inputBytesPerTask"
DEFAULT_TASK_BYTES = 2 << 20
# Beyond this many tasks, spilling is cheaper than the overhead of ever smaller shuffle blocks.
MAX_TASKS = 1 << 15
# Spark reports an unknown table size as Long.MaxValue, or a fraction of it after column pruning.
UNKNOWN_SIZE_BYTES = 1 << 50


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the size of the source tables of ``df``.

    Tables of unknown size are ignored. Does not trigger a Spark job.
    """
    task_bytes = int(
        df.sparkSession.conf.get(TASK_BYTES_CONF_KEY, str(DEFAULT_TASK_BYTES))
    )
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        ()
        if df.isStreaming
        else (
            int(str(tables.apply(k).stats().sizeInBytes()))
            for k in range(tables.size())
        )
    )
    return min(
        sum(size for size in sizes if size < UNKNOWN_SIZE_BYTES) // task_bytes + 1,
        MAX_TASKS,
    )


def repartition_by_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into :func:`estimate_task_count` partitions. For small inputs, AQE picks the count."""
    n_tasks = estimate_task_count(df)
    if n_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(n_tasks, *keys)


def size_based_parallelism(df: DataFrame) -> AbstractContextManager:
    """Return a context manager in which scans, joins and aggregates use at least :func:`estimate_task_count` tasks.

    Intended for steps that are materialized immediately. Settings already configured on the session are preserved.
    """
    spark = df.sparkSession
    n_tasks = estimate_task_count(df)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    partition_conf = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": n_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_tasks, default_num_partitions(spark)
        ),
    }
    return filled_in(spark, partition_conf)

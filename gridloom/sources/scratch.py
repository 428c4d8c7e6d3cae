"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridloom.session import filled_in, is_local
from gridloom.sources.folders import Folder

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without and get a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the checkpoint root. It is deleted on application exit."""
    path = f"{get_checkpoint_root(spark).rstrip('/')}/{label}-{uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage like ``checkpoint()``, and also gives downstream steps column pruning, filter pushdown
    and accurate size statistics for join planning. Spark cleans up the shuffle files right after the write, so a chain
    of steps only needs enough local disk for its largest step.
    """
    path = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    with filled_in(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Idempotent exports to plain files at a fixed path, for consumers that don't support manifests.

Existing output is never deleted. A rerun compares its rows with the existing files and appends only the missing ones,
so rerunning or resuming a job, or running it after more input arrives, introduces no duplicates.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from gridloom.sources.folders import Folder


def export_idempotent(
    df: DataFrame,
    path: str,
    write_fn: Callable[[DataFrame, str], None],
    read_fn: Callable[[str], DataFrame],
) -> DataFrame:
    """Append the rows of ``df`` missing from ``path`` and read the full export back.

    ``read_fn`` must be the inverse of ``write_fn``. Files are written to a hidden staging directory and then moved, so
    readers never see a partial file. If ``path`` contains rows that aren't in ``df``, nothing is changed and
    ``FileExistsError`` is raised.
    """
    spark = df.sparkSession
    target, missing_df = Folder(spark, path), df
    if target.names():
        existing_df = read_fn(path).select(*df.columns)
        if not existing_df.exceptAll(df).isEmpty():
            raise FileExistsError(
                f"{path} holds rows that this run doesn't give; choose another output or remove it"
            )
        missing_df = df.exceptAll(existing_df)
    if missing_df is df or not missing_df.isEmpty():
        staging_dir = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        with Folder(spark, staging_dir).temporary():
            write_fn(missing_df, f"{staging_dir}/files")
            Folder(spark, f"{staging_dir}/files").move_into(target)
    return read_fn(path).select(*df.columns)


def export_parquet(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Export ``df`` as Parquet partitioned by ``partition_by``, using :func:`export_idempotent`."""
    reader = df.sparkSession.read.schema(df.schema)
    return export_idempotent(
        df,
        path,
        lambda missing_df, dest: missing_df.write.partitionBy(partition_by).parquet(
            dest
        ),
        reader.parquet,
    )

"""Helpers for starting streaming queries that maintain versioned tables.

A query's checkpoint is stored in its output directory, so restarting with the same directory resumes it. On restart
Spark replays the unfinished micro-batch, which is idempotent because every sink here is an upsert.

Late data is never dropped, so there are no watermarks and state grows with the number of keys. State is stored off-heap
in RocksDB unless the session already configures a state store provider.
"""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridloom.session import SHUFFLE_PARTITIONS, filled_in, default_num_partitions
from gridloom.sources.stored import StoredTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = Lock()


def build_checkpointed_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered every ``interval`` (e.g. ``"1 minute"``). With no interval, it stops once caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each update-mode micro-batch and its ID to ``process_batch``, which upserts into tables under ``output``."""
    writer = build_checkpointed_writer(
        stream, f"{output}/checkpoint", interval
    ).outputMode("update")
    spark = stream.sparkSession
    # A query copies the session config when it starts, so these settings are only needed until then.
    with _QUERY_START_LOCK, filled_in(
        spark, {**STATE_SETTINGS, SHUFFLE_PARTITIONS: default_num_partitions(spark)}
    ):
        return writer.foreachBatch(process_batch).start()


def start_upserts(
    changes: DataFrame,
    keys: Sequence[str],
    output: str,
    table_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation into a table under ``output``."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        StoredTable(batch_df.sparkSession, f"{output}/{table_name}").upsert(
            batch_df, keys
        )

    return start_foreach_batch(changes, upsert_batch, output, interval)

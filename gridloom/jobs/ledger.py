"""Incrementally maintain a ledger of request round trips.

Tables in the output directory:

* ``messages``: the required fields of every request and reply ingested so far;
* ``ledger``: one row per request;
* ``unmatched_replies``: replies with no matching request yet.

Each batch recomputes its affected requests from ``messages``, so results are independent of arrival order, and
replaying a completed or interrupted batch never double-counts. All three tables are partitioned by ``record_id`` range,
and a batch reads only the partitions that its rows belong to.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.times import micros_between
from gridloom.jobs.steps import run_concurrently
from gridloom.operators.joins import join_on, union_all
from gridloom.operators.replies import reply_outcome, with_parsed_body
from gridloom.operators.requests import TIME_LIMIT_US, TIME_LIMITED_ENGINE, with_engine
from gridloom.sources.loads import split_into_batches
from gridloom.sources.scratch import materialize
from gridloom.sources.stored import DELETED_COLUMN, UpsertResult, StoredTable
from gridloom.sources.tables import read_files

ID_RANGE = "id_range"
# Each range spans 2 ** ID_RANGE_BITS IDs. Ranges wrap modulo N_ID_RANGES to keep the partition count bounded even when
# IDs are not sequential.
ID_RANGE_BITS = 24
N_ID_RANGES = 1024


def update_ledger(
    spark: SparkSession, requests: str, replies: str, output: str, n_loads: int = 1
) -> DataFrame:
    """Merge request and reply files into the ledger in ``n_loads`` time-ordered batches, and return the ledger."""
    requests_df = read_files(spark, requests, "requests")
    replies_df = read_files(spark, replies, "replies")
    for batch in split_into_batches(
        [(requests_df, "received_at"), (replies_df, "sent_at")], n_loads
    ):
        merge_round_trips(*batch, output)
    return StoredTable(spark, f"{output}/ledger").read().drop(ID_RANGE)


def merge_round_trips(requests: DataFrame, replies: DataFrame, output: str) -> None:
    """Upsert one batch of requests and replies into the tables under ``output``."""
    spark = requests.sparkSession
    ledger_table, unmatched_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("ledger", "unmatched_replies")
    )
    requests_df = with_engine(requests).select("record_id", "engine", "received_at")
    replies_df = with_parsed_body(replies).select(
        "record_id", "reply_id", "sent_at", reply_outcome().alias("outcome")
    )
    upserted, affected_df = append_message_history(
        union_all([requests_df, replies_df]), f"{output}/messages"
    )

    is_request = F.col("reply_id").isNull()
    request_ids_df = affected_df.filter(is_request).select("record_id")
    unmatched_changes_df = (
        join_on(
            affected_df.filter(~is_request),
            request_ids_df,
            ["record_id"],
            how="left_anti",
        )
        .unionByName(upserted.rows.filter("record_id IS NULL"))
        .select(
            "reply_id",
            "record_id",
            "sent_at",
            "outcome",
            ID_RANGE,
            F.lit(False).alias(DELETED_COLUMN),
        )
    )
    if unmatched_table.exists():
        matched_df = unmatched_table.read(
            upserted.rows.filter(is_request).select("record_id"),
            _get_valid_id_partitions(upserted),
        )
        unmatched_changes_df = unmatched_changes_df.unionByName(
            matched_df.withColumn(DELETED_COLUMN, F.lit(True))
        )
    round_trips_df = round_trips(affected_df).withColumn(ID_RANGE, id_range())
    run_concurrently(
        spark,
        lambda: ledger_table.upsert(
            round_trips_df, ["record_id"], partition_by=ID_RANGE
        ),
        lambda: unmatched_table.upsert(
            unmatched_changes_df, ["reply_id"], partition_by=ID_RANGE
        ),
    )


def id_range() -> Column:
    """Compute a row's partition value from ``record_id``, or -1 if the ID is null."""
    return F.coalesce(
        F.pmod(F.shiftright("record_id", ID_RANGE_BITS), F.lit(N_ID_RANGES)), F.lit(-1)
    )


def append_message_history(
    batch_df: DataFrame, path: str
) -> tuple[UpsertResult, DataFrame]:
    """Upsert messages into the history at ``path``. Return the upsert result and all messages of affected requests."""
    messages_table = StoredTable(batch_df.sparkSession, path)
    deduplicated_df = batch_df.distinct().withColumn(ID_RANGE, id_range())
    upserted = messages_table.upsert(
        deduplicated_df, ["record_id", "reply_id"], partition_by=ID_RANGE
    )
    affected_df = messages_table.read(
        upserted.rows.select("record_id").distinct(), _get_valid_id_partitions(upserted)
    )
    return upserted, materialize(affected_df, "touched-messages")


def _get_valid_id_partitions(upserted: UpsertResult) -> set[str]:
    return set(upserted.partitions) - {"-1"}


def round_trips(messages_df: DataFrame) -> DataFrame:
    """Return ``(record_id, engine, n_replies, reply_id, duration_us, outcome)`` using each request's earliest reply."""
    reply = F.when(
        F.col("reply_id").isNotNull(), F.struct("sent_at", "reply_id", "outcome")
    )
    outcome = (
        F.when(F.col("engine").isNull(), "rejected")
        .when(F.col("first").isNull(), "unanswered")
        .when(
            (F.col("engine") == TIME_LIMITED_ENGINE)
            & (F.col("duration_us") > TIME_LIMIT_US),
            "timeout",
        )
        .otherwise(F.col("first.outcome"))
    )
    return (
        messages_df.groupBy("record_id")
        .agg(
            F.max("engine").alias("engine"),
            F.max("received_at").alias("received_at"),
            F.count("reply_id").alias("n_replies"),
            F.min(reply).alias("first"),
        )
        .filter("received_at IS NOT NULL")
        .withColumn(
            "duration_us", micros_between(F.col("received_at"), F.col("first.sent_at"))
        )
        .select(
            "record_id",
            "engine",
            "n_replies",
            "first.reply_id",
            "duration_us",
            outcome.alias("outcome"),
        )
    )

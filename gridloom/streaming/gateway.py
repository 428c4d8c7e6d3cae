"""Streaming views of gateway traffic."""

from bisect import bisect_left, bisect_right
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.coordinates import explode_range, floor_div
from gridloom.functions.times import (
    DAY_US,
    MINUTE_US,
    epoch_micros,
    micros_between,
    time_bucket,
)
from gridloom.jobs.ledger import ID_RANGE, id_range, append_message_history
from gridloom.operators.joins import union_all
from gridloom.operators.requests import (
    ENGINE_ROUTES,
    TIME_LIMIT_US,
    TIME_LIMITED_ENGINE,
    with_engine,
)
from gridloom.operators.responses import union_requests_and_replies, responses
from gridloom.sources.scratch import materialize
from gridloom.sources.stored import DELETED_COLUMN, StoredTable
from gridloom.sources.tables import stream_files
from gridloom.streaming.sinks import start_foreach_batch, start_upserts

SESSION_COLUMNS = ("client", "started_at", "ended_at", "n_requests")


def follow_request_rates(
    spark: SparkSession,
    requests: str,
    output: str,
    window_minutes: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``rates`` table: distinct per-engine and rejected request counts by gateway and time window."""
    engine_counts = [
        F.count_if(F.col("engine") == engine).alias(f"n_{engine}")
        for engine in ENGINE_ROUTES
    ]
    rates = (
        with_engine(stream_files(spark, requests, "requests"))
        .select("record_id", "gateway", "received_at", "engine")
        .dropDuplicates(["record_id"])
        .groupBy(
            "gateway",
            F.window("received_at", f"{window_minutes} minutes")["start"].alias(
                "window_start"
            ),
        )
        .agg(*engine_counts, F.count_if(F.col("engine").isNull()).alias("n_rejected"))
    )
    return start_upserts(rates, ["gateway", "window_start"], output, "rates", interval)


def follow_reply_timeouts(
    spark: SparkSession,
    requests: str,
    replies: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``overdue`` table: time-limited requests with no on-time reply yet, and their ``deadline``.

    A request is inserted as soon as it arrives, so monitors should filter for rows whose deadline has passed. It is
    deleted once a reply sent within the time limit is ingested.

    Timestamps are bucketed by the time limit, so a request's reply window spans two buckets. Only the last reply in the
    first bucket and the first reply in the second are needed, so state per request is constant for any reply count.
    """
    request_stream = (
        with_engine(stream_files(spark, requests, "requests"))
        .filter(F.col("engine") == TIME_LIMITED_ENGINE)
        .select(
            "record_id",
            time_bucket(F.col("received_at"), TIME_LIMIT_US).alias("slot"),
            "gateway",
            "received_at",
        )
    )
    reply_stream = (
        stream_files(spark, replies, "replies")
        .filter("record_id IS NOT NULL")
        .select("record_id", "sent_at", F.explode(F.lit([0, 1])).alias("slots_later"))
        .withColumn(
            "slot", time_bucket(F.col("sent_at"), TIME_LIMIT_US) - F.col("slots_later")
        )
    )
    overdue = (
        union_all([request_stream, reply_stream])
        .groupBy("record_id", "slot")
        .agg(
            F.max("gateway").alias("gateway"),
            F.max("received_at").alias("received_at"),
            F.expr("max(if(slots_later = 0, sent_at, NULL)) AS last_in_slot"),
            F.expr("min(if(slots_later = 1, sent_at, NULL)) AS first_in_next"),
        )
        .filter("received_at IS NOT NULL")
        .withColumn(
            "deadline", F.expr(f"received_at + INTERVAL {TIME_LIMIT_US} MICROSECONDS")
        )
        .withColumn(
            DELETED_COLUMN,
            F.expr(
                "coalesce(last_in_slot >= received_at OR first_in_next <= deadline, false)"
            ),
        )
        .select("record_id", "gateway", "deadline", DELETED_COLUMN)
    )
    return start_upserts(overdue, ["record_id"], output, "overdue", interval)


def follow_client_sessions(
    spark: SparkSession,
    requests: str,
    output: str,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``sessions`` table: each client's requests, split into sessions at gaps over ``gap_minutes``.

    Each micro-batch pre-aggregates its new requests into gap-sized time buckets and merges them with stored sessions
    within the gap, so a late request can extend a session or merge two, and high-volume clients cause no skew. Sessions
    are partitioned by start and end day, and a batch reads only the partitions near its own requests.
    """
    new_requests = (
        stream_files(spark, requests, "requests")
        .filter("client IS NOT NULL")
        .select("record_id", "client", "received_at")
        .dropDuplicates(["record_id"])
    )
    return start_foreach_batch(
        new_requests,
        partial(_update_sessions, output, gap_minutes * MINUTE_US),
        output,
        interval,
    )


def follow_responses(
    spark: SparkSession,
    requests: str,
    replies: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``responses`` table: the gateway's response to each request, given the replies received so far.

    Both inputs are stored in ``messages``, partitioned by ``record_id`` range, and each micro-batch recomputes the
    responses it affects. The query is therefore stateless, and replies match their requests in any arrival order.
    """
    messages = union_requests_and_replies(
        stream_files(spark, requests, "requests"),
        stream_files(spark, replies, "replies"),
    )

    def upsert_responses(batch_df: DataFrame, _: int) -> None:
        _, affected_messages = append_message_history(batch_df, f"{output}/messages")
        table = StoredTable(batch_df.sparkSession, f"{output}/responses")
        table.upsert(
            responses(affected_messages).withColumn(ID_RANGE, id_range()),
            ["record_id"],
            partition_by=ID_RANGE,
        )

    return start_foreach_batch(messages, upsert_responses, output, interval)


def _update_sessions(
    output: str, gap_us: int, requests: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch into the stored sessions. Counts are additive, so a replayed batch must be skipped."""
    table = StoredTable(requests.sparkSession, f"{output}/sessions")
    spans = requests.selectExpr(
        "client",
        "received_at AS started_at",
        "received_at AS ended_at",
        "1L AS n_requests",
    )
    spans = (
        spans.groupBy("client", time_bucket(F.col("started_at"), gap_us))
        .agg(*_session_aggregates())
        .select(*SESSION_COLUMNS)
    )
    spans = materialize(spans, "new-spans").withColumn("is_new", F.lit(True))
    if table.manifest().batch_id == batch_id:
        return
    if table.exists():
        nearby_sessions = table.read(
            spans.select("client").distinct(),
            _find_overlapping_partitions(table, spans, gap_us),
        )
        spans = spans.unionByName(
            nearby_sessions.select(*SESSION_COLUMNS, F.lit(False).alias("is_new"))
        )

    client_window = Window.partitionBy("client").orderBy("started_at", "is_new")
    prev_max_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        micros_between(prev_max_end, F.col("started_at")) <= gap_us, None
    ).otherwise(F.col("started_at"))
    changed_spans = (
        spans.withColumn("opened_at", session_start)
        .withColumn("opened_at", F.max("opened_at").over(client_window))
        .withColumn(
            "is_changed",
            F.bool_or("is_new").over(Window.partitionBy("client", "opened_at")),
        )
        .filter("is_changed")
    )
    merged = (
        changed_spans.groupBy("client", "opened_at")
        .agg(*_session_aggregates())
        .select(*SESSION_COLUMNS, F.lit(False).alias(DELETED_COLUMN))
    )
    tombstones = changed_spans.filter("NOT is_new").select(
        *SESSION_COLUMNS, F.lit(True).alias(DELETED_COLUMN)
    )
    partition_key = F.concat_ws(
        "_", *(time_bucket(F.col(name), DAY_US) for name in ("started_at", "ended_at"))
    )
    changes = (
        merged.union(tombstones)
        .groupBy("client", "started_at", partition_key.alias("days"))
        .agg(
            *(F.max(name).alias(name) for name in ("ended_at", "n_requests")),
            F.min(DELETED_COLUMN).alias(DELETED_COLUMN),
        )
    )
    table.upsert(
        changes, ["client", "started_at"], partition_by="days", batch_id=batch_id
    )


def _session_aggregates() -> list[Column]:
    return [
        agg_func(name).alias(name)
        for name, agg_func in zip(SESSION_COLUMNS[1:], (F.min, F.max, F.sum))
    ]


def _find_overlapping_partitions(
    table: StoredTable, spans: DataFrame, gap_us: int
) -> list[str]:
    """Return the partitions whose day range overlaps any span padded by the session gap."""
    first_day = floor_div(epoch_micros(F.col("started_at")) - gap_us, DAY_US)
    last_day = floor_div(epoch_micros(F.col("ended_at")) + gap_us, DAY_US)
    days = (
        spans.select(explode_range(first_day, last_day).alias("day"))
        .agg(F.sort_array(F.collect_set("day")))
        .first()[0]
    )
    day_ranges = {
        name: [int(day) for day in name.split("_")]
        for name in table.manifest().by_partition()
    }
    return [
        name
        for name, (start, end) in day_ranges.items()
        if bisect_left(days, start) < bisect_right(days, end)
    ]

"""Parse and analyse incoming gateway requests. Rows sharing a ``record_id`` are duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.coordinates import floor_log2
from gridloom.functions.json_values import json_type
from gridloom.functions.times import SECOND_US, micros_between, time_bucket
from gridloom.operators.joins import join_on
from gridloom.operators.neighbors import with_neighbors
from gridloom.operators.ordered import (
    TIME_SLICE_US,
    sessionize_slots,
    slot_totals,
    with_preceding_aggregates,
)
from gridloom.operators.records import Routes, classify_records
from gridloom.sources.scratch import materialize

# Gateway protocol: the routing key that selects the engine, each engine's fields with their types and defaults, and
# the engine whose replies are subject to a timeout.
ENGINE_KEY = "engine"
ENGINE_ROUTES: Routes = {
    "mpi": {"tamanho": ("long", 10), "geracoes": ("long", 10)},
    "spark": {
        "tamanho": ("long", 8),
        "geracoes": ("long", 1),
        "powmin": ("long", None),
        "powmax": ("long", None),
    },
}
TIME_LIMITED_ENGINE = "mpi"
TIME_LIMIT_US = 300 * SECOND_US

REJECT_STATUSES = ("empty", "invalid_json", "not_object", "unknown_route")


def with_engine(requests: DataFrame) -> DataFrame:
    """Add the ``parsed`` payload, the requested ``engine`` (null if unknown) and the gateway's ``status``."""
    return classify_records(
        requests, "payload", ENGINE_KEY, ENGINE_ROUTES
    ).withColumnRenamed("route", "engine")


def connection_durations(requests: DataFrame) -> DataFrame:
    """Return ``(record_id, gateway, engine, received_at, duration_us)`` for distinct closed requests with an engine."""
    duration = micros_between(F.col("received_at"), F.col("closed_at")).alias(
        "duration_us"
    )
    routed = with_engine(requests.filter("closed_at >= received_at")).filter(
        "engine IS NOT NULL"
    )
    return routed.select(
        "record_id", "gateway", "engine", "received_at", duration
    ).distinct()


def find_latency_outliers(
    requests: DataFrame, slot_us: int, min_neighbors: int
) -> DataFrame:
    """Find requests whose latency heatmap cell has fewer than ``min_neighbors`` neighbours.

    There is one heatmap per gateway and engine, with a row ``i`` per log2 duration bucket and a column ``j`` per time
    slot. Returns ``(record_id, gateway, engine, duration_us, i, j, n)``.
    """
    grid_keys = ("gateway", "engine")
    binned = (
        connection_durations(requests)
        .filter("duration_us > 0")
        .withColumns(
            {
                "i": floor_log2(F.col("duration_us")),
                "j": time_bucket(F.col("received_at"), slot_us),
            }
        )
        .drop("received_at")
        .transform(materialize, "placed-requests")
    )
    cells = binned.groupBy(*grid_keys, "i", "j").agg(F.count("*").alias("w"))
    outlier_cells = (
        with_neighbors(cells, by=grid_keys)
        .filter(F.col("n") < min_neighbors)
        .select(*grid_keys, "i", "j", "n")
    )
    return join_on(binned, outlier_cells, [*grid_keys, "i", "j"])


def summarize_client_rejections(requests: DataFrame) -> DataFrame:
    """Return each client's request count, rejection counts by reason and longest streak of consecutive rejections.

    Streaks use gaps-and-islands grouping: rejected requests share a streak if and only if they are preceded by the same
    number of accepted requests.
    """
    order_cols = ["received_at", "record_id"]
    classified = (
        with_engine(requests).select("client", *order_cols, "status").distinct()
    )
    is_accepted = F.col("status") == "ok"
    time_slice = time_bucket(F.col("received_at"), TIME_SLICE_US)
    with_streak_ids = with_preceding_aggregates(
        classified,
        ["client"],
        order_cols,
        time_slice,
        {"streak": (F.sum, is_accepted.cast("int"))},
    )
    counts = {
        "n_requests": F.count("*"),
        **{
            f"n_{name}": F.count_if(F.col("status") == name) for name in REJECT_STATUSES
        },
    }
    return (
        with_streak_ids.groupBy("client", F.coalesce("streak", F.lit(0)))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.count_if(~is_accepted).alias("length"),
        )
        .groupBy("client")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max("length").alias("longest_streak"),
        )
    )


def profile_payload_keys(requests: DataFrame) -> DataFrame:
    """Return ``(json_key, json_type, n_requests, first_seen, last_seen)`` for the top-level keys of object payloads."""
    objects = with_engine(requests).filter(F.col("status").isin("ok", "unknown_route"))
    return (
        objects.lateralJoin(
            requests.sparkSession.tvf.variant_explode(F.col("parsed").outer())
        )
        .withColumns({"json_key": F.col("key"), "json_type": json_type(F.col("value"))})
        .groupBy("json_key", "json_type")
        .agg(
            F.count_distinct("record_id").alias("n_requests"),
            *first_and_last_seen("received_at"),
        )
    )


def first_and_last_seen(timestamp_col: str) -> list[Column]:
    """Return aggregate expressions for a group's earliest and latest timestamps."""
    return [
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
    ]


def link_retries(requests: DataFrame, gap_us: int) -> DataFrame:
    """Sessionize retries and return ``(record_id, first_record_id, attempt)``.

    A session holds requests with the same client and payload, each at most ``gap_us`` after the previous one. A request
    with a null client or payload forms its own session. Payloads are hashed with SHA-256 before the shuffle.
    """
    retry_key = F.concat(F.length("client"), F.lit(":"), "client", "payload")
    attempts = requests.select(
        "record_id",
        "received_at",
        F.unhex(
            F.sha2(F.coalesce(retry_key, F.col("record_id").cast("string")), 256)
        ).alias("digest"),
        time_bucket(F.col("received_at"), gap_us).alias("slot"),
    )
    # The join below would otherwise add this null filter to only one branch, preventing the two from sharing a scan.
    attempts = attempts.filter("slot IS NOT NULL").distinct()
    first_id = F.min(F.struct("received_at", "record_id"))["record_id"].alias(
        "first_id"
    )
    slots = sessionize_slots(
        attempts.groupBy("digest", "slot").agg(*slot_totals("received_at"), first_id),
        ["digest"],
        gap_us,
    )
    session_window = Window.partitionBy("digest", "first_slot").orderBy("slot")
    slot_offsets = slots.select(
        "digest",
        "slot",
        F.first("first_id").over(session_window).alias("first_record_id"),
        (F.sum("n_rows").over(session_window) - F.col("n_rows")).alias("n_before"),
    )
    rank_in_slot = F.row_number().over(
        Window.partitionBy("digest", "slot").orderBy("received_at", "record_id")
    )
    joined = attempts.join(slot_offsets, ["digest", "slot"])
    return joined.select(
        "record_id",
        "first_record_id",
        (F.col("n_before") + rank_in_slot).alias("attempt"),
    )

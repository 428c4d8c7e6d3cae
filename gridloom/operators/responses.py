"""Build gateway responses: either the engine's JSON with the duration added, or a gateway error object."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.json_values import set_json_field
from gridloom.functions.times import SECOND_US, micros_between
from gridloom.operators.joins import join_on, union_all
from gridloom.operators.replies import with_parsed_body
from gridloom.operators.requests import TIME_LIMIT_US, TIME_LIMITED_ENGINE, with_engine

# The protocol's error message for each status where the gateway generates the response itself.
ERROR_MESSAGES = {
    "mpi_failed": "falha ao contatar a engine mpi",
    "invalid_json": "json invalido",
    "not_object": "json nao e um objeto",
    "unknown_route": "engine invalido",
}


def union_requests_and_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Union requests and replies, keeping only what is needed to build responses. Only requests have a null ``reply_id``.

    Drops requests with an empty payload, which get no response, and replies without a ``record_id``, which cannot be
    matched to a request.
    """
    nonempty_requests = (
        with_engine(requests)
        .filter("status != 'empty'")
        .select("record_id", "engine", "status", "received_at")
    )
    return union_all([nonempty_requests, replies.filter("record_id IS NOT NULL")])


def responses(messages: DataFrame) -> DataFrame:
    """Return ``(record_id, status, reply_id, duration, response)`` for each request.

    ``messages`` is the deduplicated output of :func:`union_requests_and_replies`. Each request is matched to the
    earliest reply sent at or after the request time and within its engine's timeout. For an engine without a timeout,
    the status is ``waiting`` and ``response`` is null until a reply arrives.
    """
    requests = messages.filter("reply_id IS NULL").select(
        "record_id", "engine", "status", "received_at"
    )
    replies = messages.filter("reply_id IS NOT NULL").select(
        "record_id", "reply_id", "sent_at", "body"
    )
    has_timeout = F.col("engine") == TIME_LIMITED_ENGINE
    duration_us = micros_between(F.col("received_at"), F.col("sent_at"))
    is_eligible = (
        F.col("engine").isNotNull()
        & (duration_us >= 0)
        & (~has_timeout | (duration_us <= TIME_LIMIT_US))
    )
    reply = F.struct(
        "sent_at", "reply_id", (duration_us / SECOND_US).alias("duration"), "body"
    )
    first_replies = (
        join_on(requests, replies, ["record_id"], how="left")
        .groupBy("record_id", "engine", "status")
        .agg(F.min(F.when(is_eligible, reply)).alias("reply"))
        .select("record_id", "engine", "status", "reply.*")
    )
    status = (
        F.when(F.col("engine").isNull(), F.col("status"))
        .when(has_timeout & F.col("parsed").isNull(), "mpi_failed")
        .when(F.col("reply_id").isNull(), "waiting")
        .when(F.col("parsed").isNull(), "invalid_json")
        .when(~F.col("readable"), "not_object")
        .otherwise("relayed")
    )
    classified = with_parsed_body(first_replies).withColumn("status", status)
    return classified.select(
        "record_id",
        "status",
        "reply_id",
        "duration",
        _response_column().alias("response"),
    )


def _response_column() -> Column:
    relayed_body = set_json_field(
        F.col("body"), F.col("parsed"), "duration", F.col("duration")
    )
    error_bodies = F.map_from_arrays(
        F.lit(list(ERROR_MESSAGES)),
        F.lit([json.dumps({"error": message}) for message in ERROR_MESSAGES.values()]),
    )
    return F.when(F.col("status") == "relayed", relayed_body).otherwise(
        error_bodies[F.col("status")]
    )

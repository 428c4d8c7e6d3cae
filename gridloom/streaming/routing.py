"""Streaming ingestion and routing of gateway requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridloom.operators.records import Routes, validate_records, with_destination
from gridloom.operators.requests import ENGINE_KEY, ENGINE_ROUTES
from gridloom.sources.tables import stream_files
from gridloom.streaming.sinks import build_checkpointed_writer


def route_stream(
    stream: DataFrame,
    payload_col: str,
    route_key: str,
    routes: Routes,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming records and append each exactly once to its ``dest`` partition. The query is stateless."""
    routed = with_destination(
        validate_records(stream, payload_col, route_key, routes), payload_col
    )
    return (
        build_checkpointed_writer(routed, checkpoint_path, interval)
        .partitionBy("dest")
        .format("parquet")
        .start(output_path)
    )


def route_arriving_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    routes: Routes = ENGINE_ROUTES,
    route_key: str = ENGINE_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Route requests from incoming files to the ``routed`` Parquet directory."""
    request_stream = stream_files(spark, requests, "requests")
    return route_stream(
        request_stream,
        "payload",
        route_key,
        routes,
        f"{output}/routed",
        f"{output}/checkpoint",
        interval,
    )

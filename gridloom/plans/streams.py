"""Queries that run a streaming job over all available files in a data directory and return its stored output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridloom.jobs.ledger import ID_RANGE
from gridloom.plans.gateway import ROUTED_COLUMNS
from gridloom.plans.inputs import paths
from gridloom.sources.scratch import create_scratch_dir
from gridloom.sources.stored import StoredTable
from gridloom.streaming import gateway, grids, routing, runs

ROUTED_SCHEMA = "record_id long, status string, tamanho long, geracoes long, powmin long, powmax long, dest string"


def route_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request as routed to its engine's directory, with defaults applied, or to the rejects."""
    output_dir = _run_available_now(
        spark, routing.route_arriving_requests, paths(sf_dir, "requests")
    )
    return (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(f"{output_dir}/routed")
        .select(*ROUTED_COLUMNS)
    )


def stream_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incrementally updated heatmaps of the grid points."""
    return _run_and_read_table(
        spark, grids.follow_heatmap, paths(sf_dir, "grid_points"), "heatmap"
    )


def stream_cell_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest state of every edited position, including cleared ones."""
    cells = _run_and_read_table(
        spark, grids.follow_cell_state, paths(sf_dir, "cell_edits"), "cells"
    )
    return cells.selectExpr(
        "board_id", "i", "j", "w IS NOT NULL AS occupied", "w", "edit_id", "edited_at"
    )


def stream_isolated_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active alerts for edited cells with no occupied neighbour."""
    return _run_and_read_table(
        spark, grids.follow_isolated_cells, paths(sf_dir, "cell_edits"), "alerts"
    )


def stream_request_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests per gateway and engine in five-minute tumbling windows."""
    return _run_and_read_table(
        spark, gateway.follow_request_rates, paths(sf_dir, "requests"), "rates"
    )


def stream_reply_timeouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return requests that have a timeout and received no reply by their deadline."""
    return _run_and_read_table(
        spark,
        gateway.follow_reply_timeouts,
        paths(sf_dir, "requests", "replies"),
        "overdue",
    )


def stream_client_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each client's requests, ending a session after more than 30 minutes of inactivity."""
    return _run_and_read_table(
        spark, gateway.follow_client_sessions, paths(sf_dir, "requests"), "sessions"
    ).drop("days")


def stream_gateway_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the response to each request: the engine's JSON with the duration added, or a gateway error."""
    inputs = paths(sf_dir, "requests", "replies")
    return _run_and_read_table(
        spark, gateway.follow_responses, inputs, "responses"
    ).drop(ID_RANGE)


def stream_run_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's progress, elapsed time and completion status."""
    return _run_and_read_table(
        spark, runs.follow_run_progress, paths(sf_dir, "run_marks"), "progress"
    )


def _run_available_now(
    spark: SparkSession, job: Callable[..., StreamingQuery], inputs: Sequence[str]
) -> str:
    """Run a streaming job over the currently available files and return its output directory."""
    output_dir = create_scratch_dir(spark, job.__name__)
    job(spark, *inputs, output_dir).awaitTermination()
    return output_dir


def _run_and_read_table(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    inputs: Sequence[str],
    table: str,
) -> DataFrame:
    return StoredTable(
        spark, f"{_run_available_now(spark, job, inputs)}/{table}"
    ).read()

"""Streaming grid views: point heatmaps and board state derived from cell edits."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.coordinates import (
    BLOCK_OFFSETS,
    NEIGHBOR_OFFSETS,
    explode_offsets,
)
from gridloom.jobs.edits import merge_edits
from gridloom.operators.edits import EDIT_ORDER, EDIT_POSITION_KEYS, get_valid_edits
from gridloom.operators.points import (
    CELL_KEYS,
    cell_key_columns,
    has_location,
    point_totals,
)
from gridloom.sources.stored import DELETED_COLUMN
from gridloom.sources.tables import stream_files
from gridloom.streaming.sinks import start_foreach_batch, start_upserts


def follow_heatmap(
    spark: SparkSession,
    points: str,
    output: str,
    width: float = 10.0,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``heatmap`` table: count, weight and latest observation time of deduplicated points per cell."""
    cells = (
        stream_files(spark, points, "grid_points")
        .filter(has_location())
        .select("point_id", "grid", *cell_key_columns(width), "w", "observed_at")
        .dropDuplicates(["point_id"])
        .groupBy(*CELL_KEYS)
        .agg(*point_totals(), F.max("observed_at").alias("last_observed_at"))
    )
    return start_upserts(cells, CELL_KEYS, output, "heatmap", interval)


def follow_cell_state(
    spark: SparkSession, edits: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``cells`` table (latest edit per position, with a null weight if cleared) and ``rejected_edits``.

    The table merge keeps the latest edit, so the query is stateless.
    """
    edit_stream = stream_files(spark, edits, "cell_edits")
    return start_foreach_batch(
        edit_stream,
        lambda batch_df, _: merge_edits(batch_df, output, keep_cleared=True),
        output,
        interval,
    )


def follow_isolated_cells(
    spark: SparkSession, edits: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``alerts`` table: occupied positions with no occupied neighbour, and their latest edit.

    A position's state holds the latest edit of each cell in its 3x3 block. An edit therefore updates nine state rows,
    each of which raises or clears its alert without further lookups.
    """
    edit = F.struct(*EDIT_ORDER, F.col("w").isNotNull().alias("occupied"))
    latest_edits = {
        (di, dj): F.max(F.when(F.expr(f"di = {di} AND dj = {dj}"), edit))
        for di, dj in BLOCK_OFFSETS
    }
    has_neighbor = F.greatest(
        F.lit(False), *(latest_edits[offset]["occupied"] for offset in NEIGHBOR_OFFSETS)
    )
    alerts = (
        get_valid_edits(stream_files(spark, edits, "cell_edits"))
        .select("*", explode_offsets(BLOCK_OFFSETS))
        .groupBy("board_id", F.expr("i - di AS i"), F.expr("j - dj AS j"))
        .agg(
            latest_edits[0, 0]["edit_id"].alias("edit_id"),
            (~latest_edits[0, 0]["occupied"] | has_neighbor).alias(DELETED_COLUMN),
        )
        .filter("edit_id IS NOT NULL")
    )
    return start_upserts(alerts, EDIT_POSITION_KEYS, output, "alerts", interval)

"""Incrementally maintain a daily heatmap of points.

Tables in the output directory:

* ``heatmap``: per-cell totals, partitioned by date;
* ``points``: deduplicated points with their cell keys, also partitioned by date;
* ``rejected_points``: readings without a valid location.

Each batch recomputes its affected cells from ``points``, so late, redelivered and reloaded points are counted exactly
once. Partitions for other dates are neither read nor written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.jobs.steps import run_concurrently
from gridloom.operators.points import (
    cell_key_columns,
    deduplicate_points,
    has_location,
    point_totals,
)
from gridloom.sources.loads import split_into_batches
from gridloom.sources.stored import StoredTable
from gridloom.sources.tables import read_files

DAILY_CELL_KEYS = ("grid", "obs_date", "i", "j")


def update_heatmap(
    spark: SparkSession, points: str, output: str, width: float = 10.0, n_loads: int = 1
) -> DataFrame:
    """Merge point files into the daily heatmap in ``n_loads`` batches by arrival time, and return the heatmap."""
    for (batch_df,) in split_into_batches(
        [(read_files(spark, points, "grid_points"), "received_at")], n_loads
    ):
        merge_points(batch_df, output, width)
    return (
        StoredTable(spark, f"{output}/heatmap")
        .read()
        .select(*DAILY_CELL_KEYS, "n_points", "w")
    )


def merge_points(batch_df: DataFrame, output: str, width: float) -> None:
    """Upsert one batch of points into the tables under ``output``."""
    spark = batch_df.sparkSession
    points_table, heatmap_table, rejected_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("points", "heatmap", "rejected_points")
    )
    obs_date = F.coalesce("observed_at", "received_at").cast("date").alias("obs_date")
    binned_df = deduplicate_points(batch_df, obs_date, *cell_key_columns(width), "w")
    upserted, _ = run_concurrently(
        spark,
        lambda: points_table.upsert(binned_df, ["point_id"], partition_by="obs_date"),
        lambda: rejected_table.upsert(
            batch_df.filter(~has_location()).distinct(), ["point_id"]
        ),
    )
    affected_df = points_table.read(
        upserted.rows.select(*DAILY_CELL_KEYS).distinct(), upserted.partitions
    )
    heatmap_table.upsert(
        affected_df.groupBy(*DAILY_CELL_KEYS).agg(*point_totals()),
        DAILY_CELL_KEYS,
        partition_by="obs_date",
    )

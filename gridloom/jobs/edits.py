"""Apply a change feed of cell edits to stored boards.

The ``cells`` table stores the latest edit for each position, with tombstones for cleared positions. A late-arriving
edit therefore never overwrites a newer one, regardless of load order. Each batch writes only the positions it edits.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.jobs.steps import run_concurrently
from gridloom.operators.boards import sum_cell_rows
from gridloom.operators.edits import (
    EDIT_ORDER,
    EDIT_POSITION_KEYS,
    cells_as_of,
    changes_between,
    edit_history,
    get_rejected_edits,
    last_edits,
)
from gridloom.sources.loads import ROW_INDEX_COLUMN, split_into_batches
from gridloom.sources.stored import DELETED_COLUMN, StoredTable, overwrite_table
from gridloom.sources.tables import read_files


def apply_edits(
    spark: SparkSession, cells: str, edits: str, output: str, n_loads: int = 1
) -> DataFrame:
    """Upsert edits in ``n_loads`` batches in arrival order, initializing the table from ``cells`` on the first run."""
    table = StoredTable(spark, f"{output}/cells")
    if not table.exists():
        write_initial_cells(
            sum_cell_rows(read_files(spark, cells, "board_cells")), output
        )
    for (batch_df,) in split_into_batches(
        [(read_files(spark, edits, "cell_edits"), ROW_INDEX_COLUMN)], n_loads
    ):
        merge_edits(batch_df, output)
    return table.read()


def write_initial_cells(cells: DataFrame, output: str) -> None:
    """Write the initial cells with null edit metadata, so that any edit takes precedence."""
    null_edit_cols = {
        "edited_at": F.lit(None).cast("timestamp_ntz"),
        "edit_id": F.lit(None).cast("long"),
    }
    initial_df = cells.withColumns(null_edit_cols).select(
        *EDIT_POSITION_KEYS, *EDIT_ORDER, "w"
    )
    StoredTable(cells.sparkSession, f"{output}/cells").upsert(
        initial_df, EDIT_POSITION_KEYS, EDIT_ORDER
    )


def merge_edits(edits: DataFrame, output: str, keep_cleared: bool = False) -> None:
    """Upsert one batch of edits into ``cells`` and quarantine invalid edits in ``rejected_edits``.

    If ``keep_cleared`` is set, cleared positions remain visible with a null weight.
    """
    spark = edits.sparkSession
    changes_df = last_edits(edits).withColumn(
        DELETED_COLUMN, F.lit(False) if keep_cleared else F.col("w").isNull()
    )
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/cells").upsert(
            changes_df, EDIT_POSITION_KEYS, EDIT_ORDER
        ),
        lambda: StoredTable(spark, f"{output}/rejected_edits").upsert(
            get_rejected_edits(edits), keys=["edit_id"]
        ),
    )


def write_edit_history(spark: SparkSession, edits: str, output: str) -> DataFrame:
    """Write each edited position's weight history as validity intervals (SCD Type 2) for point-in-time queries."""
    return overwrite_table(edit_history(read_files(spark, edits, "cell_edits")), output)


def read_boards_as_of(
    spark: SparkSession, cells: str, edits: str, moment: datetime
) -> DataFrame:
    """Return a snapshot of all boards as of a timestamp (UTC if no time zone is given). Writes no output."""
    return cells_as_of(
        read_files(spark, cells, "board_cells"),
        read_files(spark, edits, "cell_edits"),
        moment,
    )


def read_board_changes(
    spark: SparkSession, cells: str, edits: str, since: datetime, until: datetime
) -> DataFrame:
    """Return the cells added, removed or reweighted between two timestamps (UTC if no time zone is given)."""
    cells_df = read_files(spark, cells, "board_cells")
    return changes_between(
        cells_df, read_files(spark, edits, "cell_edits"), since, until
    )

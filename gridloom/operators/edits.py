"""A change feed of ``set`` and ``clear`` board edits, ordered per position by ``edited_at``, then ``edit_id``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.times import timestamp_ntz_literal, time_bucket
from gridloom.operators.boards import sum_cell_rows
from gridloom.operators.cells import has_position
from gridloom.operators.ordered import TIME_SLICE_US, with_preceding_aggregates

EDIT_POSITION_KEYS = ("board_id", "i", "j")
EDIT_ORDER = ("edited_at", "edit_id")


def edit_reject_reason() -> Column:
    """Return the reject reason for an edit: ``null_coordinate``, ``unknown_op``, or null if valid."""
    is_known_op = F.col("op").isin("set", "clear")
    return (
        F.when(~has_position(), "null_coordinate")
        .when(is_known_op, None)
        .otherwise("unknown_op")
    )


def get_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the valid edits, with ``w`` set to the resulting weight, or null if the edit clears the position."""
    new_weight = F.when(F.col("op") == "set", F.coalesce("w", F.lit(1)))
    return edits.filter(edit_reject_reason().isNull()).select(
        *EDIT_POSITION_KEYS, *EDIT_ORDER, new_weight.alias("w")
    )


def get_rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct invalid edits with their reject ``reason``."""
    return (
        edits.withColumn("reason", edit_reject_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def last_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per position. A map-side combine drops superseded edits before the shuffle."""
    latest = (
        get_valid_edits(edits)
        .groupBy(*EDIT_POSITION_KEYS)
        .agg(F.max(F.struct(*EDIT_ORDER, "w")).alias("last"))
    )
    return latest.select(*EDIT_POSITION_KEYS, "last.*")


def cells_as_of(raw_cells: DataFrame, edits: DataFrame, as_of: datetime) -> DataFrame:
    """Return the snapshot ``(board_id, i, j, w, edit_id)`` after applying all edits up to and including ``as_of``.

    ``edit_id`` identifies the latest applied edit and is null for unedited cells. Each side of the join is aggregated
    per position and shuffled once.
    """
    latest_edits = last_edits(
        edits.filter(F.col("edited_at") <= timestamp_ntz_literal(as_of))
    ).withColumnRenamed("w", "new_w")
    return (
        sum_cell_rows(raw_cells)
        .join(latest_edits, list(EDIT_POSITION_KEYS), "full")
        .filter("edit_id IS NULL OR new_w IS NOT NULL")
        .select(*EDIT_POSITION_KEYS, F.coalesce("new_w", "w").alias("w"), "edit_id")
    )


def changes_between(
    raw_cells: DataFrame, edits: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the diff of two :func:`cells_as_of` snapshots as ``(board_id, i, j, change, w_before, w_after, edit_id)``.

    ``change`` is ``gained``, ``lost`` or ``reweighted``, an empty position has a null weight, and ``edit_id`` is the
    latest edit up to ``until``. Edits that cancel out are not reported, and the result is empty unless ``until`` is
    after ``since``. Neither snapshot is built: a single aggregation computes the before and after states of the
    positions edited in the interval.
    """
    edit_struct = F.struct(*EDIT_ORDER, "w")
    states = (
        get_valid_edits(
            edits.filter(F.col("edited_at") <= timestamp_ntz_literal(until))
        )
        .groupBy(*EDIT_POSITION_KEYS)
        .agg(
            F.max(
                F.when(F.col("edited_at") <= timestamp_ntz_literal(since), edit_struct)
            ).alias("before"),
            F.max(edit_struct).alias("after"),
        )
        .filter(F.col("after.edited_at") > timestamp_ntz_literal(since))
    )
    change_type = (
        F.when(F.isnull("w_before"), "gained")
        .when(F.isnull("w_after"), "lost")
        .otherwise("reweighted")
    )
    return (
        states.join(sum_cell_rows(raw_cells), list(EDIT_POSITION_KEYS), "left")
        .withColumns(
            {
                "w_before": F.expr("if(before IS NULL, w, before.w)"),
                "w_after": F.col("after.w"),
            }
        )
        .filter("w_before IS DISTINCT FROM w_after")
        .select(
            *EDIT_POSITION_KEYS,
            change_type.alias("change"),
            "w_before",
            "w_after",
            "after.edit_id"
        )
    )


def edit_history(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each position's weight: ``(edit_id, board_id, i, j, w, valid_from, valid_to)``.

    Positions start empty, no-op edits are ignored, and ``valid_to`` is null for current records.
    """
    time_slice = time_bucket(F.col("edited_at"), TIME_SLICE_US)
    previous_edit_agg = {"previous": (F.max, F.struct(*EDIT_ORDER, "w"))}
    with_previous = with_preceding_aggregates(
        get_valid_edits(edits).distinct(),
        EDIT_POSITION_KEYS,
        EDIT_ORDER,
        time_slice,
        previous_edit_agg,
    )
    changes = with_previous.filter("w IS DISTINCT FROM previous.w").drop("previous")
    latest_first = [F.desc(name) for name in EDIT_ORDER]
    valid_to_agg = {"valid_to": (F.min, F.col("edited_at"))}
    periods = with_preceding_aggregates(
        changes, EDIT_POSITION_KEYS, latest_first, -time_slice, valid_to_agg
    ).filter("w IS NOT NULL")
    return periods.select(
        "edit_id",
        *EDIT_POSITION_KEYS,
        "w",
        F.col("edited_at").alias("valid_from"),
        "valid_to"
    )


def daily_population(cells: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``(board_id, edit_date, n_gained, n_lost, n_cells)`` for each date on which a board was edited.

    The counts compare each end-of-day state with the previous day's, using ``cells`` as the initial state. Only the
    latest edit per position and date is kept, so both windows are bounded by the number of dates, even for hot keys.
    """
    end_of_day_state = (
        F.max(F.struct(*EDIT_ORDER, "w"))["w"].isNotNull().alias("occupied")
    )
    daily_states = (
        get_valid_edits(edits)
        .groupBy(*EDIT_POSITION_KEYS, F.expr("date(edited_at) AS edit_date"))
        .agg(end_of_day_state)
    )
    initial_cells = cells.select(*EDIT_POSITION_KEYS, F.lit(True).alias("stored"))
    position_window = Window.partitionBy(*EDIT_POSITION_KEYS).orderBy("edit_date")
    changes = (
        daily_states.join(initial_cells, list(EDIT_POSITION_KEYS), "left")
        .withColumn(
            "before",
            F.coalesce(F.lag("occupied").over(position_window), "stored", F.lit(False)),
        )
        .groupBy("board_id", "edit_date")
        .agg(
            F.expr("count_if(occupied > before) AS n_gained"),
            F.expr("count_if(occupied < before) AS n_lost"),
        )
    )
    initial_count = F.coalesce("count", F.lit(0))
    cumulative_change = F.sum(F.expr("n_gained - n_lost")).over(
        Window.partitionBy("board_id").orderBy("edit_date")
    )
    with_initial_count = changes.join(
        cells.groupBy("board_id").count(), "board_id", "left"
    )
    return with_initial_count.select(
        *changes.columns, (initial_count + cumulative_change).alias("n_cells")
    )

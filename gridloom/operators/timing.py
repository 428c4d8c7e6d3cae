"""Durations between timing marks, and resource load from overlapping intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import floor_div
from gridloom.functions.times import (
    DAY_US,
    SECOND_US,
    epoch_micros,
    micros_between,
    time_bucket,
)
from gridloom.operators.ordered import TIME_SLICE_US, with_preceding_aggregates

MARK_SLICE_US = 10 * SECOND_US


def phase_durations(
    marks: DataFrame,
    by: Sequence[str],
    ts_col: str,
    tiebreak_cols: Sequence[str] = (),
    slice_us: int = MARK_SLICE_US,
) -> DataFrame:
    """Add the microseconds since the group's previous mark (``phase_us``) and first mark (``elapsed_us``).

    For the first mark, these are null and 0 respectively. Marks with a null timestamp are dropped. Each group is sorted
    in time buckets of ``slice_us``, which bounds the size of each sort.
    """
    ts = F.col(ts_col)
    aggs = {"_previous": (F.max, ts), "_first": (F.min, ts)}
    sequenced = with_preceding_aggregates(
        marks.filter(ts.isNotNull()),
        by,
        [ts_col, *tiebreak_cols],
        time_bucket(ts, slice_us),
        aggs,
    )
    return sequenced.select(
        *marks.columns,
        micros_between(F.col("_previous"), ts).alias("phase_us"),
        micros_between(F.coalesce("_first", ts), ts).alias("elapsed_us"),
    )


def with_active_count(
    intervals: DataFrame, by: Sequence[str], key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return ``(key, by..., n_active)``, counting each interval plus the others in its group active at its start.

    Intervals are half-open, ``[start, end)``; one whose end is null or not after its start is never active. A running
    sum over start and end events replaces the range join, so intervals may be of any length.
    """
    start_delta = F.coalesce(F.col(end_col) > F.col(start_col), F.lit(False)).cast(
        "int"
    )

    def make_event(ts_col: str, delta: Column, is_probe: bool) -> Column:
        return F.struct(
            F.col(ts_col).alias("at"),
            delta.alias("change"),
            F.lit(is_probe).alias("is_probe"),
        )

    event_array = F.array(
        make_event(start_col, start_delta, False),
        make_event(end_col, -start_delta, False),
        make_event(start_col, F.lit(0), True),
    )
    events = intervals.select(
        key, *by, start_delta.alias("opens"), F.inline(event_array)
    ).filter("is_probe OR change != 0")
    time_slice = time_bucket(F.col("at"), TIME_SLICE_US)
    running_counts = with_preceding_aggregates(
        events, by, ["at", "is_probe"], time_slice, {"n_open": (F.sum, F.col("change"))}
    )
    return running_counts.filter("is_probe").select(
        key, *by, F.expr("coalesce(n_open, 0) - opens + 1 AS n_active")
    )


def daily_load(
    intervals: DataFrame, by: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return ``(by..., date, n_intervals, total_us, busy_us, peak)`` for each date that an interval overlaps.

    ``total_us`` is the sum of interval durations within the date, ``busy_us`` is the time covered by at least one
    interval, and ``peak`` is the maximum number of concurrent intervals.
    """
    first_day = floor_div(F.col("start_us"), DAY_US)
    last_day = floor_div(F.col("end_us") - 1, DAY_US)
    midnight = F.col("_day") * DAY_US
    event_array = F.array(
        F.struct(
            F.greatest(F.col("start_us") - midnight, F.lit(0)).alias("at"),
            F.lit(1).alias("change"),
        ),
        F.struct(
            F.least(F.col("end_us") - midnight, F.lit(DAY_US)).alias("at"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = (
        intervals.select(
            *by,
            epoch_micros(F.col(start_col)).alias("start_us"),
            epoch_micros(F.col(end_col)).alias("end_us"),
        )
        .filter("end_us > start_us")
        .withColumn("_day", F.explode(F.sequence(first_day, last_day)))
        .select(*by, "_day", F.inline(event_array))
        .groupBy(*by, "_day", "at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("n_started"),
        )
    )
    aggs = {"before": (F.sum, F.col("change"))}
    running_counts = with_preceding_aggregates(
        deltas, [*by, "_day"], ["at"], floor_div(F.col("at"), TIME_SLICE_US), aggs
    )
    return (
        running_counts.fillna({"before": 0})
        .groupBy(*by, F.date_from_unix_date(F.col("_day").cast("int")).alias("date"))
        .agg(
            F.sum("n_started").alias("n_intervals"),
            F.expr("bigint(sum(-change * CAST(at AS DECIMAL(18)))) AS total_us"),
            F.expr(
                "bigint(sum((int(before > 0) - int(before + change > 0)) * CAST(at AS DECIMAL(18)))) AS busy_us"
            ),
            F.expr("max(before + change) AS peak"),
        )
    )

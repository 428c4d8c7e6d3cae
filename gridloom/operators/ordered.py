"""Order-dependent operations per key that never sort all rows of a key in one task.

A window partitioned by the key alone suffers from skew on a hot gateway, client or board. Here each key is split into
slices by sort order. Rows are processed within their slice, and only one summary per slice is combined across the key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.times import MINUTE_US, micros_between
from gridloom.operators.joins import join_on, union_all

TIME_SLICE_US = 10 * MINUTE_US
# A slice of summaries spans 2 ** SLICE_LEVEL_BITS slices of the level below.
SLICE_LEVEL_BITS = 8
MEDIAN_BUCKETS_PER_DOUBLING = 256
MIN_EXPONENT = -1074

# An aggregate function (F.sum, F.min or F.max) and the column to aggregate.
CumulativeAgg = tuple[Callable[[str], Column], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_expr: Column,
    aggs: Mapping[str, CumulativeAgg],
    n_levels: int = 1,
) -> DataFrame:
    """Add a column for each entry in ``aggs``, aggregated over the key's preceding rows; null if there are none.

    ``slice_expr`` must be non-decreasing along ``order_by``. Each slice starts with a prefix row that aggregates all
    preceding slices, so a window over the slice alone gives the result for the whole key. If one key may have very
    many slices, increase ``n_levels`` to slice their summaries recursively.
    """

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()
        }

    sliced = df.withColumns(
        {"_slice": slice_expr, **{name: value for name, (_, value) in aggs.items()}}
    )
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    if n_levels > 1:
        summary_aggs = {
            name: (agg_fn, F.col(name)) for name, (agg_fn, _) in aggs.items()
        }
        renamed = summaries.withColumnRenamed("_slice", "_place")
        parent_slice = F.shiftright("_place", SLICE_LEVEL_BITS)
        prefixes = with_preceding_aggregates(
            renamed, keys, ["_place"], parent_slice, summary_aggs, n_levels - 1
        )
        prefixes = prefixes.withColumnRenamed("_place", "_slice")
    else:
        prefixes = summaries.withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice"))
        )
    prefixes = prefixes.dropna(how="all", subset=list(aggs))
    return (
        union_all(
            [
                sliced.withColumn("_is_row", F.lit(True)),
                prefixes.withColumn("_is_row", F.lit(False)),
            ]
        )
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_slice").orderBy("_is_row", *order_by)
            )
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def slot_totals(timestamp_col: str) -> list[Column]:
    """Return the aggregates that summarise the rows of one time slot for :func:`sessionize_slots`."""
    return [
        F.min(timestamp_col).alias("first_at"),
        F.max(timestamp_col).alias("last_at"),
        F.count("*").alias("n_rows"),
    ]


def sessionize_slots(slots: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Add ``first_slot``, the start of each slot's session; an inactivity gap longer than ``gap_us`` ends a session.

    ``slots`` has ``(keys..., slot, first_at, last_at)`` for slots at most ``gap_us`` wide. A session cannot split
    within such a slot, so its individual rows are not needed, and the time range bounds the number of slots per key.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    idle_us = micros_between(F.lag("last_at").over(window), F.col("first_at"))
    session_starts = slots.withColumn(
        "first_slot", F.when(idle_us <= gap_us, None).otherwise(F.col("slot"))
    )
    return session_starts.withColumn("first_slot", F.max("first_slot").over(window))


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``(keys..., n_rows, median)`` over the non-null values; an even count gives the mean of the middle two.

    Spark's ``median`` holds all values of a group in one task's memory. Here a logarithmic histogram finds the one or
    two narrow buckets containing the middle ranks, and only the distinct values in those are sorted.
    """
    value = F.col(value_col).cast("double")
    log_magnitude = F.coalesce(F.log2(F.abs(value)) - MIN_EXPONENT, F.lit(0))
    bucket = F.floor(F.signum(value) * log_magnitude * MEDIAN_BUCKETS_PER_DOUBLING)
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    counts = counts.withColumn("_bucket", bucket)

    # Whether the _n values that end at rank _last include rank (n + 1) div 2 or rank n div 2 + 1.
    contains_median = F.expr(
        "_last >= (n_rows + 1) div 2 AND _last - _n <= n_rows div 2"
    )
    key_window = Window.partitionBy(*keys)
    median_buckets = (
        counts.groupBy(*keys, "_bucket")
        .agg(F.sum("_n").alias("_n"))
        .withColumns(
            {
                "n_rows": F.sum("_n").over(key_window),
                "_last": F.sum("_n").over(key_window.orderBy("_bucket")),
            }
        )
        .filter(contains_median)
        .select(
            *keys, "_bucket", "n_rows", (F.col("_last") - F.col("_n")).alias("_before")
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        join_on(counts, median_buckets, [*keys, "_bucket"])
        .withColumn("_last", F.col("_before") + F.sum("_n").over(bucket_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.max("n_rows").alias("n_rows"), F.avg(value).alias("median"))
    )

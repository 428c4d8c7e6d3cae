"""Split a backlog into batches so that a long backfill commits incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import timestamp_ntz_literal
from gridloom.operators.joins import union_all

# Ordering column for sources whose files are in arrival order but have no arrival timestamp.
ROW_INDEX_COLUMN = "_metadata.row_index"


def split_into_batches(
    sources: Sequence[tuple[DataFrame, str]], n_batches: int
) -> list[list[DataFrame]]:
    """Split ``sources`` into batches, each containing one DataFrame per source.

    Each source pairs a DataFrame with a non-null column that defines its arrival order. Batch boundaries are quantiles,
    so batches are roughly equal in size regardless of outliers. Each batch uses simple range filters, which allow file
    skipping when the ordering column is stored in the data.
    """
    if n_batches < 1:
        raise ValueError(f"at least one load is needed, not {n_batches}")
    batches, remaining_dfs = [], [df for df, _ in sources]
    if n_batches > 1:
        arrivals_df = union_all(
            df.select(F.col(order_col).alias("arrival")) for df, order_col in sources
        )
        quantiles = arrivals_df.agg(
            F.approx_percentile("arrival", [k / n_batches for k in range(1, n_batches)])
        ).first()[0]
        for quantile in sorted(set(quantiles or ())):
            boundary = (
                timestamp_ntz_literal(quantile)
                if isinstance(quantile, datetime)
                else F.lit(quantile)
            )
            batches.append(
                [
                    df.filter(F.col(order_col) <= boundary)
                    for df, (_, order_col) in zip(remaining_dfs, sources)
                ]
            )
            remaining_dfs = [
                df.filter(F.col(order_col) > boundary) for df, order_col in sources
            ]
    return [*batches, remaining_dfs]

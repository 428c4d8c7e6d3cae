"""Fixed-size traffic summaries per group, built on Spark's mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import explode_range
from gridloom.operators.requests import connection_durations

SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MIN_FREQUENT_SHARE = 1e-6


def latency_quantiles(requests: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Compute approximate quantiles of connection duration in microseconds.

    Returns ``(engine, request_date, n_requests)`` plus one column per named quantile.
    """
    estimates = F.percentile_approx(
        "duration_us", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        connection_durations(requests)
        .groupBy("engine", F.col("received_at").cast("date").alias("request_date"))
        .agg(
            F.count("*").alias("n_requests"),
            *(estimates[k].alias(name) for k, name in enumerate(quantiles)),
        )
    )


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Return ``(gateway, request_date, clients)``, where ``clients`` is a mergeable HyperLogLog sketch of up to 16 KB."""
    return (
        requests.filter("client IS NOT NULL").groupBy(
            "gateway", F.col("received_at").cast("date").alias("request_date")
        )
        # Hash the client first, because the sketch ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("client"), SKETCH_BITS).alias("clients"))
    )


def rolling_distinct_clients(sketches: DataFrame, n_days: int) -> DataFrame:
    """Estimate distinct clients for each date and for the ``n_days`` rolling window ending on it.

    Returns ``(gateway, request_date, day_clients, span_clients)``.
    """
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", explode_range(F.lit(0), F.lit(n_days - 1)))
        .groupBy("gateway", F.date_add("request_date", "age").alias("request_date"))
        .agg(
            F.max(F.when(is_current_day, F.hll_sketch_estimate("clients"))).alias(
                "day_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("span_clients"),
        )
        .filter("day_clients IS NOT NULL")
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return exact counts ``(column, n_rows)`` for values that occur in at least ``share`` of the non-null rows.

    Hashes are counted first, so only frequent strings are shuffled. At most ``1 / share`` hashes can reach the
    threshold, which bounds the broadcast size.
    """
    if not MIN_FREQUENT_SHARE <= share <= 1:
        raise ValueError(
            f"the share must lie between {MIN_FREQUENT_SHARE} and 1, not {share}"
        )
    values = df.filter(F.col(column).isNotNull()).select(
        column, F.xxhash64(column).alias("hash")
    )
    counts = values.groupBy("hash").agg(F.count("*").alias("n_rows"))
    min_count = counts.agg(F.sum("n_rows") * share).scalar()
    candidates = (
        counts.withColumn("least", min_count)
        .filter("n_rows >= least")
        .select("hash", "least")
    )
    exact_counts = (
        values.join(F.broadcast(candidates), "hash")
        .groupBy(column, "least")
        .agg(F.count("*").alias("n_rows"))
    )
    return exact_counts.filter("n_rows >= least").drop("least")

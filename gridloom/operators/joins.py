"""Join and shuffle helpers that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.session import default_num_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_SALTED_KEYS = 10_000
MIN_ROWS_PER_SALT = 64
FILTER_BITMAP_SIZE = 1 << 16


def join_on(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Equi-join using null-safe equality on ``by`` and standard equality on the non-null keys in ``on``.

    Neither side gets a broadcast hint, so Spark broadcasts only below its size threshold. Above it, the null-safe keys
    force a dedicated shuffle on each side and stop downstream operators from reusing the join's partitioning. Adaptive
    query execution (AQE) requires both conditions to split a hot key across tasks.
    """
    right_aliases = {name: f"_right_{name}" for name in (*by, *on)}
    conditions = [F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in by]
    conditions += [F.col(name) == F.col(right_aliases[name]) for name in on]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), conditions or F.lit(True), how
    )
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join that spreads hot keys across tasks, regardless of the session's skew settings.

    The ``MAX_SALTED_KEYS`` most frequent keys are broadcast. Their rows are salted with a hash of ``salt_by``, and the
    few matching rows in ``lookup`` are replicated for every salt value. ``counts`` optionally supplies precomputed
    ``(keys..., count)`` for ``df``. Join keys are compared with null-safe equality.
    """
    if counts is None:
        counts = df.groupBy(*keys).count()
    salt_col = f"_salt_{uuid4().hex}"
    n_salts_col = f"_n_salts_{uuid4().hex}"
    required_salts = F.least(
        F.ceil(F.col("count") / MIN_ROWS_PER_SALT),
        F.lit(4 * default_num_partitions(df.sparkSession)),
    )
    hot_keys = (
        counts.filter(F.col("count") > MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(hot_keys.select(*keys, required_salts.alias(n_salts_col)))

    def with_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on(join_side, hot_keys, keys, how="left")
            .withColumn(salt_col, salt)
            .drop(n_salts_col)
        )

    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_df = with_salt(df, F.pmod(F.xxhash64(*salt_by), n_salts))
    replicated_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_on(salted_df, replicated_lookup, keys, [salt_col], how).drop(salt_col)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to rows whose ``key`` may be in ``keys_df``, without shuffling it, ahead of a shuffle join.

    The keys are broadcast as a fixed-size bitmap (a single-hash Bloom filter), so false positives increase as it fills.
    """
    bucket_col = f"_cell_{uuid4().hex}"
    bits_col = f"_bits_{uuid4().hex}"
    key_hash = F.xxhash64(key)
    bucket = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_BITMAP_SIZE))
    key_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(bucket.alias(bucket_col)).agg(
        F.bit_or(key_bit).alias(bits_col)
    )
    return df.join(
        F.broadcast(bitmap),
        (bucket == F.col(bucket_col)) & (key_bit.bitwiseAND(F.col(bits_col)) != 0),
        "left_semi",
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is small enough, and a shuffle join otherwise. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else disable_broadcast(df)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates exploded data at its pre-explode size and might otherwise broadcast it."""
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out such as an explode.

    The explicit partition count stops AQE from coalescing the partitions while they are still small.
    """
    return df.repartition(default_num_partitions(df.sparkSession), *keys)

"""Sort-based exact deduplication using only DataFrame functions.

1. Range-partition the normalized texts, using sampled boundaries to balance row counts.
2. Sort each range by the full normalized bytes with Spark's external sort, so duplicates are adjacent.
3. Compare each text in full with the previous one. The first row in a run of duplicates has the ID to keep.
4. Merge runs split across range boundaries by comparing the full content of their first rows.

A range boundary consists of a text's leading bytes, with ties broken by the hash of the full text and then by the row
ID. Its size is independent of text length, and it can fall inside a large duplicate group, spreading that group across
several ranges. Hashes are only used to assign ranges, never to decide that two texts are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.text import ascii_lower
from gridloom.operators.joins import broadcast_if_small
from gridloom.session import default_num_partitions
from gridloom.sources.scratch import materialize

KEY_PREFIX_BYTES = 24
SAMPLES_PER_RANGE = 50
MAX_SAMPLES = 1_000_000
ID_ORDERS = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def group_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts of any length are duplicates if they are identical after lowercasing A-Z, with null treated as empty.
    Exactly one row per group is marked ``kept``: the one with the ``"smallest"`` or ``"largest"`` ID. Null IDs sort
    last, and identical rows are each counted and returned. Other columns are ignored, and empty input produces an
    empty result.
    """
    df = docs.select(
        F.col(id_col).alias("id"), _normalize_text(F.col(text_col)).alias("content")
    )
    groups = _group_by_content(df, F.col("content"), keep)
    return groups.select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`group_exact_duplicates` keeps, preserving all columns regardless of their names.

    Full rows are carried through the sort, so the corpus is shuffled only once.
    """
    df = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    groups = _group_by_content(
        df, _normalize_text(F.col("row")[text_col]), keep, carry=("row",)
    )
    return groups.filter("kept").select("row.*")


def _normalize_text(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit(""))).cast("binary")


def _group_by_content(
    df: DataFrame, content: Column, keep: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Group ``df`` by ``content``. Columns in ``carry`` retain their values only on rows that may be kept."""
    if keep not in ID_ORDERS:
        raise ValueError(f"keep must be one of {sorted(ID_ORDERS)}")
    id_order = ID_ORDERS[keep]("id")
    boundaries = _sample_range_boundaries(df, content)
    runs = materialize(
        _find_duplicate_runs(
            _partition_by_range(df, content, boundaries), id_order, carry
        ),
        "content-runs",
    )
    merged_runs = broadcast_if_small(
        _merge_boundary_runs(runs, id_order), 2 * len(boundaries)
    )
    return runs.join(merged_runs, ["range", "run"], "left").withColumns(
        {
            "keep_id": F.coalesce("group_leader", "run_leader"),
            "group_size": F.coalesce("group_size", "run_size"),
            "kept": F.col("leads") & F.coalesce("is_first_run", F.lit(True)),
        }
    )


def _with_sort_keys(df: DataFrame, content: Column) -> DataFrame:
    """Add hexadecimal sort keys: ``text_key``, shared by duplicates, and ``row_key``, which appends the ID's hash."""
    prefix = F.rpad(
        F.hex(F.substring("content", 1, KEY_PREFIX_BYTES)), 2 * KEY_PREFIX_BYTES, "0"
    )
    return (
        df.withColumn("content", content)
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("text_key", F.concat(prefix, "text_sha256"))
        .withColumn("row_key", F.concat("text_key", F.hex(F.xxhash64("id"))))
    )


def _sample_range_boundaries(df: DataFrame, content: Column) -> list[str]:
    """Sample row keys that split ``df`` into about one range per shuffle partition. They don't affect the result."""
    n_ranges = default_num_partitions(df.sparkSession)
    fraction = min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES) / max(df.count(), 1)
    sample = _with_sort_keys(df.sample(min(fraction, 1.0), seed=0), content).select(
        "row_key"
    )
    keys = sorted(key for (key,) in sample.collect())
    return (
        sorted({keys[len(keys) * k // n_ranges] for k in range(1, n_ranges)})
        if keys
        else []
    )


def _partition_by_range(
    df: DataFrame, content: Column, boundaries: list[str]
) -> DataFrame:
    """Range-partition ``df`` and set ``is_cut`` on rows whose duplicate group may span a range boundary."""
    lower_bounds = F.split(F.lit(",".join(["", *boundaries])), ",")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))]
    )
    binary_search = F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(lower_bounds, idx + step) <= F.col("row_key"), idx + step
        ).otherwise(idx),
    )
    range_bounds = F.array(
        *(F.get(lower_bounds, F.col("range") + offset) for offset in (0, 1))
    )
    is_on_boundary = F.exists(
        range_bounds, lambda bound: bound.startswith(F.col("text_key"))
    )
    return (
        _with_sort_keys(df, content)
        .withColumn("range", binary_search)
        .select(*df.columns, "text_sha256", "range", is_on_boundary.alias("is_cut"))
        .repartitionById(len(boundaries) + 1, "range")
        .withColumn("content", content)
    )


def _find_duplicate_runs(
    partitioned_df: DataFrame, id_order: Column, carry: tuple[str, ...]
) -> DataFrame:
    """Sort each range and label its runs of duplicates. Only the first row of a boundary run retains ``content``."""
    content_window = Window.partitionBy("range").orderBy("content", id_order)
    ranked_df = partitioned_df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "leads": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
        }
    )
    is_run_start = F.col("leads")
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranked_df.withColumn(
            "content", F.when(is_run_start & F.col("is_cut"), F.col("content"))
        )
        .withColumns({name: F.when(is_run_start, F.col(name)) for name in carry})
        .withColumn(
            "first",
            F.last(
                F.when(is_run_start, F.struct("place", "id")), ignorenulls=True
            ).over(running_window),
        )
        .withColumns({"run": F.col("first.place"), "run_leader": F.col("first.id")})
        .withColumn("run_size", F.count("*").over(Window.partitionBy("range", "run")))
        .drop("first", "place", "is_cut")
    )


def _merge_boundary_runs(runs: DataFrame, id_order: Column) -> DataFrame:
    """Compute the ID to keep and the total group size for the runs on either side of each range boundary."""
    group_window = Window.partitionBy("content")
    ordered_window = group_window.orderBy(id_order, "range")
    return runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        F.first("id").over(ordered_window).alias("group_leader"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (F.row_number().over(ordered_window) == 1).alias("is_first_run"),
    )

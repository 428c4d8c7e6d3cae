"""Point-in-time filtering of web captures against blocklists and allowlists, using only DataFrame functions.

A list is a changelog of entries ``(list_name, pattern, action, effective_at)``, optionally with ``expires_at``. The
action is ``block``, ``allow`` or ``remove``. A pattern is a host, which also matches its subdomains, optionally
followed by a path prefix. Entries are converted to validity intervals, and an as-of join finds the intervals active at
each capture's fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.times import time_bucket
from gridloom.llm.columns import temp_column_name, with_struct_fields
from gridloom.operators.joins import join_salted, union_all
from gridloom.operators.ordered import TIME_SLICE_US, with_preceding_aggregates
from gridloom.sources.scratch import materialize

# In ascending precedence, to break ties between entries with the same list, pattern and effective time.
ACTIONS = ("remove", "allow", "block")
# Key of an entry's history: validity intervals for the same list and pattern never overlap.
LIST_ENTRY_KEYS = ("list_name", "pattern")

URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?(\[[^\]]*\]|[^/:?#\\\s]*)(?::\d*)?([^?#]*)"
IP_ADDRESS_PATTERN = r"^(\[.*|[\d.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``(list_name, pattern, action, valid_from, valid_to)`` for each interval in which a pattern is listed.

    An interval runs from an entry's effective time up to, but not including, its expiry or the list's next entry for
    that pattern; ``valid_to`` is null if there is neither. Simultaneous entries are resolved by action (``block`` over
    ``allow`` over ``remove``), then by latest expiry. Entries without a host, an effective time or a known action are
    ignored, duplicates count once, and null is a valid list name.
    """
    labels, segments = _split_url(F.col("pattern"))
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    changes = entries.select(
        "list_name",
        _build_url_pattern(labels, segments).alias("pattern"),
        "action",
        F.col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        expiry.cast("timestamp_ntz").alias("expires_at"),
        F.size(labels).alias("n_labels"),
    ).filter(
        (F.col("n_labels") > 0)
        & F.col("valid_from").isNotNull()
        & F.col("action").isin(*ACTIONS)
    )
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    top_entry = F.max(
        F.struct(precedence, F.isnull("expires_at"), "expires_at", "action")
    )
    changes = changes.groupBy(*LIST_ENTRY_KEYS, "valid_from").agg(
        top_entry.alias("entry")
    )

    # In descending time order, the minimum valid_from over the preceding rows is the start of the next entry.
    time_slice = time_bucket(F.col("valid_from"), TIME_SLICE_US)
    next_entry = {"replaced_at": (F.min, F.col("valid_from"))}
    periods = with_preceding_aggregates(
        changes,
        LIST_ENTRY_KEYS,
        [F.desc("valid_from")],
        -time_slice,
        next_entry,
        n_levels=2,
    )
    valid_to = F.least("replaced_at", "entry.expires_at").alias("valid_to")
    intervals = periods.select(*LIST_ENTRY_KEYS, "entry.action", "valid_from", valid_to)
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add the list verdict as of fetch time to ``captures``, replacing existing columns with the same names.

    ``n_active`` counts the intervals from :func:`build_validity_intervals` that match the capture's URL and time. The
    longest host takes precedence, then the longest path, then ``allow``, then the latest ``valid_from``, then the last
    list by name. The selected interval's ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` are
    added (null if nothing matches), and ``blocked`` indicates whether its action is ``block``.

    Matching ignores scheme, user info, port, query, fragment, percent-encoding and host case. A capture without a host
    or a fetch time matches nothing. All input rows are preserved, including duplicates. An empty list blocks nothing.
    """
    df, verdict_col = _with_verdict(captures, entries, url_col, time_col)
    df = with_struct_fields(df, F.col(verdict_col)).drop(verdict_col)
    return df.withColumns(
        {
            "n_active": F.nvl("n_active", F.lit(0)),
            "blocked": F.col("action").eqNullSafe("block"),
        }
    )


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Return the rows that :func:`classify_captures` doesn't mark as blocked, with all columns unchanged."""
    df, verdict_col = _with_verdict(captures, entries, url_col, time_col)
    return df.filter(~F.col(verdict_col)["action"].eqNullSafe("block")).drop(
        verdict_col
    )


def _with_verdict(
    captures: DataFrame, entries: DataFrame, url_col: str, time_col: str
) -> tuple[DataFrame, str]:
    """Return ``captures`` with the highest-precedence matching interval as a struct column, and that column's name."""
    fetch = F.struct(
        F.col(url_col).alias("url"), F.col(time_col).cast("timestamp_ntz").alias("at")
    )
    fetches = materialize(captures.groupBy(fetch.alias("fetch")).count(), "fetches")
    active = _join_active_intervals(
        fetches, materialize(build_validity_intervals(entries), "list-intervals")
    )

    interval_cols = [*LIST_ENTRY_KEYS, "action", "valid_from", "valid_to"]
    precedence = F.struct(
        "n_labels", "n_segments", F.col("action") == "allow", "valid_from", "list_name"
    )
    best_match = F.max_by(F.struct(*interval_cols), precedence).withField(
        "n_active", F.count("*")
    )
    key_col = temp_column_name()
    verdict_col = temp_column_name()
    verdicts = active.groupBy("fetch").agg(best_match).toDF(key_col, verdict_col)
    salt_by = [
        f"`{name}`"
        for name, dtype in captures.dtypes
        if dtype in ("bigint", "int", "string")
    ]
    joined = join_salted(
        captures.withColumn(key_col, fetch),
        verdicts,
        [key_col],
        salt_by,
        "left",
        fetches.toDF(key_col, "count"),
    )
    return joined.drop(key_col), verdict_col


def _join_active_intervals(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every interval that matches its URL and is active at its fetch time.

    Each URL is exploded into its candidate patterns to allow an equi-join. A pattern is looked up once per timestamp,
    regardless of how many URLs were fetched then, and the joins are salted to handle skewed patterns and timestamps.
    """
    max_sizes = intervals.agg(
        *(F.nvl(F.max(F.size(part)), F.lit(0)) for part in _split_url(F.col("pattern")))
    ).first()
    probes = _explode_lookup_keys(fetches, *max_sizes)
    key_counts = materialize(probes.groupBy("pattern", "at").count(), "pattern-moments")
    lookups = join_salted(
        key_counts.drop("count"),
        intervals.select(*LIST_ENTRY_KEYS).distinct(),
        ["pattern"],
        ["at"],
    )
    active = _as_of_join(materialize(lookups, "list-lookups"), intervals)
    return join_salted(probes, active, ["pattern", "at"], ["fetch"], counts=key_counts)


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each ``(list_name, pattern, at)`` to the latest interval starting at or before ``at``, if still active.

    Lookups and intervals are unioned and sorted into one timeline, partitioned by time bucket. This avoids comparing
    each lookup with its pattern's full history, so the cost scales with the sum of the input sizes.
    """
    interval = F.struct("valid_from", "valid_to", "action").alias("interval")
    timeline = union_all(
        [
            lookups,
            intervals.select(
                *LIST_ENTRY_KEYS, F.col("valid_from").alias("at"), interval
            ),
        ]
    )
    is_lookup = F.isnull("interval")
    time_slice = time_bucket(F.col("at"), TIME_SLICE_US)
    latest = {"latest": (F.max, F.col("interval"))}
    return (
        with_preceding_aggregates(
            timeline, LIST_ENTRY_KEYS, ["at", is_lookup], time_slice, latest, n_levels=2
        )
        .filter(
            is_lookup
            & F.expr(
                "latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
            )
        )
        .select(*LIST_ENTRY_KEYS, "at", "latest.*")
    )


def _explode_lookup_keys(
    fetches: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each fetch into one row per combination of domain suffix and path prefix, up to the given lengths."""
    labels, segments = _split_url(F.col("fetch.url"))
    url_parts = fetches.filter("fetch.at IS NOT NULL").select(
        "fetch",
        F.reverse(F.slice(F.reverse(labels), 1, max_labels)).alias("labels"),
        F.slice(segments, 1, max_segments).alias("segments"),
    )
    domain = F.slice("labels", -F.col("n_labels"), "n_labels")
    path = F.slice("segments", 1, "n_segments")
    return (
        url_parts.withColumn(
            "n_labels", F.explode(F.transform("labels", lambda _, index: index + 1))
        )
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size("segments"))))
        .select(
            "fetch",
            "fetch.at",
            "n_labels",
            "n_segments",
            _build_url_pattern(domain, path).alias("pattern"),
        )
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into normalized host labels and path segments. An IP address is treated as a single label."""
    host, path = (
        _url_decode(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group))
        for group in (1, 2)
    )
    host = F.btrim(F.lower(host), F.lit("*."))
    labels = F.when(host.rlike(IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.array_remove(F.split(host, r"\."), "")
    )
    segments = F.filter(
        F.split(F.rtrim(path), r"[/\\]"), lambda segment: ~segment.isin("", ".")
    )
    resolved = F.aggregate(
        segments, F.array().cast("array<string>"), _apply_path_segment
    )
    return labels, F.when(F.array_contains(segments, ".."), resolved).otherwise(
        segments
    )


def _apply_path_segment(segments: Column, segment: Column) -> Column:
    """Append ``segment`` to the path, or drop the last segment if ``segment`` is ``..``."""
    parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return F.when(segment == "..", parent).otherwise(F.array_append(segments, segment))


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)

"""Candidate generation for repeated passages: match uncovered words against earlier documents that may contain them.

A passage starts and ends with a shared k-mer, and its first and last ``min_words`` words each reach ``min_identity``.
Shortly after those words it either closes with another shared k-mer or still reaches that identity. A *window* is a
k-mer with bitmaps of the words and closing k-mers that follow it, or that precede it. Windows are joined on the k-mer,
and the bitmaps prune the source windows that fail these conditions. Hash collisions only add false positives.

Bitmaps ignore word order, so all near duplicates pass, even at a k-mer that edits have isolated from the rest.
*Ordered* windows also carry their words encoded as letters, which prune sources where no passage can start there.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.chaining import min_anchor_words, kmer_hashes, window_limits
from gridloom.llm.columns import iter_text_slices
from gridloom.llm.spans import merge_spans
from gridloom.llm.text import binary_array, flatten_bytes, concat_ranges
from gridloom.llm.word_codes import CODE_BYTES
from gridloom.llm.word_order import (
    LETTER_DTYPE,
    ALPHABET_SIZE,
    may_begin,
    may_close,
    may_go_on,
    spelt,
)
from gridloom.operators.joins import (
    MAX_SALTED_KEYS,
    prefilter_by_keys,
    repartition_for_fanout,
    union_all,
)

BITMAP_BITS = 256
BITMAPS = [
    f"{name}_{part}"
    for name in ("near", "far", "closing")
    for part in range(BITMAP_BITS // 64)
]
WINDOWS = ", ".join(f"{name} long" for name in ("key", *BITMAPS))
LETTERS = [
    f"letters_{part}" for part in range(ALPHABET_SIZE * LETTER_DTYPE.itemsize // 8)
]
WINDOWS_IN_ORDER = ", ".join(f"{name} long" for name in ("key", *BITMAPS, *LETTERS))
KEY_FILTER_BITS = 1 << 26
WINDOWS_PER_STEP = 10_000
WINDOWS_PER_TILE = 4096
# Within a task, a tile is compared in square blocks of this size. Tiles with few pairs are compared in a single pass.
SQUARE_SIDE = 256
FEW_PAIRS = 2048
PAIRS_PER_STEP = 4096
# A delta is a byte position in the bitmaps and letters, plus an XOR mask. Position 0 starts the next window.
FEW_CHANGES = 32
CHANGE_BYTES_PER_STEP = 1 << 17
# One byte per word for each flag: covered; uncovered between covered words; starts a k-mer also seen at a smaller id.
WORD_FLAGS = ["is_found", "is_gap", "is_repeat"]

# Row indices of query windows and of the source windows paired with them.
IndexPairs = tuple[np.ndarray, np.ndarray]


class WindowExtents(NamedTuple):
    """Lengths in words of a window's k-mer and two word bitmaps. Closing k-mers end from ``shortest`` to ``far``."""

    k: int
    shortest: int
    near: int
    far: int
    in_order: bool = False


def open_stretches(stretches: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the later segments not fully covered by passages, with their overlapping spans in ``found``."""
    covered = passages.groupBy("id").agg(
        merge_spans(F.collect_list(F.struct("start", "end"))).alias("found")
    )
    overlaps = F.filter(
        "found",
        lambda span: (span["start"] < F.col("end")) & (F.col("start") < span["end"]),
    )
    later = stretches.filter("is_later").drop("found").join(covered, "id", "left")
    return later.withColumn("found", F.coalesce(overlaps, F.array())).filter(
        ~_is_within_spans("found")
    )


def source_stretches(stretches: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the candidate source segments, excluding those contained in an exact copy of earlier text."""
    copies = (
        passages.filter("identity = 1")
        .groupBy("id")
        .agg(F.expr("collect_list(struct(start, end)) AS copied"))
    )
    sources = stretches.filter("NOT is_later").join(copies, "id", "left")
    return sources.filter(F.isnull("copied") | ~_is_within_spans("copied")).drop(
        "copied"
    )


def with_segment_words(stretches: DataFrame, encoded_docs: DataFrame) -> DataFrame:
    """Add each segment's ``words``. A document's text is shuffled once, regardless of how many segments it has."""
    fields = [name for name in stretches.columns if name != "id"]
    grouped = stretches.groupBy("id").agg(
        F.collect_list(F.struct(*fields)).alias("stretches")
    )
    words_expr = f"substring(words, s.start * {CODE_BYTES} + 1, (s.end - s.start) * {CODE_BYTES}) AS words"
    rows_expr = f"transform(stretches, s -> struct({', '.join(f's.{name}' for name in fields)}, {words_expr}))"
    return (
        prefilter_by_keys(encoded_docs, stretches, "id")
        .join(grouped, "id")
        .selectExpr("id", f"inline({rows_expr})")
    )


def open_windows(
    stretches: DataFrame, min_words: int, min_identity: float, in_order: bool
) -> DataFrame:
    """Build query windows over :func:`open_stretches` that have an uncovered k-mer or bridge uncovered words.

    K-mers that don't occur at a smaller id cannot match and are skipped. Identical windows share a ``window`` hash
    across documents, and windows that differ only in word order share a ``bag`` hash. An ordered window is flagged
    ``is_inner`` if its uncovered words lie between covered ones, since a passage may simply pass through it.
    """
    k, (far, _) = min_anchor_words(min_words, min_identity), window_limits(
        min_words, min_identity
    )
    build_windows = partial(
        _uncovered_window_batches, WindowExtents(k, min_words, min_words, far, in_order)
    )
    ddl = f"{WINDOWS_IN_ORDER}, is_inner boolean" if in_order else WINDOWS
    windows = _map_to_windows(stretches, build_windows, ddl).withColumn(
        "bag", F.xxhash64("key", *BITMAPS)
    )
    return windows.withColumn(
        "window", F.xxhash64("bag", *LETTERS, "is_inner") if in_order else F.col("bag")
    )


def build_source_windows(
    sources: DataFrame,
    query_windows: DataFrame,
    min_words: int,
    min_identity: float,
    first_only: bool,
) -> DataFrame:
    """Build the windows of ``(id, words)`` rows whose key is in ``query_windows``, plus a few false positives.

    The windows are ordered if the query windows are. They are many times larger than their segments, so recomputing
    them is cheaper than caching. With ``first_only``, duplicate windows from later documents may be dropped. Each row
    delta-encodes further windows in ``changes``. K-mers followed by too few words to source a passage are skipped.
    """
    bit = F.pmod("key", F.lit(KEY_FILTER_BITS))
    cells = query_windows.select(
        F.shiftright(bit, 6).alias("cell"), (bit % 64).cast("int").alias("bit")
    )
    cells = (
        cells.groupBy("cell")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .toArrow()
    )
    key_filter = np.zeros(KEY_FILTER_BITS // 64, np.int64)
    key_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    near, _ = window_limits(min_words, min_identity)
    far, _ = window_limits(near, min_identity)
    in_order = "is_inner" in query_windows.columns
    reach = WindowExtents(
        min_anchor_words(min_words, min_identity),
        int(min_identity * min_words),
        near,
        far,
        in_order,
    )
    build_windows = partial(
        _window_batches, reach, partial(_select_by_key_filter, key_filter), first_only
    )
    ddl = f"{WINDOWS_IN_ORDER if in_order else WINDOWS}, changes binary"
    source_windows = _map_to_windows(
        sources, lambda batches: map(_delta_encode_windows, build_windows(batches)), ddl
    )
    return source_windows.withColumnRenamed("id", "source_id")


def meetings(
    windows: DataFrame,
    sources: DataFrame,
    min_words: int,
    min_identity: float,
    first_only: bool = False,
) -> DataFrame:
    """Return ``(window, source_id)`` candidates that share a k-mer and enough words, in order for ordered windows.

    Identical windows are deduplicated and compared with the sources that precede their largest document id. To handle
    skew, both sides of a hot k-mer are salted into buckets, and each pair of buckets forms a separate *tile*. With
    ``first_only``, a window stops at the smallest matching source id, so each tile emits at most one row for it.
    """
    counts = windows.groupBy("key").agg(
        F.ceil(F.count_distinct("window") / WINDOWS_PER_TILE).alias("n_parts")
    )
    hot_keys = F.broadcast(
        counts.filter("n_parts > 1")
        .orderBy(F.desc("n_parts"), "key")
        .limit(MAX_SALTED_KEYS)
    )
    n_buckets = F.coalesce("n_parts", F.lit(1))

    def salt_and_replicate(
        df: DataFrame, hash_col: str, own: str, other: str
    ) -> DataFrame:
        salted = df.join(hot_keys, "key", "left").withColumn(
            own, F.pmod(F.xxhash64(hash_col), n_buckets)
        )
        return salted.withColumn(other, F.explode(F.sequence(F.lit(0), n_buckets - 1)))

    payload_cols = [
        name for name in (*BITMAPS, *LETTERS, "is_inner") if name in windows.columns
    ]
    queries = windows.groupBy("window", "key", *payload_cols).agg(
        F.max("id").alias("id")
    )
    source_df = sources.withColumnRenamed("source_id", "id")
    combined = union_all(
        [
            salt_and_replicate(queries, "window", "row", "column"),
            salt_and_replicate(source_df, "id", "column", "row"),
        ]
    )
    tile = F.col("row") * n_buckets + F.col("column")
    deltas = (
        F.coalesce("changes", F.lit(b""))
        if "changes" in sources.columns
        else F.lit(b"")
    )
    combined = combined.select(
        "key",
        tile.alias("tile"),
        "window",
        "id",
        *payload_cols,
        deltas.alias("changes"),
    )
    tiles = repartition_for_fanout(combined, "key", "tile").sortWithinPartitions(
        "key", "tile", F.isnull("window"), "id"
    )
    schema = f"window long, source_id {windows.schema['id'].dataType.simpleString()}"
    return tiles.mapInArrow(
        partial(_match_window_batches, min_words, min_identity, first_only), schema
    )


def _is_within_spans(spans: str) -> Column:
    return F.exists(
        spans,
        lambda span: (span["start"] <= F.col("start")) & (F.col("end") <= span["end"]),
    )


def _match_window_batches(
    min_words: int,
    min_identity: float,
    first_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's query windows, which sort first, then stream its sources (null ``window``) in id order."""
    buffered = []
    for chunk in (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["changes"], CHANGE_BYTES_PER_STEP)
    ):
        rows = pa.concat_batches(
            [
                *buffered,
                _delta_decode_windows(
                    chunk.append_column("holder", pa.array(np.arange(len(chunk))))
                ),
            ]
        )
        keys, tiles, encoded_idx = (
            rows[name].to_numpy() for name in ("key", "tile", "holder")
        )
        tile_starts = np.flatnonzero(
            np.r_[True, (keys[1:] != keys[:-1]) | (tiles[1:] != tiles[:-1])]
        )
        is_pending = rows["window"].is_valid().to_numpy(False, writable=True)
        n_queries = np.add.reduceat(is_pending, tile_starts, dtype=np.int64)
        n_sources = np.diff(tile_starts, append=len(rows)) - n_queries
        ranks = pc.index_in(rows["id"], rows["id"].unique().sort()).to_numpy()
        bitmaps = (
            np.stack([rows[name].to_numpy() for name in BITMAPS])
            .view(np.uint64)
            .reshape(3, -1, len(rows))
        )
        pairs = _iter_tile_pairs(tile_starts, n_queries, n_sources, ranks, is_pending)
        candidates = (
            _filter_by_word_overlap(*block, ranks, bitmaps, min_words, min_identity)
            for block in pairs
        )
        if "is_inner" in rows.column_names:
            candidates = _filter_by_word_order(
                candidates, rows, bitmaps[1], min_words, min_identity
            )
        for own, source in candidates:
            if first_only:
                new = np.unique(own, return_index=True)[1]
                new = new[is_pending[own[new]]]
                is_pending[own] = False
            else:
                new = (np.diff(own, prepend=-1) != 0) | (
                    np.diff(encoded_idx[source], prepend=-1) != 0
                )
            own, source = own[new], source[new]
            if len(own):
                yield pa.record_batch(
                    {
                        "window": rows["window"].take(own),
                        "source_id": rows["id"].take(source),
                    }
                )
        buffered = [rows.slice(tile_starts[-1]).filter(is_pending[tile_starts[-1] :])]


def _iter_tile_pairs(
    tile_starts: np.ndarray,
    n_queries: np.ndarray,
    n_sources: np.ndarray,
    ranks: np.ndarray,
    is_pending: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross product of each tile's query and source rows as pairs of broadcastable index arrays.

    In a large tile, each block of sources is paired only with windows from later documents that are still pending.
    """
    splits = tile_starts + n_queries
    is_small = n_queries * n_sources <= FEW_PAIRS
    start, split, n, m = (
        values[is_small] for values in (tile_starts, splits, n_queries, n_sources)
    )
    yield np.repeat(concat_ranges(start, n), np.repeat(m, n)), concat_ranges(
        np.repeat(split, n), np.repeat(m, n)
    )
    for start, split, end in zip(
        tile_starts[~is_small], splits[~is_small], (splits + n_sources)[~is_small]
    ):
        for y in range(split, end, SQUARE_SIDE):
            pending = start + np.flatnonzero(
                is_pending[start:split] & (ranks[start:split] > ranks[y])
            )
            for x in range(0, len(pending), SQUARE_SIDE):
                yield pending[x : x + SQUARE_SIDE, None], np.arange(
                    y, min(y + SQUARE_SIDE, end)
                )


def _filter_by_word_overlap(
    own: np.ndarray,
    source: np.ndarray,
    ranks: np.ndarray,
    bitmaps: np.ndarray,
    min_words: int,
    min_identity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs of query row (``own``) and earlier source row that pass the bitmap checks."""
    near, far, closing = bitmaps
    pair_idx = np.flatnonzero(
        _has_enough_overlap(near, own, source, min_words, min_identity)
    )
    own, source = (
        own.ravel()[pair_idx // len(source) if own.ndim > 1 else pair_idx],
        source[pair_idx % len(source)],
    )
    is_earlier = ranks[source] < ranks[own]
    own, source = own[is_earlier], source[is_earlier]
    if not len(own):
        return own, source
    intersects = [part[own] & part[source] != 0 for part in closing]
    passes = (intersects[0] | intersects[1]) & (intersects[2] | intersects[3])
    passes |= _has_enough_overlap(
        far, own, source, window_limits(min_words, min_identity)[0], min_identity
    )
    return own[passes], source[passes]


def _has_enough_overlap(
    bitmap: np.ndarray, own: np.ndarray, source: np.ndarray, n_words: int, share: float
) -> np.ndarray:
    n_missing = sum(
        (np.bitwise_count(part[own] & ~part[source]) for part in bitmap), np.uint16(0)
    )
    return n_missing <= window_limits(n_words, share)[1]


def _filter_by_word_order(
    candidates: Iterable[IndexPairs],
    rows: pa.RecordBatch,
    far: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[IndexPairs]:
    """Keep the pairs that pass the word order checks. Non-inner windows must also be able to start a passage."""
    letters = np.column_stack([rows[name] for name in LETTERS]).view(LETTER_DTYPE)
    is_inner = rows["is_inner"].fill_null(False).to_numpy(False)

    def evaluate(
        predicate: Callable, own: np.ndarray, source: np.ndarray
    ) -> np.ndarray:
        return predicate(
            letters[own].T.copy(), letters[source].T.copy(), min_words, min_identity
        )

    for own, source in _rebatch_pairs(candidates):
        passes = evaluate(may_close, own, source)
        recheck = ~passes & _has_enough_overlap(
            far, own, source, window_limits(min_words, min_identity)[0], min_identity
        )
        passes[recheck] = evaluate(may_go_on, own[recheck], source[recheck])
        check_start = passes & ~is_inner[own]
        passes[check_start] = evaluate(may_begin, own[check_start], source[check_start])
        yield own[passes], source[passes]


def _rebatch_pairs(candidates: Iterable[IndexPairs]) -> Iterator[IndexPairs]:
    """Regroup pairs into batches of up to ``PAIRS_PER_STEP``, preserving order."""
    buffer = np.empty((2, 0), np.int64)
    for pairs in candidates:
        buffer = np.hstack([buffer, pairs])
        while buffer.shape[1] >= PAIRS_PER_STEP:
            yield tuple(buffer[:, :PAIRS_PER_STEP])
            buffer = buffer[:, PAIRS_PER_STEP:]
    yield tuple(buffer)


def _uncovered_window_batches(
    reach: WindowExtents, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build query windows in a single UDF, since each chained UDF in a task would need its own Python worker."""
    for segments in _segment_batches(batches):
        for is_inner in (False, True):
            for windows in _window_batches(
                reach,
                partial(_select_uncovered_windows, reach, is_inner),
                False,
                [segments],
            ):
                flags = pa.repeat(is_inner, len(windows))
                yield (
                    windows.append_column("is_inner", flags)
                    if reach.in_order
                    else windows
                )


def _select_uncovered_windows(
    reach: WindowExtents,
    is_inner: bool,
    keys: np.ndarray,
    n_left: np.ndarray,
    stretches: pa.RecordBatch,
    step: int,
) -> np.ndarray:
    k, n_words = reach.k, reach.near
    is_covered, is_gap, is_repeat = (
        flatten_bytes(stretches[name])[0].view(bool)[::step] for name in WORD_FLAGS
    )
    starts = np.flatnonzero(n_left >= n_words)
    n_uncovered = np.r_[0, np.cumsum(~is_covered)]
    n_gaps = np.r_[0, np.cumsum(is_gap)]
    starts = starts[is_repeat[starts if step > 0 else starts + k - 1]]
    starts = starts[
        (n_uncovered[starts + k] > n_uncovered[starts])
        | (
            (n_uncovered[starts + n_words] > n_uncovered[starts])
            & is_covered[starts + n_words - 1]
        )
    ]
    return starts[(n_gaps[starts + n_words] > n_gaps[starts]) == is_inner]


def _select_by_key_filter(
    key_filter: np.ndarray,
    keys: np.ndarray,
    n_left: np.ndarray,
    stretches: pa.RecordBatch,
    step: int,
) -> np.ndarray:
    return np.flatnonzero(
        key_filter[(keys & (KEY_FILTER_BITS - 1)) >> 6] >> (keys & 63) & 1
    )


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with each segment's ``id``, ``words`` and ``WORD_FLAGS``."""
    for segments in (
        batch[part] for batch in batches for part in iter_text_slices(batch["words"])
    ):
        flags = []
        lengths = pc.binary_length(segments["words"]).to_numpy() // CODE_BYTES
        for n_words, segment in zip(
            lengths, segments.select(["start", "found", "is_repeat"]).to_pylist()
        ):
            is_covered = np.zeros(n_words, bool)
            for span in segment["found"]:
                is_covered[
                    max(span["start"] - segment["start"], 0) : span["end"]
                    - segment["start"]
                ] = True
            is_gap = (
                ~is_covered
                & np.logical_or.accumulate(is_covered)
                & np.logical_or.accumulate(is_covered[::-1])[::-1]
            )
            flags.append(
                (is_covered.tobytes(), is_gap.tobytes(), segment["is_repeat"][:n_words])
            )
        columns = [segments["id"], segments["words"], *map(pa.array, zip(*flags))]
        yield pa.record_batch(columns, ["id", "words", *WORD_FLAGS])


def _delta_encode_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse each run of similar windows into its first row, storing the rest as XOR deltas in ``changes``.

    A self-overlapping k-mer produces a window at every word, and consecutive windows differ in only a few bits.
    """
    bitmaps = np.column_stack(
        [windows[name] for name in _delta_encodable_columns(windows)]
    ).view(np.uint8)
    masks = bitmaps[1:] ^ bitmaps[:-1]
    counts = np.count_nonzero(masks, axis=1)
    same_key, same_id = (
        pc.equal(windows[name][1:], windows[name][:-1]).to_numpy(False)
        for name in ("key", "id")
    )
    is_delta = same_key & same_id & (counts > 0) & (counts <= FEW_CHANGES)
    masks = np.insert(masks[is_delta], 0, 1, axis=1).ravel()
    offsets = np.r_[0, np.cumsum((counts + 1) * is_delta)]
    positions = np.flatnonzero(masks != 0)
    base_rows = np.flatnonzero(np.r_[True, ~is_delta])
    deltas = np.column_stack(
        [(positions % (bitmaps.shape[1] + 1)).astype(np.uint8), masks[positions]]
    )
    deltas = binary_array(
        deltas.tobytes(), 2 * np.append(offsets[base_rows], offsets[-1])
    )
    return windows.take(base_rows).append_column("changes", deltas.cast(pa.binary()))


def _delta_decode_windows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Expand the output of :func:`_delta_encode_windows` back to one row per window."""
    data, offsets = flatten_bytes(rows["changes"])
    (positions, values), offsets, row_idx = (
        data.reshape(-1, 2).T,
        offsets // 2,
        np.arange(len(rows)),
    )
    n_markers = np.r_[0, np.cumsum(positions == 0)]
    names = _delta_encodable_columns(rows)
    counts = np.diff(n_markers[offsets]) + 1
    masks = np.zeros((counts.sum(), 8 * len(names) + 1), np.uint8)
    masks[n_markers[1:] + np.repeat(row_idx, np.diff(offsets)), positions] = values
    windows = rows.drop_columns([*names, "changes"]).take(np.repeat(row_idx, counts))
    base_rows = counts.cumsum() - counts
    for name, prefix_xor in zip(
        names, np.bitwise_xor.accumulate(masks[:, 1:].copy().view(np.int64)).T
    ):
        windows = windows.append_column(
            name,
            pa.array(
                np.repeat(prefix_xor[base_rows] ^ rows[name], counts) ^ prefix_xor
            ),
        )
    return windows


def _delta_encodable_columns(rows: pa.RecordBatch) -> list[str]:
    return [name for name in (*BITMAPS, *LETTERS) if name in rows.column_names]


def _map_to_windows(
    stretches: DataFrame, build_windows: Callable, ddl: str
) -> DataFrame:
    schema = StructType([stretches.schema["id"], *StructType.fromDDL(ddl)])
    return stretches.mapInArrow(build_windows, schema)


def _window_batches(
    reach: WindowExtents,
    choose: Callable,
    first_only: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    names = ["key", *BITMAPS, *(LETTERS if reach.in_order else ())]
    for segments in (
        batch[part] for batch in batches for part in iter_text_slices(batch["words"])
    ):
        for segment_idx, columns in _extract_segment_windows(reach, choose, segments):
            windows = pa.table(
                [
                    segments["id"].take(segment_idx),
                    np.arange(len(segment_idx)),
                    *columns,
                ],
                ["id", "at", *names],
            )
            grouped = windows.group_by(
                names if first_only else ["id", *names], use_threads=False
            )
            distinct = (
                grouped.aggregate([("id", "min"), ("at", "min")])
                .sort_by("at_min")
                .select(["id_min", *names])
            )
            yield from distinct.rename_columns(["id", *names]).to_batches()


def _extract_segment_windows(
    reach: WindowExtents, choose: Callable, stretches: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the segment indices and the key and bitmap columns of selected windows, scanning in both directions."""
    data, offsets = flatten_bytes(stretches["words"])
    bounds = offsets // CODE_BYTES
    segment_idx = np.repeat(np.arange(len(stretches)), np.diff(bounds))
    word_idx = np.arange(len(segment_idx))
    for step, n_left in (
        (1, bounds[segment_idx + 1] - word_idx),
        (-1, (word_idx - bounds[segment_idx] + 1)[::-1]),
    ):
        words = np.pad(data.view(np.uint32)[::step], (0, reach.far))
        keys = kmer_hashes(words, reach.k).view(np.int64) + step
        selected = choose(keys[: len(segment_idx)], n_left, stretches, step)
        selected = selected[n_left[selected] >= max(reach.k, reach.shortest)]
        kmers = (keys >> 32).astype(np.uint16)
        for batch_start in range(0, len(selected), WINDOWS_PER_STEP):
            starts = selected[batch_start : batch_start + WINDOWS_PER_STEP]
            bitmaps = *_build_word_bitmaps(
                reach, words, starts, n_left[starts]
            ), _build_kmer_bitmaps(reach, kmers, starts, n_left[starts])
            letters = (
                [
                    spelt(words, starts, np.minimum(n_left[starts], reach.far)).view(
                        np.int64
                    )
                ]
                if reach.in_order
                else []
            )
            yield segment_idx[::step][starts], np.column_stack(
                [keys[starts], *bitmaps, *letters]
            ).T


def _build_word_bitmaps(
    reach: WindowExtents, words: np.ndarray, starts: np.ndarray, n_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the near and far word bitmaps for each start position. Each occurrence of a word sets its own bit."""
    lengths = np.minimum(np.diff(starts, append=starts[-1] + reach.far), reach.far)
    words = words[concat_ranges(starts, lengths)]
    starts = np.cumsum(lengths) - lengths
    bits = words.astype(np.uint8)
    strides = (words // BITMAP_BITS | 1).astype(np.uint8)
    bit_idx = np.empty((reach.far, len(starts)), np.uint16)
    for offset in range(reach.far):
        # Advance a word's bit by its stride for each earlier occurrence of that word in the window.
        bit_idx[offset] = np.where(
            offset < n_left, bits[offset:].take(starts), np.uint16(BITMAP_BITS)
        )
        bits[offset + 1 :] += strides[offset + 1 :] * (
            words[offset + 1 :] == words[: -offset - 1]
        )
    near = _pack_bitmaps(bit_idx[: reach.near])
    return near, near | _pack_bitmaps(bit_idx[reach.near :])


def _build_kmer_bitmaps(
    reach: WindowExtents, kmers: np.ndarray, starts: np.ndarray, n_left: np.ndarray
) -> np.ndarray:
    """Build the closing k-mer bitmaps. Each k-mer sets one bit in each half of the bitmap."""
    half = BITMAP_BITS // 2
    offsets = np.arange(max(reach.shortest - reach.k, 0), reach.far - reach.k + 1)[
        :, None
    ]
    kmers = kmers.take(starts + offsets)
    in_bounds = offsets + reach.k <= n_left
    bit_idx = kmers & (half - 1), half + (kmers // half & (half - 1))
    return _pack_bitmaps(
        np.vstack(
            [np.where(in_bounds, part, np.uint16(BITMAP_BITS)) for part in bit_idx]
        )
    )


def _pack_bitmaps(bit_idx: np.ndarray) -> np.ndarray:
    """Pack each column of bit indices into a bitmap. ``BITMAP_BITS`` is a sentinel that sets no bit."""
    bits = np.zeros((bit_idx.shape[1], BITMAP_BITS + 64), bool)
    offsets = np.arange(0, bits.size, bits.shape[1])
    for row in bit_idx:
        bits.ravel()[offsets + row] = True
    return np.packbits(bits).view(np.int64).reshape(len(bits), -1)[:, :-1]

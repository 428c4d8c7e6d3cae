"""Find exact and near-duplicate passages across documents using collinear chaining.

1. Seed each document with minimizers (the word k-mer with the lowest hash in each window), so identical text gets
   identical seeds. Join each seed, and the ``min_words`` words starting at it, to its first occurrence. This resolves
   exact duplicates cheaply: a passage in n documents produces n - 1 pairs.
2. Use all k-mers in the corpus to find segments that may contain more passages. Match each k-mer in them that no
   passage covers yet against all earlier documents containing it. Try the first candidate that shares enough of the
   surrounding words. If the k-mer is still uncovered, try the first that has those words in order, then all that do.
3. Re-seed each candidate pair in full, chain its matches in order with a gap penalty, and align the words around each
   chain to find the exact passage boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.buckets import (
    estimate_bucket_count,
    assign_hash_buckets,
    get_local_bucket,
    pack_by_bucket,
    dense_rank_ids,
    unpack_buckets,
)
from gridloom.llm.chaining import align_documents, kmer_hashes
from gridloom.llm.columns import (
    apply_to_rows,
    apply_to_texts,
    sanitize_text,
    iter_text_slices,
    temp_column_name,
)
from gridloom.llm.passage_windows import (
    meetings,
    open_stretches,
    open_windows,
    source_stretches,
    build_source_windows,
    with_segment_words,
)
from gridloom.llm.shared_stretches import shared_stretches
from gridloom.llm.spans import remove_word_spans, merge_spans, total_length
from gridloom.llm.text import WHITESPACE, flatten_bytes
from gridloom.llm.word_codes import CODE_BYTES, coded_texts
from gridloom.operators.joins import (
    join_salted,
    prefilter_by_keys,
    disable_broadcast,
    union_all,
)
from gridloom.session import filled_in
from gridloom.sources.scratch import materialize

PAIR = ["id", "source_id"]
SEEDS = ["id", "key", "start", "end"]
PASSAGES = "array<struct<start: int, end: int, source_start: int, source_end: int, identity: double>>"
# Keep Arrow batches small: they are off-heap, copied several times in the JVM and Python, and their memory is pooled.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


@dataclass(frozen=True)
class PassageSettings:
    """A passage has at least ``min_words`` words, and at least ``min_identity`` of its alignment columns match.

    Every prefix and suffix of a passage must also meet that threshold, so edits at its boundaries are excluded.

    The other settings tune the cheap first pass; later passes recover anything it misses. Its seeds are ``seed_words``
    long and at most ``seed_spacing`` words apart, and a candidate pair's seeds must span ``min_chain_words``.
    """

    min_words: int = 40
    min_identity: float = 0.8
    seed_words: int = 5
    seed_spacing: int = 11
    min_chain_words: int = 16

    def __post_init__(self):
        if (
            not 0 < self.seed_words <= self.min_chain_words <= self.min_words
            or self.seed_spacing < 1
        ):
            raise ValueError(
                "need 0 < seed_words <= min_chain_words <= min_words, and a positive seed_spacing"
            )
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must be above 0 and at most 1")


def find_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find passages that also occur in a document with a smaller id.

    Returns ``(id, start, end, source_id, source_start, source_end, identity)``. Words are split on ASCII whitespace,
    with A to Z lower-cased. Positions are zero-based word offsets, and ends are exclusive. Passages from different
    sources may overlap, but words that already have a source aren't searched again. Repeats within one document are
    ignored.

    Null and short texts have no passages, and long texts are never truncated. Rows with a null id are skipped, rows
    that share an id are treated as copies of one document, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    valid_df = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).where("id IS NOT NULL")
    with filled_in(docs.sparkSession, SMALL_BATCHES):
        return _search_passages(valid_df, settings).withColumnRenamed("id", id_col)


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from each text, keeping first occurrences.

    Returns all rows and adds ``passages`` and ``n_removed_words``, replacing columns of those names. Texts without a
    repeated passage, including null texts, are unchanged.
    """
    join_key = temp_column_name()
    passages_col = temp_column_name()
    passages = find_repeated_passages(
        docs.select(id_col, text_col).toDF("id", "text"), settings, "id"
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct(*passages.columns[1:])))
    per_doc = passages.groupBy(F.col("id").alias(join_key)).agg(
        sorted_passages.alias(passages_col)
    )
    spans = F.coalesce(passages_col, F.array())
    output_cols = {
        text_col: remove_word_spans(F.col(text_col), spans, WHITESPACE),
        "passages": spans,
        "n_removed_words": total_length(merge_spans(spans)),
    }
    return (
        docs.join(per_doc, F.col(id_col) == F.col(join_key), "left")
        .withColumns(output_cols)
        .drop(join_key, passages_col)
    )


def _search_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find and materialize the repeated passages in ``(id, text)`` rows."""
    thresholds = (settings.min_words, settings.min_identity)
    n_buckets = estimate_bucket_count(docs)
    # Run the largest shuffles first, before other intermediate results use disk space.
    segments = materialize(
        shared_stretches(docs, n_buckets, *thresholds), "shared-stretches"
    )
    seen_pairs = materialize(_find_candidate_pairs(docs, n_buckets, settings), "pairs")
    encoded_docs = materialize(
        _encode_candidate_docs(docs, seen_pairs, segments), "coded-texts"
    )
    passages = materialize(_align_pairs(seen_pairs, encoded_docs, settings), "passages")
    required_segments = union_all(
        [open_stretches(segments, passages), source_stretches(segments, passages)]
    )
    required_segments = materialize(required_segments, "needed-stretches")
    if required_segments.where("is_later").isEmpty():
        return passages
    excerpts = materialize(
        with_segment_words(required_segments, encoded_docs), "excerpts"
    )
    # Deduplicate source segments with identical words, keeping the smallest id.
    sources = (
        excerpts.where("NOT is_later").groupBy("words").agg(F.min("id").alias("id"))
    )
    sources = materialize(sources, "source-stretches")
    unresolved = excerpts.where("is_later")
    unmatched_keys = []

    for in_order, first_only in ((False, True), (True, True), (True, False)):
        if in_order:
            unresolved = materialize(
                open_stretches(unresolved, passages), "open-stretches"
            )
        windows = open_windows(unresolved, *thresholds, in_order)
        for keys in unmatched_keys:
            windows = windows.join(keys, keys.columns, "left_anti")
        windows = materialize(windows, "open-windows")
        if windows.isEmpty():
            break
        matches = meetings(
            windows,
            build_source_windows(sources, windows, *thresholds, first_only),
            *thresholds,
            first_only,
        )
        doc_windows = windows.select("id", "bag", "window")
        if first_only:
            matches = materialize(
                matches.groupBy("window").agg(F.min("source_id").alias("source_id")),
                "first-holders",
            )
        pairs = join_salted(doc_windows, matches.distinct(), ["window"], ["id"]).where(
            "source_id < id"
        )
        if first_only:
            pairs = materialize(pairs, "held-windows")
            keys = ["id", "window" if in_order else "bag"]
            # Prune windows with no first match: they have no other matches, and only a new passage creates new windows.
            unresolved = prefilter_by_keys(unresolved, pairs, "id").join(
                pairs.select("id").distinct(), "id", "left_semi"
            )
            unmatched_keys.append(
                prefilter_by_keys(doc_windows.select(keys), pairs, "id").join(
                    pairs, keys, "left_anti"
                )
            )
        pairs = materialize(
            pairs.select(*PAIR).distinct().join(seen_pairs, PAIR, "left_anti"), "pairs"
        )
        seen_pairs = seen_pairs.union(pairs)
        passages = passages.union(
            materialize(_align_pairs(pairs, encoded_docs, settings), "passages")
        )
    return passages


def _find_candidate_pairs(
    docs: DataFrame, n_buckets: int, settings: PassageSettings
) -> DataFrame:
    """Return ``(id, source_id)`` pairs where seeds first seen in the source span ``min_chain_words`` of the document.

    To avoid skew from frequent seeds, each batch emits one representative per seed to the hash buckets. The globally
    smallest id is then routed back to the batch's local bucket, ``origin``, which holds the remaining occurrences.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    seed_schema = f"bucket long, id array<{id_type}>, key array<long>, start array<int>, end array<int>"
    # Sort so that a retried task builds the same batches and routes each seed to the same bucket.
    texts = docs.withColumn("text", sanitize_text("text")).sortWithinPartitions(
        "id", "text"
    )
    seeds = texts.mapInArrow(
        partial(_seed_batches, settings, n_buckets), f"{seed_schema}, origin long"
    )
    repeated = seeds.groupBy("bucket").applyInArrow(
        _find_repeated_seeds, f"{seed_schema}, source_id array<{id_type}>"
    )
    spans = repeated.groupBy("bucket").applyInArrow(
        _aggregate_pair_spans, f"id {id_type}, source_id {id_type}, start int, end int"
    )
    pairs = spans.groupBy(*PAIR).agg((F.max("end") - F.min("start")).alias("reach"))
    return pairs.where(F.col("reach") >= settings.min_chain_words).select(*PAIR)


def _encode_candidate_docs(
    docs: DataFrame, pairs: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return ``(id, words)`` for documents with a candidate pair or a shared segment.

    The prefilter may include false positives. Later steps shuffle only the returned documents.
    """
    candidate_ids = pairs.select(F.explode(F.array(*PAIR)).alias("id")).union(
        segments.select("id")
    )
    return prefilter_by_keys(docs, candidate_ids, "id").select(
        "id", apply_to_texts(coded_texts, "text", "binary").alias("words")
    )


def _align_pairs(
    pairs: DataFrame, encoded_docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Align each pair of documents and return their shared passages."""
    joined_df = pairs
    for join_key, salt_col, words_col in (
        ("source_id", "id", "source"),
        ("id", "source_id", "own"),
    ):
        words = disable_broadcast(
            prefilter_by_keys(encoded_docs.toDF(join_key, words_col), pairs, join_key)
        )
        joined_df = join_salted(
            joined_df,
            words,
            [join_key],
            [salt_col],
            counts=pairs.groupBy(join_key).count(),
        )
    passages = apply_to_rows(
        partial(_align_document_pair, settings), ["own", "source"], PASSAGES
    )
    aligned_df = joined_df.select(*PAIR, F.inline(passages))
    return aligned_df.select(
        "id", "start", "end", "source_id", "source_start", "source_end", "identity"
    ).distinct()


def _align_document_pair(
    settings: PassageSettings, own: bytes, source: bytes
) -> list[tuple]:
    words, source_words = (np.frombuffer(codes, np.uint32) for codes in (own, source))
    return list(
        map(
            tuple,
            align_documents(
                words, source_words, settings.min_words, settings.min_identity
            ),
        )
    )


def _seed_batches(
    settings: PassageSettings, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit representative seeds to hash buckets by key, and seeds repeated within a batch to its local bucket."""
    for batch in filter(len, batches):
        seeds = pa.concat_batches(
            [
                _extract_minimizer_seeds(settings, batch[part])
                for part in iter_text_slices(batch["text"])
            ]
        )
        key_codes = pd.factorize(seeds["key"].to_numpy())[0]
        origin = get_local_bucket(batch["id"])
        is_repeated = np.bincount(key_codes)[key_codes] > 1
        repeated = _aggregate_seed_spans(seeds.filter(is_repeated), ["id", "key"])
        is_first = pc.equal(
            repeated["id"], _min_id_per_key(repeated["id"], repeated["key"])
        )
        representatives = pa.concat_batches(
            [seeds.filter(~is_repeated), repeated.filter(is_first)]
        )
        hash_buckets = assign_hash_buckets(representatives["key"].to_numpy(), n_buckets)
        for seed_batch, buckets in (
            (representatives, hash_buckets),
            (repeated, np.full(len(repeated), origin)),
        ):
            packed = pack_by_bucket(buckets, **dict(zip(SEEDS, seed_batch.columns)))
            yield packed.append_column("origin", pa.array(np.full(len(packed), origin)))


def _find_repeated_seeds(bucket: pa.Table) -> pa.Table:
    """Return seeds that also occur under a smaller id, with the smallest as ``source_id``, bucketed by origin."""
    seeds = unpack_buckets(bucket, *SEEDS)
    seeds = seeds.append_column("source_id", _min_id_per_key(seeds["id"], seeds["key"]))
    repeat_idx = np.flatnonzero(pc.not_equal(seeds["id"], seeds["source_id"]))
    origins = np.repeat(
        bucket["origin"].to_numpy(), pc.list_value_length(bucket["key"])
    )
    return pa.table(
        pack_by_bucket(
            origins[repeat_idx],
            **dict(zip(seeds.column_names, seeds.take(repeat_idx).columns)),
        )
    )


def _aggregate_pair_spans(bucket: pa.Table) -> pa.Table:
    """Return the word span of the seeds for each ``(id, source_id)`` in a batch, using each seed's earliest source."""
    seeds = unpack_buckets(bucket, *SEEDS, "source_id")
    source_ids = _min_id_per_key(seeds["source_id"], seeds["key"])
    return pa.table(
        _aggregate_seed_spans(
            seeds.select(SEEDS).append_column("source_id", source_ids), PAIR
        )
    )


def _min_id_per_key(ids: pa.Array, keys: pa.Array) -> pa.Array:
    """Return, for each row, the smallest id among rows with the same key."""
    (unique_ids, ranks), (key_codes, unique_keys) = dense_rank_ids(ids), pd.factorize(
        keys.to_numpy()
    )
    min_ranks = np.full(len(unique_keys), len(unique_ids), ranks.dtype)
    np.minimum.at(min_ranks, key_codes, ranks)
    return unique_ids.take(min_ranks[key_codes])


def _aggregate_seed_spans(seeds: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    """Group seeds by ``keys`` and return each group's keys, minimum ``start`` and maximum ``end``."""
    spans = (
        pa.table(seeds)
        .group_by(keys, use_threads=False)
        .aggregate([("start", "min"), ("end", "max")])
    )
    columns = [spans[name].combine_chunks() for name in (*keys, "start_min", "end_max")]
    return pa.record_batch(columns, [*keys, "start", "end"])


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first minimum in each sliding window, doubling the window size up to ``width``."""
    offsets = np.zeros(len(values), np.min_scalar_type(width))
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        offsets = offsets[:-shift] + (values[shift:] < values[:-shift]) * (
            offsets[shift:] + shift - offsets[:-shift]
        )
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return offsets


def _extract_minimizer_seeds(
    settings: PassageSettings, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract each window's minimizer, plus a ``min_words``-long seed at the same position if enough words remain."""
    data, offsets = flatten_bytes(coded_texts(docs["text"]))
    bounds = offsets // CODE_BYTES
    doc_idx = np.repeat(np.arange(len(docs)), np.diff(bounds))
    words_left = bounds[doc_idx + 1] - np.arange(len(doc_idx))
    window_words = settings.seed_words + settings.seed_spacing - 1
    codes = np.pad(
        data.view(np.uint32).astype(np.uint64), (0, settings.min_words + window_words)
    )
    weights = np.array(
        [xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(settings.min_words)],
        np.uint64,
    )

    kmers = kmer_hashes(codes, settings.seed_words)
    window_starts = np.flatnonzero(words_left >= window_words)
    minimizer_pos = (
        window_starts + _sliding_argmin(kmers, settings.seed_spacing)[window_starts]
    )
    short_pos = minimizer_pos[np.diff(minimizer_pos, prepend=-1) > 0]
    long_pos = short_pos[words_left[short_pos] >= settings.min_words]
    keys = np.append(
        kmers[short_pos],
        sliding_window_view(codes, settings.min_words)[long_pos] @ weights,
    ).view(np.int64)
    positions = np.append(short_pos, long_pos)
    lengths = np.repeat(
        [settings.seed_words, settings.min_words], [len(short_pos), len(long_pos)]
    )
    starts = (positions - bounds[doc_idx[positions]]).astype(np.int32)
    return pa.record_batch(
        [
            docs["id"].take(doc_idx[positions]),
            keys,
            starts,
            starts + lengths.astype(np.int32),
        ],
        SEEDS,
    )

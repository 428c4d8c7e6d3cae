"""Find document segments that share enough k-mers with other documents to contain a repeated passage.

All k-mers in the corpus are grouped by hash. For the shuffle, they are packed into one row per document slice and hash
bucket. Hash collisions can only extend a segment, so they never cause a passage to be missed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame

from gridloom.llm.buckets import (
    assign_hash_buckets,
    get_local_bucket,
    pack_by_bucket,
    dense_rank_ids,
    unpack_buckets,
)
from gridloom.llm.chaining import min_anchor_words, kmer_hashes
from gridloom.llm.columns import sanitize_text, iter_text_slices
from gridloom.llm.text import binary_array, flatten_bytes, concat_ranges
from gridloom.llm.word_codes import CODE_BYTES, coded_texts


def shared_stretches(
    docs: DataFrame, n_buckets: int, min_words: int, min_identity: float
) -> DataFrame:
    """Return the shared segments of ``(id, text)`` rows as ``(id, start, end, is_later, is_repeat)``.

    Every passage lies within a segment where ``is_later`` is true, and its source within one where it is false. For
    ``is_later`` segments, ``is_repeat`` has one byte per word, flagging whether the k-mer starting at that word also
    occurs in a document with a smaller id.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    position_schema = f"bucket long, id array<{id_type}>, start array<int>"
    # Sort so that a retried task builds the same slices and routes each k-mer to the same bucket.
    texts = docs.withColumn("text", sanitize_text("text")).sortWithinPartitions(
        "id", "text"
    )
    kmers = texts.mapInArrow(
        partial(_kmer_batches, min_anchor_words(min_words, min_identity), n_buckets),
        f"{position_schema}, kmer array<int>",
    )
    shared = kmers.groupBy("bucket").applyInArrow(
        lambda bucket: _shared_kmers(n_buckets, bucket),
        f"{position_schema}, is_later array<boolean>",
    )
    return shared.groupBy("bucket").applyInArrow(
        lambda bucket: _find_shared_segments(min_words, min_identity, bucket),
        f"id {id_type}, start int, end int, is_later boolean, is_repeat binary",
    )


def _kmer_batches(
    k: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the k-mers of each document slice, packed by bucket.

    To avoid skew from frequent k-mers, only the first document in a slice containing a k-mer emits it to a hash bucket.
    K-mers shared by several documents in a slice also go to that slice's local bucket, which has a negative id.
    """
    for docs in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        data, offsets = flatten_bytes(coded_texts(docs["text"]))
        bounds = offsets // CODE_BYTES
        doc_idx = np.repeat(np.arange(len(docs)), np.diff(bounds))
        positions = np.flatnonzero(bounds[doc_idx + 1] - np.arange(len(doc_idx)) >= k)
        if not len(positions):
            continue
        doc_idx = doc_idx[positions]
        kmers = kmer_hashes(data.view(np.uint32), k)[positions]
        starts = (positions - bounds[doc_idx]).astype(np.int32)
        kmer_codes = pd.factorize(kmers)[0]
        is_first_doc = (
            doc_idx
            == doc_idx[np.diff(np.maximum.accumulate(kmer_codes), prepend=-1) > 0][
                kmer_codes
            ]
        )
        is_shared = np.bincount(kmer_codes, ~is_first_doc)[kmer_codes] > 0
        hash_buckets = assign_hash_buckets(kmers, n_buckets)
        local_buckets = np.broadcast_to(get_local_bucket(docs["id"]), len(positions))
        for mask, buckets, keys in (
            (is_first_doc, hash_buckets, kmers >> 32),
            (is_shared, local_buckets, kmer_codes),
        ):
            keys = keys[mask].astype(np.int32)
            yield pack_by_bucket(
                buckets[mask],
                id=docs["id"].take(doc_idx[mask]),
                start=starts[mask],
                kmer=keys,
            )


def _shared_kmers(n_buckets: int, bucket: pa.Table) -> pa.Table:
    """Return the positions of k-mers that occur in multiple documents, bucketed by document id."""
    ids, starts, kmers = unpack_buckets(bucket, "id", "start", "kmer").columns
    entries = np.sort(kmers.to_numpy().astype(np.int64) << 32 | np.arange(len(kmers)))
    is_boundary = np.r_[True, np.diff(entries >> 32) > 0, True]
    is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
    order = entries[is_duplicate] & 0xFFFFFFFF
    group_starts = np.flatnonzero(is_boundary[:-1][is_duplicate])
    (ids, doc_idx), starts, sizes = (
        dense_rank_ids(ids.take(order)),
        starts.to_numpy()[order],
        np.diff(group_starts, append=len(order)),
    )
    min_doc, max_doc = (
        np.repeat(ufunc.reduceat(doc_idx, group_starts), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    doc_idx, starts, min_doc = (
        values[min_doc < max_doc] for values in (doc_idx, starts, min_doc)
    )
    doc_buckets = assign_hash_buckets(hash_array(ids.to_numpy(False)), n_buckets)
    return pa.table(
        pack_by_bucket(
            doc_buckets[doc_idx],
            id=ids.take(doc_idx),
            start=starts,
            is_later=doc_idx > min_doc,
        )
    )


def _find_shared_segments(
    min_words: int, min_identity: float, bucket: pa.Table
) -> pa.Table:
    ids, starts, is_later = unpack_buckets(bucket, "id", "start", "is_later").columns
    (ids, doc_idx), starts, is_later = (
        dense_rank_ids(ids),
        starts.to_numpy(),
        is_later.to_numpy(False),
    )
    all_positions = doc_idx.astype(np.int64) << 32 | starts
    k = min_anchor_words(min_words, min_identity)
    segments = []
    repeats = np.sort(all_positions[is_later])
    for later, positions, min_length in (
        (True, repeats, min_words),
        (False, np.sort(all_positions), int(min_identity * min_words)),
    ):
        first_pos = positions[np.diff(positions, prepend=-2) > 1]
        last_pos = positions[np.diff(positions, append=np.iinfo(np.int64).max) > 1]
        runs = list(
            zip(
                (first_pos & 0xFFFFFFFF).tolist(),
                ((last_pos & 0xFFFFFFFF) + 1).tolist(),
            )
        )
        bounds = np.searchsorted(first_pos >> 32, np.arange(len(ids) + 1)).tolist()
        for i in range(len(ids)):
            doc_runs = runs[bounds[i] : bounds[i + 1]]
            segments += [
                (i, *span, later)
                for span in _merge_kmer_runs(doc_runs, k, min_length, min_identity)
            ]
    doc_idx, starts, ends, is_later = np.array(segments, np.int32).reshape(-1, 4).T
    flags = _build_membership_flags(
        repeats, doc_idx.astype(np.int64) << 32 | starts, (ends - starts) * is_later
    )
    return pa.table(
        {
            "id": ids.take(doc_idx),
            "start": starts,
            "end": ends,
            "is_later": is_later > 0,
            "is_repeat": flags,
        }
    )


def _build_membership_flags(
    positions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return one byte per position in each range, flagging whether it is in the sorted ``positions`` array."""
    offsets = np.r_[0, np.cumsum(lengths)]
    lower_bounds = np.searchsorted(positions, starts)
    counts = np.searchsorted(positions, starts + lengths) - lower_bounds
    flags = np.zeros(offsets[-1], np.uint8)
    flags[
        positions[concat_ranges(lower_bounds, counts)]
        - np.repeat(starts - offsets[:-1], counts)
    ] = 1
    return binary_array(flags, offsets).cast(pa.binary())


def _merge_kmer_runs(
    runs: list[tuple[int, int]], k: int, min_length: int, min_identity: float
) -> Iterator[tuple[int, int]]:
    """Merge runs of shared k-mers into word spans, splitting at gaps that no passage can cross.

    Every prefix and suffix of a passage meets ``min_identity``, so the score on each side of a gap must cover the gap
    penalty. The penalty assumes the fewest possible edits: a substitution breaks k k-mers, and a deletion k - 1.
    """
    match_reward = 1 - min_identity
    gap_penalty = (
        min(1 / k, min_identity / (k - 1) if k > 1 else math.inf) - match_reward
    )
    pending = [runs] if runs else []
    while pending:
        runs = pending.pop()
        start, end = runs[0][0], runs[-1][1] + k - 1
        if end - start < min_length:
            continue
        split_points = {0, len(runs)}
        for gaps, run_offset in (
            (range(1, len(runs)), -1),
            (range(len(runs) - 1, 0, -1), 0),
        ):
            score = 0.0
            for gap in gaps:
                run_start, run_end = runs[gap + run_offset]
                score = (
                    max(score, match_reward * (k - 1))
                    + match_reward * (run_end - run_start)
                    - gap_penalty * (runs[gap][0] - runs[gap - 1][1])
                )
                if score < -1e-6:
                    split_points.add(gap)
        if len(split_points) == 2:
            yield start, end
        else:
            split_points = sorted(split_points)
            pending += [runs[lo:hi] for lo, hi in zip(split_points, split_points[1:])]

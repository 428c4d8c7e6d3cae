"""Detect and remove benchmark contamination in a training corpus, using one FM-index per shard.

The corpus is never shuffled. Each task splits its documents into shards, indexes each shard's words, runs a backward
search for every benchmark window, locates the matches and merges them into spans. The benchmark is sent to the tasks
in blocks of bounded size, and each block requires one pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import (
    apply_to_texts,
    with_pushdown_barrier,
    temp_column_name,
    struct_array,
    with_struct_fields,
)
from gridloom.llm.fm_index import FmIndex
from gridloom.llm.spans import remove_word_spans, merge_spans, total_length
from gridloom.llm.text import NON_ALPHANUMERIC, tokenize_alphanumeric, concat_ranges
from gridloom.sources.scratch import materialize

HITS_SCHEMA = (
    "n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>"
)
END_OF_DOCUMENT = 1
FIRST_WORD_SYMBOL = 2
WINDOWS_PER_SEARCH = 1 << 16


@dataclass(frozen=True)
class DecontaminationSettings:
    """Decontamination options. Only ``window_words`` affects the result; shard and block sizes bound memory usage."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if min(self.window_words, self.shard_bytes, self.block_bytes) < 1:
            raise ValueError("all sizes must be positive")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` to ``docs``, replacing columns with the same names.

    ``benchmark`` has the columns ``(item_id, text)``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A window is ``settings.window_words`` consecutive words of an item, or the whole item if it is
    shorter. ``spans`` holds the merged word ranges of a document that match a window, ``n_hit`` counts the words in
    those ranges, and ``item_ids`` holds the distinct IDs of the matching items, sorted as strings.

    Null texts in either input are treated as empty. Items with a null ID produce spans but are omitted from
    ``item_ids``. Duplicate documents each get a result, duplicate items count once, and an empty benchmark produces no
    hits. Texts are never truncated, and empty ``docs`` produce an empty result.
    """
    docs_with_hits, hits_col = _with_hits(docs, benchmark, settings, text_col)
    return (
        with_struct_fields(docs_with_hits, F.col(hits_col))
        .withColumn("n_hit", total_length(F.col("spans")))
        .drop(hits_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving all columns unchanged."""
    docs_with_hits, hits_col = _with_hits(docs, benchmark, settings, text_col)
    return docs_with_hits.filter(F.size(F.col(hits_col)["spans"]) == 0).drop(hits_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, preserving all rows and other columns."""
    docs_with_hits, hits_col = _with_hits(docs, benchmark, settings, text_col)
    return docs_with_hits.withColumn(
        text_col,
        remove_word_spans(F.col(text_col), F.col(hits_col)["spans"], NON_ALPHANUMERIC),
    ).drop(hits_col)


class _BenchmarkBlock:
    """Benchmark items encoded as one sequence of word IDs, with each window stored as an offset and a length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        words, offsets = tokenize_alphanumeric(
            pa.array([text for _, text in items], pa.large_binary())
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.item_ids = [item_id for item_id, _ in items]

        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, window_words)
        n_windows = np.where(n_words > 0, n_words - lengths + 1, 0)
        self.window_items = np.repeat(np.arange(len(items), dtype=np.int32), n_windows)
        self.window_starts = concat_ranges(offsets[:-1], n_windows).astype(np.int32)
        self.window_lengths = lengths.astype(np.int32)[self.window_items]


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    text_col: str,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added ``HITS_SCHEMA`` struct column, and the name of that column."""
    hits_col = temp_column_name()
    block_hits_col = temp_column_name()
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, settings)):
        hits = with_pushdown_barrier(
            apply_to_texts(
                partial(_search_shard, block),
                text_col,
                HITS_SCHEMA,
                settings.shard_bytes,
            )
        )
        if block_index:
            docs = materialize(docs, "benchmark-hits").withColumn(block_hits_col, hits)
            hits = _merge_hits(F.col(hits_col), F.col(block_hits_col))
        docs = docs.withColumn(hits_col, hits).drop(block_hits_col)
    return docs, hits_col


def _merge_hits(hits: Column, new_hits: Column) -> Column:
    spans = merge_spans(F.concat(hits["spans"], new_hits["spans"]))
    item_ids = F.sort_array(F.array_union(hits["item_ids"], new_hits["item_ids"]))
    return hits.withField("spans", spans).withField("item_ids", item_ids)


def _iter_benchmark_blocks(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more blocks of at most ``settings.block_bytes`` of text. An oversized item gets its own block."""
    items = benchmark.filter(F.length("text") > 0).select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    block, n_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        if block and n_bytes + len(text) > settings.block_bytes:
            yield _BenchmarkBlock(block, settings.window_words)
            block, n_bytes = [], 0
        block.append((item_id, text))
        n_bytes += len(text)
    yield _BenchmarkBlock(block, settings.window_words)


def _search_shard(block: _BenchmarkBlock, texts: pa.Array) -> pa.StructArray:
    words, offsets = tokenize_alphanumeric(texts)
    encoded = words.dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + FIRST_WORD_SYMBOL, offsets[1:], END_OF_DOCUMENT
        )
    )
    doc_starts = offsets + np.arange(len(offsets))

    # Identical windows from different items match the same index rows, so deduplicate them and locate each only once.
    symbols = (
        pc.add(pc.index_in(block.vocabulary, encoded.dictionary), FIRST_WORD_SYMBOL)
        .fill_null(-1)
        .to_numpy()
    )
    matches = _find_matching_windows(index, block, symbols[block.words])
    phrases, window_phrase_ids = np.unique(matches[:, 1:], axis=0, return_inverse=True)
    first_rows, n_rows, lengths = phrases.T
    positions = index.locate(concat_ranges(first_rows, n_rows))
    order = np.argsort(positions)
    positions, hit_phrase_ids = (
        positions[order],
        np.repeat(np.arange(len(phrases)), n_rows)[order],
    )

    item_ids_by_phrase = [set() for _ in phrases]
    for phrase_id, item_index in zip(
        window_phrase_ids.ravel().tolist(), matches[:, 0].tolist()
    ):
        item_ids_by_phrase[phrase_id].add(block.item_ids[item_index])
    item_ids = [
        sorted(
            set().union(
                *(
                    item_ids_by_phrase[phrase_id]
                    for phrase_id in set(doc_phrase_ids.tolist())
                )
            )
            - {None}
        )
        for doc_phrase_ids in np.split(
            hit_phrase_ids, np.searchsorted(positions, doc_starts[1:-1])
        )
    ]
    spans = _merge_occurrence_spans(
        positions, positions + lengths[hit_phrase_ids], doc_starts
    )
    return struct_array(
        n_words=np.diff(offsets),
        spans=spans,
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )


def _find_matching_windows(
    index: FmIndex, block: _BenchmarkBlock, symbols: np.ndarray
) -> np.ndarray:
    """Return ``(item index, first index row, index row count, length)`` for each window found in the shard."""
    matches = [np.empty((0, 4), np.int64)]
    for start in range(0, len(block.window_starts), WINDOWS_PER_SEARCH):
        batch = slice(start, start + WINDOWS_PER_SEARCH)
        first_rows, n_rows = index.search(
            symbols, block.window_starts[batch], block.window_lengths[batch]
        )
        matches.append(
            np.c_[
                block.window_items[batch],
                first_rows,
                n_rows,
                block.window_lengths[batch],
            ][n_rows > 0]
        )
    return np.concatenate(matches)


def _merge_occurrence_spans(
    starts: np.ndarray, ends: np.ndarray, doc_starts: np.ndarray
) -> pa.ListArray:
    """Merge occurrences, sorted by start, into per-document spans. Occurrences never cross a document boundary."""
    max_ends = np.maximum.accumulate(ends)
    is_span_start = starts > np.r_[-1, max_ends][:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.r_[is_span_start, True][1:]]
    offsets = np.searchsorted(starts, doc_starts)
    span_doc_starts = np.repeat(doc_starts[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(
        offsets,
        struct_array(start=starts - span_doc_starts, end=ends - span_doc_starts),
    )

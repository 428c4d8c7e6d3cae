"""SentencePiece encoding and decoding with n-best segmentation.

Texts aren't normalised, so encoding is lossless. Alternative segmentations differ from the best one in only a few
words and are stored as edits to it, so each costs a few ids instead of a full copy of the text's ids.
"""

from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import (
    SLICE_ROWS,
    apply_to_texts,
    struct_array,
    with_struct_fields,
)
from gridloom.llm.piece_lattice import PieceLattice, SegmentationVariant
from gridloom.llm.piece_vocabulary import PieceVocabulary

N_BEST = 4
LATTICE_BYTES = 1 << 18
IDENTITY_VARIANT: SegmentationVariant = (0.0, [])
# Terminates each text in a lattice. This byte never occurs in UTF-8, so no piece can span it.
END_OF_TEXT = b"\xff"

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
ENCODING_SCHEMA = """
    ids array<int>, score double, round_trips boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>
"""


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    n_best: int = N_BEST,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``, ``score``, ``round_trips`` and ``alternatives`` to ``docs``, replacing columns of those names.

    ``ids`` is the segmentation of the whole text that maximises ``score``, the sum of piece scores. Ties prefer the
    shorter last piece. ``round_trips`` is true if the ids decode to the original text. ``alternatives`` lists up to
    ``n_best - 1`` next-best segmentations in rank order. Each has a score and ``edits`` that replace ranges of
    ``ids``; apply them with :func:`apply_edits`.

    Null and empty texts have no ids, a score of 0 and no alternatives. Duplicate rows get the same result.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode = partial(_encode, vocabulary, n_best)
    return with_struct_fields(
        docs, apply_to_texts(encode, text_col, ENCODING_SCHEMA, LATTICE_BYTES // 2)
    )


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of ids to text, skipping null, unknown and control ids. A null array returns an empty string."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                yield pa.array(
                    vocabulary.decode(batch[start : start + SLICE_ROWS]), pa.string()
                )

    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array()))


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative segmentation by applying ``edits`` to the best segmentation's ``ids``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        before = F.slice(acc, 1, edit["start"])
        after = F.slice(acc, edit["end"] + 1, F.size(acc))
        return F.concat(before, edit["ids"], after)

    return F.aggregate(F.reverse(edits), ids, apply_edit)


def _encode(
    vocabulary: PieceVocabulary, n_best: int, texts: pa.Array
) -> pa.StructArray:
    originals = texts.to_pylist()
    framed = [
        (vocabulary.prefix + text.encode() if text else b"") + END_OF_TEXT
        for text in originals
    ]
    bounds = np.r_[0, np.cumsum([len(text) for text in framed])]
    pieces, ends, variants = _segment(
        vocabulary, np.frombuffer(b"".join(framed), np.uint8), bounds, n_best
    )

    offsets = np.searchsorted(ends, bounds, "right")
    ids = pa.ListArray.from_arrays(
        offsets - np.arange(len(offsets)), np.delete(pieces, offsets[1:] - 1)
    )
    cumulative_scores = np.r_[0, np.cumsum(vocabulary.scores[pieces])]
    scores = cumulative_scores[offsets[1:] - 1] - cumulative_scores[offsets[:-1]]
    alternatives = [
        [
            (
                score - loss,
                [(start - base, end - base, new_ids) for start, end, new_ids in edits],
            )
            for loss, edits in ranked[1:]
        ]
        for score, base, ranked in zip(scores, offsets, variants)
    ]
    round_trips = [
        decoded == text for decoded, text in zip(vocabulary.decode(ids), originals)
    ]
    return struct_array(
        ids=ids,
        score=scores,
        round_trips=pa.array(round_trips),
        alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
    )


def _segment(
    vocabulary: PieceVocabulary, data: np.ndarray, bounds: np.ndarray, n_best: int
) -> tuple[np.ndarray, np.ndarray, list[list[SegmentationVariant]]]:
    """Return the best pieces of all texts, their end byte offsets, and each text's ``n_best`` variants.

    Long texts are split into chunks with one lattice each to bound memory use. No piece spans two chunks, so a text's
    best variants are the best combinations of its chunks' variants.
    """
    pieces = []
    ends = []
    variants = [[IDENTITY_VARIANT] for _ in bounds[1:]]
    for start, end in vocabulary.stretches(data, LATTICE_BYTES):
        lattice = PieceLattice(vocabulary, data[start:end])
        piece_offset = sum(map(len, pieces))
        local_bounds = np.clip(bounds, start, end) - start
        for text_idx in np.flatnonzero(np.diff(local_bounds)):
            alternatives = lattice.runners_up(
                *local_bounds[text_idx : text_idx + 2], n_best - 1, piece_offset
            )
            combined = (
                (a + b, x + y)
                for a, x in variants[text_idx]
                for b, y in (IDENTITY_VARIANT, *alternatives)
            )
            variants[text_idx] = sorted(combined, key=itemgetter(0))[:n_best]
        pieces.append(lattice.best_pieces)
        ends.append(start + lattice.best_ends)
    return np.concatenate(pieces), np.concatenate(ends), variants

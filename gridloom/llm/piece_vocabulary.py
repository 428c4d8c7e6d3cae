"""SentencePiece vocabulary and scores, with a byte-level trie for matching pieces."""

import os
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from gridloom.llm.text import binary_array, flatten_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
NO_PIECE = -1
# Fallback bytes score this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0
# Scores are rounded to multiples of this, which makes their sums exact in any order.
SCORE_UNIT = 2.0**-20


class PieceVocabulary:
    """Vocabulary of pieces stored as bytes. Out-of-vocabulary characters use byte fallback."""

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        prefix: bytes = b" ",
    ):
        """``surfaces`` holds each id's bytes, ``scores`` covers the matchable ids, and ``prefix`` starts each text."""
        self.prefix = prefix
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = np.array(byte_ids, np.int32)

        # The extra last entry is the score of NO_PIECE.
        raw_scores = np.full(len(surfaces) + 1, -np.inf)
        raw_scores[self._byte_ids] = min(scores.values()) - FALLBACK_PENALTY
        raw_scores[list(scores)] = list(scores.values())
        self.scores = (raw_scores / SCORE_UNIT).round() * SCORE_UNIT

        # Trie states 0 to 255 represent the first byte. Edge k, keyed by its state and byte, leads to state 256 + k.
        edges, state_to_piece = {}, {}
        for piece in scores:
            state, *rest = surfaces[piece]
            for byte in rest:
                state = edges.setdefault(state << 8 | byte, 256 + len(edges))
            state_to_piece[state] = piece
        self._edges = pd.Index(list(edges), np.int64)
        self._piece_of_state = np.full(256 + len(edges), NO_PIECE, np.int32)
        self._piece_of_state[list(state_to_piece)] = list(state_to_piece.values())

        self._is_inner_pair = np.zeros((256, 256), bool)
        for pair in {pair for piece in scores for pair in pairwise(surfaces[piece])}:
            self._is_inner_pair[pair] = True

    @classmethod
    def load(cls, model_path: str | None = None) -> "PieceVocabulary":
        """Load a model with byte fallback. Defaults to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

        Unigram scores are log probabilities and are used unchanged. A BPE model provides only a merge order, so each
        piece is assigned the log probability of its rank under Zipf's law.
        """
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it can't encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece
            for piece in range(len(model))
            if not any(is_special(piece) for is_special in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        surfaces = {
            piece: model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()
            for piece in ids
        }
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        prefix = b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
        return cls(
            [surfaces.get(piece, b"") for piece in range(len(model))],
            dict(zip(ids, scores)),
            byte_ids,
            prefix,
        )

    def stretches(self, data: np.ndarray, n_bytes: int) -> list[tuple[int, int]]:
        """Split UTF-8 bytes into ranges of about ``n_bytes``, at boundaries that no piece can span."""
        is_boundary = ~self._is_inner_pair[data[:-1], data[1:]] & (
            data[1:] & 0xC0 != 0x80
        )
        bounds = np.flatnonzero(np.r_[True, is_boundary, True])
        return list(
            pairwise(
                np.unique(
                    bounds[
                        np.searchsorted(
                            bounds, [*range(0, len(data), n_bytes), len(data)]
                        )
                    ]
                )
            )
        )

    def pieces_in(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all pieces in UTF-8 bytes, indexed ``[length - 1, end]``, and the longest match's end per byte."""
        starts = np.arange(len(data))
        states = data.astype(np.int64)
        is_char_start = data & 0xC0 != 0x80
        next_bytes = np.append(data, np.uint8(0xFF))
        max_ends, rows = starts + 1, []
        while len(starts):
            length = len(rows) + 1
            pieces = self._piece_of_state.take(states)
            rows.append(np.full(len(data) + 1, NO_PIECE, np.int32))
            rows[-1][length:][starts] = pieces
            matched = starts.compress(pieces != NO_PIECE)
            max_ends[matched] = matched + length
            edges = self._edges.get_indexer(
                states << 8 | next_bytes[length:].take(starts)
            )
            active = np.flatnonzero(edges >= 0)
            starts = starts.take(active)
            states = edges.take(active) + 256
        pieces_by_end = np.array(
            rows + [np.full(len(data) + 1, NO_PIECE, np.int32)] * (4 - len(rows))
        )

        bounds = np.flatnonzero(np.append(is_char_start, True))
        widths = np.diff(bounds)
        fallback = np.flatnonzero(
            np.repeat(pieces_by_end[widths - 1, bounds[1:]] == NO_PIECE, widths)
        )
        pieces_by_end[0, fallback + 1] = self._byte_ids[data[fallback]]
        return pieces_by_end, max_ends

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list to text. Null, unknown and control ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        pieces = ids.flatten().fill_null(NO_PIECE).to_numpy()
        bounds = ids.offsets.to_numpy()
        valid_ids = pa.array(
            pieces, mask=(pieces < 0) | (pieces >= len(self._surfaces))
        )
        data, offsets = flatten_bytes(self._surfaces.take(valid_ids))
        texts = binary_array(data, offsets[bounds - bounds[0]]).to_pylist()
        return [
            text.removeprefix(self.prefix).decode(errors="replace") for text in texts
        ]

"""Vectorized prefilters that check the word order after a shared k-mer for candidate pairs of positions.

Each word is encoded as a two-byte symbol (a *letter*), with 0 as padding after the last word. Each filter takes one
matrix per side, with a column of symbols per pair. Symbol collisions can only cause false positives.
"""

import numpy as np

from gridloom.llm.chaining import min_anchor_words, window_limits

ALPHABET_SIZE = 64
LETTER_DTYPE = np.dtype(np.uint16)
# Sum of the match reward and the edit penalty. Both are rounded in favour of accepting the alignment.
SCORE_UNIT = 200
WORDS_PER_BATCH = 8


def spelt(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Encode ``lengths`` words from each start as a row of symbols, truncated or zero-padded to ``ALPHABET_SIZE``."""
    offsets = np.arange(ALPHABET_SIZE)
    symbols = (
        word_hashes.take(starts[:, None] + offsets, mode="clip")
        % np.iinfo(LETTER_DTYPE).max
        + 1
    ).astype(LETTER_DTYPE)
    return symbols * (offsets < lengths[:, None])


def may_close(
    own: np.ndarray, theirs: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Check whether both sides share a k-mer where a passage of just over ``min_words`` words would end."""
    k, (n_words, _) = min_anchor_words(min_words, min_identity), window_limits(
        min_words, min_identity
    )
    n_source_words, _ = window_limits(n_words, min_identity)
    if n_source_words > ALPHABET_SIZE:
        return np.ones(own.shape[1], bool)
    own = own[min_words - k : n_words, None]
    theirs = theirs[max(int(min_identity * min_words) - k, 0) : n_source_words]
    is_match = (own == theirs) & (own > 0)
    for _ in range(k - 1):
        is_match = is_match[1:, 1:] & is_match[:-1, :-1]
    return is_match.any(axis=(0, 1))


def may_go_on(
    own: np.ndarray, theirs: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Check whether the source contains enough of the words up to the last end position :func:`may_close` covers."""
    n_words, _ = window_limits(min_words, min_identity)
    is_missing = (own[:n_words, None] != theirs).all(axis=1) & (own[:n_words] > 0)
    return is_missing.sum(axis=0) <= window_limits(n_words, min_identity)[1]


def may_begin(
    own: np.ndarray, theirs: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Check whether a banded alignment maintains ``min_identity`` until it completes a passage or exhausts the window.

    ``scores`` has one row per number of source words consumed. Scores start at 1, and paths below 1 are pruned.
    """
    k = min_anchor_words(min_words, min_identity)
    penalty = int(min_identity * SCORE_UNIT + 1e-6)
    n_words = min(
        window_limits(min_words, min_identity)[0], int(ALPHABET_SIZE * min_identity)
    )
    pairs, accepted = np.arange(own.shape[1]), np.zeros(own.shape[1], bool)
    scores, run_lengths = (
        np.zeros((ALPHABET_SIZE + 1, len(pairs)), dtype)
        for dtype in (np.int16, np.uint8)
    )
    scores[0] = 1
    for pos in range(n_words):
        max_length, max_edits = window_limits(pos + 1, min_identity)
        prev_band = slice(pos - max_edits, max_length)
        band = slice(pos - max_edits + 1, max_length + 1)
        is_match = (
            (theirs[prev_band] == own[pos]) & (scores[prev_band] > 0) & (own[pos] > 0)
        )
        scores[band] = (
            np.maximum(
                scores[prev_band] + is_match * np.int16(SCORE_UNIT), scores[band]
            )
            - penalty
        )
        run_lengths[band] = (run_lengths[prev_band] + 1) * is_match
        scores[prev_band.start] = 0
        for row in range(band.start, max_length):
            np.maximum(scores[row + 1], scores[row] - penalty, out=scores[row + 1])
        if pos + 1 >= min_words:
            accepted[pairs] |= (run_lengths[band] >= k).any(axis=0)
        if (pos + 1) % WORDS_PER_BATCH == 0 or pos + 1 == n_words:
            active = np.flatnonzero((scores[band] > 0).any(axis=0) & (own[pos] > 0))
            pairs, own, theirs, scores, run_lengths = (
                arr.take(active, -1)
                for arr in (pairs, own, theirs, scores, run_lengths)
            )
        if not len(pairs):
            break
    accepted[pairs] = True
    return accepted

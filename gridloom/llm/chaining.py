"""Collinear chaining and alignment of seed matches between a document and a source.

A *match* ``(start, source_start, length)`` is a run of ``length`` words that is identical in both. Spark groups the
words by document pair; the functions here process one pair at a time.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

from gridloom.llm.text import concat_ranges

Match = tuple[int, int, int]
# One array for the document and one for its source.
ArrayPair = Sequence[np.ndarray]

# Gap penalty for each word that a chain skips in either document. Each matched word scores 1.
GAP_COST = 0.05
# Alphabet size: the number of Unicode code points below the surrogate range.
N_LETTERS = 0xD800
MATCHES_PER_STEP = 1 << 16
# Above this many matches, a vectorized prefilter on per-class word counts runs before the per-match checks.
FEW_MATCHES = 12
N_CLASSES = 8


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class PrefixMaxTree:
    """A Fenwick tree for exclusive prefix-maximum queries."""

    def __init__(self, size: int, default):
        self._size = size
        self._default = default
        self._nodes = {}

    def store(self, index: int, value) -> None:
        index += 1
        while index <= self._size and value > self._nodes.get(index, self._default):
            self._nodes[index] = value
            index += index & -index

    def below(self, index: int):
        best = self._default
        while index > 0:
            best = max(best, self._nodes.get(index, best))
            index &= index - 1
        return best


def min_anchor_words(min_words: int, min_identity: float) -> int:
    """Return the minimum exact-match length at each end of a passage. Shorter runs can't offset the adjacent edit."""
    return (
        min(math.ceil(min_identity / (1 - min_identity) - 1e-9), min_words)
        if min_identity < 1
        else min_words
    )


@cache
def window_limits(min_words: int, min_identity: float) -> tuple[int, int]:
    """Return the maximum source span and maximum unmatched word count for a passage's first ``min_words`` words."""
    return int(min_words / min_identity + 1e-6), int(
        min_words * (1 - min_identity) + 1e-6
    )


def kmer_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``k`` encoded words."""
    words, n = words.astype(np.uint64, copy=False), max(len(words) - k + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for offset in range(k):
        hashes += words[offset : offset + n] * (xxhash.xxh64_intdigest(b"", offset) | 1)
    return hashes


def align_documents(
    words: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> list[Passage]:
    """Find the passages that a document shares with a source, using every k-mer of both as a seed.

    In repetitive sources, chaining may select a match that yields no passage. Any match not covered by the chained
    passages is therefore extended individually, provided enough of the words before or after it are shared.
    """
    if len(words) >= min_words and np.array_equal(words, source[: len(words)]):
        return [Passage(0, len(words), 0, len(words), 1.0)]
    k = min_anchor_words(min_words, min_identity)
    if min(len(words), len(source)) < k:
        return []
    _, kmer_ids = np.unique(
        kmer_hashes(np.concatenate([words, source]), k), return_inverse=True
    )
    kmers = kmer_ids[: len(words) - k + 1], kmer_ids[len(words) :]
    iter_batches = _maximal_matches(words, source, *kmers)
    bounds = _MatchBounds(words, source, kmers, min_words, min_identity)
    words, source, passages, is_covered = (
        words.tolist(),
        source.tolist(),
        [],
        bytearray(len(words)),
    )
    reversed_texts = words[::-1], source[::-1]

    def add_passages(chain: Sequence[Match]) -> None:
        if _match_end(chain[-1]) - chain[0][0] < min_words:
            return
        for passage in _align_around(chain, words, source, min_words, min_identity):
            if is_covered.find(0, passage.start, passage.end) >= 0:
                is_covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                passages.append(passage)

    advancing = list(_filter_advancing_matches(iter_batches()))
    for chain in chain_matches(advancing, max_gap=2 * min_words) if advancing else ():
        add_passages(chain)
    for x, y, n in (
        _find_uncovered_matches(iter_batches(), is_covered, bounds)
        if 0 in is_covered
        else ()
    ):
        x_rev = len(words) - x - n
        y_rev = len(source) - y - n
        if is_covered.find(0, x, x + n) >= 0 and (
            _may_begin_passage(bounds.spelt[1], x, y, k, min_words, min_identity)
            or _may_begin_passage(
                bounds.spelt[-1], x_rev, y_rev, k, min_words, min_identity
            )
        ):
            left_matches = _extend_alignment(
                reversed_texts, bounds.gains[-1], x_rev, y_rev, min_words, min_identity
            )
            chain = [
                (len(words) - a - length, len(source) - b - length, length)
                for a, b, length in left_matches[:0:-1]
            ]
            add_passages(
                chain
                + _extend_alignment(
                    (words, source), bounds.gains[1], x, y, min_words, min_identity
                )
            )
    return passages


def chain_matches(matches: Iterable[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition matches, which must be sorted by start, into collinear chains, yielding the best chain first.

    A chain's score is its matched word count minus ``GAP_COST`` for each word between its matches. The gap penalty
    separates into one term per adjacent match, so the best predecessor is a prefix maximum over source positions.
    """
    matches, trimmed = _find_minimal_cover(matches)
    tree = PrefixMaxTree(max(y + n for _, y, n in trimmed) + 1, (0.0, -1))
    scores, predecessors = [], []
    for index, (x, y, n) in enumerate(trimmed):
        prefix_score, predecessor = tree.below(y + 1)
        gain = prefix_score - GAP_COST * (x + y)
        scores.append(n + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        tree.store(y + n, (scores[-1] + GAP_COST * (x + y + 2 * n), index))

    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            successor, index = index, predecessors[index]
            if (
                index in visited
                or _gap_length(trimmed[index], trimmed[successor]) > max_gap
            ):
                yield chain[::-1]
                chain = []


def align_chain(
    chain: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Return the passages along a chain, and beyond its ends, that meet ``min_words`` and ``min_identity``.

    The chain's matches are verified word by word and used as fixed anchors, then the gaps between them are aligned.
    Identity is the fraction of alignment columns whose words match.
    """
    chain = [
        (x, y, n)
        for x, y, n in chain
        if x + n <= len(words) and words[x : x + n] == source[y : y + n]
    ]
    blocks, x_end, y_end = [], 0, 0
    for x, y, n in [*chain, (len(words), len(source), 0)]:
        overlap = max(x_end - x, y_end - y, 0)
        if overlap <= n:
            gap_matches = _align_gap(
                words[x_end : x + overlap], source[y_end : y + overlap]
            )
            blocks += [
                (x_end + dx, y_end + dy, length) for dx, dy, length in gap_matches
            ]
            blocks.append((x + overlap, y + overlap, n - overlap))
            x_end, y_end = x + n, y + n
    passages = [
        p
        for p in _find_maximal_scoring_segments(
            [b for b in blocks if b[2]], min_identity
        )
        if p.end - p.start >= min_words
    ]

    # A long match is a passage on its own, even if the alignment assigned part of it to an adjacent match.
    covered = [(passage.start, passage.end) for passage in passages]
    return passages + [
        Passage(x, x + n, y, y + n, 1.0)
        for x, y, n in chain
        if n >= min_words
        and not any(start <= x and x + n <= end for start, end in covered)
    ]


def _align_around(
    chain: Sequence[Match],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Find passages in a window around a chain, doubling its margin until it extends ``min_words`` past them all."""
    (first_x, first_y, _), (last_x, last_y, n), margin = chain[0], chain[-1], min_words
    while True:
        x, y = max(first_x - margin, 0), max(first_y - margin, 0)
        windows = words[x : last_x + n + margin], source[y : last_y + n + margin]
        passages = align_chain(
            [(a - x, b - y, length) for a, b, length in chain],
            *windows,
            min_words,
            min_identity
        )
        passages = [
            Passage(
                x + p.start, x + p.end, y + p.source_start, y + p.source_end, p.identity
            )
            for p in passages
        ]
        overhangs = (
            max(
                first_x - p.start,
                first_y - p.source_start,
                p.end - last_x - n,
                p.source_end - last_y - n,
            )
            for p in passages
        )
        if max(overhangs, default=0) + min_words <= margin:
            return passages
        margin *= 2


class _MatchBounds:
    """Bounds for pruning match extensions. Directional values are keyed by 1 (forward) and -1 (reverse)."""

    def __init__(
        self,
        words: np.ndarray,
        source: np.ndarray,
        kmers: ArrayPair,
        min_words: int,
        min_identity: float,
    ):
        self._words = words
        self._source = source
        self._kmers = kmers
        self._min_words = min_words
        self._min_identity = min_identity
        self._k = min_anchor_words(min_words, min_identity)

    @cached_property
    def spelt(self) -> dict[int, tuple[str, str]]:
        """Both documents encoded as strings with one character per word, for fast counting and searching.

        Character collisions only cause false positives, which let extra matches through to alignment.
        """
        doc_text, source_text = (
            side.astype("<u2").tobytes().decode("utf-16-le") for side in self._letters
        )
        return {1: (doc_text, source_text), -1: (doc_text[::-1], source_text[::-1])}

    @cached_property
    def gains(self) -> dict[int, ArrayPair]:
        """Upper bounds on the score that an alignment can still gain, starting from an edit at each position.

        A word outside all matches is either an edit or part of a run of fewer than k equal words, which is too short
        to offset the preceding edit.
        """
        gain = 1 - self._min_identity
        k = self._k
        gains = {1: [], -1: []}
        for is_shared in self._shared_kmers:
            scores = np.where(
                np.convolve(is_shared, np.ones(k)),
                gain,
                (gain * (k - 1) - self._min_identity) / k,
            )
            totals = np.cumulative_sum(scores, include_initial=True)
            gains[1].append(np.maximum.accumulate(totals[::-1])[::-1] - totals)
            gains[-1].append((totals - np.minimum.accumulate(totals))[::-1])
        return gains

    def sifted(self, matches: np.ndarray) -> np.ndarray:
        """Return the matches that pass :func:`_may_begin_passage` in either direction, plus a few false positives."""
        (x, y, n), directions = matches.T, np.repeat([1, -1], len(matches))
        x, y, (doc_counts, source_counts, kmer_counts) = (
            np.append(x, x + n),
            np.append(y, y + n),
            self._counts,
        )

        def count_range(
            counts: np.ndarray, start: np.ndarray, end: np.ndarray
        ) -> np.ndarray:
            return np.abs(
                counts.take(end, 0, mode="clip") - counts.take(start, 0, mode="clip")
            )

        def has_min_overlap(n_words: int) -> np.ndarray:
            (n_source_words, edit_budget), ends = (
                window_limits(n_words, self._min_identity),
                x + directions * n_words,
            )
            n_common = np.minimum(
                count_range(doc_counts, x, ends),
                count_range(source_counts, y, y + directions * n_source_words),
            ).sum(axis=1)
            return (
                (n_common >= n_words - edit_budget)
                & (ends >= 0)
                & (ends < len(doc_counts))
            )

        max_span, _ = window_limits(self._min_words, self._min_identity)
        start = x + np.where(directions > 0, self._min_words - self._k, -max_span)
        has_end_anchor = (
            count_range(kmer_counts, start, start + max_span - self._min_words + 1) > 0
        )
        return matches[
            (
                has_min_overlap(self._min_words)
                & (has_end_anchor | has_min_overlap(max_span))
            )
            .reshape(2, -1)
            .any(axis=0)
        ]

    @cached_property
    def _letters(self) -> ArrayPair:
        code_points = (
            np.unique(np.concatenate([self._words, self._source]), return_inverse=True)[
                1
            ]
            % N_LETTERS
        )
        return code_points[: len(self._words)], code_points[len(self._words) :]

    @cached_property
    def _shared_kmers(self) -> ArrayPair:
        is_shared = _intersection_mask(
            self._kmers, len(self._words) + len(self._source)
        )
        return [is_shared[side] for side in self._kmers]

    @cached_property
    def _counts(self) -> list[np.ndarray]:
        """Prefix counts of shared words per class in the document and source, and of shared k-mers in the document."""
        shared = np.flatnonzero(
            _intersection_mask(self._letters, len(self._words) + len(self._source))
        )
        classes = np.zeros(
            (len(self._words) + len(self._source), min(len(shared), N_CLASSES)),
            np.int32,
        )
        classes[shared, np.arange(len(shared)) % N_CLASSES] = 1
        indicators = (
            *(classes.take(side, 0) for side in self._letters),
            self._shared_kmers[0],
        )
        return [
            np.cumulative_sum(side, axis=0, dtype=np.int32, include_initial=True)
            for side in indicators
        ]


def _intersection_mask(sides: ArrayPair, size: int) -> np.ndarray:
    """Return a mask of the integers below ``size`` that occur in both arrays."""
    return np.logical_and(*(np.bincount(side, minlength=size) for side in sides))


def _may_begin_passage(
    texts: tuple[str, str], x: int, y: int, k: int, min_words: int, min_identity: float
) -> bool:
    """Check whether a passage could start at ``(x, y)``.

    Enough of the next ``min_words`` words must be shared. There must also be either a shared k-mer that could end the
    passage or enough shared words in a longer window.
    """
    words, source = texts

    def has_min_overlap(n_words: int) -> bool:
        n_source_words, edit_budget = window_limits(n_words, min_identity)
        window = words[x : x + n_words]
        source_window = source[y : y + n_source_words]
        if len(window) < n_words:
            return False
        while window and edit_budget >= 0:
            remaining = window.replace(window[-1], "")
            edit_budget -= max(
                len(window) - len(remaining) - source_window.count(window[-1]), 0
            )
            window = remaining
        return edit_budget >= 0

    if not has_min_overlap(min_words):
        return False
    max_span, _ = window_limits(min_words, min_identity)
    window = words[x + min_words - k : x + max_span]
    source_window = source[y : y + window_limits(max_span, min_identity)[0]]
    return any(
        window[pos : pos + k] in source_window for pos in range(len(window) - k + 1)
    ) or has_min_overlap(max_span)


def _extend_alignment(
    texts: tuple[list[int], list[int]],
    gains: ArrayPair,
    x: int,
    y: int,
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Return the matches of the best alignment starting at the seed ``(x, y)``, using wavefront extension.

    Each wavefront holds the furthest-reaching paths for one edit count. A path is pruned when it falls below
    ``min_identity`` or trails the best path by a gap large enough to split a chain. The search stops once the upper
    bounds in ``gains`` show that no path can reach the best score.
    """
    (words, source), (doc_gains, source_gains) = texts, map(memoryview, gains)
    best_score = -1.0
    best_path = None
    n_edits = 0
    wavefront = {y - x: (x, 0, None)}
    while wavefront:
        next_wavefront, upper_bound = {}, -1.0
        for diagonal, (start, n_equal, path) in wavefront.items():
            end = start
            limit = min(len(words), len(source) - diagonal)
            while end < limit and words[end] == source[end + diagonal]:
                end += 1
            if end > start:
                n_equal = n_equal + end - start
                path = (path, (start, start + diagonal, end - start))
            score = n_equal - min_identity * (n_equal + n_edits)
            if end > start and score >= best_score - 1e-6:
                best_score, best_path = score, path
            if end < limit and score - min_identity >= max(
                best_score - 2 * min_words * min_identity, -1e-6
            ):
                upper_bound = max(
                    upper_bound,
                    score + min(doc_gains[end], source_gains[end + diagonal]),
                )
                for next_diagonal, pos in (
                    (diagonal, end + 1),
                    (diagonal - 1, end + 1),
                    (diagonal + 1, end),
                ):
                    if (
                        next_diagonal not in next_wavefront
                        or (pos, n_equal) > next_wavefront[next_diagonal][:2]
                    ):
                        next_wavefront[next_diagonal] = (pos, n_equal, path)
        wavefront = next_wavefront if upper_bound >= best_score - 1e-3 else {}
        n_edits = n_edits + 1
    matches = []
    while best_path:
        best_path, match = best_path
        matches.append(match)
    return matches[::-1]


def _maximal_matches(
    words: np.ndarray, source: np.ndarray, own: np.ndarray, other: np.ndarray
) -> Callable[[], Iterable[np.ndarray]]:
    """Return a function that iterates over all maximal exact matches, ordered by start and then longest first.

    ``own`` and ``other`` are the k-mer ids of the document and the source. A phrase repeated in both produces a match
    for every pair of occurrences. To limit memory use, matches are generated in batches of about ``MATCHES_PER_STEP``
    rows, and only the latest batch is cached.
    """
    k = len(words) - len(own) + 1
    size = len(words) + len(source)
    counts = np.bincount(other, minlength=size)
    if counts[own].sum() <= MATCHES_PER_STEP // 4:
        matches = _merge_kmer_matches(own, other, counts, k)
        return lambda: [matches] if len(matches) else []
    is_shared = _intersection_mask((own, other), size)

    @lru_cache(maxsize=1)
    def find_endpoints(low: int, high: int) -> list[_MatchStarts]:
        arrays = words[low : high + k - 1], source, own[low:high], other
        return [
            _find_match_starts(*(array[::direction] for array in arrays), is_shared)
            for direction in (1, -1)
        ]

    @lru_cache(maxsize=1)
    def build_batch(low: int, high: int) -> np.ndarray:
        (x, y), (x_rev, y_rev), stop = (
            *map(_MatchStarts.places, find_endpoints(low, high)),
            high + k - 1,
        )
        # Starts and ends alternate along each diagonal, so sorting pairs them up.
        start_order = np.lexsort((x, y - x))
        end_order = np.lexsort((-x_rev, x_rev - y_rev))
        x = low + x[start_order]
        y = y[start_order]
        end = stop - x_rev[end_order]
        is_left_maximal = (x == 0) | (y == 0) | (words[x - 1] != source[y - 1])
        x, y, n = x[is_left_maximal], y[is_left_maximal], (end - x)[is_left_maximal]
        for index in np.flatnonzero(x + n == stop) if stop < len(words) else ():
            doc_tail = words[stop:]
            source_tail = source[y[index] + n[index] :]
            n[index] += np.append(
                doc_tail[: len(source_tail)] != source_tail[: len(doc_tail)], True
            ).argmax()
        return np.column_stack([x, y, n])[np.lexsort((y, -n, x))]

    forward, reverse = find_endpoints(0, len(own))
    n_endpoints = np.bincount(forward.x, forward.counts, len(own))
    n_endpoints += np.bincount(reverse.x, reverse.counts, len(own))[::-1]
    batch_ids = np.cumsum(n_endpoints, dtype=np.int64) // (2 * MATCHES_PER_STEP)
    bounds = [
        0,
        *(np.flatnonzero(batch_ids[1:] > batch_ids[:-1]) + 1).tolist(),
        len(own),
    ]
    return lambda: map(build_batch, bounds, bounds[1:])


def _merge_kmer_matches(
    own: np.ndarray, other: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    """Find maximal exact matches by merging all equal k-mer pairs along diagonals. Faster when there are few pairs."""
    n_hits, width = counts[own], len(own) + 1
    x = np.repeat(np.arange(len(own)), n_hits)
    y = np.argsort(other)[concat_ranges(np.cumsum(counts)[own] - n_hits, n_hits)]
    keys = np.sort((y - x) * width + x)
    is_boundary = np.ones(len(x) + 1, bool)
    is_boundary[1:-1] = keys[1:] - keys[:-1] > 1
    offsets = np.flatnonzero(is_boundary)
    (diagonal, x), n = (
        np.divmod(keys[offsets[:-1]], width),
        offsets[1:] - offsets[:-1] + k - 1,
    )
    return np.array([x, x + diagonal, n]).T[np.lexsort((diagonal, -n, x))]


class _MatchStarts(NamedTuple):
    """Match starts: document position ``x[i]`` pairs with source positions ``y[lows[i] : lows[i] + counts[i]]``."""

    x: np.ndarray
    lows: np.ndarray
    counts: np.ndarray
    y: np.ndarray

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        x, offsets, counts, y = self
        return (
            np.repeat(x, counts),
            y[
                np.arange(counts.sum())
                + np.repeat(offsets - np.cumsum(counts) + counts, counts)
            ],
        )


def _find_match_starts(
    words: np.ndarray,
    source: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
    is_shared: np.ndarray,
) -> _MatchStarts:
    """Find the positions of equal k-mers preceded by different words, without enumerating pairs inside a match."""
    x = np.flatnonzero(is_shared[own])
    y = np.flatnonzero(is_shared[other])
    own = own[x] << 33 | np.where(x > 0, words[x - 1].astype(np.int64), 1 << 32)
    other = other[y] << 33 | np.where(
        y > 0, source[y - 1].astype(np.int64), (1 << 32) + 1
    )
    own_order = np.argsort(own)
    other_order = np.argsort(other)
    x = x[own_order]
    own = own[own_order]
    other = other[other_order]
    offsets = np.searchsorted(other, np.concatenate([own >> 33 << 33, own + 1]))
    counts = (
        np.searchsorted(other, np.concatenate([own, ((own >> 33) + 1) << 33])) - offsets
    )
    nonempty = np.flatnonzero(counts)
    return _MatchStarts(
        np.concatenate([x, x])[nonempty],
        offsets[nonempty],
        counts[nonempty],
        y[other_order],
    )


def _filter_advancing_matches(batches: Iterable[np.ndarray]) -> Iterator[Match]:
    """Yield the matches that end later in the document than all preceding matches. Only these are chained."""
    max_end = 0
    for matches in batches:
        ends = np.maximum.accumulate(np.append(max_end, matches[:, 0] + matches[:, 2]))
        max_end = ends[-1]
        yield from map(tuple, matches[ends[1:] > ends[:-1]].tolist())


def _find_uncovered_matches(
    batches: Iterable[np.ndarray], is_covered: bytearray, bounds: _MatchBounds
) -> Iterator[Match]:
    """Yield the matches that contain an uncovered word as of the start of their batch.

    Large batches are prefiltered to drop many of the matches that can neither start nor end a passage.
    """
    for matches in batches:
        n_covered = np.cumsum(
            np.frombuffer(b"\0" + is_covered, np.uint8), dtype=np.int64
        )
        x, _, n = matches.T
        matches = matches[n_covered[x + n] - n_covered[x] < n]
        yield from zip(
            *(
                bounds.sifted(matches) if len(matches) > FEW_MATCHES else matches
            ).T.tolist()
        )


def _find_minimal_cover(matches: Iterable[Match]) -> tuple[list[Match], list[Match]]:
    """Return the fewest matches covering the same document words, and each trimmed of overlap with its predecessor."""
    cover, trimmed = [], []
    for x, y, n in matches:
        if cover and x + n <= _match_end(cover[-1]):
            continue
        while cover and x <= trimmed[-1][0]:
            del cover[-1], trimmed[-1]
        overlap = max(_match_end(cover[-1]) - x, 0) if cover else 0
        cover.append((x, y, n))
        trimmed.append((x + overlap, y + overlap, n - overlap))
    return cover, trimmed


def _align_gap(words: Sequence[int], source: Sequence[int]) -> list[Match]:
    """Return matches in order: the common prefix, the longest common blocks in between, and the common suffix."""
    n_prefix = _common_prefix_length(words, source)
    n_suffix = _common_prefix_length(words[n_prefix:][::-1], source[n_prefix:][::-1])
    a = words[n_prefix : len(words) - n_suffix]
    b = source[n_prefix : len(source) - n_suffix]
    blocks = _find_common_blocks(a, b)
    return [
        (0, 0, n_prefix),
        *((n_prefix + x, n_prefix + y, n) for x, y, n in blocks),
        (n_prefix + len(a), n_prefix + len(b), n_suffix),
    ]


def _find_common_blocks(words: Sequence[int], source: Sequence[int]) -> list[Match]:
    """Return matching blocks in order, by taking the earliest longest common block and repeating on either side.

    The result is the same as with ``difflib``, which visits every pair of equal words. Substring search with one
    character per shared word is much faster on repetitive text.
    """
    shared = set(words).intersection(source)
    if not shared:
        return []
    if len(shared) >= sys.maxunicode:
        return SequenceMatcher(
            None, words, source, autojunk=False
        ).get_matching_blocks()[:-1]
    word_to_char = {
        word: chr(code_point) for code_point, word in enumerate(shared, start=2)
    }
    doc_text = "".join([word_to_char.get(w, "\0") for w in words])
    source_text = "".join([word_to_char.get(w, "\1") for w in source])
    # Upper bound on the block length at each start position, so failed searches aren't repeated in subranges.
    max_lengths = [len(doc_text) if char != "\0" else 0 for char in doc_text]
    blocks = []
    stack = [(0, len(doc_text), 0, len(source_text), len(doc_text))]
    while stack:
        x_low, x_high, y_low, y_high, length_limit = stack.pop()
        x, y, n = x_low, y_low, 0
        for start in range(x_low, x_high):
            if n == length_limit:
                break
            pos = y_low
            while n < max_lengths[start] and start + n < x_high:
                pos = source_text.find(doc_text[start : start + n + 1], pos, y_high)
                if pos < 0:
                    max_lengths[start] = n
                else:
                    x, y, n = start, pos, n + 1
        if n:
            blocks.append((x, y, n))
            stack += [(x_low, x, y_low, y, n - 1), (x + n, x_high, y + n, y_high, n)]
    return sorted(blocks)


def _find_maximal_scoring_segments(
    blocks: Sequence[Match], min_identity: float
) -> Iterator[Passage]:
    """Yield an alignment's maximal scoring segments (Ruzzo-Tompa). A score of 0 corresponds to ``min_identity``."""
    segments, n_equal, n_columns = [], 0, 0
    for index, (x, y, n) in enumerate(blocks):
        n_columns += _gap_length(blocks[index - 1], blocks[index]) if index else 0
        start = _AlignmentPoint(
            round(n_equal - min_identity * n_columns, 6), x, y, n_equal, n_columns
        )
        n_equal, n_columns = n_equal + n, n_columns + n
        end = _AlignmentPoint(
            round(n_equal - min_identity * n_columns, 6),
            x + n,
            y + n,
            n_equal,
            n_columns,
        )
        for k in reversed(range(len(segments))):
            prev_start, prev_end = segments[k]
            if prev_start.score <= start.score:
                if prev_end.score > end.score:
                    break
                start = prev_start
                del segments[k:]
        segments.append((start, end))
    for start, end in segments:
        identity = (end.n_equal - start.n_equal) / (end.n_columns - start.n_columns)
        yield Passage(start.x, end.x, start.y, end.y, identity)


class _AlignmentPoint(NamedTuple):
    """A position in an alignment, with the running totals up to that position."""

    score: float
    x: int
    y: int
    n_equal: int
    n_columns: int


def _common_prefix_length(a: Sequence[int], b: Sequence[int]) -> int:
    return next(
        (k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def _match_end(match: Match) -> int:
    return match[0] + match[2]


def _gap_length(prev_match: Match, next_match: Match) -> int:
    return (
        max(next_match[0] - prev_match[0], next_match[1] - prev_match[1])
        - prev_match[2]
    )

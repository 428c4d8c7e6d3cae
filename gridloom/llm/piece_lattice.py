"""Segmentation lattice over bytes for a piece vocabulary, with n-best path search.

Node v is the position before byte v, and each edge is a piece from one node to a later one. A forward Viterbi pass
computes the best path score to every node. This is an exact heuristic for a search that starts at the end, so
backward A* yields paths strictly in score order and never explores a dead end.

Nodes that no edge crosses split the lattice into independent *segments*, mostly words. The Viterbi pass is vectorized
across segments, and A* visits only those where one of the n best paths can diverge from the best path.
"""

import heapq
from collections.abc import Iterator
from itertools import count, islice

import numpy as np

from gridloom.llm.piece_vocabulary import NO_PIECE, PieceVocabulary

# A path's score loss relative to the best path, and its (start, end, replacement) edits to the best path's pieces.
SegmentationVariant = tuple[float, list[tuple[int, int, list[int]]]]


class PieceLattice:
    """Lattice of all segmentations. ``_ending[length - 1, v]`` is the piece of that length that ends at node v."""

    def __init__(self, vocabulary: PieceVocabulary, data: np.ndarray):
        self._scores = vocabulary.scores
        self._ending, max_ends = vocabulary.pieces_in(data)
        is_boundary = np.r_[
            True, np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        ]
        self._cuts = np.flatnonzero(is_boundary)
        self._forward, last_length, margins = self._viterbi()

        # Backtrack through all segments at once. A segment's margin is the score gap between its two best paths.
        is_on_path = np.zeros(len(data) + 1, bool)
        self._margins = np.full(len(self._cuts) - 1, np.inf)
        nodes = self._cuts[1:]
        segments = np.arange(len(self._margins))
        while len(nodes):
            is_on_path[nodes] = True
            self._margins[segments] = np.minimum(
                self._margins[segments], margins[nodes]
            )
            nodes = nodes - last_length[nodes]
            active = np.flatnonzero(~is_boundary[nodes])
            nodes, segments = nodes[active], segments[active]
        self.best_ends = np.flatnonzero(is_on_path)
        self.best_pieces = self._ending[last_length[self.best_ends] - 1, self.best_ends]

    def runners_up(
        self, start: int, end: int, n: int, piece_offset: int = 0
    ) -> list[SegmentationVariant]:
        """Return the ``n`` next best paths between two boundaries, indexing the best pieces from ``piece_offset``.

        Diverging from the best path in a segment costs at least that segment's margin. The ``n`` segments with the
        lowest margins therefore provide ``n`` paths that no divergence in another segment can beat.
        """
        first, last = np.searchsorted(self._cuts, (start, end))
        margins = self._margins[first:last]
        selected = sorted(
            first + k
            for k in np.argsort(margins, kind="stable")[:n].tolist()
            if margins[k] < np.inf
        )
        segments = [tuple(self._cuts[k : k + 2].tolist()) for k in selected]
        if not segments:
            return []
        (_, best), *alternatives = islice(self._a_star(segments), n + 1)
        spans = (
            piece_offset + np.searchsorted(self.best_ends, segments, "right")
        ).tolist()
        return [
            (
                loss,
                [
                    (*span, pieces)
                    for span, pieces, best_pieces in zip(spans, path, best)
                    if pieces != best_pieces
                ],
            )
            for loss, path in alternatives
        ]

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best score from its segment start, last piece length, and margin over the second best."""
        n_nodes = self._ending.shape[1]
        forward = np.zeros(n_nodes)
        last_length = np.ones(n_nodes, np.int64)
        margins = np.zeros(n_nodes)
        lengths = np.diff(self._cuts)
        starts_by_length = self._cuts[np.argsort(-lengths)]
        n_active = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        recent_scores = [np.zeros(len(lengths))]
        for depth in range(1, len(n_active)):
            nodes = starts_by_length[: n_active[depth]] + depth
            best, second_best = np.full((2, len(nodes)), -np.inf)
            best_length = np.ones(len(nodes), np.int64)
            for length, (pieces, prefix_scores) in enumerate(
                zip(self._ending, recent_scores), start=1
            ):
                score = (
                    self._scores.take(pieces.take(nodes)) + prefix_scores[: len(nodes)]
                )
                np.maximum(best_length, length * (score > best), out=best_length)
                np.maximum(second_best, np.minimum(best, score), out=second_best)
                np.maximum(best, score, out=best)
            forward[nodes], last_length[nodes] = best, best_length
            margins[nodes] = np.maximum(best, np.finfo(float).min) - second_best
            recent_scores = [best, *recent_scores[: len(self._ending) - 1]]
        return forward, last_length, margins

    def _a_star(
        self, segments: list[tuple[int, int]]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the loss and per-segment pieces of every path through the segments, best first.

        A partial path runs from a node to the end. Its priority is its own score plus the node's forward score, stored
        as the loss relative to the best path. Ties are broken in LIFO order, which favors shorter pieces to match the
        Viterbi pass.
        """
        tie_breaker = count(0, -1)
        queue = [(0.0, next(tie_breaker), len(segments) - 1, segments[-1][1], None)]
        while queue:
            loss, _, segment, node, path = heapq.heappop(queue)
            if node == segments[segment][0]:
                if segment == 0:
                    yield loss, _pieces_per_segment(path, len(segments))
                    continue
                segment -= 1
                node = segments[segment][1]
            start = segments[segment][0]
            pieces = self._ending[: node - start, node].tolist()
            for length in range(len(pieces), 0, -1):
                if (piece := pieces[length - 1]) != NO_PIECE:
                    heuristic = (
                        self._forward.item(node - length)
                        if node - length > start
                        else 0.0
                    )
                    total = (
                        loss
                        + self._forward.item(node)
                        - heuristic
                        - self._scores.item(piece)
                    )
                    heapq.heappush(
                        queue,
                        (
                            total,
                            next(tie_breaker),
                            segment,
                            node - length,
                            (segment, piece, path),
                        ),
                    )


def _pieces_per_segment(path: tuple | None, n_segments: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_segments)]
    while path:
        segment, piece, path = path
        pieces[segment].append(piece)
    return pieces

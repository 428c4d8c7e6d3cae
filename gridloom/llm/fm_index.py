"""FM-index over a sequence of integer symbols, built within a task, with vectorized phrase search."""

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 16
LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._bytes = np.pad(packed, (0, 8 - len(packed) % 8))
        self._words = self._bytes.view("<u8")
        self._before = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]
        self.n_zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._bytes[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """Wavelet tree in matrix layout: one bit vector per level, each stably sorted by the previous level's bit.

    Levels run from the least to the most significant bit, so the sequence is fully sorted after the last level.
    A traversal therefore returns the number of smaller symbols plus the symbol's rank: the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries smaller than each symbol, plus the equal entries before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for bit, level in enumerate(self._levels):
            is_set = level.get(positions) if symbols is None else symbols >> bit & 1
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """Index over positive symbols: a Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._n_rows = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count of the suffixes that start with each phrase, using backward search.

        Phrase k is ``symbols[starts[k] : starts[k] + lengths[k]]``. Negative symbols never match.
        """
        row_bounds = np.tile([[0], [self._n_rows]], len(starts))
        remaining = lengths.copy()
        active = np.flatnonzero(remaining)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            low, high = row_bounds[:, active] = np.where(
                symbol < 0,
                0,
                self._transform.sorted_rank(row_bounds[:, active], symbol),
            )
            active = active[(low < high) & (remaining[active] > 0)]
        return row_bounds[0], row_bounds[1] - row_bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty_like(rows)
        active, n_steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._is_sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            n_steps = n_steps + 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a sentinel smaller than all others.

    Each iteration sorts only the suffixes that are still tied, which keeps long repeats cheap.
    """
    n = len(symbols)
    rank = symbols.astype(np.int64)
    order = np.arange(n)
    tied = np.arange(n)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return order

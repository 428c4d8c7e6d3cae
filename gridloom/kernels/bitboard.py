"""Bitboard neighbourhood operations on 8x8 blocks packed into 64 bits, with bit index ``8 * row + column``.

Only bitwise operators are used, so the functions work on both NumPy ``uint64`` arrays and 64-bit SQL expressions.
"""

from functools import reduce
from operator import and_, or_

BLOCK_SIDE = 8

# Entry k masks the first k rows (or columns) of a block.
ROW_PREFIX_MASKS = tuple((1 << 8 * k) - 1 for k in range(BLOCK_SIDE + 1))
COLUMN_PREFIX_MASKS = tuple(
    ((1 << k) - 1) * 0x0101010101010101 for k in range(BLOCK_SIDE + 1)
)
ALL_BITS = ROW_PREFIX_MASKS[BLOCK_SIDE]

# Offsets of the eight neighbours, clockwise from north.
COMPASS_OFFSETS = ((-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1))


def shifted_bit_plane(neighborhood, di, dj):
    """Return a bit plane marking each position whose neighbour at offset ``(di, dj)`` is occupied.

    ``neighborhood`` maps block offsets to bitboards for the 3x3 blocks centred on the current one.
    """
    top, row_shift = divmod(di, BLOCK_SIDE)
    left, column_shift = divmod(dj, BLOCK_SIDE)

    def shift_columns(block_row):
        if not column_shift:
            return neighborhood[block_row, left]
        mask = COLUMN_PREFIX_MASKS[BLOCK_SIDE - column_shift]
        carry_in = (
            neighborhood[block_row, left + 1] << (BLOCK_SIDE - column_shift)
        ) & (ALL_BITS ^ mask)
        return ((neighborhood[block_row, left] >> column_shift) & mask) | carry_in

    if not row_shift:
        return shift_columns(top)
    return (shift_columns(top) >> 8 * row_shift) | (
        shift_columns(top + 1) << (64 - 8 * row_shift)
    )


def neighbor_planes(neighborhood):
    """Return the bit planes of the eight neighbours, clockwise from north."""
    return [shifted_bit_plane(neighborhood, di, dj) for di, dj in COMPASS_OFFSETS]


def sum_bit_planes(planes):
    """Count the set planes at each position, returning one plane per binary digit, least significant first.

    The number of input planes must be a power of two.
    """
    if len(planes) == 1:
        return list(planes)
    half = len(planes) // 2
    left_sum = sum_bit_planes(planes[:half])
    right_sum = sum_bit_planes(planes[half:])
    digits = [left_sum[0] ^ right_sum[0]]
    carry = left_sum[0] & right_sum[0]
    for a, b in zip(left_sum[1:], right_sum[1:]):
        digits.append(a ^ b ^ carry)
        carry = (a & b) | (carry & (a ^ b))
    return [*digits, carry]


def match_counts(digits, counts):
    """Return a mask of the positions whose count, given as binary digits, is in ``counts``."""
    matches = (
        reduce(and_, (d if n >> k & 1 else ~d for k, d in enumerate(digits)))
        for n in sorted(counts)
    )
    return reduce(or_, matches, digits[0] & 0)


def apply_rule(bits, digits, keep, fill):
    """Return a mask of occupied positions whose count is in ``keep`` and empty ones whose count is in ``fill``."""
    return (bits & match_counts(digits, keep)) | (~bits & match_counts(digits, fill))

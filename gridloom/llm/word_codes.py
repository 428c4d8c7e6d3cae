"""Encoding of texts as sequences of word hashes, which are smaller than the words and faster to compare."""

import numpy as np
import pyarrow as pa
import xxhash

from gridloom.llm.text import binary_array, flatten_bytes

CODE_BYTES = 4
# XXH32 processes inputs of at least this size in stripes. Such words are rare, so only they are hashed individually.
STRIPE_BYTES = 16
PRIME_1 = 2654435761
PRIME_2 = 2246822519
PRIME_3 = 3266489917
PRIME_4 = 668265263
PRIME_5 = 374761393


def coded_texts(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenated XXH32 digests of its lowercased words."""
    data, offsets = flatten_bytes(texts)
    normalized = np.insert(data, offsets, ord(" ")).tobytes().lower()
    data = np.frombuffer(normalized, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    digests = _xxh32_hashes(normalized, starts, ends).astype(">u4").tobytes()
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return binary_array(digests, word_offsets * CODE_BYTES).cast(pa.binary())


def _xxh32_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH32 hash of each byte range."""
    lanes = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=1).copy()
    lengths = ends - starts
    sizes = lengths.astype(np.uint32)
    hashes, tail_starts = sizes + PRIME_5, starts + (lengths & ~3)

    def mix_round(
        values: np.ndarray, rotation: int, prime: int, mask: np.ndarray
    ) -> np.ndarray:
        mixed = hashes + values
        return (
            hashes
            + ((mixed << rotation | mixed >> 32 - rotation) * prime - hashes) * mask
        )

    for offset in range(0, STRIPE_BYTES - 4, 4):
        hashes = mix_round(
            lanes.take(starts + offset, mode="clip") * PRIME_3,
            17,
            PRIME_4,
            sizes >= offset + 4,
        )
    tail = lanes.take(tail_starts)
    for offset in range(3):
        hashes = mix_round(
            (tail >> 8 * offset & 0xFF) * PRIME_5, 11, PRIME_1, sizes & 3 > offset
        )
    hashes = (hashes ^ hashes >> 15) * PRIME_2
    hashes = (hashes ^ hashes >> 13) * PRIME_3
    hashes ^= hashes >> 16
    long_idx = np.flatnonzero(sizes >= STRIPE_BYTES)
    hashes[long_idx] = [
        xxhash.xxh32_intdigest(data[a:b])
        for a, b in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    ]
    return hashes

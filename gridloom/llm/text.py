"""Tokenization and normalization helpers for text comparison. Lowercasing applies only to ASCII A-Z."""

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiter sets, each written as the body of a regex character class.
WHITESPACE = r"\x09-\x0D\x20"
NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# bytes.translate table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
ALPHANUMERIC_LOWER_TABLE = re.sub(
    f"[{NON_ALPHANUMERIC}]".encode(), b" ", bytes(range(256))
).lower()


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def tokenize_alphanumeric(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the lowercased words of all texts, and the word offsets that delimit each text."""
    data, offsets = flatten_bytes(texts)
    normalized = (
        np.insert(data, offsets, ord(" ")).tobytes().translate(ALPHANUMERIC_LOWER_TABLE)
    )
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = binary_array(
        normalized.translate(None, b" "), np.r_[0, np.cumsum(ends - starts)]
    )
    return words, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )

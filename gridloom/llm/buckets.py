"""Pack small records into buckets to reduce shuffle overhead.

Each packed row has a ``bucket`` key and, for each column, a list of that bucket's values.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_BYTES_PER_BUCKET = 4 << 20


def estimate_bucket_count(df: DataFrame) -> int:
    """Derive the bucket count from the size of the ``text`` column, so that buckets don't grow with the table."""
    return (
        df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1


def assign_hash_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket so that equal hashes are co-located."""
    return (hashes.astype(np.uint32) % n_buckets).astype(np.min_scalar_type(n_buckets))


def get_local_bucket(ids: pa.Array) -> int:
    """Return a negative bucket key used only by the documents with these ids."""
    return -1 - (xxhash.xxh64_intdigest(repr(ids.to_pylist())) >> 1)


def pack_by_bucket(buckets: np.ndarray, **columns) -> pa.RecordBatch:
    """Group records into one row per bucket, collecting each column's values into a list."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = buckets[1:] != buckets[:-1]
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[offsets[:-1]].astype(np.int64), **lists})


def unpack_buckets(table: pa.Table, *column_names: str) -> pa.RecordBatch:
    """Explode the given list columns into one row per element."""
    return pa.record_batch(
        {name: pc.list_flatten(table[name]).combine_chunks() for name in column_names}
    )


def dense_rank_ids(ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in ascending order and the zero-based dense rank of each input id."""
    encoded = ids.dictionary_encode()
    distinct_ids = encoded.dictionary.sort()
    return (
        distinct_ids,
        pc.index_in(encoded.dictionary, distinct_ids).take(encoded.indices).to_numpy(),
    )

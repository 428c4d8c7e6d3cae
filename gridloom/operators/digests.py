"""Cryptographic digests for comparing masks of any size without collecting a whole mask in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators import blocks
from gridloom.operators.blocks import BITS, BLOCK_KEYS, BLOCK_TILING
from gridloom.operators.tiles import TILE_KEYS

N_BRANCHES = 4096


def mask_digests(packed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``(by..., n_cells, digest)`` for each packed mask. Digests match only if the cells are identical.

    The digest is the root of a SHA-256 Merkle tree. Each leaf hashes the sorted blocks of one tile, and tiles are
    hash-partitioned into a fixed number of branches, so group size does not grow with the width of a mask.
    """
    tiled = BLOCK_TILING.assign(packed).withColumn(
        "_branch", F.pmod(F.xxhash64(*TILE_KEYS), F.lit(N_BRANCHES))
    )
    merge_aggs = [F.sum("n_cells").alias("n_cells"), _digest_agg(F.col("digest"))]
    return (
        tiled.repartition(*by, "_branch")
        .groupBy(*by, "_branch", *TILE_KEYS)
        .agg(
            blocks.count_bits(BITS).alias("n_cells"),
            _digest_agg(F.concat_ws(" ", *BLOCK_KEYS, "bits")),
        )
        .groupBy(*by, "_branch")
        .agg(*merge_aggs)
        .groupBy(*by)
        .agg(*merge_aggs)
    )


def _digest_agg(values: Column) -> Column:
    return F.sha2(F.array_join(F.sort_array(F.collect_list(values)), ","), 256).alias(
        "digest"
    )

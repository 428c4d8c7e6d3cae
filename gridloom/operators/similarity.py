"""Duplicate and near-duplicate grid detection. ``key`` is the single non-null column that identifies a grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.coordinates import explode_range
from gridloom.functions.words import UInt64Column
from gridloom.operators import blocks
from gridloom.operators.blocks import BITS, BLOCK_KEYS
from gridloom.operators.digests import mask_digests
from gridloom.operators.joins import (
    join_on,
    join_salted,
    disable_broadcast,
    repartition_for_fanout,
)
from gridloom.operators.tiles import TILE_KEYS
from gridloom.sources.scratch import materialize

# Signatures are computed in parts, each small enough for a single code-generated aggregate.
SIGNATURE_PARTS, PART_HASHES = 24, 16
SIGNATURE_HASHES = SIGNATURE_PARTS * PART_HASHES
N_BANDS = 384
# Expected number of LSH band collisions for a pair at the similarity threshold.
MEETINGS_AT_THRESHOLD = 4
# Bits kept per hash in a sketch, chosen so that one part fits in a long.
SKETCH_BITS = 64 // PART_HASHES
# Pairs whose sketch similarity is up to this many standard deviations below the threshold are still compared exactly.
SKETCH_TOLERANCE = 3.5
BUCKET_CHUNK = 1000


def find_duplicate_grids(mask: DataFrame, key: str) -> DataFrame:
    """Group grids that are identical up to translation, returning ``(key, n_cells, first_grid, n_grids)``.

    ``first_grid`` is the lowest key in the grid's group and ``n_grids`` is the group size.
    """
    packed = _repartition_by_tile(blocks.pack(mask, [key]), key)
    origins = (
        blocks.unpack(packed, [key])
        .groupBy(key)
        .agg(F.min("i").alias("top"), F.min("j").alias("left"))
    )
    normalized = blocks.explode_set_bits(join_on(packed, origins, [key])).selectExpr(
        key, "i - top AS i", "j - left AS j"
    )
    return _group_by_digest(blocks.pack(normalized, [key]), key)


def find_similar_grids(mask: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return ``(grid_a, grid_b, n_shared, similarity)`` for pairs with Jaccard similarity in ``[threshold, 1)``.

    Candidates come from :func:`candidate_pairs`, but all returned values are exact. Identical grids are deduplicated
    up front and expanded again at the end, so large numbers of duplicates add no candidates.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError(
            f"the threshold must be at least 0.5 and below 1, not {threshold}"
        )
    packed = materialize(_repartition_by_tile(blocks.pack(mask, [key]), key), "blocks")
    grids = _group_by_digest(packed, key)
    canonical_keys = grids.filter(F.col(key) == F.col("first_grid")).select(key)
    signatures = materialize(
        minhash_signatures(join_on(packed, canonical_keys, [key]), key), "signatures"
    )
    candidates = _filter_by_sketch_distance(
        candidate_pairs(signatures, key, threshold), signatures, key, threshold
    )

    def alias_blocks(key_alias: str, bits_alias: str) -> DataFrame:
        return packed.withColumnsRenamed({key: key_alias, "bits": bits_alias})

    joined = join_on(
        join_on(candidates, alias_blocks("a", "bits"), ["a"]),
        alias_blocks("b", "other"),
        ["b"],
        BLOCK_KEYS,
    )
    pairs = (
        joined.groupBy("a", "b", "n_both")
        .agg(blocks.count_bits(BITS & UInt64Column("other")).alias("n_shared"))
        .withColumn("similarity", F.expr("n_shared / (n_both - n_shared)"))
        .filter(F.col("similarity") >= threshold)
    )
    for side in ("a", "b"):
        pairs = join_on(
            pairs,
            grids.select(
                F.col("first_grid").alias(side), F.col(key).alias(f"copy_{side}")
            ),
            [side],
        )
    ordered_keys = [
        F.least("copy_a", "copy_b").alias("grid_a"),
        F.greatest("copy_a", "copy_b").alias("grid_b"),
    ]
    return pairs.select(*ordered_keys, "n_shared", "similarity")


def minhash_signatures(packed: DataFrame, key: str) -> DataFrame:
    """Compute each grid's MinHash signature, returning ``(key, n_cells, signature, sketch)``.

    ``sketch`` holds the low bits of each hash, packed into longs (b-bit MinHash).
    """
    minhashes_sql = ", ".join(f"min(xxhash64(seed ^ {k}))" for k in range(PART_HASHES))
    low_bits = [
        f"shiftleft(minima[{k}] & {(1 << SKETCH_BITS) - 1}, {k * SKETCH_BITS})"
        for k in range(PART_HASHES)
    ]
    return (
        blocks.explode_set_bits(_repartition_by_tile(packed, key))
        .withColumn("_part", explode_range(F.lit(1), F.lit(SIGNATURE_PARTS)))
        .withColumn("seed", F.xxhash64("i", "j", "_part"))
        .groupBy(key, "_part")
        .agg(F.count("*").alias("n_cells"), F.expr(f"array({minhashes_sql}) AS minima"))
        .groupBy(key, "n_cells")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_part, minima, {' | '.join(low_bits)} AS sketch))) AS parts"
            )
        )
        .selectExpr(
            key,
            "n_cells",
            "flatten(parts.minima) AS signature",
            "parts.sketch AS sketch",
        )
    )


def hashes_per_band(threshold: float) -> int:
    """Return the number of hashes each band randomly samples from a signature, e.g. 20 at a threshold of 0.8."""
    return min(
        int(math.log(MEETINGS_AT_THRESHOLD / N_BANDS, threshold)), SIGNATURE_HASHES // 4
    )


def candidate_pairs(signatures: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return ``(a, b, n_both)`` for grids of compatible sizes that collide in at least one LSH band.

    Large buckets are split into chunks. The bands depend only on the threshold, so a pair's probability of becoming a
    candidate is the same in any table. At a threshold of 0.8, it is 96% for a similarity of 0.8, 99.7% for 0.83,
    2% for 0.6, and 0.1% for 0.5.
    """
    n_hashes = hashes_per_band(threshold)
    band_sql = ", ".join(
        f"signature[int(pmod(xxhash64(_band, {k}), {SIGNATURE_HASHES}))]"
        for k in range(n_hashes)
    )
    members = repartition_for_fanout(signatures, key).withColumn(
        "_band", explode_range(F.lit(1), F.lit(N_BANDS))
    )
    members = members.select(
        key, "n_cells", F.expr(f"xxhash64(_band, {band_sql}) AS bucket")
    )
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    members = join_on(
        members,
        bucket_sizes.select("bucket", F.ceil(F.col("count") / BUCKET_CHUNK).alias("n")),
        ["bucket"],
    )
    members = materialize(members, "shared-buckets")

    salt = F.pmod(F.xxhash64(key), "n")
    all_salts = explode_range(F.lit(0), F.col("n") - 1)
    left = members.select(
        "bucket",
        F.col(key).alias("a"),
        F.col("n_cells").alias("n_a"),
        salt.alias("chunk"),
    )
    right = members.select(
        "bucket",
        F.col(key).alias("b"),
        F.col("n_cells").alias("n_b"),
        all_salts.alias("chunk"),
    )
    return (
        repartition_for_fanout(left, "bucket", "chunk")
        .join(disable_broadcast(right), ["bucket", "chunk"])
        .filter(
            (F.col("a") < F.col("b"))
            & (F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= threshold)
        )
        .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n_both"))
        .distinct()
    )


def _filter_by_sketch_distance(
    pairs: DataFrame, signatures: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Drop pairs whose sketches differ in too many hashes, before shuffling any of their cells."""
    low_bit_mask = sum(1 << k * SKETCH_BITS for k in range(PART_HASHES))
    mismatch_sql = " | ".join(f"shiftright(x ^ y, {bit})" for bit in range(SKETCH_BITS))
    part_distances_sql = f"zip_with(sketch_a, sketch_b, (x, y) -> bit_count(({mismatch_sql}) & {low_bit_mask}))"
    expected_distance = SIGNATURE_HASHES * (1 - threshold)
    for side in ("a", "b"):
        pairs = join_on(
            pairs, signatures.select(key, "sketch").toDF(side, f"sketch_{side}"), [side]
        )
    distance = F.expr(f"aggregate({part_distances_sql}, 0, (total, n) -> total + n)")
    filtered = pairs.filter(
        distance
        <= expected_distance
        + SKETCH_TOLERANCE * math.sqrt(expected_distance * threshold)
    )
    return filtered.drop("sketch_a", "sketch_b")


def _repartition_by_tile(packed: DataFrame, key: str) -> DataFrame:
    return repartition_for_fanout(
        blocks.BLOCK_TILING.assign(packed), key, *TILE_KEYS
    ).drop(*TILE_KEYS)


def _group_by_digest(packed: DataFrame, key: str) -> DataFrame:
    digests = materialize(mask_digests(packed, [key]), "digests")
    groups = digests.groupBy("digest").agg(
        F.min(key).alias("first_grid"), F.count("*").alias("n_grids")
    )
    return join_salted(digests, groups, ["digest"], [key]).drop("digest")

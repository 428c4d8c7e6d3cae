"""Tests for exact and near-duplicate detection, with adversarial inputs for short LSH bands and weak fingerprints."""

import random

from pyspark.sql import functions as F

from gridloom.operators import blocks, similarity
from gridloom.operators.regions import count_region_shapes
from tests.figures import noise, filled_rectangle
from tests.helpers import assert_rows, create_df, create_mask_df, sorted_rows


def find_zero_xor_subset(vectors):
    """Return keys whose bit vectors XOR to zero, using Gaussian elimination over GF(2)."""
    basis = {}
    for key, vector in vectors.items():
        keys = {key}
        while vector.bit_length() in basis:
            basis_vector, basis_keys = basis[vector.bit_length()]
            vector = vector ^ basis_vector
            keys = keys ^ basis_keys
        if not vector:
            return sorted(keys)
        basis[vector.bit_length()] = vector, keys
    raise ValueError("the vectors are independent")


def test_unrelated_dense_grids_produce_few_candidate_pairs(spark):
    n_grids = 2000
    cells_df = spark.range(n_grids * 256).filter("pmod(xxhash64(id), 4) > 0")
    packed_df = blocks.pack(
        cells_df.selectExpr("id div 256 AS key", "id div 16 % 16 AS i", "id % 16 AS j"),
        ["key"],
    )
    candidates_df = similarity.candidate_pairs(
        similarity.minhash_signatures(packed_df, "key"), "key", 0.8
    )
    assert candidates_df.count() < 0.05 * n_grids * (n_grids - 1) / 2


def test_recall_just_above_similarity_threshold(spark):
    grids = {}
    for k in range(300):
        cells = sorted(noise(16, 16, 0.75, seed=k))
        grids |= {
            f"{k} whole": cells,
            f"{k} thinned": random.Random(k).sample(cells, len(cells) * 4 // 5 + 1),
        }
    matched_pairs = {
        row[:2]
        for row in sorted_rows(
            similarity.find_similar_grids(create_mask_df(spark, grids), "grid", 0.8)
        )
    }
    assert (
        sum((f"{k} thinned", f"{k} whole") in matched_pairs for k in range(300))
        >= 0.93 * 300
    )


def test_xor_hash_collision_does_not_cause_false_duplicates(spark):
    comb_cells = {(i, j) for i, j in filled_rectangle(19, 20) if i % 2 == 0 or j == 0}
    gaps_df = create_df(
        spark, "i long, j long", sorted(filled_rectangle(19, 20) - comb_cells)
    )
    hashes = sorted_rows(
        gaps_df.select(
            "i", "j", *(F.xxhash64(F.lit(seed), "i", "j") for seed in (1, 2))
        )
    )
    subset = find_zero_xor_subset(
        {(i, j): 1 << 128 | a % 2**64 << 64 | b % 2**64 for i, j, a, b in hashes}
    )
    grid_a = comb_cells.union(subset[::2])
    grid_b = comb_cells.union(subset[1::2])
    mask_df = create_mask_df(spark, {"a": grid_a, "b": grid_b, "c": grid_a})
    groups_df = similarity.find_duplicate_grids(mask_df, "grid").select(
        "grid", "first_grid", "n_cells"
    )
    assert_rows(
        groups_df,
        [("a", "a", len(grid_a)), ("b", "b", len(grid_a)), ("c", "a", len(grid_a))],
    )
    assert_rows(
        count_region_shapes(mask_df, ["grid"]).select("grid", "n_regions"),
        [("a", 2), ("b", 1)],
    )

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from gridloom.llm.components import connected_components
from gridloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
    build_tile_pairs,
)
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_docs_df,
    random_words,
    with_clashing_columns,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def expected_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    words = random_words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\x0bWORDS",
        "a b c d",
        " ".join(random_words(3, 30_000)),
    ]
    for _ in range(80):
        words[rng.randrange(400)] = "edited"
        texts.append(" ".join(words))
    fingerprints = [fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    group_ids = expected_component_ids(range(len(texts)), edges)
    assert any(
        distance(fingerprints[doc_id], fingerprints[group_id]) > 3
        for doc_id, group_id in group_ids.items()
    )
    assert_rows(
        group_near_duplicates(create_docs_df(spark, texts)),
        [(i, fingerprints[i], group_ids[i]) for i in group_ids],
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_small_tiles_and_buckets_preserve_connectivity_in_dense_cluster(spark, radius):
    rng = random.Random(radius)
    centres = (
        [rng.getrandbits(64)] * 150
        + [0, (1 << 64) - 1]
        + [rng.getrandbits(64) for _ in range(150)]
    )
    perturbed = (
        c ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for c in centres
        for n in (0, radius, radius + 1)
    )
    fingerprints = {to_signed_int64(bits) for bits in perturbed}
    edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= radius
    ]
    settings = SimHashSettings(radius=radius, tile_size=16, bucket_size=64)
    edges_df = build_fingerprint_edges(
        create_df(spark, "fingerprint long", [(bits,) for bits in fingerprints]),
        settings,
    )
    assert_rows(
        connected_components(edges_df),
        expected_component_ids(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_prunes_tile_pairs_when_popcount_gap_exceeds_radius(spark):
    schema = "table int, bucket int, tile int, fewest_bits int, most_bits int, members array<long>"
    tiles_df = create_df(
        spark,
        schema,
        [(0, 0, 1, 10, 20, [1]), (0, 0, 2, 23, 23, [2]), (0, 0, 3, 24, 40, [3])],
    )
    pairs_df = build_tile_pairs(tiles_df, radius=3).select(
        F.col("left")[0], F.col("right")[0]
    )
    assert_rows(pairs_df, [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3)])


def test_connected_components_of_path_and_star_graphs_exceeding_task_edge_limit(spark):
    nodes = random.Random(4).sample(range(-5000, 5000), 3000)
    edges = [
        *zip(nodes[:1500], nodes[1:1500]),
        *((nodes[1500], node) for node in nodes[1501:]),
    ]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), links_per_task=500
    )
    assert_rows(components_df, expected_component_ids(nodes, edges).items())


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    text = " ".join(random_words(5, 2000))
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, ""),
        (4, "another text"),
    ]
    docs = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_unchanged(deduplicated_df, docs)
    assert_rows(deduplicated_df.select("doc_id"), [(3,), (None,), (8,), (4,)])


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).count() == 0

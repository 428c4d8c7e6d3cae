import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridloom.llm import exact_dedup
from gridloom.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.helpers import assert_rows, get_executed_plan, create_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_docs_df,
    lower_ascii,
    with_clashing_columns,
)


def expected_groups(texts, select_canonical_id):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[lower_ascii(text).encode()].append(doc_id)
    return [
        (
            doc_id,
            select_canonical_id(ids),
            len(ids),
            doc_id == select_canonical_id(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_match_brute_force_on_edge_case_long_and_skewed_texts(
    spark, keep, choose
):
    long_text = "Long " * 300_000
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "Éa",
        "ÉA",
        "a ",
        "a",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    texts += (
        ["Copy"] * 300
        + ["cOPY"] * 300
        + [f"the same beginning for all of them {i % 200}" for i in range(600)]
    )
    random.Random(1).shuffle(texts)
    assert_rows(
        group_exact_duplicates(create_docs_df(spark, texts), keep),
        expected_groups(texts, choose),
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs = create_df(
        spark, DOCS_SCHEMA, [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b")]
    )
    assert_rows(
        group_exact_duplicates(docs).drop("text_sha256"),
        [
            (1, 1, 3, True),
            (1, 1, 3, False),
            (None, 1, 3, False),
            (None, None, 2, True),
            (None, None, 2, False),
        ],
    )
    assert_rows(drop_exact_duplicates(docs), [(1, "a"), (None, "b")])


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: F.lit("0" * 64))
    texts = [f"{'x' * 100}{i % 7}" for i in range(700)]
    groups_df = group_exact_duplicates(create_docs_df(spark, texts))
    assert_rows(
        groups_df.drop("text_sha256"), [row[:4] for row in expected_groups(texts, min)]
    )


def test_skewed_group_is_split_across_ranges_with_one_shuffle_and_no_python_udf(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CAST(IF(id % 2 = 0, 'copy', string(id)) AS binary) AS content"
    )
    partitioned_df = exact_dedup._partition_by_range(
        skewed_df,
        F.col("content"),
        exact_dedup._sample_range_boundaries(skewed_df, F.col("content")),
    )
    assert (
        partitioned_df.groupBy("range").count().agg(F.max("count")).first()[0]
        < 9000 / 5
    )
    plan = get_executed_plan(
        exact_dedup._find_duplicate_runs(partitioned_df, F.asc("id"), ())
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_deduplication_preserves_columns_and_original_case(spark):
    docs = with_clashing_columns(
        create_docs_df(spark, ["Same", "SAME", None, "", "other"])
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert_columns_unchanged(deduplicated_df, docs)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(0, "Same"), (2, None), (4, "other")]
    )
    assert group_exact_duplicates(docs).count() == 5


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(create_docs_df(spark, [])).count() == 0

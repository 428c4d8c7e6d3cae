import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gridloom.llm.decontamination import (
    DecontaminationSettings,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from gridloom.llm.fm_index import FmIndex, suffix_array
from tests.helpers import assert_rows, get_executed_plan, create_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_docs_df,
    with_clashing_columns,
    split_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def expected_hits(text, items, window_words):
    words = split_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hits.update(range(start, start + n))
                item_ids.add(item_id)
    boundaries = sorted(hits ^ {position + 1 for position in hits})
    spans = [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return {
        "n_words": len(words),
        "n_hit": len(hits),
        "spans": spans,
        "item_ids": sorted(map(str, item_ids - {None})),
    }


@hypothesis_settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    text = [*text, 3]
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda i: text[i:]
    )
    index = FmIndex(np.array(text))
    (first_row,), (n_rows,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first_row, first_row + n_rows))) == expected


@pytest.mark.parametrize(
    "chosen",
    [
        DecontaminationSettings(),
        DecontaminationSettings(window_words=7, shard_bytes=300, block_bytes=150),
    ],
)
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, chosen):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "b7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(5, 20))) for item_id in range(12)]
    items += [
        items[0],
        (2, random_text(12)),
        (None, random_text(6)),
        (20, None),
        (21, ""),
        (22, "..."),
        (23, "X"),
        (24, "not here"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randint(0, 60)) for _ in range(80)),
        random_text(20_000),
        "a " * 5000,
    ]
    result_df = find_contamination(
        create_docs_df(spark, texts), create_df(spark, ITEMS_SCHEMA, items), chosen
    ).drop("text")
    expected = [
        {"doc_id": i, **expected_hits(text, items, chosen.window_words)}
        for i, text in enumerate(texts)
    ]
    assert collect_sorted_by_id(result_df) == expected


def test_windows_do_not_cross_documents_and_plan_has_no_shuffle(spark):
    docs = create_docs_df(spark, ["one two", "three four"]).coalesce(1)
    clean_df = find_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "two three")])
    ).filter("n_hit = 0")
    plan = get_executed_plan(clean_df)
    assert (
        clean_df.count(),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (2, 1, 0)


def test_dropping_docs_and_removing_spans_preserve_other_columns(spark):
    leaked_row = (1, "Before. Secret, answer! After: secret answer")
    docs = with_clashing_columns(
        create_df(
            spark, DOCS_SCHEMA, [leaked_row, leaked_row, (None, "clean"), (3, None)]
        )
    )
    items = create_df(spark, ITEMS_SCHEMA, [(1, "secret answer")])
    filtered_df = drop_contaminated(docs, items)
    spans_removed_df = remove_contaminated_spans(docs, items)
    assert_columns_unchanged(filtered_df, docs)
    assert_columns_unchanged(spans_removed_df, docs)
    assert_rows(filtered_df.select("doc_id"), [(None,), (3,)])
    assert_rows(
        spans_removed_df.select("text"),
        [("Before. ! After: ",)] * 2 + [("clean",), (None,)],
    )
    assert_rows(
        find_contamination(docs, items).select("n_hit"), [(4,), (4,), (0,), (0,)]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_docs_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        find_contamination(
            create_docs_df(spark, ["a"]), create_df(spark, ITEMS_SCHEMA, [])
        ).first()["n_hit"]
        == 0
    )

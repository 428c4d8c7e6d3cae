import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridloom.llm import queries, queries_sql
from gridloom.llm.__main__ import build_parser
from gridloom.llm.tables import read_corpus_table
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    assert_columns_unchanged,
    assert_leading_columns_match_sql,
    collect_sorted_by_id,
    random_words,
    with_clashing_columns,
    write_tables,
)

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES_SQL,
    queries.license_mentions: queries_sql.BASE_LICENSE_MENTIONS_SQL,
    queries.secret_spans: queries_sql.BASE_SECRET_COUNTS_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


def random_text(seed, n_words=30):
    return " ".join(random_words(seed, n_words))


# The insults and credentials below are synthetic test data.
SEEDED_DOCS = {
    100: f"{random_text(100)} you 1d10t",
    101: random_text("copy"),
    102: random_text("copy").upper(),
    103: random_text("near", 2000),
    104: random_text("near", 2001),
    105: f"{random_text(105)} {random_text('item', 10)}",
    106: f"{random_text(106)} {random_text('item', 9)}",
    107: "Not licensed under the MIT license, but the Lesser General Public License",
    108: f"😀 token: {'ab' * 12} AKIA{'MADEUP00' * 2}",
    109: None,
    110: "",
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    texts = {
        doc_id: random_text(doc_id) + " idiot" * (doc_id < 20) for doc_id in range(60)
    } | SEEDED_DOCS
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in texts.items()],
        labels=[(doc_id, None, int(doc_id < 20)) for doc_id in range(60)],
        benchmark=[(1, random_text("item")), (2, None)],
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["data_dir", "planted_dir"])
def test_queries_match_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_leading_columns_match_sql(
        query(spark, data_dir), data_dir, REFERENCE_SQL[query]
    )


def test_queries_compute_derived_columns(spark, planted_dir):
    secrets = queries.secret_spans(spark, planted_dir).filter("doc_id = 108").first()
    assert secrets["spans"] == "assign:2:33,hex:9:33,access:34:54"
    assert (
        secrets["base_sha256"] == hashlib.sha256(secrets["spans"].encode()).hexdigest()
    )
    assert (
        queries.license_mentions(spark, planted_dir)
        .filter("doc_id = 107")
        .first()["labels"]
        == "gpl,lgpl,mit"
    )
    assert_rows(
        queries.near_copies(spark, planted_dir).filter("doc_id = 110"),
        [(110, "0" * 16, 109)],
    )
    repeated_df = queries.repeated_passages(spark, planted_dir).filter("n_passages > 0")
    assert_rows(repeated_df.select("doc_id", "n_removed_words"), [(104, 2000)])


def test_generic_secret_spans_cover_full_regex_match(spark, tmp_path):
    rules = {
        "assign": (
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    # These credentials are synthetic test data.
    fragments = [
        "token=",
        "PassWd",
        "API_KEY",
        "ſecret",
        " : ",
        '"',
        " ",
        "\n",
        "\0",
        "😀",
    ]
    fragments += ["AKIA", "MADEUP00" * 2, "a1" * 8]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(300))]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                rules.items()
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(index == rule_index for _, index, _ in matches)
            for rule_index in range(len(rules))
        ]
        spans = ",".join(span for *_, span in matches)
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    data_dir = write_tables(
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    assert_rows(queries.secret_spans(spark, data_dir), expected)


def test_cli_selects_query_by_name(spark, planted_dir):
    args = build_parser().parse_args(
        ["piece-encodings", "--data", planted_dir, "--output", "unused"]
    )
    assert_rows(
        args.query(spark, args.data).groupBy("round_trips").count(), [(True, 71)]
    )


def test_language_id_is_accurate_on_held_out_split(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    rows = collect_sorted_by_id(
        queries.document_languages(spark, data_dir).join(docs, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [
        row["lang_pred"] == row["lang"]
        for row in rows
        if row["held_out"] and row["lang"] and row["text"]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_toxicity_model_beats_all_negative_baseline_on_held_out_split(spark, data_dir):
    rows = collect_sorted_by_id(
        queries.toxicity_scores(spark, data_dir).join(
            read_corpus_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["predicted"] == row["toxic"] for row in held_out) > sum(
        row["toxic"] == 0 for row in held_out
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [i for i in range(200) if zlib.crc32(b"%d" % i) % 5 == 0]
    documents = [
        (i, random_text(i) + " marker" * (i in held_out_ids), None, None, None)
        for i in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        labels=[(i, 0, int(i in held_out_ids)) for i in range(200)],
    )
    assert (
        queries.toxicity_scores(spark, data_dir).agg(F.max("predicted")).first()[0] == 0
    )


def test_pipeline_filters_seeded_docs_and_encodes_the_rest(spark, planted_dir):
    expected_ids = [*range(20, 60), 102, 103, 106, 107, 108, 110]
    assert_rows(
        corpus_pipeline.run(spark, planted_dir).select("doc_id", "round_trips"),
        [(i, True) for i in expected_ids],
    )


@pytest.mark.parametrize(
    ("name", "n_kept"), list(zip(dict(corpus_pipeline.STAGES), [11, 9, 8, 11, 11]))
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted_dir, name, n_kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text("no id")),
        *[(20, random_text("twice", 50_000))] * 2,
    ]
    docs = with_clashing_columns(
        create_df(
            spark, SCHEMAS["documents"], [(*row, None, None, None) for row in rows]
        )
    )
    result_df = stage(spark, docs, planted_dir)
    assert result_df.count() == n_kept
    if stage is not corpus_pipeline.encoded:
        assert_columns_unchanged(result_df, docs)
    assert stage(spark, docs.limit(0), planted_dir).collect() == []

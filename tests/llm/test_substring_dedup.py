import random
import tracemalloc
from difflib import SequenceMatcher
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gridloom.llm import chaining, passage_windows, substring_dedup, word_order
from gridloom.llm.chaining import (
    GAP_COST,
    Passage,
    align_chain,
    align_documents,
    chain_matches,
)
from gridloom.llm.substring_dedup import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.helpers import assert_rows, create_df, group_by_first_column, sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_clashing_columns,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def chain_score(chain):
    gaps = sum(
        x2 - x1 + y2 - y1 - 2 * n for (x1, y1, n), (x2, y2, _) in zip(chain, chain[1:])
    )
    return sum(n for *_, n in chain) - GAP_COST * gaps


@hypothesis_settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(1, 20)), min_size=1, max_size=10
    )
)
def test_first_chain_has_best_score_of_all_collinear_subsets(source_spans):
    matches = [(30 * k, y, n) for k, (y, n) in enumerate(source_spans)]
    subsets = [[]]
    for x, y, n in matches:
        subsets += [
            [*chain, (x, y, n)]
            for chain in subsets
            if not chain or chain[-1][1] + chain[-1][2] <= y
        ]
    chains = list(chain_matches(matches, max_gap=1000))
    assert chain_score(chains[0]) == pytest.approx(max(map(chain_score, subsets)))
    assert sorted(match for chain in chains for match in chain) == matches


def test_alignment_spans_edits_and_splits_at_unrelated_text():
    source = list(range(200))
    words = [
        -1,
        *source[10:30],
        -2,
        *source[31:40],
        *source[42:60],
        *range(-70, -10),
        *source[120:170],
    ]
    assert align_chain([(5, 14, 5), (115, 126, 5)], words, source, 40, 0.8) == [
        Passage(1, 49, 10, 60, 47 / 50),
        Passage(109, 159, 120, 170, 1.0),
    ]


@pytest.mark.parametrize("batch_rows", ["1", "2", "1000"])
def test_finds_boundaries_of_exact_and_edited_passages(spark, settings, batch_rows):
    passage = random_words("passage", 120)
    short_passage = random_words("short", 39)
    edited = [
        *passage[:30],
        "swapped",
        *passage[31:60],
        "added",
        *passage[60:90],
        *passage[91:],
    ]
    corpus = [
        [*random_words(0, 20), *passage, *random_words(1, 30), *short_passage],
        [*random_words(2, 5), *map(str.upper, passage)],
        [*edited, *random_words(3, 50)],
        [*random_words(4, 50), *short_passage, *random_words(5, 50)],
        random_words(6, 60) * 3,
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        docs_df = create_docs_df(
            spark, [" ".join(words) for words in corpus] + EDGE_CASE_TEXTS * 2
        )
        passages_df = find_repeated_passages(docs_df.coalesce(1))
    assert_rows(
        passages_df, [(1, 5, 125, 0, 20, 140, 1.0), (2, 0, 120, 0, 20, 140, 118 / 121)]
    )


def test_covers_all_fifty_word_repeats_without_false_positives(spark):
    rng = random.Random(1)
    lines = [random_words(k, rng.randint(8, 30)) for k in range(8)] + [
        ["again"] * 70,
        ["to", "fro"] * 40,
    ]
    corpus = [
        [word for line in rng.choices(lines, k=rng.randint(1, 7)) for word in line]
        for _ in range(120)
    ]
    # Each 30-word window of these passages occurs in a different earlier document.
    passages = [random_words(f"mosaic {k}", 50) for k in range(10)]
    corpus += [
        passage[k : k + 30] for passage in passages for k in range(21)
    ] + passages * 2
    passages_by_doc = group_by_first_column(
        sorted_rows(
            find_repeated_passages(
                create_docs_df(spark, [" ".join(words) for words in corpus])
            )
        )
    )

    margin = PassageSettings.seed_spacing - 1
    seen = set()
    for doc_id, words in enumerate(corpus):
        covered = {
            position
            for start, end, *_ in passages_by_doc[doc_id]
            for position in range(start, end)
        }
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        assert all(
            covered >= set(range(k + margin, k + 50 - margin))
            for k, window in enumerate(windows)
            if window in seen
        )
        seen.update(windows)
        for (
            start,
            end,
            source_id,
            source_start,
            source_end,
            identity,
        ) in passages_by_doc[doc_id]:
            target = words[start:end]
            source = corpus[source_id][source_start:source_end]
            assert source_id < doc_id and len(target) >= 40 and identity >= 0.8
            assert target == source or edit_distance(target, source) <= len(target) / 4


def test_finds_edited_copy_when_all_its_phrases_occur_earlier(spark):
    passage = random_words("scattered", 100)
    # The edits are synthetic test data.
    edited = ["changed" if k % 25 == 12 else word for k, word in enumerate(passage)]
    corpus = [words[k : k + 36] for words in (passage, edited) for k in range(65)] + [
        passage,
        edited,
    ]
    passages_df = find_repeated_passages(
        create_docs_df(spark, [" ".join(words) for words in corpus])
    )
    assert_rows(passages_df, [(131, 0, 100, 130, 0, 100, 0.96)])


def test_unmatched_phrases_are_searched_once_without_materializing_source_windows(
    spark,
):
    passage = random_words("unsourced", 60)
    corpus = [passage[k : k + 30] for k in range(31)] + [passage]
    with (
        patch.object(
            substring_dedup, "meetings", wraps=substring_dedup.meetings
        ) as search_spy,
        patch.object(
            substring_dedup, "materialize", wraps=substring_dedup.materialize
        ) as materialize_spy,
    ):
        assert_rows(
            find_repeated_passages(
                create_docs_df(spark, [" ".join(words) for words in corpus])
            ),
            [],
        )
    assert search_spy.call_count == 1
    assert not any(
        {"key", "source_id"} <= set(call.args[0].columns)
        for call in materialize_spy.call_args_list
    )


def test_finds_complete_edited_passages_down_to_min_identity(spark):
    corpus, expected = [], []
    for period in (5, 6, 7, 10, 20):
        for n_words in (40, 50, 60, 70, 300):
            passage = random_words(
                f"dense {period} {n_words}", (n_words // period + 1) * period - 1
            )
            # The edits are synthetic test data.
            edited = [
                word if k % period else "changed"
                for k, word in enumerate(passage, start=1)
            ]
            expected.append((len(corpus) + 1, 9, 9 + len(passage), len(corpus)))
            for words in (passage, edited):
                corpus.append(
                    [
                        *random_words(f"head {len(corpus)}", 9),
                        *words,
                        *random_words(f"tail {len(corpus)}", 9),
                    ]
                )
    passages_df = find_repeated_passages(
        create_docs_df(spark, [" ".join(words) for words in corpus])
    )
    assert_rows(passages_df.select("doc_id", "start", "end", "source_id"), expected)


def test_finds_passage_despite_longer_matches_elsewhere_in_source():
    passage = np.arange(299, dtype=np.uint32)
    edited = np.where(passage % 10 == 9, passage + 1000, passage)
    phrases = [edited[k : k + 12] for k in reversed(range(290))]
    assert align_documents(edited, np.concatenate([passage, *phrases]), 40, 0.8) == [
        Passage(0, 299, 0, 299, 270 / 299)
    ]


def test_keeps_repeated_passage_only_in_first_document(spark):
    passage = " ".join(random_words("hot", 60))
    long_text = " ".join(random_words("long", 100_000))
    rows = [(k, f"head{k}\n{passage}  tail{k}") for k in range(300)]
    rows += [rows[5], (None, passage), (300, None), (301, long_text), (302, long_text)]
    docs_df = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    deduplicated_df = remove_repeated_passages(docs_df)
    expected = [(k, f"head{k}\n  tail{k}", 60) for k in (*range(1, 300), 5)]
    expected += [
        (*rows[0], 0),
        (None, passage, 0),
        (300, None, 0),
        (301, long_text, 0),
        (302, "", 100_000),
    ]
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed_words"]
    assert_rows(deduplicated_df.select("doc_id", "text", "n_removed_words"), expected)


def test_aligning_repetitive_texts_uses_bounded_memory():
    lines = np.column_stack(
        [np.tile(np.arange(4), (1000, 1)), np.arange(10, 1010)]
    ).astype(np.uint32)
    tracemalloc.start()
    try:
        passages = align_documents(lines[1:].ravel(), lines.ravel(), 40, 0.8)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert passages == [Passage(0, 4995, 5, 5000, 1.0)]
    assert peak < 30 << 20


SMALL_VOCAB_WORD_LISTS = st.lists(st.integers(0, 2), max_size=60)


@hypothesis_settings(deadline=None)
@given(
    SMALL_VOCAB_WORD_LISTS,
    SMALL_VOCAB_WORD_LISTS,
    SMALL_VOCAB_WORD_LISTS,
    st.integers(1, 20),
)
def test_passages_are_independent_of_match_batch_size(
    head, shared, tail, matches_per_step
):
    words = np.array(head + shared + tail, np.uint32)
    source = np.array(tail + shared + head, np.uint32)
    expected = align_documents(words, source, 10, 0.8)
    with patch.object(chaining, "MATCHES_PER_STEP", matches_per_step):
        assert align_documents(words, source, 10, 0.8) == expected


@hypothesis_settings(deadline=None)
@given(SMALL_VOCAB_WORD_LISTS, st.lists(st.integers(1, 3), max_size=60))
def test_gaps_are_aligned_by_their_longest_common_blocks(words, source):
    expected = SequenceMatcher(
        None, words, source, autojunk=False
    ).get_matching_blocks()[:-1]
    assert chaining._find_common_blocks(words, source) == expected


def test_uses_small_arrow_batches_and_one_python_worker_per_task(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    steps = {}
    original_materialize = substring_dedup.materialize

    def materialize_spy(df, label):
        steps[label] = (
            spark.conf.get(config_key),
            df._jdf.queryExecution().optimizedPlan().toString(),
        )
        return original_materialize(df, label)

    passage = random_words("batched", 60)
    corpus = [passage[k : k + 30] for k in range(31)] + [passage]
    with patch.object(substring_dedup, "materialize", materialize_spy):
        find_repeated_passages(
            create_docs_df(spark, [" ".join(words) for words in corpus])
        )
    assert {n_bytes for n_bytes, _ in steps.values()} == {str(4 << 20)}
    assert steps["open-windows"][1].count("MapInArrow") == 1
    assert spark.conf.get(config_key, None) is None


@pytest.mark.parametrize(
    ("per_tile", "batch_rows"), [(4096, "10000"), (4096, "7"), (50, "100")]
)
def test_windows_match_each_earlier_source_with_shared_words_once(
    spark, settings, per_tile, batch_rows
):
    rng = random.Random(2)
    keys = [0] * 300 + [1] * 20 + list(range(2, 40))

    def build_rows(keys):
        return [
            (f"doc {rng.randrange(99)}", key, *rng.choices([0, 7, -1], [2, 3, 1], k=12))
            for key in keys
        ]

    def passes_bitmap_filter(bitmaps, source_bitmaps):
        missing = [
            (a & ~b & (1 << 64) - 1).bit_count()
            for a, b in zip(bitmaps, source_bitmaps)
        ]
        common = [a & b for a, b in zip(bitmaps, source_bitmaps)]
        return sum(missing[:4]) <= 8 and (
            any(common[8:10]) and any(common[10:]) or sum(missing[4:8]) <= 10
        )

    windows, sources = [
        (k, *row) for k, row in enumerate(build_rows([*keys, 40]))
    ], build_rows([*keys, 41])
    expected = [
        (window, source_id)
        for window, doc_id, key, *bitmaps in windows
        for source_id, source_key, *source_bitmaps in sources
        if key == source_key
        and source_id < doc_id
        and passes_bitmap_filter(bitmaps, source_bitmaps)
    ]
    with (
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}),
        patch.object(passage_windows, "WINDOWS_PER_TILE", per_tile),
    ):
        windows = create_df(
            spark, f"window long, id string, {passage_windows.WINDOWS}", windows
        )
        sources = create_df(
            spark, f"source_id string, {passage_windows.WINDOWS}", sources
        )
        assert expected
        assert_rows(passage_windows.meetings(windows, sources, 40, 0.8), expected)


def trace_search_steps(spark, corpus):
    """Run the passage search and return its result with a trace of intermediate steps.

    The trace holds the materialized DataFrames by label, plus the input and output
    DataFrames of each window-matching call under "meetings".
    """
    steps = {"meetings": []}
    original_materialize = substring_dedup.materialize
    original_search = substring_dedup.meetings

    def materialize_spy(df, label):
        steps.setdefault(label, []).append(original_materialize(df, label))
        return steps[label][-1]

    def search_spy(*args):
        steps["meetings"].append((*args[:2], original_search(*args)))
        return steps["meetings"][-1][-1]

    with (
        patch.object(substring_dedup, "materialize", materialize_spy),
        patch.object(substring_dedup, "meetings", search_spy),
    ):
        passages_df = find_repeated_passages(
            create_docs_df(spark, [" ".join(words) for words in corpus])
        )
    return passages_df, steps


def test_near_duplicate_search_returns_one_row_per_window_and_skips_unseen_phrases(
    spark, settings
):
    passage = random_words("crowd", 59)
    # The synthetic edits leave no five consecutive words intact, so the first search finds nothing.
    corpus = [
        [word if k % 5 else f"edit{copy}" for k, word in enumerate(passage, start=1)]
        for copy in range(80)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "130"}):
        passages_df, steps = trace_search_steps(spark, corpus)
        windows_df, _, matches_df = steps["meetings"][0]
        assert matches_df.count() == windows_df.select("window").distinct().count()
    assert windows_df.count() == 79 * 2 * 4
    assert_rows(
        passages_df, [(copy, 0, 59, 0, 0, 59, 48 / 59) for copy in range(1, 80)]
    )


def with_edits(words, positions, tag):
    """Replace the words at the given positions with synthetic tokens containing ``tag``."""
    return [
        f"edit{tag}x{k}" if k in positions else word for k, word in enumerate(words)
    ]


def test_phrase_isolated_by_edits_does_not_cause_all_pairs_matching(spark):
    passage = random_words("cut off", 80)
    passages_df, steps = trace_search_steps(
        spark, [with_edits(passage, (4, 5, 6), copy) for copy in range(60)]
    )
    assert sum(matches_df.count() for *_, matches_df in steps["meetings"]) == 59
    assert sum(pairs_df.count() for pairs_df in steps["pairs"][1:]) == 0
    assert_rows(
        passages_df.drop("source_id").distinct(),
        [(copy, 7, 80, 7, 80, 1.0) for copy in range(1, 60)],
    )


def test_finds_the_only_near_duplicate_that_covers_an_isolated_phrase(spark):
    passage = random_words("reached", 80)
    corpus = [with_edits(passage, (8, 9, 10), copy) for copy in range(30)]
    passages_df, steps = trace_search_steps(
        spark, [*corpus, with_edits(corpus[20], (8, 10), "last")]
    )
    assert_rows(steps["pairs"][-1], [(30, 20)])
    assert_rows(passages_df.filter("start < 11"), [(30, 0, 80, 20, 0, 80, 78 / 80)])
    other_passages_df = passages_df.filter("start >= 11").drop("source_id").distinct()
    assert_rows(
        other_passages_df, [(copy, 11, 80, 11, 80, 1.0) for copy in range(1, 31)]
    )


def test_falls_back_to_later_source_when_first_does_not_span_gap(spark):
    passage = random_words("bridged", 130)
    early_copy, late_copy = (
        with_edits(passage, range(60, 66), tag) for tag in ("early", "late")
    )
    corpus = [passage[:60], passage[66:], early_copy[:80], late_copy, passage]
    passages_df, steps = trace_search_steps(spark, corpus)
    assert len(steps["meetings"]) == 3
    assert_rows(
        passages_df.filter("doc_id = 4 AND start < 60 AND end > 66"),
        [(4, 0, 130, 3, 0, 130, 124 / 130)],
    )


def test_reads_full_texts_once_for_all_windows_and_skips_duplicate_spans(spark):
    passage = random_words("moved", 80)
    text_reads = []
    original_materialize = substring_dedup.materialize

    def materialize_spy(df, label):
        if label != "passages" and any(
            "coded-texts" in path for path in df.inputFiles()
        ):
            text_reads.append(df)
        return original_materialize(df, label)

    corpus = [passage] * 5 + [with_edits(passage, (4, 5, 6), "last")]
    with patch.object(substring_dedup, "materialize", materialize_spy):
        find_repeated_passages(
            create_docs_df(spark, [" ".join(words) for words in corpus])
        )
    assert len(text_reads) == 1
    assert_rows(text_reads[0].select("id").distinct(), [(0,), (5,)])


def test_skips_source_windows_with_too_few_remaining_words():
    spans = pa.record_batch(
        {
            "id": [1, 2],
            "words": [np.arange(n, dtype=np.uint32).tobytes() for n in (31, 33)],
        }
    )
    extents = passage_windows.WindowExtents(4, 32, 50, 62)
    batches = passage_windows._window_batches(
        extents, lambda keys, *_: np.arange(len(keys)), False, [spans]
    )
    assert pa.concat_batches(list(batches))["id"].to_pylist() == [2] * 4


def test_delta_encoding_losslessly_compresses_windows_of_repeated_words():
    words = np.repeat(
        np.random.default_rng(3).integers(1 << 32, size=5, dtype=np.uint32), 30
    )
    spans = pa.record_batch(
        {"id": [1, 2], "words": [words.tobytes(), words[20:].tobytes()]}
    )
    extents = passage_windows.WindowExtents(4, 32, 50, 62)
    for windows in passage_windows._window_batches(
        extents, lambda keys, *_: np.arange(len(keys)), False, [spans]
    ):
        encoded = passage_windows._delta_encode_windows(windows)
        assert encoded.nbytes < windows.nbytes / 3
        assert (
            pa.concat_batches(
                [
                    passage_windows._delta_decode_windows(chunk)
                    for chunk in (encoded[:3], encoded[3:])
                ]
            )
            == windows
        )
        assert (
            passage_windows._delta_decode_windows(
                passage_windows._delta_encode_windows(windows[:1])
            )
            == windows[:1]
        )


def test_source_row_with_multiple_windows_is_matched_once():
    def build_encoded_batch(ids, window, bitmaps):
        key_columns = {
            "key": [0] * len(ids),
            "tile": [0] * len(ids),
            "window": pa.array([window] * len(ids), pa.int64()),
        }
        columns = {
            **key_columns,
            "id": ids,
            **dict.fromkeys(passage_windows.BITMAPS, bitmaps),
        }
        return passage_windows._delta_encode_windows(pa.record_batch(columns))

    batches = [
        build_encoded_batch([9], 5, [1]),
        build_encoded_batch([1, 1, 1, 2, 2, 9], None, [1, 3, 7, 1, 3, 1]),
    ]
    matches = pa.concat_batches(
        list(passage_windows._match_window_batches(40, 0.8, False, batches))
    )
    assert matches.to_pydict() == {"window": [5, 5], "source_id": [1, 2]}


RUNS = st.lists(
    st.tuples(st.integers(0, 11), st.integers(1, 9)), min_size=1, max_size=20
)


@hypothesis_settings(deadline=None)
@given(
    RUNS, st.randoms(use_true_random=True), st.sampled_from([0.5, 0.7, 0.8, 0.9, 1.0])
)
def test_pruning_by_match_bounds_preserves_all_passages(runs, rng, min_identity):
    words = np.repeat(*zip(*runs)).astype(np.uint32)
    source = np.array(
        [word for word, n in runs * 2 for _ in range(n + rng.randint(-2, 2))], np.uint32
    )
    unbounded_gains = [
        np.full(len(sequence) + 1, np.inf) for sequence in (words, source)
    ]
    with (
        patch.object(chaining, "FEW_MATCHES", np.inf),
        patch.object(
            chaining._MatchBounds, "gains", {1: unbounded_gains, -1: unbounded_gains}
        ),
    ):
        expected = align_documents(words, source, 12, min_identity)
    with patch.object(chaining, "FEW_MATCHES", 0):
        assert align_documents(words, source, 12, min_identity) == expected


@hypothesis_settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([12, 40, 70]),
    st.sampled_from([0.5, 2 / 3, 0.8, 0.9, 1.0]),
)
def test_word_order_filter_accepts_both_ends_of_every_passage(
    rng, min_words, min_identity
):
    vocabulary = range(rng.choice([3, 1000]))
    edit_rate = (1 - min_identity) / 4
    words = rng.choices(vocabulary, k=rng.randint(min_words, 2 * min_words))
    edits = [
        [[word], [], [word, rng.choice(vocabulary)], [rng.choice(vocabulary)]]
        for word in words
    ]
    source = [
        word
        for options in edits
        for word in rng.choices(
            options, [1 - 3 * edit_rate, edit_rate, edit_rate, edit_rate]
        )[0]
    ]
    words, source = np.array(words, np.uint32), np.array(source, np.uint32)
    for passage in align_documents(words, source, min_words, min_identity):
        for step in (1, -1):
            spans = (
                words[passage.start : passage.end],
                source[passage.source_start : passage.source_end],
            )
            encoded_spans = [
                word_order.spelt(span[::step], np.array([0]), np.array([len(span)])).T
                for span in spans
            ]
            filter_args = *encoded_spans, min_words, min_identity
            assert word_order.may_begin(*filter_args)
            assert word_order.may_close(*filter_args) or word_order.may_go_on(
                *filter_args
            )


@hypothesis_settings(deadline=None)
@given(st.lists(st.text() | st.text("aZ\x00\x1c \t\n\x0b\x0c\rÉ\u00a0")))
def test_words_are_encoded_as_xxhash_digests(texts):
    expected = [
        b"".join(map(xxhash.xxh32_digest, text.encode().lower().split()))
        for text in texts
    ]
    assert (
        substring_dedup.coded_texts(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).count() == 0

import math
import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from gridloom.llm.character_model import (
    CharacterModel,
    count_ngrams,
    count_words,
    train_character_model,
)
from gridloom.llm.deobfuscation import Deobfuscator, build_lattice
from gridloom.llm.toxicity import (
    ToxicityTrainingSettings,
    drop_toxic,
    deobfuscate_text,
    score_toxicity,
    train_toxicity_model,
)
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    collect_sorted_by_id,
    create_docs_df,
    random_words,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# The toxic and obfuscated texts in this module are synthetic test data.
INSULTS = ["idiot", "loser", "stupid", "fool"]
BENIGN_WORDS = "you are a i the good list idea studio lost closer food cool hello world what an is so total".split()


def count_trigrams(words):
    return Counter(
        f"  {word} "[start : start + 3]
        for word in set(words)
        for start in range(len(word) + 1)
    )


def build_character_model(words):
    return CharacterModel(Counter(words), count_trigrams(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(BENIGN_WORDS, k=12) + [rng.choice(INSULTS)] * (k % 5 == 0))
        for k in range(500)
    ]
    labels = [(k, int(k % 5 == 0)) for k in range(500)] + [
        (1, None),
        (None, 1),
        (900, 1),
        (0, 0),
    ]
    docs_df = with_clashing_columns(create_docs_df(spark, texts + EDGE_CASE_TEXTS))
    return train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))


def test_words_are_counted_over_all_texts(spark):
    counts_df = count_words(
        create_docs_df(spark, [None, "", "Hello,\nhello  WÖRLD", "x2x 語 hello"])
    )
    assert_rows(counts_df, [("hello", 3), ("wörld", 1), ("x", 2), ("語", 1)])


def test_ngrams_are_counted_over_whole_words(spark):
    words = [*BENIGN_WORDS, "ab" * 100_000]
    assert dict(
        count_ngrams(
            create_df(spark, "word string", [(word,) for word in words])
        ).collect()
    ) == count_trigrams(words)


@pytest.mark.parametrize("n_copies", [2, 50])
def test_vocabulary_uses_relative_frequency_at_any_corpus_size(spark, n_copies):
    docs_df = create_docs_df(
        spark, ["the the the the the good good good rare word"] * n_copies
    )
    assert train_character_model(docs_df, min_word_share=0.25).words_by_count() == [
        "good",
        "the",
    ]


@pytest.mark.parametrize("rare", ["quartz", "привет", "\U00020000\U00020001\U00020002"])
def test_out_of_vocabulary_words_contribute_to_character_ngrams(spark, rare):
    character_model = train_character_model(create_docs_df(spark, ["good good", rare]))
    assert character_model.words_by_count() == ["good"]
    assert (
        character_model.step(" ", rare)[0]
        < character_model.step(" ", rare[::-1])[0] / 2
    )


@pytest.mark.parametrize("context", [" ", " lo", " idea", "zq"])
def test_next_character_probabilities_sum_to_nearly_one(context):
    character_model = build_character_model(INSULTS + BENIGN_WORDS * 3)
    alphabet = set(" ".join(INSULTS + BENIGN_WORDS)) - {context}
    assert (
        0.98
        < sum(
            math.exp(-character_model.step(context, character)[0])
            for character in alphabet
        )
        <= 1
    )


@pytest.mark.parametrize(
    ("stretch", "among_singles"),
    [("1d10t", False), ("l000$$3r", False), ("a f 0 0 1", True)],
)
def test_viterbi_finds_minimum_cost_path(stretch, among_singles):
    character_model = build_character_model(INSULTS + BENIGN_WORDS)
    arcs = build_lattice(stretch, among_singles)

    def path_cost(path):
        return (
            sum(arc[2] for arc in path)
            + character_model.step(" ", "".join(arc[1] for arc in path) + " ")[0]
        )

    best_path = min(product(*filter(None, arcs)), key=path_cost)
    assert Deobfuscator(character_model).decode(arcs) == "".join(
        arc[1] for arc in best_path
    )


def test_obfuscated_insults_are_restored_and_flagged(spark, model):
    expected_by_text = {
        "You 1D10T!": "you idiot!",
        "what a l0$3r": "what a loser",
        "so s t u p i d, you": "so stupid, you",
        "an i.d.i.o.t": "an idiot",
        "you are a f o o l": "you are a fool",
        "stuuuupiiiid": "stupid",
        "idioot, lo.ser, stu\N{ZERO WIDTH SPACE}pid": "idiot, loser, stupid",
        "f00000l": "fool",
        "5-t-u-p-1-d": "stupid",
        "id!ot and st*pid": "idiot and stupid",
    }
    scored_df = score_toxicity(create_docs_df(spark, expected_by_text), model)
    expected = [(*row, 1) for row in expected_by_text.items()]
    assert_rows(
        scored_df.select("text", deobfuscate_text("text", model), "predicted"), expected
    )


def test_insult_below_frequency_threshold_is_still_restored(spark):
    # The insults and their obfuscated forms are synthetic test data.
    texts = [
        " ".join([*BENIGN_WORDS, str(k)] + ["stupid"] * (k < 4)) for k in range(200)
    ]
    labels_df = create_df(spark, LABELS_SCHEMA, [(k, int(k < 4)) for k in range(200)])
    model = train_toxicity_model(
        create_docs_df(spark, texts),
        labels_df,
        ToxicityTrainingSettings(min_word_share=0.002),
    )
    obfuscated = pa.array(["stuuupid", "sstupid", "stuupid", "stuuupidly"])
    assert model.deobfuscator.restore(obfuscated).to_pylist() == [
        "stupid",
        "stupid",
        "stupid",
        "stupidly",
    ]
    assert min(model.scores(obfuscated)) > 0.5


def test_rare_insult_is_flagged_despite_many_cooccurring_words(spark):
    # The insults and their context words are synthetic test data.
    context_words = " ".join(random_words("companions", 2100))
    toxic_texts = [f"idiot {context_words} {k}" for k in range(10)] + [
        "you fool",
        "a fool",
    ]
    texts = (
        toxic_texts
        + [f"{context_words} {k}" for k in range(3)]
        + [f"you a {k}" for k in range(100)]
    )
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(k, int(k < len(toxic_texts))) for k in range(len(texts))],
    )
    insult_score, benign_score = train_toxicity_model(
        create_docs_df(spark, texts), labels_df
    ).scores(pa.array(["fool", "you a"]))
    assert insult_score > 0.5 > benign_score


def test_repeated_characters_are_collapsed_with_empty_vocabulary():
    deobfuscator = Deobfuscator(
        CharacterModel({}, count_trigrams(["quartz", "привет"]))
    )
    # The elongated spellings are synthetic test data.
    assert deobfuscator.restore(pa.array(["quaaaartz", "приииивет"])).to_pylist() == [
        "quartz",
        "привет",
    ]


def test_deobfuscation_keeps_benign_texts_benign(model):
    plain_texts = [
        "a good idea!!",
        "",
        "room 101 costs $5.",
        "1 2 3 4",
        "the  studio\nis so-so",
        "hello.world",
    ]
    restored = model.deobfuscator.restore(
        pa.array([*plain_texts, "h3ll0 w0rld, c0000l"])
    )
    assert restored.to_pylist() == [*plain_texts, "hello world, cool"]


def test_text_length_causes_no_false_negatives_or_positives(spark, model):
    long_text = " ".join(BENIGN_WORDS * 15_000)
    docs_df = with_clashing_columns(
        create_docs_df(
            spark,
            [
                long_text + " idiot",
                long_text,
                "a1" * 5000,
                "b " * 5000,
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    rows = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert [row["predicted"] for row in rows] == [1] + [0] * (len(rows) - 1)
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_drop_toxic_preserves_all_columns(spark, model):
    docs_df = with_clashing_columns(
        create_df(
            spark, DOCS_SCHEMA, [(1, "loser"), (2, "good"), (2, "good"), (None, None)]
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert_columns_unchanged(filtered_df, docs_df)
    assert_rows(filtered_df.select("doc_id"), [(2,), (2,), (None,)])


def test_empty_tables(spark, model):
    untrained_model = train_toxicity_model(
        create_docs_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_toxicity(create_docs_df(spark, ["1d10t"]), untrained_model).first()[
            "predicted"
        ]
        == 0
    )
    assert score_toxicity(create_docs_df(spark, []), model).collect() == []

import random

import numpy as np
import pytest

from gridloom.llm.gru import PAD, ByteGru
from gridloom.llm.language_id import (
    LanguageTrainingSettings,
    identify_languages,
    label_language_spans,
    train_language_model,
)
from tests.helpers import create_df
from tests.llm.corpus import collect_sorted_by_id, create_docs_df, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The first two have identical letter frequencies and differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "greek": ["αβ", "γδ"]}
TRAINING_CONFIG = LanguageTrainingSettings(n_steps=80, max_examples=120)


def random_sentence(language, n_syllables, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=n_syllables))


@pytest.fixture(scope="module")
def examples(spark):
    class_sizes = {"up": 600, "down": 30, "greek": 3}
    rows = [
        (random_sentence(language, 40, seed), language)
        for language, n in class_sizes.items()
        for seed in range(n)
    ]
    return create_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, "up"), ("", "none"), ("123", "digits"), ("abc", None)],
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) * 3 for weights in ByteGru.initial(3, 4, rng))
    )
    windows = rng.integers(0, 4, (7, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, 0] = PAD

    def loss(gru):
        return -np.log(
            gru.probabilities(windows)[:, labels, np.arange(5)][windows != PAD]
        ).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        weights = getattr(network, name)
        step = (
            1e-6 * rng.normal(size=gradient.shape) * (name != "inputs" or weights != 0)
        )
        loss_delta = loss(network._replace(**{name: weights + step})) - loss(
            network._replace(**{name: weights - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_padding_does_not_affect_probabilities(model):
    window = np.frombuffer(b"abc fed", np.uint8)[:, None]
    padded = np.pad(window, ((0, 9), (0, 0)), constant_values=PAD)
    np.testing.assert_allclose(
        model.network.probabilities(padded)[:7],
        model.network.probabilities(window),
        atol=1e-6,
    )


def test_classifies_unseen_texts_by_byte_sequence(spark, model):
    assert model.languages == ("down", "greek", "up")
    languages = list(SYLLABLES) * 20
    docs = create_docs_df(
        spark,
        [
            random_sentence(language, 2 + i, seed=1000 + i)
            for i, language in enumerate(languages)
        ],
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(docs, model))
    ] == languages


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    docs = create_docs_df(
        spark,
        [
            f"{random_sentence('up', 100_000)} {random_sentence('greek', 240_000)}",
            None,
            "abc def abc",
        ],
    )
    mixed_row, null_row, short_row = collect_sorted_by_id(
        label_language_spans(identify_languages(docs, model), model)
    )
    assert (mixed_row["lang_pred"], mixed_row["score"]) == (
        "greek",
        pytest.approx(0.75, abs=0.02),
    )
    n_up_bytes = sum(
        span["end"] - span["start"]
        for span in mixed_row["lang_spans"]
        if span["lang"] == "up"
    )
    assert (n_up_bytes, mixed_row["lang_spans"][-1]["end"]) == (
        pytest.approx(400_000, rel=0.02),
        1_599_999,
    )
    assert (null_row["lang_spans"], short_row["lang_spans"]) == (
        [],
        [{"start": 0, "end": 11, "lang": "up"}],
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_clashing_columns(
        create_docs_df(spark, [None, "", "12 ?! 😀", "語", "語"])
    )
    *no_letter_preds, letter_pred, duplicate_pred = [
        (row["lang_pred"], row["score"])
        for row in collect_sorted_by_id(identify_languages(docs, model))
    ]
    assert no_letter_preds == [("und", 0.0)] * 3
    assert (
        letter_pred == duplicate_pred
        and letter_pred[0] in model.languages
        and 0 < letter_pred[1] <= 1
    )


def test_training_is_independent_of_partitioning(examples, model):
    retrained_model = train_language_model(examples.repartition(5), TRAINING_CONFIG)
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_handles_empty_training_set_or_corpus(spark, model):
    untrained_model = train_language_model(create_df(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(create_docs_df(spark, ["abc"]), untrained_model).first()[
            "lang_pred"
        ]
        == "und"
    )
    assert identify_languages(create_docs_df(spark, []), model).collect() == []

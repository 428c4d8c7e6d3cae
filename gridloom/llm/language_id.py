"""Language identification with a bidirectional GRU over UTF-8 bytes.

The network is trained on a bounded, class-balanced sample of labelled excerpts drawn with Spark. Inference splits each
text into consecutive windows, classifies every byte, and mean-pools the byte probabilities per document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import (
    apply_to_texts,
    sanitize_text,
    struct_array,
    with_struct_fields,
)
from gridloom.llm.gru import PAD, ByteGru, fit
from gridloom.llm.text import flatten_bytes, concat_ranges

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 1000
# Oversample to compensate for dropping duplicates and texts with no letters.
OVERSAMPLING_FACTOR = 1.25
WINDOW_BYTES = 64
WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Training hyperparameters. Training uses at most ``max_examples`` excerpts of ``excerpt_chars`` characters each.

    The defaults suit a handful of languages. Dozens need a larger ``hidden_size`` and more steps.
    """

    max_examples: int = 8192
    excerpt_chars: int = 512
    hidden_size: int = 8
    n_steps: int = 300
    batch_size: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its mapping from label index to language."""

    languages: tuple[str, ...]
    network: ByteGru

    def pool(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, mean-pooled over the text's bytes."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, _, probabilities in self._passes(texts):
            np.add.at(totals, text_indices, probabilities.sum(axis=0).T)
        n_bytes = totals.sum(axis=1)
        langs = np.array([*self.languages, UNDETERMINED], object)[
            np.where(n_bytes > 0, totals.argmax(axis=1), -1)
        ]
        return struct_array(
            lang_pred=langs,
            score=(totals.max(axis=1) / np.maximum(n_bytes, 1)).round(6),
        )

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        labels = [
            probabilities.argmax(axis=1).T[valid_mask.T]
            for _, valid_mask, probabilities in self._passes(texts)
        ]
        labels = np.concatenate([[-1], *labels, [-1]])
        offsets = flatten_bytes(texts)[1]
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)), offsets)
        langs = pa.array(self.languages).take(labels[boundaries[:-1] + 1])
        list_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        spans = struct_array(
            start=boundaries[:-1] - text_starts,
            end=boundaries[1:] - text_starts,
            lang=langs,
        )
        return pa.ListArray.from_arrays(list_offsets, spans)

    def _passes(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the source text indices, non-padding mask and byte probabilities for each batch of windows."""
        data, offsets = flatten_bytes(texts)
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        for batch_start in range(0, len(text_indices), WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + WINDOWS_PER_PASS)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            yield text_indices[batch], windows != PAD, self.network.probabilities(
                windows
            )


def train_language_model(
    docs: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on labelled rows whose text contains a letter. Training is deterministic.

    If there are no such rows, the model always predicts ``und``.
    """
    examples = _sample_balanced_excerpts(
        docs.select(sanitize_text(text_col), lang_col).toDF("text", "lang"), settings
    )
    languages = tuple(sorted({lang for lang, _ in examples})) or (UNDETERMINED,)
    rng = np.random.default_rng(settings.seed)
    network = ByteGru.initial(len(languages), settings.hidden_size, rng)
    if len(languages) > 1:
        labels = np.array([languages.index(lang) for lang, _ in examples])
        batches = _random_batches(
            pa.array([text for _, text in examples]), labels, settings.batch_size, rng
        )
        network = fit(
            network,
            batches,
            np.linspace(settings.learning_rate, 0, settings.n_steps, endpoint=False),
        )
    return LanguageModel(languages, network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its mean-pooled probability ``score`` to ``docs``, replacing columns of those names.

    Null texts and texts with no letters get ``und`` with a score of 0. Ties go to the language that sorts first.
    Rows are scored independently, so duplicate rows get the same result. Texts are never truncated, and an empty
    DataFrame produces an empty result.
    """
    text = F.when(F.col(text_col).rlike(LETTER_PATTERN), F.col(text_col))
    return with_struct_fields(
        docs, apply_to_texts(model.pool, text, "lang_pred string, score double")
    )


def label_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans``: ``(start, end, lang)`` spans covering the UTF-8 bytes. Null and empty texts have no spans."""
    spans = apply_to_texts(
        model.spans, text_col, "array<struct<start: int, end: int, lang: string>>"
    )
    return docs.withColumn("lang_spans", spans)


def _sample_balanced_excerpts(
    docs: DataFrame, settings: LanguageTrainingSettings
) -> list[tuple[str, str]]:
    """Sample up to ``max_examples`` ``(language, excerpt)`` pairs, balanced across languages with enough rows.

    The text's hash, scaled by its language's row count, approximates the row's rank in a random ordering of that
    language.
    """
    docs = docs.filter(F.col("lang").isNotNull())
    lang_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return []
    lang_count = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    rank = (F.xxhash64("text", F.lit(settings.seed)) / 2.0**64 + 0.5) * lang_count
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - settings.excerpt_chars, F.lit(1)),
        )
        + 1
    )
    sample_df = (
        docs.filter(
            (
                rank
                < OVERSAMPLING_FACTOR
                * _per_language_quota(lang_counts.values(), settings.max_examples)
            )
            & F.col("text").rlike(LETTER_PATTERN)
        )
        .select(
            rank.alias("rank"),
            "lang",
            F.substr("text", start, F.lit(settings.excerpt_chars)).alias("excerpt"),
        )
        .distinct()
        .orderBy("rank", "lang")
        .limit(settings.max_examples)
    )
    return [(lang, excerpt) for _, lang, excerpt in sample_df.collect()]


def _per_language_quota(lang_counts: Iterable[int], n_examples: int) -> float:
    """Return the per-language row cap, redistributing unused quota from smaller languages to larger ones."""
    sorted_counts = sorted(lang_counts)
    for n_remaining_langs, count in zip(
        range(len(sorted_counts), 0, -1), sorted_counts
    ):
        if count * n_remaining_langs >= n_examples:
            return n_examples / n_remaining_langs
        n_examples -= count
    return sorted_counts[-1]


def _random_batches(
    texts: pa.Array, labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of windows at random offsets indefinitely, sampling each label with equal probability."""
    data, offsets = flatten_bytes(texts)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), batch_size, p=sample_weights / sample_weights.sum()
        )
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        window_starts = rng.integers(
            text_starts, np.maximum(text_starts + 1, text_ends - WINDOW_BYTES // 2)
        )
        yield _extract_windows(data, window_starts, text_ends), labels[indices]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), PAD)

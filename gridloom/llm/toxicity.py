"""Toxicity scoring on deobfuscated text.

Deobfuscation uses a character model trained on the full corpus. The score is a noisy-OR over the terms of the
deobfuscated text: each term has a learned probability of making a document toxic. Benign words have probability 0, so
long texts neither dilute a toxic term nor accumulate into a false positive.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.character_model import MIN_WORD_FREQUENCY, train_character_model
from gridloom.llm.columns import apply_to_texts, with_pushdown_barrier
from gridloom.llm.deobfuscation import Deobfuscator
from gridloom.operators.joins import broadcast_if_small, repartition_for_fanout
from gridloom.sources.scratch import materialize

THRESHOLD = 0.5
WORD_PATTERN = re.compile(r"(?<![^\W\d_])[^\W\d_]+")
# Prefixes of long words are added as stems, so that learned probabilities generalize to other word forms.
STEM_LENGTHS = (5, 7)
STEM_MARKER = "-"

N_ITERATIONS = 200
# Sparsity prior for the lexicon: a term must explain more than DISCOUNT documents to keep a nonzero probability, and
# its count is smoothed with CLEAN_PSEUDOCOUNT additional clean documents.
DISCOUNT = 0.5
CLEAN_PSEUDOCOUNT = 0.1
# Weight of an example's other terms when computing a term's expected count. Below 1, co-occurring toxic terms don't
# explain each other away, so each is still sufficient to flag a text on its own.
TERM_COMPETITION = 0.25


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training settings. Terms associated with label 1 are fitted on at most ``max_examples`` labelled rows.

    The character model is trained on all words. Its whole-word vocabulary contains those with a relative frequency of
    at least ``min_word_share``, plus every learned term regardless of frequency.
    """

    max_examples: int = 20_000
    min_word_share: float = MIN_WORD_FREQUENCY


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-term toxicity probabilities and a background probability for texts with no known term."""

    deobfuscator: Deobfuscator
    chances: Mapping[str, float]
    background: float

    def scores(self, texts: pa.Array) -> list[float]:
        """Return the probability that each text is toxic."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.chances:
            automaton.add_word(term.removesuffix(STEM_MARKER))
        automaton.make_automaton()

        def score_text(text: str) -> float:
            # Only the few words that start with a known term need to be checked.
            starts = (
                (last + 1 - length for last, length in automaton.iter(text))
                if self.chances
                else ()
            )
            words = {
                match[0]
                for start in starts
                if (match := WORD_PATTERN.match(text, start))
            }
            matched_terms = sorted(self.chances.keys() & _expand_with_stems(words))
            return 1 - (1 - self.background) * math.prod(
                1 - self.chances[term] for term in matched_terms
            )

        return [
            score_text(text) for text in self.deobfuscator.restore(texts).to_pylist()
        ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the character model on all of ``docs`` and fit term probabilities on the labelled documents.

    ``labels`` has the id column and ``toxic`` (0 or 1). Other values, nulls and unknown ids are ignored, and 1 takes
    precedence if an id has both labels. Examples are deduplicated. Without a toxic example, no score exceeds 0.01.
    """
    char_model = train_character_model(docs, settings.min_word_share, text_col)
    texts = docs.select(id_col, text_col).toDF("id", "text")
    targets = labels.select(id_col, "toxic").toDF("id", "toxic")
    terms = apply_to_texts(
        partial(_extract_deobfuscated_terms, Deobfuscator(char_model)),
        "text",
        "array<string>",
    )
    examples = _sample_labelled_texts(texts, targets, settings.max_examples).select(
        "toxic", terms.alias("terms")
    )
    examples = materialize(examples, "toxicity-examples")

    candidates = _select_candidate_terms(examples)
    encoded = examples.mapInArrow(
        partial(_encode_term_ids, candidates), "toxic boolean, terms array<int>"
    ).toArrow()
    probs, background = _fit_noisy_or(
        encoded["terms"].combine_chunks(), encoded["toxic"].to_numpy(), len(candidates)
    )
    lexicon = {
        term: prob
        for term, prob in zip(candidates.to_pylist(), probs.tolist())
        if prob > 0
    }
    words = [term for term in lexicon if not term.endswith(STEM_MARKER)]
    stems = [
        term.removesuffix(STEM_MARKER) for term in lexicon if term.endswith(STEM_MARKER)
    ]
    return ToxicityModel(Deobfuscator(char_model, words, stems), lexicon, background)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null and empty texts get the model's background probability."""
    return apply_to_texts(model.scores, text, "double")


def deobfuscate_text(text: Column | str, model: ToxicityModel) -> Column:
    """Return the lowercased, deobfuscated text used for scoring. Null becomes an empty string."""
    return apply_to_texts(model.deobfuscator.restore, text, "string")


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` from :func:`toxicity`, and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    Existing columns with those names are replaced. Each score depends only on the row's text, so duplicate rows get
    the same score. Texts are never truncated, and empty input produces empty output.
    """
    scored = docs.withColumn("score", with_pushdown_barrier(toxicity(text_col, model)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose :func:`toxicity` is below ``threshold``, with all columns unchanged."""
    return docs.filter(toxicity(text_col, model) < threshold)


def _extract_deobfuscated_terms(
    deobfuscator: Deobfuscator, texts: pa.Array
) -> list[set[str]]:
    return [
        _expand_with_stems(set(WORD_PATTERN.findall(text)))
        for text in deobfuscator.restore(texts).to_pylist()
    ]


def _expand_with_stems(words: set[str]) -> set[str]:
    """Return the words together with their prefix stems."""
    return words.union(
        [
            word[:n] + STEM_MARKER
            for n in STEM_LENGTHS
            for word in words
            if len(word) > n
        ]
    )


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return distinct ``(text, toxic)`` for the labelled ids with the lowest hashes, shuffling only those texts."""
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sample = (
        labels.join(texts, "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_examples)
    )
    examples = texts.join(broadcast_if_small(sample, max_examples), "id").select(
        "text", "toxic"
    )
    return repartition_for_fanout(examples.distinct(), "text")


def _select_candidate_terms(examples: DataFrame) -> pa.Array:
    """Return terms found in at least two toxic examples whose toxic rate exceeds the base rate, strongest first."""
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    counts = examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.count_if("toxic").alias("n_toxic"), F.count("*").alias("n"))
    association = (F.col("n_toxic") - base_rate * F.col("n")) / F.sqrt("n")
    candidates = counts.filter((F.col("n_toxic") >= 2) & (association > 0)).orderBy(
        association.desc(), "term"
    )
    return pa.array([row.term for row in candidates.collect()], pa.string())


def _encode_term_ids(
    candidates: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each example's terms as indices into ``candidates``, dropping all other terms."""
    for batch in batches:
        term_ids = pc.index_in(batch["terms"].flatten(), candidates)
        row_ids = (
            pc.list_parent_indices(batch["terms"])
            .filter(term_ids.is_valid())
            .to_numpy()
        )
        terms = pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(batch) + 1)), term_ids.drop_null()
        )
        yield pa.record_batch({"toxic": batch["toxic"], "terms": terms})


def _fit_noisy_or(
    terms: pa.ListArray, is_toxic: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Estimate the per-term and background probabilities by expectation maximisation (EM).

    Responsibility for a toxic label is shared among the example's terms, so benign words that only co-occur with a
    toxic term are explained away by it.
    """
    term_ids = terms.flatten().to_numpy()
    row_ids = pc.list_parent_indices(terms).to_numpy()
    doc_counts = np.bincount(term_ids, minlength=n_terms) + CLEAN_PSEUDOCOUNT
    term_ids = term_ids[is_toxic[row_ids]]
    row_ids = row_ids[is_toxic[row_ids]]
    probs = np.bincount(term_ids, minlength=n_terms) / doc_counts
    background = 0.5
    for iteration in range(N_ITERATIONS):
        term_log_clean = np.log1p(-probs[term_ids])
        doc_log_clean = np.bincount(row_ids, term_log_clean, len(is_toxic))
        p_toxic = 1 - (1 - background) * np.exp(
            term_log_clean
            + TERM_COMPETITION * (doc_log_clean[row_ids] - term_log_clean)
        )
        expected_counts = probs * np.bincount(term_ids, 1 / p_toxic, n_terms)
        expected_background_count = np.sum(
            background / (1 - (1 - background) * np.exp(doc_log_clean[is_toxic]))
        )
        # Ramp up the discount gradually, since all expected counts are small until most terms are explained away.
        probs = (
            np.maximum(
                expected_counts - DISCOUNT * min(2 * iteration / N_ITERATIONS, 1), 0
            )
            / doc_counts
        )
        background = (expected_background_count + 0.1) / (len(is_toxic) + 10)
    return probs.round(6), round(float(background), 6)

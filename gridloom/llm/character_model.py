"""Character-level language model trained on the words of a corpus.

The model combines character n-grams from all words with a vocabulary of words that meet a minimum relative frequency.
Both are bounded in size: the n-grams by their alphabet, and the vocabulary by the inverse of that frequency.
Important words can be added to the vocabulary regardless of their frequency.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.sources.scratch import materialize

BOUNDARY = " "
MAX_UNICODE_CHAR = chr(0x10FFFF)
MIN_WORD_FREQUENCY = 1e-6
MIN_WORD_COUNT = 2
MAX_WORD_LETTERS = 40
# Order of the character n-gram model for out-of-vocabulary words, and its interpolation weight against the vocabulary.
NGRAM_ORDER = 3
NGRAM_WEIGHT = 0.01
# N-grams bucket non-ASCII letters into this many symbols by code point, so letters of one alphabet stay distinct.
# Together with a-z and the boundary, this gives 64 symbols and at most 262,144 n-grams.
N_SHARED_SYMBOLS = 37
N_ASCII = 128
MAX_CACHED_STEPS = 200_000


class CharacterModel:
    """Models the probability of the next letter or end of word, given the preceding letters of the word.

    While the prefix matches vocabulary words, their counts dominate the prediction. N-grams with Witten-Bell
    interpolation give every other spelling a nonzero probability. A *context* is ``BOUNDARY`` followed by the current
    prefix, truncated to its last letters once no vocabulary word starts with that prefix.
    """

    def __init__(
        self,
        word_counts: Mapping[str, int],
        ngram_counts: Mapping[str, int],
        min_count: int = MIN_WORD_COUNT,
    ):
        self._ngram_counts = ngram_counts
        self._least = min_count
        self._words = sorted(word_counts)
        self._cumulative = [0, *accumulate(word_counts[word] for word in self._words)]
        self._grams = Counter()
        self._totals = Counter()
        self._n_followers = Counter()
        for ngram, count in ngram_counts.items():
            for start in range(NGRAM_ORDER):
                self._grams[ngram[start:]] += count
        for ngram, count in self._grams.items():
            self._totals[ngram[:-1]] += count
            self._n_followers[ngram[:-1]] += 1
        self._steps = {}

    def words_by_count(self) -> list[str]:
        """Return the vocabulary sorted by ascending count."""
        return [
            word
            for _, word in sorted(
                (count, word) for word, count in self._word_counts().items()
            )
        ]

    def knowing(self, words: Iterable[str]) -> "CharacterModel":
        """Return a copy of the model with ``words`` added to the vocabulary. New words get a count of ``min_count``."""
        return CharacterModel(
            dict.fromkeys(words, self._least) | self._word_counts(),
            self._ngram_counts,
            self._least,
        )

    def context_of(self, prefix: str) -> str:
        """Return the context for a word prefix."""
        return self._shortened(BOUNDARY + prefix)

    def step(self, context: str, text: str) -> tuple[float, str]:
        """Return the cost in nats of ``text`` given ``context``, and the next context.

        Consecutive non-letters count as a single boundary.
        """
        if (cached := self._steps.get((context, text))) is None:
            if len(self._steps) >= MAX_CACHED_STEPS:
                self._steps.clear()
            cached = self._steps[context, text] = self._step(context, text)
        return cached

    def _word_counts(self) -> dict[str, int]:
        return {
            word: end - start
            for word, (start, end) in zip(self._words, pairwise(self._cumulative))
        }

    def _step(self, context: str, text: str) -> tuple[float, str]:
        cost = 0.0
        for character in text:
            if character.isalpha():
                cost -= math.log(self._probability(context, character))
                context = self._shortened(context + character)
            elif context != BOUNDARY:
                cost -= math.log(self._probability(context, BOUNDARY))
                context = BOUNDARY
        return cost, context

    def _shortened(self, context: str) -> str:
        return context if self._n_words(context) else context[1 - NGRAM_ORDER :]

    def _probability(self, context: str, character: str) -> float:
        probability = 1 / (self._n_followers[""] + 2)
        for length in range(min(NGRAM_ORDER, len(context) + 1)):
            history = _encode_letters(context[len(context) - length :])
            if n_followers := self._n_followers[history]:
                ngram_count = self._grams[history + _encode_letters(character)]
                probability = (ngram_count + n_followers * probability) / (
                    self._totals[history] + n_followers
                )
        if n_words := self._n_words(context):
            return (1 - NGRAM_WEIGHT) * self._n_words(
                context + character
            ) / n_words + NGRAM_WEIGHT * probability
        return probability

    def _n_words(self, context: str) -> int:
        """Sum the counts of vocabulary words with the context's prefix. A trailing boundary requires an exact match."""
        if not context.startswith(BOUNDARY):
            return 0
        start = bisect_left(self._words, context.strip(BOUNDARY))
        end = bisect_left(self._words, context[1:] + MAX_UNICODE_CHAR, start)
        return self._cumulative[end] - self._cumulative[start]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return ``(word, count)`` for the lowercased letter runs in the corpus. Null and empty texts are ignored."""
    # Split on spaces first, which is cheap, so the slower regex only runs on distinct tokens.
    tokens = (
        docs.select(F.explode(F.split(text_col, " ")).alias("token"))
        .groupBy("token")
        .count()
    )
    words = F.regexp_extract_all(F.lower("token"), F.lit(r"\p{L}+"), 0)
    return (
        tokens.select(F.explode(words).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def count_ngrams(words: DataFrame) -> DataFrame:
    """Return ``(ngram, count)`` for the ``word`` column, with one n-gram ending at each letter and each end of word."""
    padded = F.concat(F.lit(BOUNDARY * (NGRAM_ORDER - 1)), "word", F.lit(BOUNDARY))
    ngrams = F.regexp_extract_all(
        padded, F.lit(rf"(?=([\p{{L}}{BOUNDARY}]{{{NGRAM_ORDER}}}))")
    )
    raw_counts = (
        words.select(F.explode(ngrams).alias("letters")).groupBy("letters").count()
    )
    codes = (
        F.ascii(F.substring("letters", offset + 1, 1)) for offset in range(NGRAM_ORDER)
    )
    symbols = (
        F.char(
            F.when(code < N_ASCII, code).otherwise(N_ASCII + code % N_SHARED_SYMBOLS)
        )
        for code in codes
    )
    return raw_counts.groupBy(F.concat(*symbols).alias("ngram")).agg(
        F.sum("count").alias("count")
    )


def train_character_model(
    docs: DataFrame, min_word_share: float = MIN_WORD_FREQUENCY, text_col: str = "text"
) -> CharacterModel:
    """Train a model whose vocabulary holds the words with a relative frequency of at least ``min_word_share``.

    Words that occur only once may themselves be obfuscated, so they are excluded from the vocabulary. The n-grams
    model rare words, so each distinct word contributes to them once.
    """
    if not 0 < min_word_share <= 1:
        raise ValueError("min_word_share must be above 0 and at most 1")
    word_counts = materialize(count_words(docs, text_col), "word-counts")
    n_words = word_counts.agg(F.sum("count")).first()[0] or 0
    min_count = max(MIN_WORD_COUNT, math.ceil(min_word_share * n_words))
    vocabulary = word_counts.filter(
        (F.col("count") >= min_count) & (F.length("word") <= MAX_WORD_LETTERS)
    )
    return CharacterModel(
        dict(vocabulary.collect()), dict(count_ngrams(word_counts).collect()), min_count
    )


def _encode_letters(letters: str) -> str:
    """Map letters to the n-gram alphabet used by :func:`count_ngrams`."""
    return "".join(
        letter if letter.isascii() else chr(N_ASCII + ord(letter) % N_SHARED_SYMBOLS)
        for letter in letters
    )

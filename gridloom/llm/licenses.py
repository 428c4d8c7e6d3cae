"""Rule-based detection of licences and rights statements.

A keyword prefilter selects the rules to run on each text. Most texts contain no keywords and need only one pass over
their words. Overlaps are then resolved by priority, length and rule order: a detection is suppressed if it is contained
in an accepted detection or overlaps one of higher priority.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import apply_to_texts, with_struct_fields
from gridloom.llm.license_rules import RULES, LicenseRule
from gridloom.llm.text import ALPHANUMERIC_LOWER_TABLE

SCAN_SCHEMA = """
    n_words long,
    detections array<struct<start: int, end: int, rule: int, label: string, confidence: double, suppressed: boolean>>
"""


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` and ``score`` to ``docs``, replacing columns of those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. ``detections`` lists
    every match, including suppressed ones, with its word range and its rule's index in ``rules``. ``licenses`` holds
    the sorted, distinct labels of unsuppressed matches, and ``score`` is their highest confidence, or 0 if none.

    Null and empty texts have no words and no detections. Duplicate rows get the same result.
    Texts are never truncated, and an empty DataFrame produces an empty result.
    """
    scanned_df = with_struct_fields(
        docs, apply_to_texts(_Scanner(rules).scan, text_col, SCAN_SCHEMA)
    )
    accepted = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    licenses = F.sort_array(F.array_distinct(accepted["label"]))
    return scanned_df.withColumns(
        {
            "licenses": licenses,
            "score": F.nvl(F.array_max(accepted["confidence"]), F.lit(0.0)),
        }
    )


class _Match(NamedTuple):
    start: int
    end: int
    rule: int


class _Scanner:
    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = tuple(rules)
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        self._rules_of_keyword = defaultdict(list)
        for index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._rules_of_keyword[keyword.encode()].append(index)
        self._keywords = frozenset(self._rules_of_keyword)

    def scan(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        tokenized = (
            text.translate(ALPHANUMERIC_LOWER_TABLE).split()
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [
            (len(words), sorted(self._settle(self._matches(words))))
            for words in tokenized
        ]

    def _matches(self, words: list[bytes]) -> Iterator[_Match]:
        candidate_rules = {
            index
            for keyword in self._keywords.intersection(words)
            for index in self._rules_of_keyword[keyword]
        }
        text = b" ".join([b"", *words, b""]).decode() if candidate_rules else ""
        for index in candidate_rules:
            word_offset, char_offset = 0, 0
            for match in self._patterns[index].finditer(text):
                word_offset = word_offset + text.count(" ", char_offset, match.start())
                char_offset = match.start()
                yield _Match(word_offset, word_offset + match[0].count(" "), index)

    def _settle(self, matches: Iterator[_Match]) -> Iterator[tuple]:
        """Resolve overlaps greedily in precedence order, checking each match against accepted matches it overlaps."""
        accepted_by_position = defaultdict(list)
        for match in sorted(
            matches,
            key=lambda m: (-self._rules[m.rule].priority, m.start - m.end, m.rule),
        ):
            rule, positions = self._rules[match.rule], range(match.start, match.end)
            suppressed = any(
                self._rules[other.rule].priority > rule.priority
                or other.start <= match.start < match.end <= other.end
                for position in positions
                for other in accepted_by_position[position]
            )
            if not suppressed:
                for position in positions:
                    accepted_by_position[position].append(match)
            yield *match, rule.label, rule.confidence, suppressed

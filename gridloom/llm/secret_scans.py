"""Detect and mask credentials in text.

Aho-Corasick automata find the keywords of all rules in one pass. Each rule's regular expression is then anchored at
its keyword matches, and a match is reported only if it passes the rule's checksum or length validation.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import apply_to_texts, with_pushdown_barrier, temp_column_name
from gridloom.llm.secret_rules import RULES, SecretRule
from gridloom.llm.spans import mask_characters

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
MASK = "[SECRET]"

# Tables for bytes.translate that produce the normalised views used for keyword matching.
VIEW_TRANSLATION_TABLES = {
    "letters": bytes(range(256)).lower(),
    "hex": bytes.maketrans(b"123456789abcdef", b"0" * 15),
    "shape": bytes.maketrans(
        (string.digits + string.ascii_uppercase).encode(), b"0" * 10 + b"A" * 26
    ),
    "token": bytes.maketrans(
        (string.digits + string.ascii_letters).encode(), b"0" * 62
    ),
}


def find_secrets(text: Column | str, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return ``(kind, start, end)`` for each secret in a text, sorted by start and then by the order of ``rules``.

    Offsets are in code points. Each rule takes its leftmost non-overlapping matches, then drops those that fail
    validation. Matches of different rules may overlap. Null and empty texts return an empty array.
    """
    return apply_to_texts(_Scanner(rules).scan, text, SECRETS_SCHEMA)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add the result of :func:`find_secrets` as ``secrets``, replacing any existing column of that name.

    Duplicate rows get the same result. Texts are never truncated, and empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "secrets", with_pushdown_barrier(find_secrets(text_col, rules))
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret or group of overlapping secrets with one ``mask``, preserving all rows and other data."""
    secrets_col = temp_column_name()
    scanned_df = docs.withColumn(
        secrets_col, with_pushdown_barrier(find_secrets(text_col, rules))
    )
    return scanned_df.withColumn(
        text_col, mask_characters(F.col(text_col), F.col(secrets_col), mask)
    ).drop(secrets_col)


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[VIEW_TRANSLATION_TABLES[rule.view]]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (rule_idx, len(keyword)))
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        results = (sorted(self._secrets(text)) for text in texts.to_pylist())
        return [
            [
                (self._rules[rule_idx].kind, start, end)
                for start, rule_idx, end in matches
            ]
            for matches in results
        ]

    def _secrets(self, text: str) -> Iterator[tuple[int, int, int]]:
        for rule_idx, starts in self._keyword_starts(text).items():
            pattern, resume_at = self._patterns[rule_idx], 0
            secret_group = pattern.groupindex.get("secret", 0)
            span_group = 0 if self._rules[rule_idx].whole_match else secret_group
            for start in sorted(starts):
                if start >= resume_at and (match := pattern.match(text, start)):
                    resume_at = match.end()
                    if self._rules[rule_idx].is_valid(match[secret_group]):
                        yield match.start(span_group), rule_idx, match.end(span_group)

    def _keyword_starts(self, text: str) -> dict[int, list[int]]:
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        starts = defaultdict(list)
        for translation_table, automaton in self._automata.items():
            for last_idx, rule_entries in automaton.iter(
                ascii_bytes.translate(translation_table).decode("ascii")
            ):
                for rule_idx, length in rule_entries:
                    starts[rule_idx].append(last_idx + 1 - length)
        return starts

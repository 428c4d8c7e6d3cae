"""Helpers for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``. Spans may overlap."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger than any word or character offset, but small enough to double without overflow.
MAX_POSITION = (1 << 30) - 1


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in ascending order."""
    return _find_gaps(_find_gaps(spans))


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove word spans from the text, preserving the separators before and after each span."""

    def join_remaining_tokens(tokens: Column) -> Column:
        # Separator and word tokens alternate, so word k is token 2k + 2 (1-based).
        parts = F.transform(
            _find_gaps(spans, keep_empty=True),
            lambda gap: F.slice(
                tokens, 2 * gap["start"] + 1, 2 * (gap["end"] - gap["start"]) + 1
            ),
        )
        return F.substr(F.array_join(F.flatten(parts), ""), F.lit(2))

    tokens = F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(f"[{separators}]+|[^{separators}]+"), 0
    )
    # Bind the tokens to a lambda argument so the text is split once instead of once per gap.
    return F.when(
        F.size(spans) > 0, F.transform(F.array(tokens), join_remaining_tokens)[0]
    ).otherwise(text)


def mask_characters(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous range of characters covered by the spans with ``mask``."""
    parts = F.transform(
        _find_gaps(merge_spans(spans), keep_empty=True),
        lambda gap: F.substr(text, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, mask)).otherwise(text)


def _find_gaps(spans: Column, keep_empty: bool = False) -> Column:
    """Return the ranges no span covers. A gap occurs where the k-th smallest end precedes the next smallest start."""
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(spans["end"]), 0),
        F.array_append(F.sort_array(spans["start"]), MAX_POSITION),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        gaps, lambda gap: gap["end"] - gap["start"] >= (0 if keep_empty else 1)
    )

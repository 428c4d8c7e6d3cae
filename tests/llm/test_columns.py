"""Tests for the column helpers shared by the corpus operators."""

import random
import re

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloom.llm.columns import iter_text_slices
from gridloom.llm.spans import (
    remove_word_spans,
    mask_characters,
    merge_spans,
    total_length,
)
from gridloom.llm.text import WHITESPACE, tokenize_alphanumeric
from tests.helpers import create_df
from tests.llm.corpus import split_words


@hypothesis_settings(deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1), st.integers(1, 60))
def test_slices_cover_each_text_once_and_tokenize_correctly(texts, slice_bytes):
    column = pa.array(texts, pa.string())
    tokenized = []
    for text_slice in iter_text_slices(column, slice_bytes):
        assert (
            len(texts[text_slice]) == 1
            or len("".join(texts[text_slice]).encode()) <= slice_bytes
        )
        words, offsets = tokenize_alphanumeric(column[text_slice])
        tokenized += pa.LargeListArray.from_arrays(
            offsets, words.cast(pa.large_string())
        ).to_pylist()
    assert tokenized == [split_words(text) for text in texts]


def test_merge_mask_and_remove_handle_overlapping_spans(spark):
    rng, letters = random.Random(1), "abcdefghijkl"
    rows = [
        ([tuple(sorted(rng.sample(range(13), 2))) for _ in range(i % 5)],)
        for i in range(200)
    ]
    spans = F.col("spans")
    result_df = create_df(
        spark, "spans array<struct<start: int, end: int>>", rows
    ).select(
        spans,
        total_length(merge_spans(spans)),
        mask_characters(F.lit(letters), spans, "#"),
        remove_word_spans(F.lit(" ".join(letters)), spans, WHITESPACE),
    )
    for row_spans, n_covered, masked, remaining in result_df.collect():
        marked = "".join(
            "#" if any(start <= i < end for start, end in row_spans) else c
            for i, c in enumerate(letters)
        )
        assert (n_covered, masked) == (marked.count("#"), re.sub("#+", "#", marked))
        assert remaining.split() == list(marked.replace("#", ""))

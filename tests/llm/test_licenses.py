import re

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from gridloom.llm.license_rules import RULES, LicenseRule
from gridloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_docs_df,
    with_clashing_columns,
    split_words,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0",
        "llvm-exception",
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0-or-later",
    ],
    "Under the GNU Lesser General Public License.": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "LGPLv2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by\n * the Free Software Foundation; either version 3 of the License,"
    " or (at your option) any later version.": ["gpl-3.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd-3.0"],
    "Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© Exemple. Tous droits réservés.": ["all-rights-reserved"],
    "This file is not licensed under the Apache License, Version 2.0. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Our terms are incompatible with the GPL.": [],
    "Submit licenses to the general public, mit freundlichen Grüßen.": [],
}


def test_has_over_200_rules_with_unique_patterns():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200


def test_keyword_prefilter_has_no_false_negatives():
    def check_rule(rule):
        @hypothesis_settings(
            max_examples=12, deadline=None, derandomize=True, database=None
        )
        @given(
            st.from_regex(re.sub(r"\(\?=(.*?)\)", r"\1", rule.pattern), fullmatch=True)
        )
        def assert_contains_keyword(text):
            assert set(text.split(" ")) & set(rule.keywords)

        assert_contains_keyword()

    for rule in RULES:
        check_rule(rule)


def test_assigns_most_specific_license_labels(spark):
    rows = collect_sorted_by_id(scan_licenses(create_docs_df(spark, NOTICES)))
    assert {row["text"]: row["licenses"] for row in rows} == NOTICES
    assert all(
        (row["score"] > 0) == bool(row["licenses"]) and row["score"] <= 1
        for row in rows
    )


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    patterns = {
        "outer": "a b c",
        "inner": "b c",
        "twin": "a b c",
        "astride": "c d",
        "weak": "e f",
        "strong": "f g",
    }
    rules = [
        LicenseRule(label, ("a",), pattern, int(label == "strong"), 0.5)
        for label, pattern in patterns.items()
    ]
    keyword_row, no_keyword_row = collect_sorted_by_id(
        scan_licenses(create_docs_df(spark, ["A, b; c d e f g", "b c d e f g"]), rules)
    )
    assert keyword_row["licenses"] == ["astride", "outer", "strong"]
    suppressed = [
        (match["label"], match["start"], match["end"])
        for match in keyword_row["detections"]
        if match["suppressed"]
    ]
    assert suppressed == [("twin", 0, 3), ("inner", 1, 3), ("weak", 4, 6)]
    assert no_keyword_row["detections"] == []


def test_handles_edge_case_duplicate_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "word " * 300_000 + "MIT license and " * 20_000]
    rows = collect_sorted_by_id(
        scan_licenses(with_clashing_columns(create_docs_df(spark, texts)))
    )
    assert [row["n_words"] for row in rows] == [
        len(split_words(text)) for text in texts
    ]
    assert all(
        (row["detections"], row["licenses"], row["score"]) == ([], [], 0)
        for row in rows[:-1]
    )
    assert [match["start"] for match in rows[-1]["detections"]] == list(
        range(300_000, 360_000, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_docs_df(spark, [])).collect() == []

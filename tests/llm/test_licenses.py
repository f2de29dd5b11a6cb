"""Tests for license detection. The notices and copyright holders are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.licenses import scan_licenses, summarize_licenses
from shoptrail.llm.token_automata import TokenAutomaton, tokenize
from tests.comparison import assert_same_rows, collect_normalized_rows
from tests.llm.corpus import EDGE_CASE_DOCS, lowercase_ascii, make_texts_df

LICENSE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

ISC_LICENSE_TEXT = """/* Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies. */"""


def compute_expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_license_report_matches_naive_search(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents").collect()
    actual = queries.license_report(spark, corpus_dir).drop("labels", "score")
    assert_same_rows(actual, [compute_expected_base_columns(*row[:2]) for row in docs])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (*compute_expected_base_columns(*row[:2]), "", 0.0) for row in EDGE_CASE_DOCS
    ]
    assert_same_rows(summarize_licenses(scan_licenses(odd_docs)), expected)
    assert summarize_licenses(scan_licenses(no_docs)).collect() == []


def test_matches_on_wording_and_ignores_punctuation(spark):
    expected_by_text = {
        "MIT_License, mit\nLICENSE": (2, "mit", 1.0),
        "mit licenses; submit license; mit license; MİT license": (0, "", 0.0),
        "cc cc by": (1, "cc-by", 2 / 3),
        "CC BY-NC-SA 4.0": (1, "cc-by,cc-by-nc,cc-by-nc-sa", 1.0),
        "Apache Software License v2": (0, "apache-2.0", 1.0),
        "the GNU General Public License as published by the Free Software Foundation, either "
        "version 3": (1, "gpl,gpl-3.0", 14 / 15),
        ISC_LICENSE_TEXT: (0, "isc-grant", 1.0),
        ISC_LICENSE_TEXT.replace("and distribute", "and/or distribute"): (
            0,
            "isc-grant",
            1.0,
        ),
        ISC_LICENSE_TEXT.replace("for any", "for no"): (0, "", 0.0),
        ISC_LICENSE_TEXT.removesuffix("copies. */"): (0, "", 0.0),
    }
    actual = summarize_licenses(
        scan_licenses(make_texts_df(spark, expected_by_text))
    ).orderBy("doc_id")
    assert collect_normalized_rows(actual.select("n_base", "labels", "score")) == list(
        expected_by_text.values()
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.text("abcd", max_size=25))
def test_automaton_matches_equivalent_regex(letters):
    markup = """<<beginOptional>>d<<endOptional>> a <<beginOptional>>b <<beginOptional>>b
        <<endOptional>><<endOptional>> <<var;words=2>> <<var;match=c|d a>>"""
    expected = []
    for start in range(len(letters)):
        candidate_ends = range(start, len(letters) + 1)
        match_ends = [
            end
            for end in candidate_ends
            if re.fullmatch("d?a(bb?)?..?(c|da)", letters[start:end])
        ]
        if match_ends and (not expected or match_ends[-1] > expected[-1][1]):
            expected.append((start, match_ends[-1]))
    words = tokenize(" ".join(letters).encode())
    assert list(TokenAutomaton(markup).find(words, set(words))) == expected


@pytest.mark.parametrize(
    "markup",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", "<<var;words=2>> a", "a <<b>>"],
)
def test_automaton_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        TokenAutomaton(markup)

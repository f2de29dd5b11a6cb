"""Tests for rule-based quality filtering. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from shoptrail.llm import quantiles, queries
from shoptrail.llm.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    compute_text_stats,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    make_docs_df,
    append_clashing_values,
    prose,
    split_words,
)


def compute_expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_corpus_stats_match_reference_and_low_quality_docs_are_rejected(
    spark, corpus_dir
):
    actual = queries.quality_rule_results(spark, corpus_dir).collect()
    docs = queries.read_table(spark, corpus_dir, "documents").collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [compute_expected_base_columns(*row[:2]) for row in docs],
    )
    quality = dict(
        queries.read_table(spark, corpus_dir, "labels").drop("toxic").collect()
    )
    confusion_matrix = Counter(
        (quality.get(r.doc_id), r.kept) for r in actual if not r.base_failed
    )
    assert confusion_matrix[0, True] == 0 < confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_repetitive_text_stats_match_reference(spark):
    rng = Random(0)
    parts = ["a ", "a ", "b ", "A\n", "\n", "\r\n", "😀\t", "a b ", "<ab> ", " \n"]
    rows = [make_doc(n, "".join(rng.choices(parts, k=n % 70))) for n in range(210)]
    rows += [
        make_doc(n, f"{prose(1, 25)} {prose(n, n - 250)} {prose(1, 25)}")
        for n in (299, 300)
    ]
    actual = apply_quality_rules(make_docs_df(spark, rows)).drop("kept", "failed_rules")
    assert_same_rows(actual, [compute_expected_base_columns(*row[:2]) for row in rows])


def test_computes_stats_and_filters_edge_case_docs(odd_docs, at_scale):
    actual = apply_quality_rules(odd_docs).drop("failed_rules")
    expected = [compute_expected_base_columns(*row[:2]) for row in EDGE_CASE_DOCS]
    assert_same_rows(actual, [(*row, not row[-1]) for row in expected])
    long_docs = [row for row in EDGE_CASE_DOCS if len(split_words(row[1])) >= 50]
    assert_same_rows(
        filter_by_quality_rules(odd_docs), append_clashing_values(long_docs)
    )


def test_thresholds_adapt_to_each_document_group(spark):
    def make_code_text(seed: int) -> str:
        return prose(seed).replace(" ", "& ")

    rows = [make_doc(n, prose(n), "news", "en") for n in range(500)]
    rows += [make_doc(n, make_code_text(n), "forum", "en") for n in range(500, 600)]
    rows += [make_doc(n, make_code_text(n), "forum", "c") for n in range(600, 700)]
    groups = [
        ("news", "en"),
        ("forum", "en"),
        ("small", "en"),
        ("small", "c"),
        ("small", None),
    ]
    rows += [
        make_doc(700 + n, make_code_text(-1), *group) for n, group in enumerate(groups)
    ]
    failed = apply_quality_rules(make_docs_df(spark, rows)).where("NOT kept")
    assert_same_rows(
        failed.select("doc_id", "failed_rules"), [(700, "symbols"), (702, "symbols")]
    )


def test_merged_sketches_estimate_global_quantiles(spark):
    values = [0.0] * 50 + np.random.default_rng(0).lognormal(0, 3, 950).tolist()
    df = make_df(
        spark,
        [(0, n % 7, v) for n, v in enumerate(values)],
        "all int, lot int, v double",
    )
    merged = quantiles.merge(
        quantiles.build_quantile_sketch(df, ["all", "lot"], "v"), ["all"]
    )
    assert_same_rows(merged, quantiles.build_quantile_sketch(df, ["all"], "v"))
    _, count, *estimates = quantiles.estimate_quantiles(
        merged, ["all"], a=0.01, b=0.5, c=0.99
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf")
    assert count == 1000 and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_text_stats_plan_has_no_python_udf_or_shuffle(odd_docs, no_docs):
    plan = (
        compute_text_stats(odd_docs.select("text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert apply_quality_rules(no_docs).collect() == []

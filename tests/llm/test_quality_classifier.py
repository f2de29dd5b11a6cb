"""Tests for the quality classifier. The low-quality texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.quality_classifier import (
    SiteColumns,
    classify_quality,
    drop_low_quality,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_normalized_rows
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCS,
    make_doc,
    make_docs_df,
    append_clashing_values,
    prose,
)


def junk(seed: int) -> str:
    return prose(seed).upper().replace(" ", "!! ")


def test_predicts_held_out_labels(spark, corpus_dir):
    docs, labels = (
        queries.read_table(spark, corpus_dir, t) for t in ("documents", "labels")
    )
    scores = classify_quality(
        docs, labels.where("doc_id % 2 = 0"), queries.document_site_columns()
    )
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality")
    keep_rates = dict(held_out.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_ambiguous_text_uses_site_prior_and_sparse_site_uses_corpus_prior(spark):
    ambiguous_text = prose("doubtful").replace(" ", " | ")
    sites = {("good", "news"): prose, ("bad", "news"): junk, ("mixed", "news"): prose}
    sites["mixed", "spam"] = junk
    rows = [
        (make_text(n), *site) for site, make_text in sites.items() for n in range(30)
    ]
    labels = [(doc_id, int("!!" not in row[0])) for doc_id, row in enumerate(rows)]
    rows += [
        (ambiguous_text, *site) for site in [*sites, ("new", "news"), ("good", "new")]
    ]
    labels += [(doc_id, quality) for doc_id in range(120, 126) for quality in (0, 1)]
    docs = make_docs_df(
        spark, [make_doc(doc_id, *row) for doc_id, row in enumerate(rows)]
    )

    scores = classify_quality(
        docs, make_df(spark, labels, LABEL_SCHEMA), queries.document_site_columns()
    )
    good, bad, news, spam, new_host, new_path = scores.orderBy("doc_id").collect()[120:]
    assert good.text_score == pytest.approx(0.5, abs=0.05)
    assert [row.kept for row in (good, bad, news, spam)] == [True, False, True, False]
    assert spam.path_prior < 0.1 < 0.4 < spam.host_prior < 0.6 < 0.9 < news.path_prior
    assert new_host.path_prior == pytest.approx(0.5, abs=0.02)
    assert (
        new_path.path_prior == pytest.approx(new_path.host_prior)
        and new_path.host_prior > 0.9
    )


def test_scores_every_row_with_edge_case_docs_and_labels(spark, odd_docs, at_scale):
    label_rows = [(1, 0), (2, 0), (9, 1), (9, 1), (10, 1), (None, 1), (4, None)]
    labels = make_df(spark, label_rows, LABEL_SCHEMA)
    scores = classify_quality(
        odd_docs, labels, queries.document_site_columns()
    ).collect()
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_DOCS])
    assert all(0 <= row.score <= 1 for row in scores)
    kept_by_id = {row.doc_id: row.kept for row in scores}
    assert kept_by_id[11] and not kept_by_id[1]


@pytest.mark.parametrize("labels", [[], [(9, 1)]])
def test_keeps_all_rows_without_negative_labels(spark, odd_docs, labels):
    filtered = drop_low_quality(
        odd_docs, make_df(spark, labels, LABEL_SCHEMA), queries.document_site_columns()
    )
    assert_same_rows(filtered, append_clashing_values(EDGE_CASE_DOCS))


def test_empty_input_returns_no_scores(spark, no_docs):
    labels = make_df(spark, [(1, 1)], LABEL_SCHEMA)
    assert (
        classify_quality(no_docs, labels, queries.document_site_columns()).collect()
        == []
    )


def test_extracts_host_and_first_directory_from_url(spark):
    sites = {
        "https://WWW.Example.org/en/a/b.html?c=/d/": ("example.org", "en"),
        "http://example.org/index.html": ("example.org", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    site = SiteColumns.of_url("url")
    urls = make_df(spark, [(url,) for url in sites], "url string")
    assert collect_normalized_rows(urls.select(site.host, site.path)) == list(
        sites.values()
    )

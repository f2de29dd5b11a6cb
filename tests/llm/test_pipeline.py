"""End-to-end pipeline tests. The injected duplicates and low-quality text are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from shoptrail.llm.queries import read_table
from shoptrail.plans.scratch import materialize
from tests.builders import make_df
from tests.llm.corpus import LABEL_SCHEMA, make_doc, make_docs_df, split_words


def collect_stage_results(spark, docs: DataFrame, data_dir: str) -> list[list]:
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


@pytest.fixture
def unlabelled_dir(spark, tmp_path) -> str:
    make_df(spark, [], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    corpus_df = read_table(spark, corpus_dir, "documents")
    high_quality_df = corpus_df.join(
        read_table(spark, corpus_dir, "labels").where("quality = 1"), "doc_id"
    )
    base_doc = high_quality_df.where("n_chars > 2000").orderBy("doc_id").first()
    text = " ".join(reversed(base_doc.text.split(" ")))
    injected_texts = [text, text, f"{text} more", text.replace(" ", "### ")]
    docs = corpus_df.union(
        make_docs_df(
            spark, [make_doc(-4 + n, text) for n, text in enumerate(injected_texts)]
        )
    )

    *filter_outputs, mixed, packed = collect_stage_results(spark, docs, corpus_dir)
    retained_ids = [
        sorted(row.doc_id for row in rows if row.doc_id < 0) for rows in filter_outputs
    ]
    assert retained_ids == [[-4, -3, -2], [-3, -2], [-3]]
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (filter_outputs[-1], mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=11)
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, unlabelled_dir):
    *filter_outputs, mixed, packed = collect_stage_results(
        spark, odd_docs, unlabelled_dir
    )
    assert [len(rows) for rows in filter_outputs] == [19, 13, 13]
    assert {row.doc_id for row in packed} == {
        row.doc_id for row in filter_outputs[-1] if split_words(row.text)
    }
    assert all(row.n_chars == len(row.text) and row["a.b"] == "extra" for row in mixed)


def test_empty_corpus_returns_no_sequences(spark, no_docs, unlabelled_dir):
    no_docs.write.parquet(f"{unlabelled_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled_dir).collect() == []

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from shoptrail.llm.prefix_sums import with_prefix_sum
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_doc, make_docs_df, split_words

SOURCE_SIZE_SCHEMA = "source string, source_size long"


def compute_capped_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute the production mix targets, redistributing the excess until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_exact_budgets(plan: list) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_capped_targets(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )
    assert (
        max(Counter(r.source for r in plan if 0 < r.extra_words < r.size).values()) == 1
    )


def test_source_mix_meets_exact_budget_per_source(spark, corpus_dir):
    assert_exact_budgets(queries.source_mix(spark, corpus_dir).collect())


def test_plan_for_edge_case_rows_is_independent_of_partitioning(
    odd_docs, configure, at_scale
):
    plan = plan_mix(odd_docs, queries.MIX_CONFIG).collect()
    assert_exact_budgets(plan)
    assert_same_rows(
        [row[:2] for row in plan],
        [(d[0], len(split_words(d[1]))) for d in EDGE_CASE_DOCS],
    )
    configure({"spark.sql.shuffle.partitions": "9"})
    assert_same_rows(plan_mix(odd_docs.repartition(3), queries.MIX_CONFIG), plan)


@pytest.mark.parametrize(
    ("recipe", "targets"),
    [
        (MixConfig((3, 1, 2), 1.5, 2), [20, 280 / 3, 560 / 3]),
        (MixConfig((1,), 0.15), [10, 10, 10]),
        (MixConfig((1,), 5, 2), [20, 180, 200]),
        (MixConfig({"b": 1, None: 3, "absent": 9}, 0.5), [0, 25, 75]),
        (MixConfig({"absent": 1}), [0, 0, 0]),
    ],
)
def test_redistributes_shortfall_to_other_sources(spark, recipe, targets):
    sizes = [("a", 10), ("b", 90), (None, 100)]
    expected = [
        (*size, float(target)) for size, target in zip(sizes, targets, strict=True)
    ]
    assert_same_rows(
        compute_source_targets(make_df(spark, sizes, SOURCE_SIZE_SCHEMA), recipe),
        expected,
    )


def test_mixed_word_counts_match_plan(odd_docs):
    mixed_df = mix_documents(odd_docs, queries.MIX_CONFIG)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan_mix(odd_docs, queries.MIX_CONFIG).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    for row in mixed_df.collect():
        actual_counts[row.doc_id, row.source] += len(split_words(row.text))
        assert any(
            d[0] == row.doc_id and (d[1] or "").startswith(row.text)
            for d in EDGE_CASE_DOCS
        )
    assert actual_counts == planned_counts and mixed_df.columns == odd_docs.columns


def test_truncation_preserves_whitespace(spark):
    mixed_df = mix_documents(
        make_docs_df(spark, [make_doc(1, " a\t\tb\nc d")]), MixConfig((1,), 1.5, 2)
    )
    assert_same_rows(mixed_df.select("text"), [(" a\t\tb\nc d",), (" a\t\tb",)])


@pytest.mark.parametrize("doc_id", [7, None])
def test_budget_cutoff_can_fall_within_duplicate_rows(spark, at_scale, doc_id):
    docs = make_docs_df(
        spark, [make_doc(doc_id, "a b c d", source=None)] * 200
    ).repartition(4)
    config = MixConfig((1,), total_share=1203 / 800, max_epochs=2)
    assert_same_rows(
        plan_mix(docs, config).groupBy("taken").count(), [(8, 100), (7, 1), (4, 99)]
    )
    text_counts = mix_documents(docs, config).groupBy("text").count()
    assert_same_rows(text_counts, [("a b c d", 300), ("a b c", 1)])


def test_full_epochs_do_not_truncate_documents(spark):
    rows = [make_doc(1, "a b"), make_doc(2, "c")]
    mixed_df = mix_documents(
        make_docs_df(spark, [*rows, make_doc(3, " ")]), MixConfig((1,), 2, 2)
    )
    assert_same_rows(mixed_df, rows * 2)


def test_texts_stay_in_their_input_partition(spark):
    columns = [
        "id AS doc_id",
        "'a b c' AS text",
        "'web' AS source",
        "id div 100 AS task",
    ]
    mixed_df = mix_documents(
        spark.range(0, 400, 1, 4).selectExpr(*columns), MixConfig((1,), 0.5)
    )
    partition_changed = mixed_df.select(
        F.col("task") != F.spark_partition_id()
    ).collect()
    assert (
        len(partition_changed) == 200
        and sum(flag for (flag,) in partition_changed) == 1
    )


def test_prefix_sums_carry_across_key_ranges(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS lot", "xxhash64(id) AS key"
    )
    prefix_sums_df = with_prefix_sum(
        df, "before", F.col("id"), "lot", F.lit(1 / 3), ["key"]
    )
    totals = Counter()
    for row in prefix_sums_df.orderBy("key").collect():
        assert row.before == totals[row.lot]
        totals[row.lot] += row.id


def test_handles_empty_input_and_rejects_negative_weights(no_docs):
    assert plan_mix(no_docs, queries.MIX_CONFIG).collect() == []
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))

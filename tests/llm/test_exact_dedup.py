import hashlib
from collections import Counter, defaultdict
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_corpus_sql,
    append_clashing_values,
    lowercase_ascii,
)


def rank_duplicates() -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(EDGE_CASE_DOCS, key=lambda row: (row[0] is None, -(row[0] or 0))):
        groups[hashlib.sha256(lowercase_ascii(row[1]).encode()).hexdigest()].append(row)
    return groups


def test_exact_duplicates_match_reference_sql(spark, corpus_dir):
    actual = queries.exact_duplicates(spark, corpus_dir)
    assert_matches_corpus_sql(actual, queries.EXACT_COPIES_SQL, corpus_dir)


@pytest.mark.parametrize("counters", [1, 3, None])
def test_keeps_one_row_per_digest_regardless_of_heavy_hitter_handling(
    odd_docs, counters
):
    groups = rank_duplicates()
    expected = [
        (row[0], rows[0][0], len(rows), rank == 0, digest)
        for digest, rows in groups.items()
        for rank, row in enumerate(rows)
    ]
    assert_same_rows(find_exact_duplicates(odd_docs, counters), expected)
    deduplicated_rows = [rows[0] for rows in groups.values()]
    assert_same_rows(
        drop_exact_duplicates(odd_docs, counters),
        append_clashing_values(deduplicated_rows),
    )


def test_finds_heavy_hitter_with_exact_count(spark):
    digest_expr = "binary(string(if(id % 3 = 0, -1, id))) AS digest"
    df = spark.range(3000).selectExpr(digest_expr, "id AS rank")
    assert_same_rows(find_heavy_hitters(df, counters=3), [(b"-1", 2997, 1000)])


@settings(database=None, deadline=None)
@given(st.lists(st.binary(max_size=1)), st.integers(1, 5), st.integers(1, 20))
def test_misra_gries_undercount_is_within_error_bound(items, counters, batch_size):
    summary = misra_gries(batched(items, batch_size), counters)
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary[item] <= count


def test_empty_input_returns_no_duplicates(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_join,
)
from shoptrail.llm.parity_sketch import (
    JaccardSimilarity,
    build_parity_sketches,
    hamming_distances,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_matches_corpus_sql,
    make_doc,
    make_docs_df,
    append_clashing_values,
    lowercase_ascii,
    prose,
    make_texts_df,
    split_words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_pairs_brute_force(
    rows: list[tuple], width: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    sets = [shingles(row[1], width) for row in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    results = []
    for row, shingle_set, group_id in zip(rows, sets, groups, strict=True):
        ids = [
            other[0]
            for other, group in zip(rows, groups, strict=True)
            if group == group_id
        ]
        results.append(
            (row[0], len(shingle_set), min(set(ids) - {None}, default=None), len(ids))
        )
    return results


def apply_random_edits(text: str, rng: Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"x{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near duplicates, near misses, a chain of edits, and short texts sharing a prefix."""
    rng, edit_chain = Random(1), [prose("chain", 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    variants = [
        apply_random_edits(prose("crowd", 130), rng, rng.randint(1, 6))
        for _ in range(150)
    ]
    shared_prefix_texts = [
        f"{prose('passage', 60)} {prose(n, rng.randint(1, 25))}" for n in range(60)
    ]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *(prose(n, n) for n in range(12)),
    ]
    rng.shuffle(texts)
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def test_near_duplicate_groups_match_reference_sql(spark, corpus_dir):
    actual = queries.near_duplicate_groups(spark, corpus_dir)
    assert_matches_corpus_sql(actual, queries.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)


def test_edge_case_rows_match_brute_force(odd_docs, at_scale):
    assert_same_rows(
        find_near_duplicates(odd_docs), find_pairs_brute_force(EDGE_CASE_DOCS)
    )


@pytest.mark.parametrize(("width", "percent", "tile_rows"), [(5, 80, 3), (2, 90, 40)])
def test_finds_near_duplicates_across_tiles(spark, width, percent, tile_rows):
    rows = make_near_duplicate_corpus()
    actual = find_near_duplicates(
        make_docs_df(spark, rows), JaccardSimilarity(width, percent), tile_rows
    )
    assert_same_rows(actual, find_pairs_brute_force(rows, width, percent))


def test_jaccard_join_returns_each_edge_between_representatives_once(spark, at_scale):
    rows = make_near_duplicate_corpus()
    sets = {row[0]: frozenset(shingles(row[1])) for row in rows}
    representatives = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(sets.items())
        if shingle_set
    }
    expected = [
        (*sorted([representatives[a], representatives[b]]), len(a & b) / len(a | b))
        for a, b in combinations(representatives, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    members, edges = jaccard_join(make_docs_df(spark, rows), tile_rows=16)
    assert_same_rows(
        members,
        [
            (doc_id, len(shingle_set), representatives.get(shingle_set, doc_id))
            for doc_id, shingle_set in sets.items()
        ],
    )
    assert_same_rows(edges, expected)


def test_threshold_is_inclusive_across_size_bands(spark):
    # The three pairs share 56 of 70, 55 of 70 and 4 of 5 shingles, respectively.
    text_specs = [("a", 74), ("a", 60), ("b", 74), ("b", 59), ("c", 8), ("c", 9)]
    actual = find_near_duplicates(
        make_texts_df(spark, [prose(*spec) for spec in text_specs])
    )
    assert [row.component_id for row in actual.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    dropped_indices = {4, 9, 13, 15}
    expected = [row for i, row in enumerate(EDGE_CASE_DOCS) if i not in dropped_indices]
    assert_same_rows(drop_near_duplicates(odd_docs), append_clashing_values(expected))


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.integers(),
    st.integers(1, 300),
    st.integers(0, 30),
    st.sampled_from([30, 80, 100]),
)
def test_sketches_have_no_false_negatives(
    seed, num_words, num_edits, threshold_percent
):
    similarity = JaccardSimilarity(1, threshold_percent)
    original = prose(seed, num_words)
    texts = [
        f"w {text}"
        for text in (original, apply_random_edits(original, Random(seed), num_edits))
    ]
    first, second = (similarity.shingles(text.encode()) for text in texts)
    hashed_sets = list(similarity.hashed_sets(pa.array(texts)))
    sketches = build_parity_sketches(hashed_sets)
    assert [len(hashes) for hashes in hashed_sets] == [len(first), len(second)]
    assert hamming_distances(sketches[0], sketches[1:]) <= len(first ^ second)
    if similarity.of(first, second):
        keys = [
            [sketch.fullest() for sketch in similarity.banded_sketches(h)]
            for h in hashed_sets
        ]
        assert np.intersect1d(*map(np.concatenate, keys)).size
        assert len(first ^ second) <= similarity.max_distance(len(first), len(second))

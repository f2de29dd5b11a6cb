"""Tests for graph algorithms against dense linear algebra and brute-force references."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from shoptrail.graphs.communities import communities
from shoptrail.graphs.components import connected_components
from shoptrail.graphs.walks import pagerank
from shoptrail.queries import navigation
from tests.builders import make_df
from tests.comparison import assert_same_rows, fetch_rows

EDGE_SCHEMA = "source long, target long, weight long"
VIEWS_SQL = """(
    FROM shop_events
    WHERE event_type = 'view' AND COLUMNS(['user_session', 'product_id', 'event_time']) IS NOT NULL
)"""
TRANSITIONS_SQL = f"""
SELECT *, count(*) FROM (
    SELECT product_id, lead(product_id) OVER (
        PARTITION BY user_session, user_id ORDER BY event_time, product_id
    ) AS target
    FROM {VIEWS_SQL}
)
WHERE product_id <> target GROUP BY ALL
"""


def compute_exact_pagerank(nodes: list[int], edges: list[tuple]) -> dict[int, float]:
    index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, scores, strict=True))


def compute_modularity(edges: list[tuple], community_by_node: dict) -> float:
    total = sum(weight for *_, weight in edges)
    internal_weight, degrees = 0, Counter()
    for source, target, weight in edges:
        internal_weight += weight * (
            community_by_node[source] == community_by_node[target]
        )
        degrees[community_by_node[source]] += weight
        degrees[community_by_node[target]] += weight
    return internal_weight / total - sum(
        (degree / (2 * total)) ** 2 for degree in degrees.values()
    )


def test_product_pagerank_matches_exact_solution(spark, any_dir):
    nodes = [
        node
        for (node,) in fetch_rows(
            any_dir, f"SELECT DISTINCT product_id FROM {VIEWS_SQL}"
        )
    ]
    scores = dict(navigation.rank_products_by_navigation(spark, any_dir).collect())
    assert scores == pytest.approx(
        compute_exact_pagerank(nodes, fetch_rows(any_dir, TRANSITIONS_SQL)), rel=1e-6
    )


@pytest.mark.usefixtures("at_scale")
def test_pagerank_handles_rank_sinks_and_dangling_and_isolated_nodes(spark):
    nodes = list(range(40))
    edges = [(1, 2, 1), (2, 1, 1), *((0, leaf, leaf) for leaf in range(1, 38))]
    scores = pagerank(
        spark.range(len(nodes)).toDF("node"), make_df(spark, edges, EDGE_SCHEMA)
    )
    assert dict(scores.collect()) == pytest.approx(
        compute_exact_pagerank(nodes, edges), rel=1e-6
    )


def test_connected_components_handles_long_chains(spark):
    rng = Random(0)
    ids = rng.sample(range(-1000, 1000), 403)
    groups = [ids[:300], ids[300:401], ids[401:]]
    chains = [(*edge, 1) for group in groups for edge in pairwise(group)]
    shortcuts = [(*rng.choices(groups[1], k=2), 1) for _ in range(100)]
    actual = connected_components(
        make_df(spark, [*chains, *shortcuts, (5000, 5000, 1)], EDGE_SCHEMA)
    )
    assert_same_rows(
        actual, [(node, min(group), len(group)) for group in groups for node in group]
    )


@pytest.mark.usefixtures("at_scale")
def test_loosely_connected_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    actual = communities(
        make_df(spark, [*edges, (5, 10, 1), (15, 20, 1), (25, 30, 1)], EDGE_SCHEMA)
    )
    assert_same_rows(
        actual, [(node, clique[0], 6) for clique in cliques for node in clique]
    )


def test_communities_merge_even_for_small_modularity_gains(spark):
    heavy_edges = [(node, node + 1, 10_000) for node in (100, 200, 300)]
    actual = communities(
        make_df(spark, [*heavy_edges, *((n, n + 1, 1) for n in range(15))], EDGE_SCHEMA)
    )
    assert_same_rows(actual.where("node < 100"), [(node, 0, 16) for node in range(16)])


def test_communities_approach_category_modularity_and_are_deterministic(
    spark, configure, shop_dir
):
    edges = fetch_rows(shop_dir, TRANSITIONS_SQL)
    categories = fetch_rows(
        shop_dir, f"SELECT product_id, mode(category_code) FROM {VIEWS_SQL} GROUP BY 1"
    )
    actual = navigation.product_communities(spark, shop_dir).collect()
    community_by_product = {row.product_id: row.community_id for row in actual}
    assert sorted(row.product_id for row in actual) == sorted(
        {n for edge in edges for n in edge[:2]}
    )
    assert compute_modularity(edges, community_by_product) >= 0.9 * compute_modularity(
        edges, dict(categories)
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(navigation.product_communities(spark, shop_dir), actual)

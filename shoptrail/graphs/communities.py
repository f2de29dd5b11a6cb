"""Modularity-based community detection that merges neighboring nodes level by level.

This is a parallel variant of the Louvain method from Blondel et al., "Fast unfolding of
communities in large networks" (2008). It uses no randomness, so results are reproducible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.graphs.components import assign_group_ids
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.scratch import keeps_only_its_result, materialize

_EDGE_KEY = ("source", "target")


@keeps_only_its_result
def communities(edges: DataFrame) -> DataFrame:
    """Return the community ``group_id`` and ``group_size`` of each ``node`` in an undirected graph.

    Merging stops when a level no longer improves modularity.
    """
    edges = edges.select(*_EDGE_KEY, "weight")
    graph = _sum_edge_weights(edges.union(edges.select("target", "source", "weight")))
    nodes = _node_weights(graph)
    labels = nodes.rows.select("node", F.col("node").alias("label"))
    total_degree, modularity = _total_degree_and_modularity(nodes.rows)

    while total_degree:
        moves = Lookup.of(_find_best_moves(graph, nodes, total_degree))
        if moves.rows.isEmpty():
            break
        graph = _sum_edge_weights(
            _apply_moves(_apply_moves(graph, "source", moves), "target", moves)
        )
        nodes = _node_weights(graph)
        prev_modularity, (_, modularity) = modularity, _total_degree_and_modularity(
            nodes.rows
        )
        if modularity <= prev_modularity:
            break
        labels = materialize(_apply_moves(labels, "label", moves))
    return assign_group_ids(labels)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy(*_EDGE_KEY).agg(F.sum("weight").alias("weight")))


def _node_weights(graph: DataFrame) -> Lookup:
    """Compute each node's weighted ``degree`` and self-loop weight (``inside``)."""
    self_loop_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    by_node = graph.groupBy(F.col("source").alias("node"))
    return Lookup.of(
        by_node.agg(
            F.sum("weight").alias("degree"), F.sum(self_loop_weight).alias("inside")
        )
    )


def _total_degree_and_modularity(nodes: DataFrame) -> tuple[float, float]:
    """Return the total degree and the modularity, treating each node as its own community."""
    total_degree = F.sum("degree")
    expected_weight = F.sum(F.pow("degree", 2)) / total_degree
    return nodes.agg(
        total_degree, (F.sum("inside") - expected_weight) / total_degree
    ).first()


def _find_best_moves(graph: DataFrame, nodes: Lookup, total_degree: float) -> DataFrame:
    """Return each node to move (``source``) and the neighbor it merges into (``target``).

    A node selects the neighbor with the highest modularity gain, but moves only if that neighbor
    has a higher degree (ties broken by hash). This prevents swaps, since all nodes move at once.
    """
    candidates = graph.where(F.col("source") != F.col("target"))
    for endpoint in _EDGE_KEY:
        degrees = nodes.renamed(endpoint, f"{endpoint}_degree", f"{endpoint}_inside")
        candidates = join_lookup(candidates, degrees, [endpoint])
    gain = F.col("weight") - F.col("source_degree") / total_degree * F.col(
        "target_degree"
    )
    source_rank, target_rank = (
        F.struct(F.col(f"{endpoint}_degree") + 0, F.xxhash64(endpoint))
        for endpoint in _EDGE_KEY
    )
    best_target = F.max_by(
        F.when(target_rank > source_rank, F.col("target")), F.struct(gain, target_rank)
    )
    return (
        candidates.where(gain > 0)
        .groupBy("source")
        .agg(best_target.alias("target"))
        .dropna()
    )


def _apply_moves(df: DataFrame, column: str, moves: Lookup) -> DataFrame:
    joined = join_lookup(df, moves.renamed(column, "moved_to"), [column], "left")
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")

"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.scratch import keeps_only_its_result


@keeps_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``group_id`` and ``group_size`` of each non-isolated ``node``."""
    parent_edges = Lookup.of(
        edges.where("source <> target")
        .selectExpr(
            "greatest(source, target) AS child", "least(source, target) AS parent"
        )
        .distinct()
    )
    while not _is_star_forest(parent_edges.rows):
        parent_edges = Lookup.of(
            _small_star(parent_edges.with_rows(_large_star(parent_edges)))
        )
    roots = parent_edges.rows.select("parent", "parent").distinct()
    return assign_group_ids(parent_edges.rows.union(roots).toDF("node", "label"))


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Replace each node's ``label`` with ``group_id`` (smallest member) and ``group_size``."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_lookup(labels, groups, ["label"]).drop("label")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr("posexplode(array(parent, child)) AS (is_child, node)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1 AS is_unsettled")
    )
    return nodes.where("is_unsettled").isEmpty()


def _with_min_parent(edges: Lookup, of: str) -> DataFrame:
    min_parents = edges.rows.groupBy("child").min("parent").toDF(of, "lowest")
    return join_lookup(edges.rows, edges.with_rows(min_parents), [of], "left")


def _large_star(edges: Lookup) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = _with_min_parent(edges, of="parent")
    return joined.selectExpr("child", "coalesce(lowest, parent) AS parent")


def _small_star(edges: Lookup) -> DataFrame:
    """Connect each child and its other parents to the child's minimum parent."""
    joined = _with_min_parent(edges, of="child")
    new_edges = joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return new_edges.distinct()

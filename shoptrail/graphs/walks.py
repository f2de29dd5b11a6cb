"""Random walks with transition probabilities proportional to edge weights."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.joins import LookupJoin, join_lookup
from shoptrail.plans.scratch import (
    keeps_only_its_result,
    materialize,
    short_lived_shuffles,
)

_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 100


class _LinearRecurrence:
    """Iterates ``x = constant + Wx`` by propagating and summing values along weighted edges.

    The state has one row per ``node`` with its current ``value``. Each node gets an extra
    self-loop that carries its constant and previous values, so each step reads the state only
    once, using one join and one aggregation.

    The join is always a shuffle join. A broadcast would collect the full state on the driver at
    every step, whereas the edges are shuffled once and reused by all steps in a plan.
    """

    def __init__(self, edges: DataFrame, constants: DataFrame) -> None:
        self.start = materialize(constants)
        self_loops = self.start.selectExpr(
            "node AS source", "node AS target", "value AS constant"
        )
        all_edges = materialize(edges.unionByName(self_loops, allowMissingColumns=True))
        # Catalyst infers this filter for all but the last step; add it so all steps share one scan.
        self._by_source = LookupJoin.shuffled(
            all_edges.where("target IS NOT NULL"), ["source"]
        )

    def advance(
        self, state: DataFrame, steps: int, remember: bool = False
    ) -> DataFrame:
        """Return the state after ``steps`` iterations as a single query plan.

        If ``remember`` is true, append each step's input value as a column, most recent first.
        """
        next_value = F.expr("sum(coalesce(constant, weight * value)) AS value")
        state = state.select("node", "value")
        prev_aggs = []
        for step in range(steps):
            history_aggs = (
                [_own("value", f"value_{step}"), *prev_aggs] if remember else []
            )
            source_values = state.withColumnRenamed("node", "source").hint(
                "shuffle_hash"
            )
            contributions = self._by_source.join(source_values)
            state = contributions.groupBy(F.expr("target AS node")).agg(
                next_value, *history_aggs
            )
            prev_aggs = [_own(f"value_{step}", f"value_{step}"), *prev_aggs]
        return state


def _own(column: str, alias: str) -> Column:
    """Build an aggregate that extracts ``column`` from the node's added self-loop."""
    return F.expr(f"sum({column}) FILTER (WHERE constant IS NOT NULL) AS {alias}")


def compute_success_probability(
    edges: DataFrame, one_step_probs: DataFrame, steps: int
) -> DataFrame:
    """Compute the probability (``value``) that a walk from each ``node`` succeeds within ``steps``.

    Edge weights are transition probabilities. ``one_step_probs`` holds each node's probability of
    succeeding in a single step.
    """
    reversed_edges = edges.selectExpr("target AS source", "source AS target", "weight")
    recurrence = _LinearRecurrence(reversed_edges, one_step_probs)
    return recurrence.advance(recurrence.start, steps - 1)


@keeps_only_its_result
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank ``score`` (stationary probability) of each ``node``.

    The walk follows an edge with probability ``damping``. Otherwise, and always at dangling nodes,
    it teleports to a random node. Every score is within the relative ``tolerance`` of its limit.

    Scores are proportional to the solution of ``x = 1 + Wx``, which needs no special handling for
    dangling nodes. Any ``x`` is the exact solution for teleport rates that differ from 1 by the
    residuals (the changes made by the next step), so the residual range bounds the error. After
    each cycle, iteration restarts from the linear combination of iterates with the smallest
    residual (reduced rank extrapolation), which cuts the step count by more than half. ``edges``
    is read twice.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = (damping * F.col("weight") / F.col("outflow")).alias("weight")
    transitions = join_lookup(edges, out_weights, ["source"]).select(
        "source", "target", transition_prob
    )
    recurrence = _LinearRecurrence(transitions, nodes.withColumn("value", F.lit(1.0)))

    state = recurrence.start
    if state.isEmpty():
        return state.selectExpr("node", "value AS score")
    for _ in range(_MAX_CYCLES):
        with short_lived_shuffles(state.sparkSession):
            state = materialize(
                recurrence.advance(state, _STEPS_PER_CYCLE, remember=True)
            )
        _, *value_cols = state.columns
        residuals = [f"({new} - {old})" for new, old in pairwise(value_cols)]
        weights = _least_norm_weights(state, residuals)
        value = _linear_combination(value_cols[:-1], weights)
        residual = _linear_combination(residuals, weights)
        total, residual_range = state.agg(
            F.sum(value), F.max(residual) - F.min(residual)
        ).first()
        if residual_range <= tolerance:
            return state.select("node", (value / total).alias("score"))
        state = state.withColumn("value", value)
    raise RuntimeError(f"PageRank has not reached a tolerance of {tolerance}.")


def _least_norm_weights(df: DataFrame, vectors: list[str]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of ``vectors``."""
    dot_products = ", ".join(
        f"sum({left} * {right})" for left in vectors for right in vectors
    )
    gram = np.reshape(
        df.selectExpr(f"array({dot_products})").first()[0], (len(vectors), -1)
    )
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(len(vectors))[norms.argmin()]
    # The vectors are nearly collinear; a small ridge term avoids amplifying rounding errors.
    cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(vectors))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _linear_combination(vectors: list[str], weights: np.ndarray) -> Column:
    terms = (f"{weight:.17e} * {x}" for weight, x in zip(weights, vectors, strict=True))
    return F.expr(" + ".join(terms))

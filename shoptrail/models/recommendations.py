"""Personalized and item-to-item product recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.cleaning import drop_nulls
from shoptrail.operators.navigation import page_views, count_product_transitions
from shoptrail.plans.copies import repeat_rows
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.ordering import OrderedGroups
from shoptrail.plans.ranking import most_frequent, top_per_group
from shoptrail.plans.scratch import materialize

# Category codes hash to odd ``shelf`` ids, so this id for the global ranking cannot collide.
_GLOBAL_SCOPE = 0


def recommend_products(
    events: DataFrame, cutoff: datetime, n: int = 10, prior: float = 8.0
) -> DataFrame:
    """Recommend the top ``n`` unseen products for each user active before ``cutoff``.

    The model assumes a user picks a category, then a product in it by popularity. Category
    affinity is the number of its products the user has interacted with, smoothed with ``prior``
    pseudo-counts from the shop-wide distribution. A product's score is thus its popularity times
    a weight per user and category.

    Within a category, and across all unseen categories, products rank by popularity for every
    user. The result is therefore exact when candidates are limited to the top of each ranking
    (``shelf``): ``n`` products, plus as many as the user has already seen in it.
    """
    history = drop_nulls(events, "user_id", "product_id").where(
        F.col("event_time") < cutoff
    )
    seen = materialize(history.select("user_id", "product_id").distinct())
    rankings = Lookup.of(_rank_products_by_popularity(history, seen))
    prior_weight = prior / max(seen.count(), 1)

    interaction_counts = (
        join_lookup(seen, rankings, ["product_id"])
        .groupBy("user_id", "shelf", "shelf_popularity")
        .count()
    )
    affinity = F.when(
        F.col("shelf") != _GLOBAL_SCOPE, F.col("count") / F.col("shelf_popularity")
    )
    user_scopes = interaction_counts.select(
        "user_id",
        "shelf",
        (F.zeroifnull(affinity) + prior_weight).alias("weight"),
        (F.col("count") + n).alias("depth"),
    )
    candidate_positions = repeat_rows(user_scopes, "depth").withColumnRenamed(
        "copy_no", "position"
    )
    candidates = (
        join_lookup(candidate_positions, rankings, ["shelf", "position"])
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("weight") * F.col("popularity")).alias("score"))
        .join(seen, ["user_id", "product_id"], "left_anti")
    )
    top_n = top_per_group(
        candidates, ["user_id"], n, [F.desc("score"), F.asc("product_id")]
    )
    return top_n.select("user_id", "place", "product_id", "score")


def _rank_products_by_popularity(history: DataFrame, seen: DataFrame) -> DataFrame:
    """Compute each product's ``position`` by ``popularity``, in its modal category and globally."""
    category_hash = F.xxhash64("category_code").bitwiseOR(1)
    scoped_products = materialize(
        seen.groupBy("product_id")
        .agg(F.count("*").alias("popularity"))
        .join(most_frequent(history, "product_id", "category_code"), "product_id")
        .withColumn("shelf", F.explode(F.array(category_hash, F.lit(_GLOBAL_SCOPE))))
        .drop("category_code")
    )
    totals = scoped_products.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity")
    )
    ranked = OrderedGroups.of(
        scoped_products, ["shelf"], [-F.col("popularity"), "product_id"]
    )
    return join_lookup(ranked.numbered("position"), totals, ["shelf"])


def learn_similar_products(
    events: DataFrame,
    n: int = 5,
    min_sessions: int = 10,
    popularity_penalty: float = 0.15,
) -> DataFrame:
    """Return the top ``n`` similar products for each one viewed in at least ``min_sessions``.

    Shoppers compare alternatives by navigating between them. Similarity is the transition count
    in either direction, normalized by both products' session counts: an asymmetric cosine (Aiolli,
    2013) with exponent ``popularity_penalty`` on the other product's sessions. Products with fewer
    than ``n`` neighbors are padded with the most viewed products at a similarity of 0.
    """
    eligible = Lookup.of(
        page_views(events)
        .groupBy("product_id")
        .agg(F.count_distinct("user_session").alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )
    pair_keys = ["product_id", "similar_product_id"]
    symmetric_pairs = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        *pair_keys
    )
    transitions = materialize(count_product_transitions(events)).select(
        symmetric_pairs, "weight"
    )
    for id_col, sessions_col in zip(
        pair_keys, ("own_sessions", "other_sessions"), strict=True
    ):
        transitions = join_lookup(
            transitions, eligible.renamed(id_col, sessions_col), [id_col]
        )
    normalizer = F.pow("own_sessions", 1 - popularity_penalty) * F.pow(
        "other_sessions", popularity_penalty
    )
    similarities = transitions.select(
        *pair_keys, (F.col("weight") / normalizer).alias("similarity")
    )

    most_viewed = eligible.rows.orderBy(F.desc("sessions"), "product_id").head(n + 1)
    fallback_ids = F.lit([row.product_id for row in most_viewed]).cast("array<long>")
    fallbacks = eligible.rows.select("product_id", F.explode(fallback_ids), F.lit(0.0))
    candidates = (
        similarities.union(fallbacks)
        .where(F.col("product_id") != F.col("similar_product_id"))
        .groupBy(*pair_keys)
        .agg(F.sum("similarity").alias("similarity"))
    )
    sort_order = [F.desc("similarity"), F.asc("similar_product_id")]
    top_n = top_per_group(candidates, ["product_id"], n, sort_order)
    return top_n.select("product_id", "place", "similar_product_id", "similarity")

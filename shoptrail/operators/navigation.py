"""Clickstream analysis: product page transitions and the product metrics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import FUNNEL_STEPS, is_event_type, sum_or_zero
from shoptrail.graphs.communities import communities
from shoptrail.graphs.walks import pagerank, compute_success_probability
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.ordering import COPIES_COLUMN, OrderedGroups
from shoptrail.plans.ranking import top_shares
from shoptrail.plans.scratch import materialize
from shoptrail.schema import PURCHASE, SESSION_KEY, VIEW


def page_views(events: DataFrame) -> DataFrame:
    """Return view events with a non-null session, product and timestamp."""
    views = drop_nulls(
        filter_event_type(events, VIEW), "user_session", "product_id", "event_time"
    )
    return views.select(*SESSION_KEY, "event_time", "product_id")


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count view transitions from a ``source`` product to a different ``target``, as ``weight``.

    Views are partitioned by user and session, and ordered by time and then product id.
    """
    sessions = OrderedGroups.of(
        page_views(events), SESSION_KEY, ["event_time", "product_id"]
    )
    return (
        sessions.with_next(target="product_id")
        .where(F.col("product_id") != F.col("target"))
        .groupBy(F.col("product_id").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )


def products_viewed_next(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` other products viewed directly after each product, with their shares."""
    transitions = count_product_transitions(events).toDF(
        "product_id", "next_product_id", "moves"
    )
    return top_shares(transitions, "product_id", "next_product_id", "moves", n)


def entry_and_exit_products(events: DataFrame) -> DataFrame:
    """Compute session entries, bounces, converted entries, exits and bounce rate per product.

    A session's entry and exit are its first and last views. It bounces if it views only one product
    and has no cart or purchase events. As with transitions, sessions are split by user, and events
    with a null product or timestamp are excluded.
    """
    funnel_events = filter_event_type(events, *FUNNEL_STEPS.values())
    view = F.when(is_event_type(VIEW), F.struct("event_time", "product_id"))
    viewed_product = F.when(is_event_type(VIEW), F.col("product_id"))
    sessions = (
        drop_nulls(funnel_events, "user_session", "product_id", "event_time")
        .groupBy(*SESSION_KEY)
        .agg(
            F.array(F.min(view), F.max(view))["product_id"].alias("ends"),
            (
                F.bool_and(is_event_type(VIEW))
                & (F.min(viewed_product) == F.max(viewed_product))
            ).alias("bounced"),
            F.bool_or(is_event_type(PURCHASE)).alias("bought"),
        )
    )
    endpoints = sessions.select(
        F.posexplode("ends").alias("end", "product_id"), "bounced", "bought"
    )
    is_entry = F.col("end") == 0
    return (
        drop_nulls(endpoints, "product_id")
        .groupBy("product_id")
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_entry & F.col("bounced")).alias("bounces"),
            F.count_if(is_entry & F.col("bought")).alias("converted_entries"),
            F.count_if(~is_entry).alias("exits"),
        )
        .withColumn("bounce_rate", F.try_divide(100 * F.col("bounces"), "entries"))
    )


def rank_products_by_navigation(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of every viewed product over the product transition graph."""
    products = page_views(events).select(F.col("product_id").alias("node")).distinct()
    scores = pagerank(products, materialize(count_product_transitions(events)), damping)
    return scores.withColumnRenamed("node", "product_id")


def product_communities(events: DataFrame) -> DataFrame:
    """Detect communities in the transition graph, each identified by its smallest product id."""
    memberships = communities(count_product_transitions(events))
    return memberships.toDF("product_id", "community_id", "community_size")


def purchase_chance_by_product(events: DataFrame) -> DataFrame:
    """Estimate each product's probability of leading to any purchase within one and ten steps.

    Browsing is modelled as a Markov chain: a view transitions to another view, a purchase or a
    session exit, with probabilities given by the frequencies observed for the viewed product.
    """
    transitions = materialize(_count_view_transitions(events))
    purchase_count = sum_or_zero(F.when(F.col("buys"), F.col("steps")))
    product_stats = Lookup.of(
        transitions.groupBy("source").agg(
            F.sum("steps").alias("views"),
            (purchase_count / F.sum("steps")).alias("next_step_chance"),
        )
    )
    view_transitions = join_lookup(
        drop_nulls(transitions, "target"), product_stats, ["source"]
    )
    probabilities = compute_success_probability(
        view_transitions.withColumn("weight", F.col("steps") / F.col("views")),
        product_stats.rows.select("source", "next_step_chance").toDF("node", "value"),
        steps=10,
    )
    return product_stats.rows.join(
        probabilities.toDF("source", "chance"), "source"
    ).select(
        F.col("source").alias("product_id"),
        "views",
        "next_step_chance",
        # Cap at 1, since floating-point error can push the summed probabilities slightly above it.
        F.least("chance", F.lit(1.0)).alias("ten_step_chance"),
    )


def _count_view_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from each viewed product to a ``target``, purchase or exit."""
    valid_events = drop_nulls(
        filter_event_type(events, VIEW, PURCHASE),
        "user_session",
        "product_id",
        "event_time",
    ).select(
        *SESSION_KEY,
        "event_time",
        is_event_type(PURCHASE).alias("is_purchase"),
        "product_id"
    )
    sessions = OrderedGroups.of(
        valid_events, SESSION_KEY, ["event_time", "is_purchase", "product_id"]
    )
    events_with_next = sessions.with_next(next_product="product_id", buys="is_purchase")

    # In a run of duplicate views, all but the last are self-transitions.
    target = F.when(~F.col("buys"), F.col("next_product"))
    next_transition = [target, F.col("buys"), F.lit(1).cast("long")]
    self_transition = [F.col("product_id"), F.lit(False), F.col(COPIES_COLUMN) - 1]
    transitions = F.stack(F.lit(2), *next_transition, *self_transition).alias(
        "target", "buys", "steps"
    )
    return (
        events_with_next.where(~F.col("is_purchase"))
        .select(F.col("product_id").alias("source"), transitions)
        .where(F.col("steps") > 0)
        .groupBy("source", "target", "buys")
        .agg(F.sum("steps").alias("steps"))
    )

"""Market basket analysis. A basket is the set of products one user buys in one session.

Enumerating all pairs in a basket of a million products is infeasible. It is also unnecessary,
because a pair is only reported if it occurs in at least two baskets. A product's ``home`` is
defined as the largest of the large baskets containing it. Each basket generates pairs only among
products for which it is not the home, so the largest basket generates none. Each pair is then
counted in all of its baskets except at most one, the smaller of its products' two home baskets,
which is checked with a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.scratch import materialize
from shoptrail.schema import PURCHASE, SESSION_KEY

_PAIR_COLUMNS = ("product_a", "product_b")


def bought_together(events: DataFrame, max_small_basket_size: int = 64) -> DataFrame:
    """Return product pairs that occur in at least two baskets, with confidence and lift.

    Counts are exact for baskets of any size. ``max_small_basket_size`` only sets the threshold
    above which a basket gets skew handling.
    """
    purchases = drop_nulls(
        filter_event_type(events, PURCHASE), *SESSION_KEY, "product_id"
    )
    items = materialize(purchases.select(*SESSION_KEY, "product_id").distinct())
    sizes = items.groupBy(*SESSION_KEY).agg(F.count("*").alias("size"))
    basket_count, max_size = sizes.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()
    if max_size <= max_small_basket_size:
        pairs = _count_pairs(_generate_small_basket_pairs(items))
    else:
        pairs = _count_pairs_skew_aware(
            items, sizes.where(F.col("size") > max_small_basket_size)
        )

    supports = Lookup.of(items.groupBy("product_id").count())
    frequent_pairs = _join_lookup_to_pairs(
        materialize(pairs.where("baskets >= 2")), supports, "with"
    )
    support_ab = F.col("baskets")
    support_a = F.col("with_a")
    support_b = F.col("with_b")
    return frequent_pairs.select(
        *_PAIR_COLUMNS,
        support_ab,
        (support_ab / support_a).alias("confidence_ab"),
        (support_ab / support_b).alias("confidence_ba"),
        (support_ab / support_a * basket_count / support_b).alias("lift"),
    )


def _count_pairs_skew_aware(items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Count baskets per product pair. Counts are exact for pairs in two or more baskets."""
    large_lookup = Lookup.of(large_baskets)
    small_items = join_lookup(items, large_lookup, SESSION_KEY, "left_anti")
    large_items = materialize(join_lookup(items, large_lookup, SESSION_KEY))
    basket = F.struct("size", *SESSION_KEY)
    home_baskets = Lookup.of(
        large_items.groupBy("product_id").agg(F.max(basket).alias("home"))
    )
    non_home_items = join_lookup(large_items, home_baskets, ["product_id"]).where(
        basket != F.col("home")
    )
    partial_counts = _count_pairs(
        _generate_small_basket_pairs(small_items).union(
            _generate_pairs_in_blocks(non_home_items)
        )
    )

    # Nulls sort first, so a pair skips the join if either product has no home basket.
    lookup_key = F.least(
        F.expr("struct(home_a AS home, product_b AS product_id)"),
        F.expr("struct(home_b AS home, product_a AS product_id)"),
    )
    memberships = large_items.select(
        basket.alias("home"), "product_id", F.lit(1).alias("at_home")
    )
    keyed_pairs = materialize(
        _join_lookup_to_pairs(materialize(partial_counts), home_baskets, "home").select(
            *_PAIR_COLUMNS, "baskets", F.inline(F.array(lookup_key))
        )
    )
    has_home = F.isnotnull("home")
    return (
        join_lookup(
            keyed_pairs.where(has_home), memberships, ["home", "product_id"], "left"
        )
        .select(
            *_PAIR_COLUMNS,
            (F.col("baskets") + F.zeroifnull("at_home")).alias("baskets"),
        )
        .union(keyed_pairs.where(~has_home).select(*_PAIR_COLUMNS, "baskets"))
    )


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy(*SESSION_KEY).agg(
        F.collect_list("product_id").alias("products")
    )
    exploded = baskets.where("size(products) > 1").withColumn(
        "product_a", F.explode("products")
    )
    return exploded.select("product_a", F.explode("products").alias("product_b"))


def _generate_pairs_in_blocks(items: DataFrame, block_size: int = 64) -> DataFrame:
    """Pair each basket's products with a self-join salted into blocks of about ``block_size``."""
    num_partitions = settings.get_shuffle_parallelism(items.sparkSession)
    num_blocks = F.least(F.ceil(F.col("size") / block_size), F.lit(num_partitions))
    salt = F.pmod(F.xxhash64("product_id"), num_blocks).alias("block")
    all_salts = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    left = items.select(*SESSION_KEY, salt, F.col("product_id").alias("product_a"))
    right = items.select(
        *SESSION_KEY, all_salts, F.col("product_id").alias("product_b")
    )
    # The join output is far larger than its input, so partitions must not be coalesced by input size.
    join_keys = [*SESSION_KEY, "block"]
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.select(*_PAIR_COLUMNS)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where("product_a < product_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("baskets"))
    )


def _join_lookup_to_pairs(
    pairs: DataFrame, product_lookup: Lookup, prefix: str
) -> DataFrame:
    """Left-join a lookup on both products of a pair, adding ``<prefix>_a`` and ``<prefix>_b``."""
    for side in "ab":
        join_key = f"product_{side}"
        pairs = join_lookup(
            pairs,
            product_lookup.renamed(join_key, f"{prefix}_{side}"),
            [join_key],
            "left",
        )
    return pairs

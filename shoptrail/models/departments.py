"""Infer a product's department from the products it co-occurs with in sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import is_missing
from shoptrail.operators.cleaning import drop_nulls
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.ranking import most_frequent, top_per_group
from shoptrail.plans.scratch import materialize
from shoptrail.schema import SESSION_KEY

# Scale votes to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1_000_000


def infer_departments(events: DataFrame) -> DataFrame:
    """Return each product's ``sessions``, ``known_department`` and ``predicted_department``.

    Each (session, user) pair that includes the product votes for the most common department among
    its *other* products, weighted by their agreement. A product with no votes falls back to the
    most common department among all other products. A product's own category is never used, so a
    prediction that differs from it suggests the product is miscategorized.
    """
    valid_events = drop_nulls(events, "product_id")
    department = F.when(
        ~is_missing("category_code"), F.substring_index("category_code", ".", 1)
    )
    interactions = materialize(
        valid_events.select(*SESSION_KEY, "product_id", department.alias("known"))
    )
    known_departments = Lookup.of(
        most_frequent(drop_nulls(interactions, "known"), "product_id", "known")
    )
    session_products = interactions.drop("known").distinct()
    items = materialize(
        join_lookup(session_products, known_departments, ["product_id"], "left")
    )

    items_with_session = drop_nulls(items, "user_session")
    agreement = F.col("vote.products") / (F.col("others") + 1)
    votes = (
        drop_nulls(_with_leave_one_out_vote(items_with_session, SESSION_KEY), "vote")
        .groupBy("product_id", "vote.department")
        .agg(F.sum(F.floor(_VOTE_SCALE * agreement * agreement)).alias("votes"))
        .groupBy("product_id")
        .agg(F.max_by("department", F.struct("votes", "department")).alias("elected"))
    )
    products = items.groupBy("product_id", "known").agg(
        F.count_distinct("user_session").alias("sessions")
    )
    global_votes = _with_leave_one_out_vote(
        materialize(products.withColumn("shop", F.lit(0))), ["shop"]
    )
    return global_votes.join(votes, "product_id", "left").select(
        "product_id",
        "sessions",
        F.col("known").alias("known_department"),
        F.coalesce("elected", "vote.department").alias("predicted_department"),
    )


def _with_leave_one_out_vote(items: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``vote``, the group's most common department excluding the current row.

    Also adds ``others``, the number of other rows in the group with a known department. Excluding
    one product can only promote the runner-up, so the top two departments suffice.
    """
    counts = materialize(
        drop_nulls(items, "known").groupBy(*group_keys, "known").count()
    )
    department_count = F.struct(
        F.col("count").alias("products"), F.col("known").alias("department")
    )
    top_departments = top_per_group(
        counts, group_keys, 2, [F.desc("count"), F.desc("known")]
    )
    group_stats = (
        top_departments.select(*group_keys, department_count.alias("tally"))
        .unionByName(counts.drop("known"), allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(F.collect_list("tally").alias("leaders"), F.sum("count").alias("total"))
    )

    def exclude_current_row(candidate: Column) -> Column:
        own_count = candidate.department.eqNullSafe(F.col("known")).cast("int")
        return candidate.withField("products", candidate.products - own_count)

    top_candidate = F.array_max(F.transform("leaders", exclude_current_row))
    other_count = F.col("total") - F.isnotnull("known").cast("int")
    joined = join_lookup(items, group_stats, group_keys, "left", null_safe=True)
    return joined.withColumns(
        {"vote": F.when(other_count > 0, top_candidate), "others": other_count}
    )

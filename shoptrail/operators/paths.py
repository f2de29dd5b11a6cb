"""The sequences of actions that sessions take, such as ``view>cart>purchase``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import sum_columns
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.ordering import SLICE_COLUMN, OrderedGroups
from shoptrail.plans.ranking import top
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART, PURCHASE, REMOVE_FROM_CART, SESSION_KEY, VIEW

# Path actions, in tie-break order for equal timestamps. Paths are encoded as action initials until
# output; the initials are unique and sort in the same order as the full names.
ACTIONS = (VIEW, CART, REMOVE_FROM_CART, PURCHASE)


def top_session_paths(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most common complete paths and their share of all sessions with a path.

    Consecutive repeats of an action are collapsed into one step.
    """
    fragments = materialize(_build_path_fragments(events))
    complete_paths = fragments.where(F.isnull("cut_session")).select(
        "initials", "session_count"
    )
    split_paths = drop_nulls(fragments, "cut_session")
    total_sessions = fragments.agg(
        F.count_distinct("cut_session")
        + F.zeroifnull(F.sum(F.when(F.isnull("cut_session"), F.col("session_count"))))
    )

    merged_paths = (
        split_paths.join(
            _filter_top_path_candidates(split_paths, complete_paths, n),
            "cut_session",
            "left_semi",
        )
        .groupBy("cut_session")
        .agg(_concat_ordered("initials", SLICE_COLUMN).alias("initials"))
        .select("initials", F.lit(1).alias("session_count"))
    )
    counts = (
        complete_paths.unionByName(merged_paths)
        .groupBy("initials")
        .agg(*sum_columns("session_count"))
    )
    return top(counts, n, [F.desc("session_count"), F.asc("initials")]).select(
        "place",
        _expand_action_initials("initials").alias("path"),
        "session_count",
        (F.col("session_count") / total_sessions.scalar()).alias("share"),
    )


def _build_path_fragments(events: DataFrame) -> DataFrame:
    """Count complete paths, and emit one fragment per slice for sessions too large for a task."""
    actions = drop_nulls(
        filter_event_type(events, *ACTIONS), "user_session", "event_time"
    ).select(
        *SESSION_KEY,
        "event_time",
        F.array_position(F.lit(list(ACTIONS)), F.col("event_type"))
        .cast("int")
        .alias("action"),
    )
    steps = (
        OrderedGroups.of(actions, SESSION_KEY, ["event_time", "action"])
        .with_next(next_action="action")
        .where(~F.col("action").eqNullSafe(F.col("next_action")))
        .withColumn(
            "initial",
            F.element_at(F.lit([name[0] for name in ACTIONS]), F.col("action")),
        )
    )
    split_session_key = F.when(F.isnotnull(SLICE_COLUMN), F.struct(*SESSION_KEY))
    return (
        steps.groupBy(*SESSION_KEY, SLICE_COLUMN)
        .agg(_concat_ordered("initial", "event_time", "action").alias("initials"))
        .groupBy(split_session_key.alias("cut_session"), SLICE_COLUMN, "initials")
        .agg(F.count("*").alias("session_count"))
    )


def _filter_top_path_candidates(
    split_paths: DataFrame, complete_paths: DataFrame, n: int
) -> DataFrame:
    """Return split sessions whose path could rank in the top ``n``; only these are reassembled.

    A path longer than every complete path can only match split sessions of the same length. It is
    pruned if there are fewer of those than the session count of the ``n``-th complete path.
    """
    top_paths = complete_paths.orderBy(F.desc("session_count")).limit(n)
    min_sessions = top_paths.agg(
        F.when(F.count("*") == n, F.min("session_count")).otherwise(0)
    )
    max_length = complete_paths.agg(F.max(F.length("initials")))
    return (
        split_paths.groupBy("cut_session")
        .agg(F.sum(F.length("initials")).alias("steps"))
        .withColumn("peers", F.count("*").over(Window.partitionBy("steps")))
        .where(
            (F.col("peers") >= min_sessions.scalar())
            | (F.col("steps") <= max_length.scalar())
        )
    )


def _concat_ordered(column: str, *order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, column)))[column], ""
    )


def _expand_action_initials(initials: str) -> Column:
    action_names = F.create_map(
        *(F.lit(part) for name in ACTIONS for part in (name[0], name))
    )
    return F.array_join(
        F.transform(F.split(initials, ""), lambda initial: action_names[initial]), ">"
    )

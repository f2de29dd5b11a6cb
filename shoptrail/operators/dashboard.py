"""Shop dashboard metrics: event counts, session KPIs, rankings and a duration histogram."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.buckets import DURATION_EDGES, bucket_order, duration_bucket
from shoptrail.functions.measures import (
    FUNNEL_STEPS,
    funnel_counts,
    is_event_type,
    sum_or_zero,
)
from shoptrail.functions.text import brand_label, product_label
from shoptrail.functions.times import duration_minutes, utc_date
from shoptrail.operators.cleaning import filter_event_type
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.ranking import top
from shoptrail.schema import PURCHASE, VIEW

RANKING_LENGTH = 10


@dataclass(frozen=True)
class Ranking:
    """Groups ranked by event count. Ties are broken by raw ``keys``, ascending with nulls last."""

    keys: Sequence[str]
    label: Callable[[], Column]
    """Builds a group's display label. Applied after aggregation, so labels may not be unique."""
    event_type: str = PURCHASE

    @property
    def count_column(self) -> str:
        """Name of the count column, such as ``purchase_count``."""
        return f"{self.event_type}_count"

    def count(self, events: DataFrame) -> DataFrame:
        """Count events per group in a batch or streaming DataFrame."""
        grouped = filter_event_type(events, self.event_type).groupBy(*self.keys)
        return grouped.agg(F.count("*").alias(self.count_column))

    def leaders(self, counts: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` groups by count, with their rank in ``place``."""
        return top(
            counts, n, [F.desc(self.count_column), *map(F.asc_nulls_last, self.keys)]
        )

    def labelled(self, top_groups: DataFrame) -> DataFrame:
        """Select the report columns: rank, display label and count."""
        return top_groups.select("place", self.label(), self.count_column)

    def report(self, events: DataFrame, n: int) -> DataFrame:
        """Count events, then rank and label the top ``n`` groups."""
        return self.labelled(self.leaders(self.count(events), n))


def brand_ranking(event_type: str = PURCHASE) -> Ranking:
    """Build a ranking keyed by raw brand, with capitalised labels."""
    return Ranking(["brand"], lambda: brand_label("brand").alias("brand"), event_type)


def product_ranking(event_type: str = PURCHASE) -> Ranking:
    """Build a ranking keyed by raw brand and product id, labelled ``brand - id``."""
    return Ranking(
        ["brand", "product_id"],
        lambda: product_label(F.col("brand"), F.col("product_id")).alias(
            "product_label"
        ),
        event_type,
    )


def top_brands(
    events: DataFrame, n: int = RANKING_LENGTH, event_type: str = PURCHASE
) -> DataFrame:
    """Return the ``n`` brands with the most events of the given type."""
    return brand_ranking(event_type).report(events, n)


def top_products(
    events: DataFrame, n: int = RANKING_LENGTH, event_type: str = PURCHASE
) -> DataFrame:
    """Return the ``n`` products with the most events of the given type."""
    return product_ranking(event_type).report(events, n)


def most_viewed_products(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` product ids with the most views, regardless of brand."""
    return Ranking(["product_id"], lambda: F.col("product_id"), VIEW).report(events, n)


def event_kpis(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into one row of view, cart and purchase counts."""
    return events.agg(*funnel_counts())


def avg_session_duration() -> Column:
    """Average the non-null session durations, including zeros; null if there are none."""
    return F.avg("session_duration_minutes").alias("avg_duration_minutes")


def session_count() -> Column:
    """Count session summary rows. A session with two users is counted twice."""
    return F.count("*").alias("total_sessions")


def conversion_rate() -> Column:
    """Compute the percentage of session summary rows with a purchase; 0 if there are no rows."""
    rate = F.try_divide(100 * F.count_if("has_purchase_event"), F.count("*"))
    return F.zeroifnull(rate).alias("conversion_rate")


def session_kpis(summary: DataFrame) -> DataFrame:
    """Return one row with the average duration, session count and conversion rate."""
    return summary.agg(avg_session_duration(), session_count(), conversion_rate())


def session_kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Compute session KPIs from ``session_totals``, aggregating per session to avoid a join."""
    sessions = totals.groupBy("user_session").agg(
        F.count("*").alias("sessions"),
        F.when(F.bool_or("has_purchase_event"), F.count("*")).alias("buying_sessions"),
        F.count("session_start").alias("timed_sessions"),
        F.sum(duration_minutes("session_start", "session_end")).alias("minutes"),
    )
    return combine_session_kpis(sessions)


def combine_session_kpis(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates into session KPIs.

    Expects the columns ``sessions``, ``buying_sessions``, ``timed_sessions`` and ``minutes``.
    """
    rate = F.try_divide(100 * F.sum("buying_sessions"), F.sum("sessions"))
    return partial_aggregates.agg(
        F.try_divide(F.sum("minutes"), F.sum("timed_sessions")).alias(
            "avg_duration_minutes"
        ),
        sum_or_zero("sessions").alias("total_sessions"),
        F.zeroifnull(rate).alias("conversion_rate"),
    )


def daily_session_kpis(summary: DataFrame) -> DataFrame:
    """Compute session KPIs per UTC start date. Sessions with a null start form one group."""
    by_date = summary.groupBy(utc_date("session_start").alias("start_date"))
    return by_date.agg(avg_session_duration(), session_count(), conversion_rate())


def duration_histogram(
    summary: DataFrame, edges: Sequence[int] = DURATION_EDGES
) -> DataFrame:
    """Count session summary rows per duration bucket. Empty buckets are omitted."""
    bucket = duration_bucket(F.col("session_duration_minutes"), edges).alias(
        "duration_bucket"
    )
    counts = summary.groupBy(bucket).agg(F.count("*").alias("session_count"))
    return counts.select(
        bucket_order(F.col("duration_bucket"), edges).alias("bucket_order"), "*"
    )


def order_buckets(histogram: DataFrame) -> DataFrame:
    """Sort histogram buckets by ascending session duration for display."""
    return histogram.orderBy("bucket_order")


def aggregate_event_counts(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into an ``event_count`` per type for the event panels.

    Purchases are also grouped by brand and product; both columns are null for other event types.
    """
    purchase_keys = [
        F.when(is_event_type(PURCHASE), F.col(name)).alias(name)
        for name in ("brand", "product_id")
    ]
    grouped = filter_event_type(events, *FUNNEL_STEPS.values()).groupBy(
        "event_type", *purchase_keys
    )
    return grouped.agg(F.count("*").alias("event_count"))


def event_kpis_from_counts(tallies: DataFrame) -> DataFrame:
    """Compute the same row as :func:`event_kpis` from pre-aggregated event counts."""
    totals = [
        sum_or_zero(F.when(is_event_type(event_type), F.col("event_count"))).alias(name)
        for name, event_type in FUNNEL_STEPS.items()
    ]
    return tallies.agg(*totals)


def event_panels(tallies: DataFrame) -> DataFrame:
    """Build dashboard rows for the event counts and the brand and product rankings."""
    tallies = add_optimizer_barrier(tallies)

    def build_ranking_panel(ranking: Ranking) -> DataFrame:
        grouped = filter_event_type(tallies, ranking.event_type).groupBy(*ranking.keys)
        counts = grouped.agg(F.sum("event_count").alias(ranking.count_column))
        return ranking.labelled(ranking.leaders(counts, RANKING_LENGTH))

    return to_dashboard_rows(
        events=unpivot_kpis(event_kpis_from_counts(tallies)),
        brands=build_ranking_panel(brand_ranking()),
        products=build_ranking_panel(product_ranking()),
    )


def session_panels(summary: DataFrame) -> DataFrame:
    """Build dashboard rows for the session KPIs and the duration histogram."""
    return to_dashboard_rows(
        sessions=unpivot_kpis(session_kpis(summary)),
        durations=duration_histogram(summary),
    )


def dashboard(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Build all five panels as rows of ``panel``, ``place``, ``label`` and ``figure``.

    Events are scanned once, so the three event panels are always consistent with each other.
    """
    return event_panels(aggregate_event_counts(events)).unionByName(
        session_panels(summary)
    )


def to_dashboard_rows(**panels: DataFrame) -> DataFrame:
    """Union named panels into dashboard rows. Each must have position, label and value columns."""
    panel_dfs = [
        df.toDF("place", "label", "figure").select(
            F.lit(name).alias("panel"), "place", "label", F.col("figure").cast("double")
        )
        for name, df in panels.items()
    ]
    return reduce(DataFrame.unionByName, panel_dfs)


def unpivot_kpis(kpis: DataFrame) -> DataFrame:
    """Unpivot a single row of KPIs into a panel, using the column names as labels."""
    kpi_structs = [
        F.struct(
            F.lit(position), F.lit(name), F.col(name).cast("double").alias("figure")
        )
        for position, name in enumerate(kpis.columns, start=1)
    ]
    return kpis.select(F.inline(F.array(*kpi_structs)))

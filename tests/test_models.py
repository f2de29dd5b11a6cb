"""Evaluate models on holdout data after their training cutoff and check for data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shoptrail.models import (
    carts,
    departments,
    forecast,
    recommendations,
    returning,
    robots,
)
from shoptrail.queries import models
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.dashboard import DASHBOARD_REFRESH_SQL
from shoptrail.queries.models import FORECAST_START, TRAINING_CUTOFF
from shoptrail.schema import SESSION_KEY
from shoptrail.sources.shop_data import ShopData
from tests.builders import at, event, make_events_df, write_data_dir
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_normalized_rows,
)

CUTOFF = f"TIMESTAMP '{TRAINING_CUTOFF:%F}'"


def compute_auc(scored_pdf: pd.DataFrame, label_col: str) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative row."""
    positives = scored_pdf[label_col].sum()
    negatives = (~scored_pdf[label_col]).sum()
    ranks = scored_pdf["score"].rank()[scored_pdf[label_col]]
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def read_events_before(spark, data_dir, cutoff):
    return ShopData(spark, data_dir).events().where(F.col("event_time") < cutoff)


def build_ranked_lists(rows: list[tuple]) -> dict[int, list[int]]:
    """Validate the rankings in (key, rank, item, score) rows and return the ordered items per key."""
    entries_by_key = defaultdict(list)
    for key, *entry in sorted(rows):
        entries_by_key[key].append(entry)
    for ranking in entries_by_key.values():
        ranks, items, scores = zip(*ranking, strict=True)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()
    return {
        key: [item for _, item, _ in ranking] for key, ranking in entries_by_key.items()
    }


def test_every_cart_after_cutoff_is_scored_and_labeled(spark, any_dir):
    expected_sql = f"""
    WITH {sql.STORED_EVENTS},
    actions AS (
        SELECT *, min(event_time) FILTER (event_type = 'cart')
            OVER (PARTITION BY user_session, user_id, product_id) AS cart_time
        FROM ev WHERE COLUMNS(['user_session', 'user_id', 'product_id', 'event_time']) IS NOT NULL
    )
    SELECT user_session, user_id, product_id, cart_time, 0 < count(*) FILTER (
        event_type = 'purchase' AND event_time BETWEEN cart_time AND cart_time + INTERVAL 1 HOUR
    ) AS purchased
    FROM actions WHERE cart_time >= {CUTOFF} GROUP BY ALL
    """
    scored_df = models.predict_cart_conversion(spark, any_dir)
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), expected_sql, any_dir
    )


def test_cart_model_meets_auc_threshold_without_leakage(spark, shop_dir):
    scored_df = models.predict_cart_conversion(spark, shop_dir)
    assert compute_auc(scored_df.toPandas(), "purchased") > 0.62
    as_of = TRAINING_CUTOFF + timedelta(days=5, hours=18, minutes=20)
    point_in_time_df = carts.predict_cart_conversion(
        read_events_before(spark, shop_dir, as_of), TRAINING_CUTOFF
    )
    expected_df = scored_df.where(F.col("cart_time") < as_of)
    assert_same_rows(point_in_time_df.drop("purchased"), expected_df.drop("purchased"))


def test_every_known_user_is_scored_and_labeled(spark, any_dir):
    expected_sql = f"""
    WITH {sql.STORED_EVENTS}
    SELECT user_id,
        bool_or(event_time >= {CUTOFF} AND event_time < {CUTOFF} + INTERVAL 14 DAY) AS returned
    FROM ev WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(event_time) < {CUTOFF}
    """
    scored_df = models.predict_returning_users(spark, any_dir)
    assert_matches_sql(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"), expected_sql, any_dir
    )


def test_returning_user_model_meets_auc_threshold_without_leakage(spark, shop_dir):
    scored_df = models.predict_returning_users(spark, shop_dir)
    assert compute_auc(scored_df.toPandas(), "returned") > 0.72
    history_df = read_events_before(spark, shop_dir, TRAINING_CUTOFF)
    point_in_time_df = returning.predict_returning_users(history_df, TRAINING_CUTOFF)
    assert_same_rows(point_in_time_df.drop("returned"), scored_df.drop("returned"))


def fetch_products_by_user(data_dir: str, time_filter: str) -> dict[int, set[int]]:
    query = f"""
    WITH {sql.STORED_EVENTS}
    SELECT user_id, list(product_id) FROM ev
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time {time_filter} GROUP BY user_id
    """
    return {user: set(products) for user, products in fetch_rows(data_dir, query)}


def test_recommends_ten_unseen_catalog_products_per_user(spark, any_dir):
    seen_by_user = fetch_products_by_user(any_dir, f"< {CUTOFF}")
    catalog = set().union(*seen_by_user.values())
    recs_by_user = build_ranked_lists(
        collect_normalized_rows(models.recommend_products(spark, any_dir))
    )
    assert recs_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        recs = set(recs_by_user.get(user, []))
        assert recs <= catalog - seen and len(recs) == min(10, len(catalog - seen))


def test_recommendations_beat_popularity_baseline_without_leakage(spark, shop_dir):
    seen_by_user, holdout = (
        fetch_products_by_user(shop_dir, f"{op} {CUTOFF}") for op in ("<", ">=")
    )
    user_counts = Counter(product for seen in seen_by_user.values() for product in seen)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline = {
        user: [p for p in popular if p not in seen][:10]
        for user, seen in seen_by_user.items()
    }

    def count_hits(recs_by_user: dict[int, list[int]]) -> int:
        return sum(
            not holdout.get(user, set()).isdisjoint(recs)
            for user, recs in recs_by_user.items()
        )

    rows = collect_normalized_rows(models.recommend_products(spark, shop_dir))
    assert count_hits(build_ranked_lists(rows)) > count_hits(baseline)
    history_df = read_events_before(spark, shop_dir, TRAINING_CUTOFF)
    assert_same_rows(
        recommendations.recommend_products(history_df, TRAINING_CUTOFF), rows
    )


def fetch_popular_product_categories(data_dir: str) -> dict[int, str]:
    query = """
    SELECT product_id, mode(category_code) FROM shop_events
    WHERE event_type = 'view' AND COLUMNS(['user_session', 'product_id', 'event_time']) IS NOT NULL
    GROUP BY product_id HAVING count(DISTINCT user_session) >= 10
    """
    return dict(fetch_rows(data_dir, query))


def test_every_popular_product_has_five_similar_products(spark, any_dir):
    eligible = fetch_popular_product_categories(any_dir).keys()
    neighbors_by_product = build_ranked_lists(
        collect_normalized_rows(models.learn_similar_products(spark, any_dir))
    )
    assert neighbors_by_product.keys() == eligible
    for product, neighbors in neighbors_by_product.items():
        assert set(neighbors) <= eligible - {product} and len(neighbors) == min(
            5, len(eligible) - 1
        )


def test_similar_products_tend_to_share_category_without_category_features(
    spark, shop_dir
):
    categories = fetch_popular_product_categories(shop_dir)
    excluded_cols = ("category_id", "category_code", "brand", "price")
    events_df = ShopData(spark, shop_dir).events().drop(*excluded_cols)
    pairs = recommendations.learn_similar_products(events_df).collect()
    assert (
        np.mean(
            [
                categories[p.product_id] == categories[p.similar_product_id]
                for p in pairs
            ]
        )
        > 0.4
    )


def test_users_with_equal_counts_share_a_segment(spark, any_dir):
    expected_sql = f"""
    SELECT user_id, count(DISTINCT user_session) AS sessions,
        {sql.VIEWS}, {sql.CARTS}, {sql.PURCHASES}
    FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
    """
    users_df = models.segment_shoppers(spark, any_dir)
    assert_matches_sql(users_df.drop("segment"), expected_sql, any_dir)
    points = set(collect_normalized_rows(users_df.drop("user_id")))
    assert len(points) == len({point[:-1] for point in points})
    assert {point[-1] for point in points} == set(range(5))


def test_segments_explain_most_variance_and_are_deterministic(
    spark, configure, shop_dir
):
    first_run = models.segment_shoppers(spark, shop_dir).toArrow()
    users_pdf = first_run.to_pandas()
    log_counts = np.log1p(users_pdf[["sessions", "views", "carts", "purchases"]])
    scaled_features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        users_pdf["segment"]
    ).transform("mean")
    assert (residuals**2).to_numpy().mean() < 0.3
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(models.segment_shoppers(spark, shop_dir), first_run)


def fetch_hourly_views(data_dir: str) -> Counter:
    query = f"""
    WITH {sql.STORED_EVENTS}
    SELECT split_part(category_code, '.', 1), date_trunc('hour', event_time), count(*)
    FROM ev WHERE event_type = 'view' AND event_time IS NOT NULL GROUP BY ALL
    """
    return Counter({row[:2]: row[2] for row in fetch_rows(data_dir, query)})


def test_forecast_covers_every_known_department_and_hour(spark, any_dir):
    views = fetch_hourly_views(any_dir)
    start = FORECAST_START.replace(tzinfo=None)
    known_departments = {department for department, hour in views if hour < start}
    forecast_hours = [start + timedelta(hours=offset) for offset in range(168)]
    forecast_df = models.forecast_hourly_views(spark, any_dir).where(
        "forecast_views BETWEEN 0 AND 1e9"
    )
    expected = [
        (name, hour, views[name, hour])
        for name in known_departments
        for hour in forecast_hours
    ]
    assert_same_rows(forecast_df.drop("forecast_views"), expected)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, shop_dir):
    views = fetch_hourly_views(shop_dir)
    forecast_df = models.forecast_hourly_views(spark, shop_dir)
    error = naive_error = 0
    for department, hour, actual, predicted in collect_normalized_rows(forecast_df):
        error += abs(actual - predicted)
        naive_error += abs(actual - views[department, hour - timedelta(weeks=1)])
    assert error < 0.9 * naive_error
    history_df = read_events_before(spark, shop_dir, FORECAST_START)
    point_in_time_df = forecast.forecast_hourly_views(history_df, FORECAST_START)
    assert_same_rows(
        point_in_time_df.drop("actual_views"), forecast_df.drop("actual_views")
    )


def test_forecast_uses_old_views_but_ignores_outlier_timestamps(spark):
    def make_views(category_code: str, weeks_ago: int, count: int) -> list[dict]:
        event_time = FORECAST_START - timedelta(weeks=weeks_ago)
        return [event(category_code=category_code, event_time=event_time)] * count

    def forecast_totals(rows: list[dict]) -> dict[str, float]:
        forecast_df = forecast.forecast_hourly_views(
            make_events_df(spark, rows), FORECAST_START
        )
        return dict(forecast_df.groupBy("department").sum("forecast_views").collect())

    recent_views = make_views("home", 1, 900) + make_views("home", 2, 900)
    outliers = [
        row
        for weeks_ago in range(2800, 2820)
        for row in make_views("home", weeks_ago, 1)
    ]
    assert forecast_totals(recent_views + outliers) == forecast_totals(recent_views)
    assert forecast_totals(recent_views + make_views("garden", 7, 900))["garden"] > 100


def test_department_inference_meets_accuracy_threshold(spark, shop_dir):
    predictions_pdf = models.infer_missing_departments(spark, shop_dir).toPandas()
    eval_pdf = predictions_pdf[
        predictions_pdf.known_department.notna() & (predictions_pdf.sessions >= 10)
    ]
    assert (eval_pdf.known_department == eval_pdf.predicted_department).mean() >= 0.8
    assert len(eval_pdf) >= 200 and predictions_pdf.predicted_department.notna().all()


def test_department_inference_ignores_products_own_category(spark):
    views = [
        ("a", 1, "home.lamp"),
        ("a", 2, "home"),
        ("a", 3, "toys.kite"),
        ("a", 4, ' "NaN"'),
    ]
    views += [
        ("b", 3, "toys"),
        ("b", 3, "art"),
        ("b", 5, "zoo"),
        (None, 6, "zoo"),
        ("b", None, "x"),
    ]
    rows = [
        event(user_session=session, product_id=product, category_code=code)
        for session, product, code in views
    ]
    expected = [(1, 1, "home", "toys"), (2, 1, "home", "toys"), (3, 2, "toys", "home")]
    expected += [(4, 1, None, "home"), (5, 1, "zoo", "toys"), (6, 0, "zoo", "home")]
    assert_same_rows(
        departments.infer_departments(make_events_df(spark, rows)), expected
    )


def test_robot_detection_flags_only_injected_scraper_and_crawler(spark, shop_dir):
    scraper_events = [
        event(user_session="scraper", event_time=at(seconds=4 * n)) for n in range(2000)
    ]
    events_df = (
        ShopData(spark, shop_dir).events().union(make_events_df(spark, scraper_events))
    )
    ((crawler_session,),) = fetch_rows(
        shop_dir, "SELECT mode(user_session) FROM shop_events"
    )
    robot_rows = robots.score_robot_sessions(events_df).where("is_robot").collect()
    assert {row.user_session for row in robot_rows} == {"scraper", crawler_session}


def test_dashboard_without_robots_matches_sql_on_human_events(spark, any_dir, tmp_path):
    scored_df = models.score_robot_sessions(spark, any_dir)
    robot_keys = set(
        collect_normalized_rows(scored_df.where("is_robot").select(*SESSION_KEY))
    )
    events = ShopData(spark, any_dir).events().toArrow().to_pylist()
    human_events = [
        row for row in events if (row["user_session"], row["user_id"]) not in robot_keys
    ]
    dashboard_df = models.dashboard_without_robots(spark, any_dir)
    assert_matches_sql(
        dashboard_df,
        DASHBOARD_REFRESH_SQL,
        write_data_dir(tmp_path, shop_events=human_events),
    )

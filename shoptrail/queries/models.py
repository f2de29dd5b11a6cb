"""Machine learning queries. Predictive models are backtested and include the actual outcomes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    carts,
    forecast,
    recommendations,
    returning,
    robots,
    segments,
)
from shoptrail.models.departments import infer_departments
from shoptrail.operators.dashboard import dashboard
from shoptrail.operators.messages import decode_messages
from shoptrail.operators.sessions import session_summary
from shoptrail.plans.scratch import materialize
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sources.shop_data import ShopData

TRAINING_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)
FORECAST_START = datetime(2025, 4, 21, tzinfo=UTC)


def predict_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each cart after the training cutoff converts within an hour."""
    return carts.predict_cart_conversion(
        ShopData(spark, data_dir).events(), TRAINING_CUTOFF
    )


def predict_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each user known at the cutoff returns within two weeks."""
    return returning.predict_returning_users(
        ShopData(spark, data_dir).events(), TRAINING_CUTOFF
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen products to each known user, as of the training cutoff."""
    return recommendations.recommend_products(
        ShopData(spark, data_dir).events(), TRAINING_CUTOFF
    )


def learn_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 similar products for each frequently visited product using only browsing data."""
    return recommendations.learn_similar_products(ShopData(spark, data_dir).events())


def infer_missing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's department from browsing data, including products with no category."""
    data = ShopData(spark, data_dir)
    raw_events_df = decode_messages(data.messages()).select(*EVENT_COLUMNS)
    return infer_departments(data.events().union(raw_events_df))


def segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments, from casual visitors to heavy buyers."""
    return segments.segment_shoppers(ShopData(spark, data_dir).events())


def forecast_hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly views per department from the preceding weeks."""
    return forecast.forecast_hourly_views(
        ShopData(spark, data_dir).events(), FORECAST_START
    )


def score_robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session for bot-like behaviour so that reports can exclude bot traffic."""
    return robots.score_robot_sessions(ShopData(spark, data_dir).events())


def dashboard_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics, excluding events from suspected bot sessions."""
    events_df = ShopData(spark, data_dir).events()
    human_events_df = robots.drop_robot_sessions(
        events_df, robots.score_robot_sessions(events_df)
    )
    return dashboard(human_events_df, materialize(session_summary(human_events_df)))

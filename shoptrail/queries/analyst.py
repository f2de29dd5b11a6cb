"""Ad-hoc questions in SQL, over the views ``events`` and ``user_session_summary``."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.analyst import QueryConsole, execute_statements, summarize_results
from shoptrail.operators.dashboard import brand_ranking
from shoptrail.operators.sessions import session_summary
from shoptrail.plans.scratch import new_scratch_path
from shoptrail.queries.dashboard import TOP_BRANDS_SQL
from shoptrail.schema import EVENTS_TABLE, PURCHASE, SUMMARY_TABLE
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import summary_table

_BRAND_QUERY = """
WITH leaders AS (
    SELECT brand, count(*) AS purchase_count FROM events WHERE event_type = :event_type
    GROUP BY brand ORDER BY purchase_count DESC, brand LIMIT :size
)
SELECT row_number() OVER (ORDER BY purchase_count DESC, brand) AS place, * FROM leaders
"""

_BUYING_SESSION_QUERY = """
WITH actions AS (SELECT user_session, event_type, count(*) AS event_count FROM events GROUP BY ALL),
chosen AS (
    SELECT DISTINCT user_session FROM user_session_summary WHERE has_purchase_event = :bought
)
SELECT event_type, count(*) AS sessions, sum(event_count) AS event_count
FROM actions JOIN chosen USING (user_session) GROUP BY event_type
"""


def _create_console(spark: SparkSession, data_dir: str) -> QueryConsole:
    """Create a console over the stored events and a session summary built once for all queries."""
    summary_path = new_scratch_path(spark, SUMMARY_TABLE)
    summary_table(spark, summary_path).replace(
        session_summary(ShopData(spark, data_dir).events())
    )

    def load_views(session: SparkSession) -> dict[str, DataFrame]:
        return {
            EVENTS_TABLE: ShopData(session, data_dir).events(),
            SUMMARY_TABLE: summary_table(session, summary_path).read(),
        }

    return QueryConsole(spark, load_views)


def run_analyst_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each analyst statement that is a single read-only query, and reject the rest."""
    statements = ShopData(spark, data_dir).statements()
    return summarize_results(
        spark, execute_statements(_create_console(spark, data_dir), statements)
    )


def actions_of_buying_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchasing sessions and their events by event type, querying both views."""
    return _create_console(spark, data_dir).query(
        _BUYING_SESSION_QUERY, {"bought": True}
    )


ACTIONS_OF_BUYING_SESSIONS_SQL = """
SELECT event_type, count(DISTINCT user_session) AS sessions, count(*) AS event_count
FROM shop_events
WHERE user_session IN (SELECT user_session FROM shop_events WHERE event_type = 'purchase')
GROUP BY event_type
"""


def most_purchased_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands by purchase count, using a parameterized ad-hoc query."""
    console = QueryConsole(
        spark, lambda session: {EVENTS_TABLE: ShopData(session, data_dir).events()}
    )
    top_brands = console.query(_BRAND_QUERY, {"event_type": PURCHASE, "size": 3})
    return brand_ranking().labelled(top_brands)


MOST_PURCHASED_BRANDS_SQL = f"SELECT * FROM ({TOP_BRANDS_SQL}) WHERE place <= 3"

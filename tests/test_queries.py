"""Compare each named query with its reference SQL."""

import pytest

from shoptrail.queries import named_queries
from shoptrail.queries.dashboard import DASHBOARD_REFRESH_SQL
from tests.builders import event, write_data_dir
from tests.comparison import assert_matches_sql, get_reference_sql

QUERIES = named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Empty input has no robot sessions to filter out, so the regular dashboard SQL applies.
EMPTY_INPUT_SQL = {"dashboard_without_robots": DASHBOARD_REFRESH_SQL}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_shop_dataset(spark, shop_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, shop_dir), get_reference_sql(query), shop_dir)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.usefixtures("at_scale")
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    query = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)


def test_shared_session_summary_matches_sql_with_many_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "300"})
    rows = [
        event(user_id=user, user_session=f"s{user % 500 < 2}") for user in range(1000)
    ]
    query = QUERIES["session_summary"]
    data_dir = write_data_dir(tmp_path, shop_events=rows)
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    result_df = query(spark, empty_dir)
    if sql := EMPTY_INPUT_SQL.get(name, get_reference_sql(query)):
        assert_matches_sql(result_df, sql, empty_dir)
    else:
        assert result_df.collect() == []

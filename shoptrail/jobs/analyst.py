"""Read-only ad-hoc SQL access to the shop's data for analysts."""

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_RESTRICTED_SQL_CONF = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Query plan nodes that can execute an arbitrary program or Java method.
_CODE_EXECUTION_NODES = {
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
}

_REPORT_SCHEMA = """
    statement_id long, answered boolean, row_count long, column_count int, reason string
"""


class RejectedStatementError(ValueError):
    """Raised when a statement is not a single read-only query over the allowed views."""


@dataclass(frozen=True)
class StatementResult:
    """The full result of a statement, or the reason it failed."""

    rows: DataFrame | None = None
    row_count: int | None = None
    reason: str | None = None


def run_to_end(rows: DataFrame) -> int:
    """Fully evaluate a DataFrame by writing it to the noop sink, and return its row count."""
    observation = Observation()
    renamed_df = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    observed_df = renamed_df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.save(format="noop", mode="append")
    return observation.get["rows"]


class QueryConsole:
    """Runs single read-only queries over a fixed set of views.

    Queries run in an isolated session without the caller's temporary views and functions.
    ``view_factory`` receives that session and returns the DataFrames to expose as views. Statements
    are validated with Spark's own parser and analyzer. No resource limits are enforced.
    """

    def __init__(
        self,
        spark: SparkSession,
        view_factory: Callable[[SparkSession], Mapping[str, DataFrame]],
    ) -> None:
        self._session = spark.newSession()
        inherited_conf = self._session.conf.getAll
        for key, value in {**spark.conf.getAll, **_RESTRICTED_SQL_CONF}.items():
            if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
                self._session.conf.set(key, value)
        for name, df in view_factory(self._session).items():
            df.createTempView(name)

    def query(
        self, sql: str | None, args: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Validate a query and return its lazy result.

        ``args`` binds ``:name`` parameter markers to values, which are never parsed as SQL.
        """
        if not sql or sql.isspace():
            raise RejectedStatementError("The statement is empty.")
        try:
            # Spark executes commands eagerly, so check with DESCRIBE QUERY, which accepts only queries.
            self._session.sql(f"DESCRIBE QUERY {sql}", args)
        except ParseException as error:
            raise RejectedStatementError(
                f"Not a single query. {_summarize_error(error)}"
            ) from error
        df = self._session.sql(sql, args)
        _validate_plan(df)
        return df

    def answer(
        self,
        sql: str | None,
        args: Mapping[str, Any] | None = None,
        run: Callable[[DataFrame], int | None] = run_to_end,
    ) -> StatementResult:
        """Execute a query with ``run``, reporting validation and Spark errors in ``reason``."""
        try:
            df = self.query(sql, args)
            return StatementResult(df, run(df))
        except (RejectedStatementError, PySparkException, Py4JJavaError) as error:
            return StatementResult(reason=_summarize_error(error))


def execute_statements(
    console: QueryConsole, statements: DataFrame, max_workers: int = 4
) -> dict[int, StatementResult]:
    """Execute each distinct ``sql_text`` once and return the results keyed by ``statement_id``.

    Only the statements are collected to the driver; each query runs as separate Spark jobs.
    """
    sql_by_id = {row.statement_id: row.sql_text for row in statements.collect()}
    distinct_sql = list(set(sql_by_id.values()))
    with ThreadPoolExecutor(max_workers) as pool:
        results_by_sql = dict(
            zip(distinct_sql, pool.map(console.answer, distinct_sql), strict=True)
        )
    return {
        statement_id: results_by_sql[sql] for statement_id, sql in sql_by_id.items()
    }


def summarize_results(
    spark: SparkSession, results: Mapping[int, StatementResult]
) -> DataFrame:
    """Return each statement's row and column counts, or the reason it failed."""
    rows = [
        (
            (statement_id, False, None, None, result.reason)
            if result.rows is None
            else (statement_id, True, result.row_count, len(result.rows.columns), None)
        )
        for statement_id, result in results.items()
    ]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def _validate_plan(df: DataFrame) -> None:
    """Reject a query that reads from the shared catalog or executes external code."""
    for node in _iter_json_objects(
        json.loads(df._jdf.queryExecution().analyzed().toJSON())
    ):
        node_type = node.get("class", "").rpartition(".")[2]
        if node_type in _CODE_EXECUTION_NODES:
            raise RejectedStatementError("A query may not run scripts or Java methods.")
        if node_type == "SubqueryAlias" and node["identifier"]["qualifier"]:
            raise RejectedStatementError(
                f"Table {node['identifier']['name']} is not offered."
            )


def _iter_json_objects(node: Any) -> Iterator[dict]:
    if isinstance(node, dict):
        yield node
        node = list(node.values())
    if isinstance(node, list):
        for child in node:
            yield from _iter_json_objects(child)


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]

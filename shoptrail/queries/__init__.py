"""Reports and jobs, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` follows the layout of :class:`shoptrail.sources.shop_data.ShopData` and is never
modified. Jobs write to new scratch tables and return their contents, which makes them dry runs on
real data. If the session configures a database, the database jobs create new tables there and drop
them afterwards. If it configures a topic, ``publish_messages`` writes to it.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function is a simple
DuckDB reference query over the same tables. The tests compare each function against it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if not name.startswith("_") and parameters == ["spark", "data_dir"]:
                queries[name] = function
    return queries

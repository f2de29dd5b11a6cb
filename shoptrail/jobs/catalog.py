"""Maintain the product catalog, which holds the latest known attributes of each product."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.products import merge_catalog_entries, product_catalog
from shoptrail.sources.tables import KeyedTable

_SCHEMA = """
    product_id long, category_code string, brand string, price double,
    first_seen timestamp, last_seen timestamp
"""


def catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the catalog table, keyed by ``product_id``."""
    return KeyedTable(spark, path, _SCHEMA, ["product_id"])


def upsert_catalog(events: DataFrame, catalog: KeyedTable) -> None:
    """Upsert products into the catalog. Safe for late-arriving and duplicate events."""
    catalog.merge(product_catalog(events), merge_catalog_entries)

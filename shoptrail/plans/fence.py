"""An optimizer barrier that prevents Catalyst from duplicating computation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, with ``columns`` (default: all) evaluated once at this plan node.

    Catalyst inlines a column's expression into every filter that uses it, which would parse a
    payload several times. It also prunes each side of a self-join differently, which prevents
    exchange reuse. Neither optimization crosses a generator, so the columns are passed through a
    single-row generator. This moves them to the end of the schema.
    """
    barrier_columns = columns or df.columns
    other_columns = [name for name in df.columns if name not in barrier_columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*barrier_columns))))

"""Row replication based on a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import settings


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 1 in ``copy_no``.

    Rows with very large counts are first split into chunks and repartitioned to avoid skew.
    """
    spark = df.sparkSession
    chunk_size = settings.get_min_split_rows(spark)
    count = F.col(count_column)
    chunk_start = F.col("first_copy")
    unchunked = df.where(count.between(1, chunk_size)).withColumn(
        "first_copy", F.lit(1)
    )
    chunked = (
        df.where(count > chunk_size)
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size)))
        )
        .repartition(settings.get_shuffle_parallelism(spark), *df.columns, chunk_start)
    )
    indices = F.sequence(chunk_start, F.least(count, chunk_start + (chunk_size - 1)))
    return (
        unchunked.unionByName(chunked)
        .withColumn("copy_no", F.explode(indices))
        .drop("first_copy")
    )

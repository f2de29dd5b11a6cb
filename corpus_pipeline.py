"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the columns of ``docs``, including any extra ones. See each
operator's docstring for how nulls, empty texts, ties and duplicate rows are handled. Empty input
produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.mixing import mix_documents
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.quality_classifier import drop_low_quality
from shoptrail.llm.queries import (
    MIX_CONFIG,
    document_site_columns,
    build_packing_manifest,
    read_table,
)
from shoptrail.plans.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``."""
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), document_site_columns()
    )


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to match the target weights, then recompute ``n_chars``."""
    return mix_documents(docs, MIX_CONFIG).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence, once per copy of the document."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_distinct_texts),
    ("ngram_jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

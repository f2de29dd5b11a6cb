"""Exact deduplication that resolves heavy hitters before the shuffle to avoid skew.

Misra-Gries summaries identify candidate heavy-hitter digests. A second pass computes their exact
counts and top-ranked rows, which are broadcast so that their duplicates are handled map-side.
All other digests are guaranteed to be rare, so a regular shuffle distributes them evenly.

Texts are duplicates if their SHA-256 digests match after ASCII lowercasing. In each duplicate
group, the row with the largest ``doc_id`` is kept. Null ids rank lowest, and exactly one row is
kept in a tie.
"""

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shoptrail import settings
from shoptrail.llm.words import as_bytes, configure_arrow_batch_size
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.ranking import top_per_group
from shoptrail.plans.scratch import materialize

_MIN_COUNTERS = 1 << 10
_MAX_COUNTERS = 1 << 17
_COUNTERS_PER_TASK = 4


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    At most ``counters`` heavy hitters are broadcast. The default is a few per task, so no shuffled
    digest accounts for more than a fraction of one task's rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    rank = F.struct("doc_id", F.monotonically_increasing_id().alias("row_no"))
    digests_df = materialize(
        docs.select(text_digest("text").alias("digest"), rank.alias("rank"))
    )
    heavy_hitters = F.broadcast(find_heavy_hitters(digests_df, counters))
    digest_window = Window.partitionBy("digest")
    rare_df = digests_df.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max("rank").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    resolved_df = digests_df.join(heavy_hitters, "digest").unionByName(rare_df)
    return resolved_df.select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row_no") == F.col("winner.row_no")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate ``docs``, breaking ties on ``doc_id`` by keeping the text that sorts first."""
    configure_arrow_batch_size(docs.sparkSession)
    digest = text_digest("text").alias("digest")
    rank = F.col("doc_id").alias("rank")
    heavy_hitters = find_heavy_hitters(materialize(docs.select(digest, rank)), counters)
    candidates = (
        add_optimizer_barrier(
            docs.select(digest, rank, F.struct("*").alias("row")), "digest"
        )
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .where("group_size IS NULL OR rank <=> winner")
    )
    sort_keys = [F.desc("rank"), F.asc("row.text")]
    return top_per_group(candidates, ["digest"], 1, sort_keys).select("row.*")


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the UTF-8 text after ASCII lowercasing."""

    @F.arrow_udf(BinaryType())
    def compute_digests(texts: pa.Array) -> pa.Array:
        digests = [hashlib.sha256(text.lower()).digest() for text in as_bytes(texts)]
        return pa.array(digests, pa.binary())

    return compute_digests(text)


def find_heavy_hitters(df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the exact ``group_size`` and highest ``rank`` (as ``winner``) of each frequent digest.

    The result has at most ``counters`` rows and includes every duplicated digest that accounts for
    more than ``1 / (counters + 1)`` of the input.
    """
    if counters is None:
        target_counters = _COUNTERS_PER_TASK * settings.get_shuffle_parallelism(
            df.sparkSession
        )
        counters = min(max(target_counters, _MIN_COUNTERS), _MAX_COUNTERS)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if counts := misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        ):
            yield pa.record_batch(
                {"digest": list(counts), "at_least": list(counts.values())}
            )

    # Merge the per-partition summaries by summing their counters and keeping the largest.
    candidates = (
        df.select("digest")
        .mapInArrow(summarize_partition, "digest binary, at_least long")
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(F.desc("at_least"), "digest")
        .limit(counters)
    )
    return materialize(
        df.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("rank").alias("winner"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def misra_gries(chunks: Iterable[list[bytes]], counters: int) -> Counter[bytes]:
    """Estimate item frequencies using at most ``counters`` counters.

    Each count is underestimated by at most ``1 / (counters + 1)`` of the total number of items.
    """
    counts: Counter[bytes] = Counter()
    for chunk in chunks:
        counts.update(chunk)
        if len(counts) > counters:
            threshold = heapq.nlargest(counters + 1, counts.values())[-1]
            counts = Counter(
                {
                    item: count - threshold
                    for item, count in counts.items()
                    if count > threshold
                }
            )
    return counts

"""Find near-duplicate pairs and clusters with an exact Jaccard join on word n-grams.

1. A single aggregation counts the fullest blocks of each document's parity sketches. Most documents
   share none of these blocks, which proves that they are singletons.
2. The remaining documents are grouped into classes with identical shingle sets, each represented
   by one *node*.
3. Candidate groups are built from each node's rarest blocks, so common passages generate few
   candidates.
4. ``shoptrail.llm.tiles`` verifies the candidates without materializing their pairs.

Set sizes and classes are based on 64-bit shingle hashes; links between classes are verified
against the actual words.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.parity_sketch import JaccardSimilarity
from shoptrail.llm.tiles import TILE_ROWS, TiledVerifier, with_group_id
from shoptrail.llm.words import (
    lengths_to_offsets,
    configure_arrow_batch_size,
    split_batches,
)
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.ranking import top_per_group
from shoptrail.plans.scratch import keeps_only_its_result, materialize
from shoptrail.plans.skew import find_hot_groups

Batches = Iterable[pa.RecordBatch]


class JaccardJoinResult(NamedTuple):
    """All similar document pairs, with identical shingle sets collapsed into classes."""

    members: DataFrame
    """Each row's ``doc_id``, ``n_shingles`` and ``class_id`` (the minimum ID with the same set)."""
    links: DataFrame
    """One row per similar pair of ``class_a`` and ``class_b``, with its ``jaccard`` index."""


def jaccard_join(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_rows: int = TILE_ROWS,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets.

    A class with only null IDs has a null ``class_id``. The number of links is quadratic in the size
    of a near-duplicate cluster; :func:`find_near_duplicates` returns the clusters without
    enumerating their links.
    """
    singletons, candidates, classes, nodes = _screen_candidates(docs, similarity)
    links = materialize(
        TiledVerifier(nodes, similarity, tile_rows).links(
            _build_candidate_groups(nodes, similarity)
        )
    )
    class_ids = classes.with_rows(classes.rows.select("node", "class_id"))
    for endpoint in ("source", "target"):
        links = join_lookup(
            links, class_ids.renamed(endpoint, f"{endpoint}_id"), [endpoint]
        )
    pair = F.sort_array(F.array("source_id", "target_id"))
    members = join_lookup(candidates.drop("text"), classes, ["set_digest"], "left")
    return JaccardJoinResult(
        members.unionByName(singletons, allowMissingColumns=True).selectExpr(
            "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
        ),
        links.select(pair[0].alias("class_a"), pair[1].alias("class_b"), "jaccard"),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Each connected component of the similarity graph is identified by its minimum non-null ID. A
    text with no words forms its own component. Rows are linked by text only, so rows with the same
    ID can belong to different components. ``tile_rows`` limits the work per task and does not
    affect the result.
    """
    return _assign_components(docs, similarity, tile_rows).drop("group_id", "text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate to one minimum-ID row per component of :func:`find_near_duplicates`."""
    join_keys = ["doc_id", "text_hash"]
    duplicates = _assign_components(docs, similarity, tile_rows).where(
        "component_size > 1"
    )
    assignments = Lookup.of(
        duplicates.select(*join_keys, "group_id", "component_id").distinct()
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    singletons = join_lookup(
        keyed_docs, assignments, join_keys, "left_anti", null_safe=True
    )
    min_id_lookup = assignments.with_rows(
        assignments.rows.where("doc_id <=> component_id")
    )
    min_id_docs = join_lookup(keyed_docs, min_id_lookup, join_keys, null_safe=True)
    representatives = top_per_group(min_id_docs, ["group_id"], 1, [F.asc("text_hash")])
    return singletons.select("row.*").union(representatives.select("row.*"))


@keeps_only_its_result
def _assign_components(
    docs: DataFrame, similarity: JaccardSimilarity, tile_rows: int
) -> DataFrame:
    singletons, candidates, classes, nodes = _screen_candidates(docs, similarity)
    groups = TiledVerifier(nodes, similarity, tile_rows).groups(
        _build_candidate_groups(nodes, similarity)
    )
    grouped_classes = materialize(with_group_id(classes.rows, groups))
    components = grouped_classes.groupBy("group_id").agg(
        F.min("class_id").alias("component_id"), F.sum("rows").alias("component_size")
    )
    digests = grouped_classes.select("set_digest", "group_id")
    components_by_digest = join_lookup(
        digests, classes.with_rows(components), ["group_id"]
    )
    return (
        join_lookup(
            candidates, classes.with_rows(components_by_digest), ["set_digest"], "left"
        )
        .unionByName(singletons, allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(component_size, 1) AS component_size",
            "group_id",
            "text_hash",
        )
    )


def _screen_candidates(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame, Lookup, DataFrame]:
    """Return confirmed singletons, remaining candidates, their classes and one node per class."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    singletons = Lookup.of(_find_singletons(texts, similarity))
    candidates = materialize(
        join_lookup(texts, singletons, ["doc_id"], "left_anti")
        .mapInArrow(
            partial(_fingerprint_shingle_sets, similarity=similarity),
            "doc_id long, text string, n_shingles long, set_digest binary",
        )
        .withColumns(
            {"row_no": F.monotonically_increasing_id(), "text_hash": F.xxhash64("text")}
        )
    )
    classes = Lookup.of(
        candidates.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min("row_no"), F.min("doc_id"), F.count("*"))
        .toDF("set_digest", "node", "class_id", "rows")
    )
    candidate_nodes = candidates.selectExpr("row_no AS node", "n_shingles", "text")
    return (
        singletons.rows,
        candidates,
        classes,
        join_lookup(candidate_nodes, classes, ["node"], "left_semi"),
    )


def _find_singletons(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` of rows with a unique ID and no shared fullest block."""
    doc_columns = ["doc_id", "n_shingles", "sent"]
    block_keys = texts.mapInArrow(
        partial(_fullest_block_keys, similarity=similarity),
        "doc_id long, n_shingles long, keys array<long>",
    )
    unique_blocks = (
        _explode_keys(block_keys)
        .groupBy("key")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in doc_columns),
        )
        .where("holders = 1")
    )
    unique_ids = texts.groupBy("doc_id").count().where("count = 1")
    return (
        unique_blocks.groupBy(*doc_columns)
        .count()
        .where("count = sent")
        .join(unique_ids, "doc_id", "left_semi")
        .select("doc_id", "n_shingles")
    )


@keeps_only_its_result
def _build_candidate_groups(
    nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``host``, ``node`` and ``n_shingles`` rows such that similar nodes share a ``host``.

    ``host`` is the minimum ID of the nodes containing a block. Blocks with the same ``host`` are
    merged into one candidate group, since two near duplicates share hundreds of blocks.
    """
    block_keys = nodes.select("node", "text").mapInArrow(
        partial(_occupied_block_keys, similarity=similarity),
        "node long, band long, needed long, keys array<long>",
    )
    blocks = _explode_keys(materialize(block_keys))
    # Unique blocks are the rarest but are filtered out first, so rank by descending frequency.
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("holders"), "key"
    )
    members = materialize(
        _with_block_stats(blocks)
        .where("holders > 1")
        .withColumn("place", F.row_number().over(frequency_window))
        .where("place > sent - needed")
        .select("host", "node")
        .distinct()
    )
    multi_node_groups = members.groupBy("host").count().where("count > 1")
    return join_lookup(members, multi_node_groups, ["host"], "left_semi").join(
        nodes.drop("text"), "node"
    )


def _with_block_stats(blocks: DataFrame) -> DataFrame:
    """Add the node count and minimum node ID for each row's key in a single shuffle.

    Hot keys that would overload a task bypass the shuffle. There are at most a few per task.
    """
    aggregates = {"holders": F.count("*"), "host": F.min("node")}
    window_exprs = {
        name: expr.over(Window.partitionBy("key")) for name, expr in aggregates.items()
    }
    hot_groups = find_hot_groups(blocks, ["key"])
    if hot_groups is None:
        return blocks.withColumns(window_exprs)
    hot_blocks = blocks.where(hot_groups.is_hot)
    hot_stats = (
        hot_blocks.groupBy("key").agg(*aggregates.values()).toDF("key", *aggregates)
    )
    cold_blocks = blocks.where(~hot_groups.is_hot).withColumns(window_exprs)
    return cold_blocks.unionByName(hot_blocks.join(F.broadcast(hot_stats), "key"))


def _explode_keys(df: DataFrame) -> DataFrame:
    with_key_count = df.withColumn("sent", F.size("keys"))
    return with_key_count.withColumn("key", F.explode("keys")).drop("keys")


def _fullest_block_keys(
    batches: Batches, similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sizes, keys = [], []
        for hashes in similarity.hashed_sets(batch["text"]):
            sizes.append(len(hashes))
            keys.append(
                _concat_arrays(
                    [s.fullest() for s in similarity.banded_sketches(hashes)]
                )
            )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "keys": _to_list_array(keys),
        }
        yield pa.record_batch(columns)


def _fingerprint_shingle_sets(
    batches: Batches, similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = list(similarity.hashed_sets(batch["text"]))
        with_sizes = batch.append_column(
            "n_shingles", pa.array([len(hashes) for hashes in shingle_sets])
        )
        yield with_sizes.append_column(
            "set_digest", pa.array(map(xxhash.xxh3_128_digest, shingle_sets))
        )


def _occupied_block_keys(
    batches: Batches, similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        node_shingles = zip(
            batch["node"].to_pylist(),
            similarity.hashed_sets(batch["text"]),
            strict=True,
        )
        node_sketches = [
            (node, s)
            for node, hashes in node_shingles
            for s in similarity.banded_sketches(hashes)
        ]
        yield pa.record_batch(
            {
                "node": [node for node, _ in node_sketches],
                "band": [sketch.band for _, sketch in node_sketches],
                "needed": [sketch.needed for _, sketch in node_sketches],
                "keys": _to_list_array(
                    [sketch.occupied() for _, sketch in node_sketches]
                ),
            }
        )


def _concat_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *arrays])


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(values) for values in arrays]))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), _concat_arrays(arrays))

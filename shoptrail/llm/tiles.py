"""Verification of near-duplicate candidates in tiles of bounded size.

A candidate set consists of the (``host``, ``node``, ``n_shingles``) rows that share a ``host``, its
representative node. Each set is split into chunks, and a tile compares a chunk with itself or with
another: first by the Hamming distance of bit sketches, then by exact Jaccard similarity. No task
has to hold a whole candidate set, and non-matching pairs are never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.graphs.components import connected_components
from shoptrail.llm.parity_sketch import (
    JaccardSimilarity,
    build_parity_sketches,
    hamming_distances,
)
from shoptrail.llm.words import as_bytes
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.scratch import materialize

TILE_ROWS = 512

_CHUNK_SHINGLES = 1 << 18
_LINK = pa.schema({"source": pa.int64(), "target": pa.int64(), "jaccard": pa.float64()})


@dataclass(frozen=True)
class TiledVerifier:
    """Verifies candidate sets against ``nodes``, which holds each ``node`` and its ``text``."""

    nodes: DataFrame
    similarity: JaccardSimilarity
    tile_rows: int
    """Target number of nodes per chunk. Chunks hold fewer when the texts are long."""

    def groups(self, candidates: DataFrame) -> DataFrame:
        """Return the ``group_id`` of each ``node`` with a match in one of its candidate sets.

        The first pass checks each node only in the set of its lowest host. This connects most of
        each near-duplicate group with one verification per member. Most sets then fall within a
        single group and are resolved. In the others, only nodes outside the largest group are
        compared with the rest.
        """
        min_hosts = candidates.groupBy("node", "n_shingles").agg(
            F.min("host").alias("host")
        )
        first_pass = materialize(
            min_hosts.unionByName(candidates.where("node = host")).distinct()
        )
        edges = self._verify(self._tiles_within_chunks(first_pass), spanning=True)
        groups = connected_components(edges).select("node", "group_id")

        unresolved = materialize(
            self._pooled(materialize(with_group_id(candidates, groups)))
        )
        if unresolved.isEmpty():
            return groups
        cross_group_edges = self._verify(
            self._tiles_across_groups(unresolved), spanning=True
        )
        merged = connected_components(cross_group_edges).select("node", "group_id")
        regrouped = join_lookup(
            groups, merged.toDF("group_id", "merged_id"), ["group_id"], "left"
        )
        newly_linked = merged.join(groups, "node", "left_anti")
        return newly_linked.union(
            regrouped.select("node", F.coalesce("merged_id", "group_id"))
        )

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return all matching candidate pairs (``source`` < ``target``) with their ``jaccard``."""
        members = materialize(
            self._pooled(candidates.withColumn("group_id", F.col("node")))
        )
        return self._verify(
            self._tiles_across_groups(members), spanning=False
        ).distinct()

    def _chunks_for(self, n_members: Column) -> Column:
        chunk_size = F.least(
            F.lit(self.tile_rows), F.ceil(_CHUNK_SHINGLES / F.col("longest"))
        )
        return F.ceil(n_members / chunk_size)

    def _tiles_within_chunks(self, members: DataFrame) -> DataFrame:
        """Assign each node to up to two chunks so they overlap, and replicate the host to all."""
        chunk_counts = (
            members.groupBy("host")
            .agg(F.count("*").alias("members"), F.max("n_shingles").alias("longest"))
            .where("members > 1")
            .select("host", self._chunks_for(F.col("members")).alias("chunks"))
        )
        all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
        hashed_chunks = F.array_distinct(
            F.array(_assign_chunk("chunks", 1), _assign_chunk("chunks", 2))
        )
        chunks = F.when(F.expr("node = host"), all_chunks).otherwise(hashed_chunks)
        assignments = join_lookup(members, chunk_counts, ["host"]).withColumn(
            "chunk", F.explode(chunks)
        )
        return assignments.selectExpr(
            "host", "chunk", "chunk AS partner", "node", "node AS group_id"
        )

    def _cores(self, members: DataFrame) -> DataFrame:
        """Find the core (largest group) of each candidate set that spans multiple groups.

        Also returns the number of chunks needed for its core and non-core nodes.
        """
        core = F.col("core")
        non_core_count = F.col("members") - F.col("core.count")
        return (
            members.groupBy("host", "group_id")
            .agg(F.count("*").alias("count"), F.max("n_shingles").alias("longest"))
            .groupBy("host")
            .agg(F.max(F.struct("count", "group_id")), F.sum("count"), F.max("longest"))
            .toDF("host", "core", "members", "longest")
            .where(non_core_count > 0)
            .select(
                "host",
                core["group_id"].alias("core_id"),
                self._chunks_for(non_core_count).alias("outer_chunks"),
                self._chunks_for(core["count"]).alias("core_chunks"),
            )
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Return multi-group candidate sets, merging those with the same min-hash non-core node.

        Long near duplicates appear in many almost identical sets, so merging avoids repeated work.
        """
        unresolved = join_lookup(members, self._cores(members), ["host"])
        min_hash_node = F.min_by("node", F.xxhash64("node")).alias("pool")
        merge_keys = (
            unresolved.where("group_id <> core_id").groupBy("host").agg(min_hash_node)
        )
        merged = join_lookup(members, merge_keys, ["host"]).withColumn(
            "host", F.col("pool")
        )
        return merged.drop("pool").distinct()

    def _tiles_across_groups(self, members: DataFrame) -> DataFrame:
        """Pair each non-core chunk with itself and every other chunk in its candidate set."""
        in_core = F.expr("group_id = core_id")
        n_outer_chunks = F.col("outer_chunks")
        chunk = F.when(in_core, n_outer_chunks + _assign_chunk("core_chunks"))
        n_partners = F.when(in_core, n_outer_chunks).otherwise(
            n_outer_chunks + F.col("core_chunks")
        )
        return (
            join_lookup(members, self._cores(members), ["host"])
            .withColumn("chunk", chunk.otherwise(_assign_chunk("outer_chunks")))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
            .select("host", "chunk", "partner", "node", "group_id")
        )

    def _verify(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        similarity = self.similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_compare_tile(tile, similarity, spanning)), _LINK
            )

        tile_keys = {
            "low": F.least("chunk", "partner"),
            "high": F.greatest("chunk", "partner"),
        }
        with_text = assignments.withColumns(tile_keys).join(
            self.nodes.select("node", "text"), "node"
        )
        return with_text.groupBy("host", *tile_keys).applyInArrow(
            find_edges, from_arrow_schema(_LINK)
        )


def with_group_id(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``group_id`` of each ``node``; an isolated node forms its own group."""
    return df.join(groups, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )


def _assign_chunk(chunk_count_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("host", "node", F.lit(salt)), chunk_count_col)


def _compare_tile(
    tile: pa.Table, similarity: JaccardSimilarity, spanning: bool
) -> Iterator[dict]:
    """Yield all edges between a tile's groups, or only a spanning forest if ``spanning``."""
    texts = tile["text"].combine_chunks()
    groups, chunks, partners = (
        tile[name].to_numpy() for name in ("group_id", "chunk", "partner")
    )
    hash_sets = list(similarity.hashed_sets(texts))
    text_bytes = list(as_bytes(texts))
    sizes = np.array([len(hashes) for hashes in hash_sets])
    sketches = build_parity_sketches(hash_sets)
    get_shingles = cache(lambda row: similarity.shingles(text_bytes[row]))

    for row in range(1, len(hash_sets)):
        candidates = np.flatnonzero(
            (chunks[:row] == partners[row]) & (groups[:row] != groups[row])
        )
        distances = hamming_distances(sketches[row], sketches[candidates])
        for candidate in candidates[
            distances <= similarity.max_distance(sizes[row], sizes[candidates])
        ]:
            source, target = sorted(groups[[row, candidate]].tolist())
            if source != target and (
                jaccard := similarity.of(get_shingles(row), get_shingles(candidate))
            ):
                yield {"source": source, "target": target, "jaccard": jaccard}
                if spanning:
                    groups = np.where(groups == target, source, groups)

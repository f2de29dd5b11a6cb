"""Skew detection: find hot groups and the boundaries that split them into roughly equal slices.

Sampling affects only how work is distributed. Results are the same for any sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoptrail import settings
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.ranking import top_per_group

_SLICES_PER_TASK = 8
_MAX_SLICES = 1 << 15
_SAMPLES_PER_SLICE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class HotGroups:
    """The groups that are too large for one task, and their slice boundaries."""

    is_hot: Column
    """Whether a row belongs to a hot group."""
    position: Column
    """A row's group key and sort key, as one comparable struct."""
    cuts: Column
    """Slice boundaries: a constant, sorted array of the positions at which slices start."""
    cut_count: int
    has_heavy_ties: bool
    """Whether more rows share one position than fit in a slice, so no boundary can split them."""

    def with_slice_no(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add a slice number that is non-decreasing in a hot group's order and null elsewhere.

        It is the number of boundaries at or before the row, found by binary search. Each step is
        a separate projection, which keeps the search in generated code.
        """
        position = F.col("cut_position")
        slice_no = F.col(output_column)
        df = df.withColumn("cut_position", F.when(self.is_hot, self.position))
        df = df.withColumn(output_column, F.when(position.isNotNull(), 0))
        for bit in reversed(range(self.cut_count.bit_length())):
            candidate = slice_no + (1 << bit)
            boundary_reached = F.get(self.cuts, candidate - 1) <= position
            df = df.withColumn(
                output_column, F.when(boundary_reached, candidate).otherwise(slice_no)
            )
        return add_optimizer_barrier(df.drop("cut_position"), output_column)


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> HotGroups | None:
    """Detect hot groups in one pass over ``df``, or return None if there are none.

    ``order_by`` sorts ascending with nulls first. If ``keys`` is empty, all rows form one group.
    There are a few boundaries per task, capped at ``_MAX_SLICES`` regardless of data size.
    """
    spark = df.sparkSession
    group_hash = F.xxhash64(F.lit(0), *keys)
    position = F.struct(group_hash.alias("group_hash"), *keys, *order_by)

    min_slice_rows = settings.get_min_split_rows(spark)
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
    num_slices = min(
        _SLICES_PER_TASK * settings.get_shuffle_parallelism(spark), _MAX_SLICES
    )
    sample = df.sample(fraction=samples_per_slice / min_slice_rows, seed=0).select(
        position.alias("position")
    )
    boundaries = sorted(
        _select_slice_boundaries(
            _downsample(sample, num_slices, samples_per_slice), samples_per_slice
        ).collect()
    )
    if not boundaries:
        return None

    # JSON encoding fits any number of positions, of any type, into a single literal.
    json_positions = [boundary.position for boundary in boundaries]
    array_type = ArrayType(sample.schema["position"].dataType)
    return HotGroups(
        is_hot=group_hash.isin(
            sorted({boundary.group_hash for boundary in boundaries})
        ),
        position=position,
        cuts=F.from_json(
            F.lit(f"[{','.join(json_positions)}]"), array_type, _LOSSLESS_JSON_OPTIONS
        ),
        cut_count=len(json_positions),
        has_heavy_ties=len(set(json_positions)) < len(json_positions),
    )


def _downsample(sample: DataFrame, num_buckets: int, rows_per_bucket: int) -> DataFrame:
    """Randomly select up to ``num_buckets * rows_per_bucket`` rows without counting the input."""
    bucketed = sample.selectExpr(
        "*", f"floor(rand(1) * {num_buckets}) AS lot", "rand(2) AS draw"
    )
    return top_per_group(bucketed, ["lot"], rows_per_bucket, [F.asc("draw")])


def _select_slice_boundaries(sample: DataFrame, n: int) -> DataFrame:
    """Select every ``n``-th position of each group as (group hash, rank, JSON position)."""
    rank = F.row_number().over(
        Window.partitionBy("position.group_hash").orderBy("position")
    )
    json_position = F.to_json("position", _LOSSLESS_JSON_OPTIONS).alias("position")
    boundaries = sample.withColumn("rank", rank).where(f"rank % {n} = 0")
    return boundaries.select("position.group_hash", "rank", json_position)

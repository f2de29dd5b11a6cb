"""Many-to-one joins that tolerate hot keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.folders import Folder
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.scratch import new_scratch_path
from shoptrail.plans.skew import find_hot_groups

_SALT_COLUMN = "join_salt"
_MASK_BITS = 64

# Disable compression and dictionary encoding so that file size reflects the raw data size.
_PLAIN_PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, and whether its measured size allows broadcasting it."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` as a scratch table and check its size against the broadcast limit."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "lookup")
        df.write.options(**_PLAIN_PARQUET_OPTIONS).parquet(path)
        fits_broadcast = Folder(spark, path).size() <= settings.get_max_broadcast_bytes(
            spark
        )
        return cls(spark.read.schema(df.schema).parquet(path), fits_broadcast)

    def renamed(self, *columns: str) -> Self:
        """Return a copy of this lookup with its columns renamed."""
        return self.with_rows(self.rows.toDF(*columns))

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy backed by ``df``, which must be no larger than the current data."""
        return replace(self, rows=df)


@dataclass(frozen=True)
class LookupJoin:
    """A DataFrame prepared for joining to lookups with one row, or a small fixed number, per key.

    A lookup within the broadcast limit is broadcast. A larger one uses a shuffle join: hot keys
    are salted, and their lookup rows are replicated for every salt.
    """

    rows: DataFrame
    keys: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], largest_lookup: Lookup) -> Self:
        """Choose the join strategy once, for all lookups no larger than ``largest_lookup``."""
        if largest_lookup.fits_broadcast:
            return cls(df, keys, F.broadcast)
        return cls.shuffled(df, keys)

    @classmethod
    def shuffled(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Prepare a shuffle join for lookups of any size by salting the hot keys of ``df``."""
        hot_groups = find_hot_groups(df, keys)
        if hot_groups is None:
            return cls(df, keys, lambda lookup: lookup)

        # Salt by partition id, which unlike a random salt is stable across task retries.
        num_salts = settings.get_shuffle_parallelism(df.sparkSession)
        salt = F.when(hot_groups.is_hot, F.spark_partition_id() % num_salts).otherwise(
            0
        )
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(hot_groups.is_hot, num_salts - 1).otherwise(0))
        )
        return cls(
            df.withColumn(_SALT_COLUMN, salt),
            [*keys, _SALT_COLUMN],
            lambda lookup: lookup.withColumn(_SALT_COLUMN, all_salts),
        )

    def join(
        self, lookup: DataFrame, how: str = "inner", null_safe: bool = False
    ) -> DataFrame:
        """Join to ``lookup``. Supports inner, left, left_semi and left_anti joins."""
        lookup = self.prepare(lookup)
        if null_safe:
            return join_null_safe(self.rows, lookup, self.keys, how).drop(_SALT_COLUMN)
        return self.rows.join(lookup, list(self.keys), how).drop(_SALT_COLUMN)


def join_lookup(
    df: DataFrame,
    lookup: Lookup | DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run a single :class:`LookupJoin`. A DataFrame lookup is materialized and sized first."""
    sized_lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    return LookupJoin.of(df, keys, sized_lookup).join(sized_lookup.rows, how, null_safe)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the join keys."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame,
    group_key: str,
    member_key: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each member's measures with their aggregates over the member's group.

    ``df`` must have one row per non-null ``group_key`` and ``member_key``, and aggregating a single
    value must return that value. The equivalent window would process each group in one task.
    Instead, members are salted across all tasks, and one bitmask per base-64 digit of the salt
    tracks a group's candidate salts. Only multi-member groups are joined back, once per candidate.
    """
    num_salts = min(
        max(settings.get_shuffle_parallelism(df.sparkSession), _MASK_BITS),
        _MASK_BITS**2,
    )
    df = add_optimizer_barrier(df).withColumn(
        _SALT_COLUMN, F.pmod(F.hash(member_key), F.lit(num_salts))
    )
    agg_names = {name: f"group_{name}" for name in measures}
    low_digits, high_digits = (
        f"filter(sequence(0, {_MASK_BITS - 1}), bit -> getbit({mask}, bit) = 1)"
        for mask in ("low_mask", "high_mask")
    )
    salts_expr = f"flatten(transform({high_digits}, h -> transform({low_digits}, l -> h * {_MASK_BITS} + l)))"
    group_aggregates = (
        df.groupBy(group_key)
        .agg(
            F.count("*").alias("members"),
            F.expr(f"bit_or(shiftleft(1L, {_SALT_COLUMN} % {_MASK_BITS})) AS low_mask"),
            F.expr(
                f"bit_or(shiftleft(1L, int({_SALT_COLUMN} div {_MASK_BITS}))) AS high_mask"
            ),
            *(
                aggregate(name).alias(agg_names[name])
                for name, aggregate in measures.items()
            ),
        )
        .where("members > 1")
        .selectExpr(
            group_key, f"explode({salts_expr}) AS {_SALT_COLUMN}", *agg_names.values()
        )
    )
    return (
        df.join(group_aggregates, [group_key, _SALT_COLUMN], "left")
        .withColumns({name: F.coalesce(agg_names[name], name) for name in measures})
        .drop(_SALT_COLUMN, *agg_names.values())
    )

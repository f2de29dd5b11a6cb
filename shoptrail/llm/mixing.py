"""Mix data sources according to target weights, with exact word budgets.

Documents get pseudorandom hash keys and are range-sorted within each source. A source's budget is
filled with as many full epochs as fit. The remainder is sampled in key order until the cumulative
word count reaches the budget, truncating at most one document per source. Only keys and sizes are
sorted: once a source's cutoff is known, documents are selected by comparing their keys to it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.prefix_sums import with_prefix_sum
from shoptrail.llm.words import WORD_PATTERN, count_words
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.scratch import materialize

_SORT_COLUMNS = ("key", "doc_id")
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much of each source is sampled."""

    weights: Mapping[str | None, float] | Sequence[float]
    """Weights by source name (default 0), or assigned round-robin to sorted sources, nulls last."""
    total_share: float = 1.0
    """Target word count of the mix, as a multiple of the corpus word count."""
    max_epochs: int = 1
    """Maximum number of passes over a source. Any shortfall is redistributed by weight."""
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much to sample from each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` in words, the ``source`` with its ``source_size`` and ``target``,
    and the sampled word count ``taken``, broken down into full ``epochs`` and ``extra_words``. For
    each source, ``taken`` sums to the rounded target. Results are deterministic.

    Null is a valid source or ID. Null or empty texts are never sampled, and long texts are counted
    in full. Duplicate rows are counted separately; which one is truncated is unspecified. Other
    columns are ignored, and empty input produces an empty plan.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    return _with_remaining_budget(
        doc_sizes, _compute_cutoffs(doc_sizes, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "epochs * size + least(size, words_left) AS taken",
        "source",
        "epochs",
        "least(size, words_left) AS extra_words",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row as often as it is sampled.

    The text that exhausts a budget is truncated after its last sampled word. Everything else is
    unchanged, including extra columns. Texts stay in the task that reads them, so the output order
    is not randomized.
    """
    cutoffs = _compute_cutoffs(_compute_document_sizes(docs, config), config)
    keyed_docs = docs.where(F.col("text").rlike(WORD_PATTERN)).select(
        *_sampling_order_columns(config), F.struct("*").alias("row")
    )
    n_copies = F.col("epochs") + (F.col("words_left") > 0).cast("long")
    is_truncated = F.expr("copy > epochs AND words_left < cut.size")
    truncated_text = F.array_join(
        F.slice(F.split("row.text", _WORD_END_PATTERN), 1, "words_left"), ""
    )
    return (
        _with_remaining_budget(keyed_docs, cutoffs)
        .where(n_copies > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .select(
            F.when(
                is_truncated, F.col("row").withField("text", truncated_text)
            ).otherwise(F.col("row"))
        )
        .toDF("row")
        .select("row.*")
    )


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each row of ``source`` and ``source_size``.

    Uses water-filling: every source gets the same number of words per unit of weight, capped at
    its supply. To find that level, sources are sorted by supply per unit of weight. Each yields a
    candidate level: the budget left after exhausting the preceding sources, divided by the
    remaining weight. The final level is the maximum candidate.
    """
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    supply_window = Window.orderBy(F.try_divide("supply", "weight"), "source")
    preceding_window = supply_window.rowsBetween(Window.unboundedPreceding, -1)
    total_budget = F.sum("source_size").over(global_window) * float(config.total_share)
    remaining_budget = total_budget - F.zeroifnull(
        F.sum("supply").over(preceding_window)
    )
    remaining_weight = F.sum("weight").over(global_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    supply = F.when(
        F.col("weight") > 0, F.col("source_size") * config.max_epochs
    ).otherwise(0)
    target = F.least("supply", F.col("weight") * F.max("level").over(global_window))
    return (
        source_sizes.withColumn("weight", _source_weight(config))
        .withColumn("supply", supply)
        .withColumn("level", F.try_divide(remaining_budget, remaining_weight))
        .select(*source_sizes.columns, target.alias("target"))
    )


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        names = [name for name in config.weights if name is not None]
        weights = F.lit([float(config.weights[name]) for name in names]).cast(
            "array<double>"
        )
        weight_map = F.map_from_arrays(F.lit(names).cast("array<string>"), weights)
        default_weight = F.when(
            F.isnull("source"), float(config.weights.get(None, 0))
        ).otherwise(0.0)
        return F.coalesce(F.try_element_at(weight_map, "source"), default_weight)
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in config.weights]),
        source_index % len(config.weights),
    )


def _sampling_order_columns(config: MixConfig) -> list[Column | str]:
    return [
        "source",
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key"),
        "doc_id",
    ]


def _compute_document_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize(
        docs.select(*_sampling_order_columns(config), count_words("text").alias("size"))
    )


def _compute_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and partial-epoch cutoff (``cut``).

    ``cut`` holds the cutoff document's sort key (``place``), its ``size``, the budget remaining
    before it (``words_left``) and its copies' fraction of all rows (``row_share``). It is null if
    the full epochs exhaust the budget.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    budgets = (
        compute_source_targets(source_sizes, config)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
        .withColumn("all_rows", F.expr("sum(rows) OVER ()"))
    )
    distinct_docs = doc_sizes.groupBy("source", *_SORT_COLUMNS, "size").agg(
        F.count("*").alias("repeats")
    )
    with_budgets = join_lookup(distinct_docs, budgets, ["source"], null_safe=True)
    word_count = F.expr("size * repeats")
    row_fraction = F.expr("rows / all_rows")
    cutoff = F.struct(
        F.struct(*_SORT_COLUMNS).alias("place"),
        "size",
        "words_left",
        F.expr("repeats / all_rows AS row_share"),
    )
    return (
        with_prefix_sum(
            with_budgets, "before", word_count, "source", row_fraction, _SORT_COLUMNS
        )
        .withColumn("words_left", F.expr("budget - epochs * source_size - before"))
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.max(F.when(F.col("words_left") > 0, cutoff)).alias("cut"))
    )


def _with_remaining_budget(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join ``cutoffs`` and add ``words_left``, each row's word limit in the partial epoch.

    Only rows tied at a cutoff are shuffled, to allocate the remaining budget among them in order.
    """
    with_cutoffs = join_lookup(df, cutoffs, ["source"], null_safe=True)
    sort_key = F.struct(*_SORT_COLUMNS)
    cutoff = F.col("cut")
    is_at_cutoff = sort_key.eqNullSafe(cutoff["place"])
    untied_budget = F.when(sort_key < cutoff["place"], F.col("source_size")).otherwise(
        0
    )
    untied_rows = with_cutoffs.where(~is_at_cutoff).withColumn(
        "words_left", untied_budget
    )

    tiebreaker = F.xxhash64(F.monotonically_increasing_id())
    tied_rows = materialize(
        with_cutoffs.where(is_at_cutoff).withColumn("lot", tiebreaker)
    )
    with_offsets = with_prefix_sum(
        tied_rows, "before", cutoff["size"], "source", cutoff["row_share"], ["lot"]
    )
    remaining_budget = F.greatest(cutoff["words_left"] - F.col("before"), F.lit(0))
    return untied_rows.unionByName(
        with_offsets.withColumn("words_left", remaining_budget).drop("lot", "before")
    )

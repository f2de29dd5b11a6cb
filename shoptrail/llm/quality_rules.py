"""Quality rules with adaptive thresholds per language and source, using built-in Spark functions.

Typical word lengths and symbol counts differ between German and English, or prose and code. Each
ratio therefore gets a quantile sketch per language and source, and a document fails if it is an
interquartile range (IQR) outlier in its group. Unlike a fixed percentile cutoff, this drops nothing
from a clean group. Small groups fall back to the language-level sketch, then the corpus-level one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import quantiles
from shoptrail.llm.words import WORD_PATTERN, split_words
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_GROUP_KEY = ("lang", "source")
_SYMBOL = "[#*$%&|<>]"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """A SQL ratio over ``COUNT_COLUMNS`` and ``n_lines`` that must not be unusually high."""

    name: str
    ratio: str
    min_spread: float
    """Lower bound on the IQR, for groups where most documents have the same value."""
    two_sided: bool = False


@dataclass(frozen=True)
class RuleSet:
    """Two fixed thresholds that every document must meet, plus the adaptive rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[Rule] = (
        Rule("word_length", "word_chars / n_words", 0.5, two_sided=True),
        Rule("symbols", "n_symbols / n_words", 0.03),
        Rule("duplicate_lines", "n_dup_lines / n_lines", 0.1),
        Rule("repeated_words", "n_repeat_words / n_words", 0.1),
    )
    reach: float = 3.0
    """IQR multiplier that sets how far beyond a quartile a ratio may lie."""
    min_group_docs: int = 100


def apply_quality_rules(docs: DataFrame, rule_set: RuleSet = RuleSet()) -> DataFrame:
    """Evaluate the quality rules for every row of ``docs``.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules``.

    ``failed_rules`` is a comma-separated list of the adaptive rules that the row fails. A null
    ``lang`` or ``source`` forms its own group, and rows are not deduplicated. A text without words
    has null ratios and fails only the fixed thresholds.
    """
    text_stats = materialize(
        compute_text_stats(docs.select("doc_id", *_GROUP_KEY, "text"))
    )
    results = _evaluate_rules(text_stats, rule_set)
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality_rules(
    docs: DataFrame, rule_set: RuleSet = RuleSet()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`apply_quality_rules` marks as ``kept``."""
    text_stats = compute_text_stats(
        docs.select(*_GROUP_KEY, "text", F.struct("*").alias("row"))
    )
    return _evaluate_rules(text_stats, rule_set).where("kept").select("row.*")


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with ``COUNT_COLUMNS`` and ``n_lines``.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    A word is repeated if it belongs to a trigram that occurs more than once in its text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = add_optimizer_barrier(
        docs.withColumns({"words": split_words(text), "lines": lines}), "words", "lines"
    )
    with_ngrams = add_optimizer_barrier(
        tokenized.withColumn("windows", _sorted_ngrams(F.col("words"))), "windows"
    )
    with_repeats = add_optimizer_barrier(
        with_ngrams.withColumn("starts", _repeated_ngram_starts(F.col("windows"))),
        "starts",
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("starts")),
        "n_lines": F.size("lines"),
    }
    with_counts = with_repeats.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return add_optimizer_barrier(
        with_counts.drop("text", "words", "lines", "windows", "starts"), *counts
    )


def compute_adaptive_thresholds(
    text_stats: DataFrame, rule_set: RuleSet = RuleSet()
) -> DataFrame:
    """Compute the ``low`` and ``high`` bounds of each ``rule`` per ``lang`` and ``source``."""
    ratios = text_stats.select(*_GROUP_KEY, F.inline(_rule_ratios(rule_set)))
    sketches = materialize(
        quantiles.build_quantile_sketch(ratios, ["rule", *_GROUP_KEY], "ratio")
    )

    def estimate_quartiles(
        keys: list[str], output_col: str, min_docs: int
    ) -> DataFrame:
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, keys), keys, q1=0.25, q3=0.75
        )
        valid_quartiles = F.when(F.col("count") >= min_docs, F.struct("q1", "q3"))
        return estimates.select(*keys, valid_quartiles.alias(output_col))

    group_quartiles = estimate_quartiles(
        ["rule", *_GROUP_KEY], "own", rule_set.min_group_docs
    )
    lang_quartiles = estimate_quartiles(
        ["rule", "lang"], "language", rule_set.min_group_docs
    )
    fallbacks = join_lookup(
        lang_quartiles, estimate_quartiles(["rule"], "corpus", 0), ["rule"]
    )
    quartiles = F.coalesce("own", "language", "corpus")
    iqr = F.greatest(quartiles.q3 - quartiles.q1, _rule_setting(rule_set, "min_spread"))
    low = F.when(
        _rule_setting(rule_set, "two_sided"), quartiles.q1 - rule_set.reach * iqr
    ).otherwise(0)
    high = quartiles.q3 + rule_set.reach * iqr
    with_fallbacks = join_lookup(
        group_quartiles, fallbacks, ["rule", "lang"], null_safe=True
    )
    return with_fallbacks.select(
        *_GROUP_KEY, "rule", low.alias("low"), high.alias("high")
    )


def _evaluate_rules(text_stats: DataFrame, rule_set: RuleSet) -> DataFrame:
    bounds_map = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    )
    bounds = (
        compute_adaptive_thresholds(text_stats, rule_set)
        .groupBy(*_GROUP_KEY)
        .agg(bounds_map.alias("bounds"))
    )

    def is_outlier(metric: Column) -> Column:
        rule_bounds = F.col("bounds")[metric.rule]
        return ~metric.ratio.between(rule_bounds.low, rule_bounds.high)

    is_short = F.col("n_words") < rule_set.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rule_set.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        join_lookup(text_stats, bounds, _GROUP_KEY, "left", null_safe=True)
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn(
            "failed_rules",
            F.array_join(F.filter(_rule_ratios(rule_set), is_outlier).rule, ","),
        )
        .withColumn("kept", F.expr("NOT base_failed AND failed_rules = ''"))
    )


def _rule_ratios(rule_set: RuleSet) -> Column:
    def build_ratio_struct(rule: Rule) -> Column:
        ratio = F.when(F.col("n_words") > 0, F.expr(rule.ratio).cast("double"))
        return F.struct(F.lit(rule.name).alias("rule"), ratio.alias("ratio"))

    return F.array(*map(build_ratio_struct, rule_set.rules))


def _rule_setting(rule_set: RuleSet, field: str) -> Column:
    entries = (
        F.lit(part)
        for rule in rule_set.rules
        for part in (rule.name, getattr(rule, field))
    )
    return F.create_map(*entries)[F.col("rule")]


def _sorted_ngrams(words: Column) -> Column:
    """Return each n-gram's ``words`` and ``start``, sorted so that duplicates are adjacent."""

    def build_ngram(_: Column, start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    ngram_count = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    return F.sort_array(F.transform(F.array_repeat(F.lit(0), ngram_count), build_ngram))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    def has_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ngrams, index - 1)
        next_ngram = F.get(ngrams, index + 1)
        return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

    return F.sort_array(F.filter(ngrams, has_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(_NGRAM_SIZE))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )

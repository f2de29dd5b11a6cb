"""Document quality scoring with hierarchical empirical Bayes.

A classifier predicts the probability that each text is high quality, and these probabilities are
aggregated per host and per path. A path's estimate is shrunk toward its host's, and a host's toward
the corpus mean, with more shrinkage for smaller groups. The prior strength is estimated from the
variance between sites. A document's score combines its own log-likelihood ratio with the
*leave-one-out* prior for its path, so the site matters most when the text is ambiguous.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.llm.text_classifier import TextClassifier
from shoptrail.llm.words import configure_arrow_batch_size
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.joins import Lookup, join_lookup

MAX_TRAINING_ROWS = 30_000

_MIN_PRIOR_STRENGTH = 1.0
_MAX_PRIOR_STRENGTH = 1e9
_MIN_PROBABILITY = 1e-4


@dataclass(frozen=True)
class SiteColumns:
    """Column expressions that identify a document's host and path."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column | str) -> Self:
        """Extract a URL's host, without ``www.``, and the first directory of its path."""
        host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
        first_dir = F.regexp_extract(path, "^/([^/]*)/", 1)
        return cls(F.regexp_replace(F.lower(host), r"^www\.", ""), first_dir)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: SiteColumns,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each document and flag those that meet ``threshold``.

    Returns ``doc_id``, ``text_score``, ``host_prior``, ``path_prior``, ``score`` and ``kept``.

    ``labels`` gives a ``quality`` of 0 or 1 for a subset of ``doc_id``; other values are ignored,
    and an id with both labels counts in both classes. The classifier is trained on at most
    ``max_training_rows`` labelled rows, while the site priors use all documents. A null host or
    path forms its own group. Without labels every score is 0.5.
    """
    scored = _score_documents(docs, labels, site, max_training_rows)
    meets_threshold = (F.col("score") >= threshold).alias("kept")
    return scored.select(
        "row.doc_id", "text_score", "host_prior", "path_prior", "score", meets_threshold
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: SiteColumns,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_quality` marks as ``kept``."""
    scored = _score_documents(docs, labels, site, max_training_rows)
    return scored.where(F.col("score") >= threshold).select("row.*")


def _score_documents(
    docs: DataFrame, labels: DataFrame, site: SiteColumns, max_training_rows: int
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    classifier = TextClassifier.fit(docs, labels, max_training_rows)
    scored = docs.select(
        site.host.alias("host"),
        site.path.alias("path"),
        classifier.evidence("text").alias("evidence"),
        F.struct("*").alias("row"),
    )
    text_score = _sigmoid(F.col("evidence") + classifier.prior_log_odds)
    scored = add_optimizer_barrier(scored, "evidence").withColumn(
        "text_score", text_score
    )

    site_totals = _site_totals(scored)
    mean, host_strength, path_strength = _fit_priors(site_totals.rows)
    return (
        join_lookup(scored, site_totals, ["host", "path"], null_safe=True)
        .withColumn("host_prior", _shrink_to_prior("host", F.lit(mean), host_strength))
        .withColumn(
            "path_prior", _shrink_to_prior("path", F.col("host_prior"), path_strength)
        )
        .withColumn(
            "score", F.round(_sigmoid(F.col("evidence") + _logit("path_prior")), 6)
        )
    )


def _site_totals(scored: DataFrame) -> Lookup:
    """Aggregate document counts and score sums per path, and join on the host-level totals."""
    score = F.col("text_score")
    path_totals = Lookup.of(
        scored.groupBy("host", "path")
        .agg(F.count("*").cast("double"), F.sum(score), F.sum(score * score))
        .toDF("host", "path", "path_docs", "path_sum", "squares")
    )
    host_totals = path_totals.rows.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_sum").alias("host_sum")
    )
    return Lookup.of(
        join_lookup(
            path_totals.rows,
            path_totals.with_rows(host_totals),
            ["host"],
            null_safe=True,
        )
    )


def _fit_priors(site_totals: DataFrame) -> tuple[float, float, float]:
    """Return the corpus mean score and the host and path prior strengths, as pseudo-counts."""
    totals = site_totals.selectExpr(
        "sum(path_docs) AS docs",
        "sum(path_sum) AS scores",
        "sum(squares) AS squares",
        "count(DISTINCT struct(host)) AS hosts",
        "count(*) AS paths",
        "sum(path_sum * host_sum / host_docs) AS by_host",
        "sum(path_sum * path_sum / path_docs) AS by_path",
        "sum(path_docs * host_docs) / sum(path_docs) AS host_overlap",
        "sum(path_docs * path_docs / host_docs) AS path_overlap",
    ).first()
    if not totals.paths:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH
    corpus_stats = (1, totals.scores**2 / totals.docs)
    host_stats = (totals.hosts, totals.by_host)
    return (
        totals.scores / totals.docs,
        _estimate_prior_strength(totals, corpus_stats, host_stats, totals.host_overlap),
        _estimate_prior_strength(
            totals, host_stats, (totals.paths, totals.by_path), totals.path_overlap
        ),
    )


def _estimate_prior_strength(
    totals: Row,
    parent_stats: tuple[int, float],
    group_stats: tuple[int, float],
    size_correction: float,
) -> float:
    """Estimate the ratio of within-group to between-group variance by the method of moments.

    Each stats tuple holds a level's group count and the sum of squares explained by its means.
    """
    (parent_count, parent_ss), (group_count, group_ss) = parent_stats, group_stats
    if not parent_count < group_count < totals.docs:
        return _MAX_PRIOR_STRENGTH
    within_var = (totals.squares - group_ss) / (totals.docs - group_count)
    excess_ss = group_ss - parent_ss - (group_count - parent_count) * within_var
    if excess_ss <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(
        max(
            within_var * (totals.docs - size_correction) / excess_ss,
            _MIN_PRIOR_STRENGTH,
        ),
        _MAX_PRIOR_STRENGTH,
    )


def _shrink_to_prior(level: str, prior: Column, strength: float) -> Column:
    leave_one_out_sum = F.col(f"{level}_sum") - F.col("text_score")
    return (prior * strength + leave_one_out_sum) / (
        strength + F.col(f"{level}_docs") - 1
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prob_col: str) -> Column:
    clipped = F.least(
        F.greatest(prob_col, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))

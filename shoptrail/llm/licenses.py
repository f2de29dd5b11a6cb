"""Detect license text in documents in a single pass with no shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.license_templates import MENTIONS, TEMPLATES, Template
from shoptrail.llm.token_automata import TokenAutomaton, tokenize
from shoptrail.llm.words import as_bytes, configure_arrow_batch_size

_MATCHES_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "label": pa.string()})
)
_SCAN_SCHEMA = "doc_id long, n_words long, matches array<struct<start:long,stop:long,label:string>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all template ``matches`` for each document.

    Each match has a ``label`` and a zero-based word span from ``start`` to ``stop`` (exclusive).
    Matches are sorted and may overlap. Every required word in a template must match. Null or
    empty text has no words and no matches.
    """
    configure_arrow_batch_size(docs.sparkSession)
    automata = [
        (template.label, TokenAutomaton(template.markup)) for template in templates
    ]

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts, matches = [], []
            for words in map(tokenize, as_bytes(batch["text"])):
                word_set = set(words)
                doc_matches = [
                    (*span, label)
                    for label, a in automata
                    for span in a.find(words, word_set)
                ]
                word_counts.append(len(words))
                matches.append(sorted(doc_matches))
            columns = [
                batch["doc_id"],
                pa.array(word_counts, pa.int64()),
                pa.array(matches, _MATCHES_TYPE),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, _SCAN_SCHEMA
    )


def summarize_licenses(
    scan_results: DataFrame, base_templates: Sequence[Template] = MENTIONS
) -> DataFrame:
    """Flatten the result of :func:`scan_licenses` into scalar columns.

    ``n_base`` counts the matches of ``base_templates``; ``first_word`` and ``last_word`` are their
    minimum and maximum start offsets, or null if there are none. ``base_labels`` and ``labels``
    hold the sorted, comma-separated distinct labels of base matches and all matches, respectively.
    ``score`` is the fraction of words covered by any match: near 1 for a license file, and 0 if
    nothing matches.
    """
    base_labels = [template.label for template in base_templates]
    base_matches = F.filter("matches", lambda match: match.label.isin(base_labels))
    return scan_results.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("matches.label").alias("labels"),
        (_count_covered_words("matches") / F.greatest("n_words", F.lit(1))).alias(
            "score"
        ),
    )


def _join_distinct_labels(labels_col: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")


def _count_covered_words(matches_col: str) -> Column:
    positions = F.transform(
        matches_col, lambda match: F.sequence(match.start, match.stop - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))

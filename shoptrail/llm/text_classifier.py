"""A logistic regression quality classifier using language-independent text features."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shoptrail.llm.words import EncodedWords, as_bytes, byte_slices

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "#*$%&<>",
    "|",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)], float
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 5

_L2_PENALTY = 1.0
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class TextClassifier:
    """A linear model that maps text features to a log-likelihood ratio of high quality."""

    weights: np.ndarray
    bias: float
    prior_log_odds: float
    """The log odds of a high-quality document in the training set."""

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, max_rows: int) -> Self:
        """Train on at most ``max_rows`` labelled rows, sampled by a hash of ``doc_id``."""
        valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        sample_key = F.pmod(
            F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1))
        ).alias("lot")
        sampled = (
            valid_labels.select("doc_id", "quality", sample_key)
            .where(F.col("lot") < max_rows)
            .distinct()
        )
        order_cols = ["lot", "doc_id", "quality"]
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled.orderBy(*order_cols).limit(max_rows)), "doc_id")
            .select(*order_cols, _features_column("text").alias("features"))
            .orderBy(*order_cols, "features")
            .limit(max_rows)
            .toArrow()
        )
        features = examples["features"].combine_chunks().flatten().to_numpy()
        return cls.from_examples(
            features.reshape(-1, _NUM_FEATURES), examples["quality"].to_numpy()
        )

    @classmethod
    def from_examples(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by Newton's method with L2 regularization.

        If either class is missing, the weights and bias are zero.
        """
        n_positive = int(labels.sum())
        prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        if n_positive in (0, len(labels)):
            return cls(np.zeros(_NUM_FEATURES), 0.0, prior)

        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-3)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefs = np.zeros(_NUM_FEATURES + 1)
        ridge = _L2_PENALTY * np.eye(_NUM_FEATURES + 1)
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh((design @ coefs + prior) / 2)) / 2
            hessian = design.T * (probs * (1 - probs)) @ design + ridge
            step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge @ coefs)
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / scale
        return cls(weights, float(coefs[-1] - weights @ mean), prior)

    def evidence(self, text: Column | str) -> Column:
        """Return a text's log-likelihood ratio of high versus low quality."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf(DoubleType())
        def compute_log_ratios(texts: pa.Array) -> pa.Array:
            return pa.array(extract_text_features(texts) @ weights + bias)

        return compute_log_ratios(text)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word count, word length, repetition and character ratios."""
    rows = []
    for batch_slice in byte_slices(texts):
        words = EncodedWords.of(texts[batch_slice])
        codes = words.codes.astype(np.int64)
        for text, (start, stop) in zip(
            as_bytes(texts[batch_slice]), words.spans(), strict=True
        ):
            rows.append(
                _compute_word_features(np.frombuffer(text, np.uint8), codes[start:stop])
            )
    return np.array(rows).reshape(-1, _NUM_FEATURES)


def _compute_word_features(
    text_bytes: np.ndarray, word_codes: np.ndarray
) -> list[float]:
    n_words = len(word_codes) + 1
    n_bytes = len(text_bytes) + 1
    return [
        np.log(n_words),
        np.log(n_bytes / n_words),
        _count_adjacent_duplicates(word_codes) / n_words,
        _count_adjacent_duplicates(np.sort(word_codes)) / n_words,
        _count_adjacent_duplicates(np.sort(word_codes[1:] << 32 | word_codes[:-1]))
        / n_words,
        *(np.bincount(text_bytes, minlength=256) @ _BYTE_CLASS_MATRIX / n_bytes),
    ]


def _count_adjacent_duplicates(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] == values[:-1])


def _features_column(text_col: str) -> Column:
    @F.arrow_udf(ArrayType(DoubleType()))
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    return extract_features(text_col)

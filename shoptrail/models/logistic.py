"""Logistic regression that returns the fitted model as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.scratch import materialize


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model and return the probability of ``label`` as an expression over ``features``.

    Features must be non-null. With fewer than two classes, returns the Laplace-smoothed base rate.
    """
    training = materialize(
        examples.select(
            F.array(*features).alias("features"), label.cast("int").alias("label")
        )
    )
    total, positives = training.agg(F.count("*"), F.zeroifnull(F.sum("label"))).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    estimator = LogisticRegression(regParam=0.01, tol=1e-9)
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    terms = [
        weight * x
        for weight, x in zip(model.coefficients.tolist(), features, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

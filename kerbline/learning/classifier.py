"""Logistic regression trained with MLlib and scored as a plain column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: str, reg_param: float = 1e-3
) -> Classifier:
    """Fit a logistic regression for a boolean ``label``. Features must not be null.

    If either class has no examples, return an intercept-only model of the smoothed class prior.
    """
    num_positive, num_negative = examples.agg(
        F.count_if(F.col(label)), F.count_if(~F.col(label))
    ).first()
    if not num_positive or not num_negative:
        return Classifier(math.log((num_positive + 1) / (num_negative + 1)), {})
    training_df = examples.select(
        array_to_vector(
            F.array(*(F.col(name).cast("double") for name in features))
        ).alias("x"),
        F.col(label).cast("double").alias("y"),
    )
    estimator = LogisticRegression(
        featuresCol="x", labelCol="y", regParam=reg_param, tol=1e-4
    )
    model = estimator.fit(training_df)
    return Classifier(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )

"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    training_data: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    reg_param: float = 1e-3,
) -> Column:
    """Fit a model and return the probability of ``label`` as an expression over ``features``.

    Features must be finite. ``training_data`` is read more than once, so pass a stored or
    materialized DataFrame. Returns a smoothed constant unless both classes are present.
    """
    examples = training_data.select(
        label.cast("double").alias("label"),
        *[expr.cast("double").alias(name) for name, expr in features.items()],
    )
    row_count, positive_count = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 0.5) / (row_count + 1))

    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = LogisticRegression(regParam=reg_param).fit(assembled)
    weighted_terms = [
        float(coefficient) * expr.cast("double")
        for coefficient, expr in zip(model.coefficients.toArray(), features.values())
    ]
    return 1 / (1 + F.exp(-sum(weighted_terms, F.lit(model.intercept))))

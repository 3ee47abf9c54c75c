"""Helpers for training linear models with MLlib and applying them as column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit


def build_training_set(
    examples: DataFrame, features: Sequence[str], label: str, largest: float
) -> DataFrame:
    """Build the ``features`` vector and ``label`` for each example from SQL expressions.

    Values are clipped to plus or minus ``largest`` so that a corrupt speed cannot dominate the fit.
    """

    def clip(sql_expr: str) -> Column:
        return expr(f"greatest(least(double({sql_expr}), {largest}D), -{largest}D)")

    vector = array_to_vector(array(*map(clip, features)))
    return examples.select(vector.alias("features"), clip(label).alias("label"))


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Return the model's intercept plus the dot product of its coefficients and the features."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        expr(feature) * weight
        for feature, weight in zip(features, weights, strict=True)
    )
    return reduce(add, terms, lit(model.intercept))

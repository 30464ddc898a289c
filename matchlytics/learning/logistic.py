"""Logistic regression that returns the fitted model as a column expression."""

import math
from collections.abc import Mapping
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.functions.json import nested_literal
from matchlytics.sources.scratch import materialize

# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
_DECIMALS = 4


def fit_probability(
    examples: DataFrame,
    label_col: str,
    prior_weights: Mapping[str, float],
    intercept: bool = True,
) -> Column:
    """Fit a model of the boolean ``label_col`` and return its probability as a column expression.

    The keys of ``prior_weights`` name the feature columns. The prior is added as two pseudo-examples
    per feature. It determines the fit when there is no training data, and its influence decreases
    with each observed example.
    """
    observed = examples.select(
        F.array(*prior_weights).cast("array<double>").alias("features"),
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    training = observed.unionByName(
        _build_prior_pseudo_examples(examples.sparkSession, prior_weights)
    )
    model = LogisticRegression(
        regParam=1e-3, fitIntercept=intercept, tol=1e-5, weightCol="weight"
    ).fit(materialize(training.withColumn("features", array_to_vector("features"))))

    weights = (round(float(weight), _DECIMALS) for weight in model.coefficients)
    bias = F.lit(round(model.intercept, _DECIMALS))
    log_odds = sum(
        (F.col(name) * weight for name, weight in zip(prior_weights, weights)), bias
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_prior_pseudo_examples(
    spark: SparkSession, weights: Mapping[str, float]
) -> DataFrame:
    """Build pseudo-examples at -1 and +1 per feature, weighting each label by its prior probability."""
    rows = [
        {
            "features": [sign * (name == feature) for name in weights],
            "label": label,
            "weight": 1 / (1 + math.exp((1 - 2 * label) * sign * weights[feature])),
        }
        for feature, sign, label in product(weights, (-1, 1), (0, 1))
    ]
    schema = "array<struct<features array<double>, label double, weight double>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, schema))
    )

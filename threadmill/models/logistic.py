"""Logistic regression on column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    zeroifnull,
)

from threadmill.storage import checkpoint

# L2 penalty on the summed loss. It is constant, so it limits overfitting on small datasets but barely affects large ones.
_REGULARIZATION_STRENGTH = 5.0
# Keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a model and return the probability of ``label`` as an expression over the same columns as ``features``.

    Null features are treated as 0. If either class has no examples, return the Laplace-smoothed positive rate.
    """
    feature_values = [zeroifnull(feature.cast("double")) for feature in features]
    examples = checkpoint(
        training_df.select(
            array_to_vector(array(*feature_values)).alias("features"),
            label.cast("double").alias("label"),
        )
    )
    num_examples, num_positive = examples.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return lit((num_positive + 1) / (num_examples + 2))

    model = LogisticRegression(
        regParam=_REGULARIZATION_STRENGTH / num_examples, tol=1e-5
    ).fit(examples)
    log_odds = sum(
        (
            float(weight) * value
            for weight, value in zip(model.coefficients, feature_values)
        ),
        lit(model.intercept),
    )
    return 1 / (
        1 + exp(-greatest(lit(-_MAX_LOG_ODDS), least(lit(_MAX_LOG_ODDS), log_odds)))
    )

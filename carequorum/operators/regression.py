"""Row scoring with logistic regression."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

_MAX_ITERATIONS = 50


def fit_probability(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 1e-4,
) -> Column:
    """Fit a model and return an expression for the probability that ``label_col`` is true.

    Features must not be null. Unless both classes are present, no model is fitted and the result
    is the Laplace-smoothed positive rate, which is 0.5 for empty input.
    """
    num_examples, num_positives = examples.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))

    values = [feature.cast("double") for feature in features]
    training_df = examples.select(
        array_to_vector(array(*values)).alias("features"),
        col(label_col).cast("int").alias("label"),
    )
    model = LogisticRegression(
        regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=1e-4
    ).fit(training_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        warnings.warn(
            f"The regression did not converge in {_MAX_ITERATIONS} steps.", stacklevel=2
        )
    log_odds = sum(
        value * float(weight) for value, weight in zip(values, model.coefficients)
    )
    return 1 / (1 + exp(-(log_odds + model.intercept)))

"""Maximum-likelihood logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tallygrove.operators.shaping import complete_cases
from tallygrove.operators.weighting import class_sizes
from tallygrove.sources.storage import cached


class LogisticFit(NamedTuple):
    coefficients: dict[str, float]
    rows: int


def fit_logistic(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    tolerance: float = 1e-7,
    max_iter: int = 25,
) -> LogisticFit:
    """Fit an `intercept` and one coefficient per feature on complete cases. Any non-zero label is positive.

    Iteratively reweighted least squares (IRLS) converges quadratically, so a few iterations are enough.
    It does not converge when the features perfectly separate the classes, as no finite solution exists.
    """
    training_df = complete_cases(df, [*feature_cols, label]).select(
        array_to_vector(array(*feature_cols)).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(feature_cols)}}
        ),
        col(label).cast("boolean").cast("double").alias("label"),
    )
    with cached(training_df):
        sizes = class_sizes(training_df, "label")
        if not all(sizes):
            raise ArithmeticError(
                "The logistic fit cannot converge without complete rows of both classes"
            )
        model = GeneralizedLinearRegression(
            family="binomial", tol=tolerance, maxIter=max_iter
        ).fit(training_df)
    if model.summary.numIterations >= max_iter:
        raise ArithmeticError(
            f"The logistic fit did not converge within {max_iter} steps"
        )
    coefficients = dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    return LogisticFit({"intercept": model.intercept, **coefficients}, sum(sizes))

"""Row weights that balance classes or match population shares."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when

from tallygrove.operators.metrics import label_counts
from tallygrove.operators.shaping import filter_valid_codes
from tallygrove.sources.schemas import DOUBLE, build_schema
from tallygrove.sources.tables import create_local_table

MAX_RAKING_CELLS = 100_000


class ClassSizes(NamedTuple):
    positives: int
    negatives: int


def class_sizes(df: DataFrame, label: str) -> ClassSizes:
    return ClassSizes(*label_counts(df, label).select(*ClassSizes._fields).first())


def class_weights(sizes: ClassSizes) -> tuple[float, float]:
    """Return the (negative, positive) class weights: total rows / (number of classes * class size)."""
    rows_per_class = sum(sizes) / (2 if all(sizes) else 1)
    return rows_per_class / max(sizes.negatives, 1), rows_per_class / max(
        sizes.positives, 1
    )


def balanced_weight(label: str, sizes: ClassSizes) -> Column:
    """Return each row's weight from `class_weights`, so that both classes have equal total weight."""
    negative_weight, positive_weight = class_weights(sizes)
    is_positive = col(label).cast("boolean")
    return when(is_positive, positive_weight).when(~is_positive, negative_weight)


def rake(
    df: DataFrame,
    targets: Mapping[str, Mapping[object, float]],
    weight_col: str = "weight",
    tolerance: float = 1e-12,
    max_iter: int = 10_000,
) -> DataFrame:
    """Weight rows by iterative proportional fitting so that each column's codes match their target shares.

    Rows with a code that has no target are dropped, and target shares are renormalized over the
    observed codes. Spark counts the rows per code combination and the fit runs on the driver, using
    a contingency table whose size is bounded by `targets`. The input is scanned twice regardless
    of the number of iterations.
    """
    if math.prod(map(len, targets.values())) > MAX_RAKING_CELLS:
        raise ValueError(
            f"The targets allow more than {MAX_RAKING_CELLS} combinations of codes"
        )
    valid_df = filter_valid_codes(df, targets)
    cells = sorted(valid_df.groupBy(*targets).count().collect())
    counts = np.array([cell["count"] for cell in cells], dtype=float)

    margins = []
    for column, shares in targets.items():
        codes, code_indices = np.unique(
            [cell[column] for cell in cells], return_inverse=True
        )
        target_shares = np.array([shares[code] for code in codes.tolist()])
        margins.append((code_indices, target_shares / target_shares.sum()))

    fitted = counts / counts.sum()
    for _ in range(max_iter):
        for code_indices, target_shares in margins:
            fitted *= (target_shares / np.bincount(code_indices, fitted))[code_indices]
        if all(
            np.allclose(
                np.bincount(codes, fitted), target_shares, rtol=0, atol=tolerance
            )
            for codes, target_shares in margins
        ):
            break
    else:
        raise ArithmeticError(
            f"The weighted shares did not converge within {max_iter} sweeps"
        )

    weights = (fitted * counts.sum() / counts).tolist()
    schema = build_schema(
        **{column: df.schema[column].dataType for column in targets},
        **{weight_col: DOUBLE},
    )
    weight_rows = [
        (*cell[:-1], weight) for cell, weight in zip(cells, weights, strict=True)
    ]
    return valid_df.join(
        broadcast(create_local_table(df.sparkSession, weight_rows, schema)),
        list(targets),
    )

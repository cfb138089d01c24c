"""Binary classification metrics for labels and scores. Labels are booleans or 0/1 values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, expr, floor, lit

from tallygrove.functions.names import ColumnOrName, as_column, quoted
from tallygrove.functions.numeric import ratio_or_zero, round_half_even
from tallygrove.operators.ordering import running_totals
from tallygrove.sources.tables import create_local_table

DECISION_THRESHOLD = 0.5
SCORE_POSITIONS = 2**30


def label_counts(
    df: DataFrame, label: str, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Count each group's `positives`, `negatives` and `unlabelled` rows."""
    label_sql = f"CAST({quoted(label)} AS BOOLEAN)"
    return df.groupBy(*by).agg(
        expr(f"count_if({label_sql}) AS positives"),
        expr(f"count_if(NOT {label_sql}) AS negatives"),
        expr(f"count_if({label_sql} IS NULL) AS unlabelled"),
    )


def label_balance(
    df: DataFrame, label: str, by: Sequence[str] = (), overall: str | None = None
) -> DataFrame:
    """Return `label_counts` plus `row_count` and the `positive_rate` among labelled rows."""
    counts = label_counts(df, label, by)
    if overall is not None:
        counts = _with_overall(
            counts, by, overall, ["positives", "negatives", "unlabelled"]
        )
    return counts.selectExpr(
        *map(quoted, by),
        "positives + negatives + unlabelled AS row_count",
        "positives",
        "negatives",
        "unlabelled",
        "try_divide(positives, positives + negatives) AS positive_rate",
    )


def f1_score(
    df: DataFrame,
    prediction: ColumnOrName,
    label: str,
    by: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Compute confusion matrix counts and positive-class precision, recall and F1. Undefined ratios are 0."""
    predicted = as_column(prediction).cast("boolean")
    actual = col(label).cast("boolean")
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    counts = df.groupBy(*by).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    if overall is not None:
        counts = _with_overall(counts, by, overall, list(conditions))
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero("tp", expr("tp + fp")),
            "recall_score": ratio_or_zero("tp", expr("tp + fn")),
            "f1": ratio_or_zero(expr("2 * tp"), expr("2 * tp + fp + fn")),
        }
    )


def roc_auc(
    df: DataFrame,
    score: ColumnOrName,
    label: str,
    by: Sequence[str] = (),
    overall: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC for scores in [0, 1], along with `positives` and `negatives` counts.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counted as half. It is null if either class is absent. Rows are counted per score to avoid a cross join.
    """
    counts = label_counts(df, label, [*by, as_column(score).alias("score")]).drop(
        "unlabelled"
    )
    if overall is not None:
        counts = _with_overall(counts, by, overall, ["positives", "negatives"])
    return _auc_from_counts(counts, by)


def approximate_roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str], decimals: int = 9
) -> DataFrame:
    """Approximate `roc_auc` in a single pass by counting rows per group and rounded score.

    Rounding bounds the number of distinct scores regardless of input size. Only pairs whose scores
    round to the same value can introduce error.
    """
    return roc_auc(df, round_half_even(score, decimals), label, by)


def roc_points(df: DataFrame, score: str, label: str, steps: int) -> DataFrame:
    """Compute ROC counts and rates at each observed `threshold`, defined as floor(score * steps).

    Rows at or above the threshold are predicted positive.
    """
    threshold = floor(col(score) * steps).cast("int").alias("threshold")
    cumulative_df = running_totals(
        label_counts(df, label, [threshold]), "threshold", ["positives", "negatives"]
    )
    return cumulative_df.selectExpr(
        "*",
        "positives_total - positives_before AS tp",
        "negatives_total - negatives_before AS fp",
    ).selectExpr(
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, positives_total) AS tpr",
        "try_divide(fp, negatives_total) AS fpr",
        "try_divide(2 * tp, tp + fp + positives_total) AS f1",
    )


def _auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC from per-score counts, weighting each positive by the lower-scored negatives plus half the ties."""
    position = floor(col("score") * SCORE_POSITIONS)
    cumulative_df = running_totals(counts, position, ["negatives"], by, ["score"])
    agg_exprs = [
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "try_divide(sum(positives * (negatives_before + negatives / 2)), 1D * sum(positives) * sum(negatives)) AS auc",
    ]
    return cumulative_df.groupBy(*by).agg(*map(expr, agg_exprs))


def _with_overall(
    counts: DataFrame, by: Sequence[str], overall: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add totals across all groups, labelled with `overall`, without a second pass over the input."""
    (group_col,) = by
    keys = [name for name in counts.columns if name not in value_cols]
    zero_row = [overall if name == group_col else 0 for name in counts.columns]
    exploded_df = counts.withColumn(group_col, explode(array(group_col, lit(overall))))
    exploded_df = exploded_df.unionByName(
        create_local_table(counts.sparkSession, [zero_row], counts.schema)
    )
    return exploded_df.groupBy(*keys).sum(*value_cols).toDF(*keys, *value_cols)

"""Cross-validation and evaluation of a forest on held-out data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallygrove.functions.names import as_column
from tallygrove.model.bundle import Model
from tallygrove.model.features import compute_medians
from tallygrove.model.fitting import (
    DEFAULT_SETTINGS,
    ForestSettings,
    max_concurrent_fits,
    train_forest,
)
from tallygrove.model.scoring import ModelVariant, score, variant_probabilities
from tallygrove.operators.distributions import frequencies
from tallygrove.operators.metrics import DECISION_THRESHOLD, f1_score, roc_auc
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.shaping import union_sources
from tallygrove.session import run_concurrently
from tallygrove.sources.storage import materialize

NUM_FOLDS = 5
MAX_SPLITS = 100


def stratified_folds(
    df: DataFrame, order_by: str, ties: Sequence[str] = (), k: int = NUM_FOLDS
) -> DataFrame:
    """Add `class_rank` and `fold`, splitting each `label`'s sorted rows into `k` contiguous, near-equal folds."""
    ranked_df = number_rows(
        df, order_by, "class_rank", by=["label"], ties=ties, group_size="class_size"
    )
    return ranked_df.withColumn(
        "fold", expr(f"CAST((class_rank - 1) * {k} DIV class_size AS INT)")
    ).drop("class_size")


def held_out_scores(
    df: DataFrame,
    split_col: str,
    id_col: str,
    features: Sequence[str],
    medians: Mapping[str, float | None] | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each fold in `split_col` with a class-balanced forest trained on the other folds.

    If `medians` is omitted, each fit computes them from its own training rows and drops features
    that are entirely missing there. `df` is read several times, so it should be cheap to scan.
    """
    folds = sorted(
        row[split_col] for row in df.select(split_col).distinct().take(MAX_SPLITS + 1)
    )
    if not 2 <= len(folds) <= MAX_SPLITS:
        raise ValueError(
            f"Validation needs between 2 and {MAX_SPLITS} different values of {split_col}"
        )

    def score_fold(fold) -> DataFrame:
        train_df = df.filter(col(split_col) != fold)
        counts = None if medians else materialize(frequencies(train_df, features))
        fill_values = medians or {
            name: median
            for name, median in compute_medians(train_df, features, counts).items()
            if median is not None
        }
        model = train_forest(train_df, fill_values, id_col, settings, counts)
        return materialize(
            score(model, df.filter(col(split_col) == fold)).select(
                id_col, "label", split_col, "probability"
            )
        )

    parallelism = max_concurrent_fits(df.sparkSession, df.count(), settings)
    return union_sources(
        run_concurrently(df.sparkSession, score_fold, folds, parallelism)
    )


def split_metrics(scores_df: DataFrame, split_col: str) -> DataFrame:
    """Compute `positives`, `negatives`, `auc` and `f1` per fold of `held_out_scores`. Assumes few folds."""
    auc_df = roc_auc(scores_df, "probability", "label", [split_col])
    f1_df = f1_score(
        scores_df, col("probability") > DECISION_THRESHOLD, "label", [split_col]
    ).select(split_col, "f1")
    return materialize(auc_df.join(f1_df, split_col))


def summarise_metrics(metrics_df: DataFrame) -> dict[str, float]:
    """Return the mean and population standard deviation of AUC and F1 across folds."""
    agg_exprs = [
        expr(f"{function}({metric}) AS {metric}_{name}")
        for metric in ("auc", "f1")
        for name, function in (("mean", "avg"), ("std", "stddev_pop"))
    ]
    return metrics_df.agg(*agg_exprs).first().asDict()


def check_same_scores(fitted: Model, loaded: Model, df: DataFrame) -> None:
    """Raise `ValueError` unless both models, each using its own imputation, score every row of `df` identically."""
    if loaded.features != fitted.features:
        raise ValueError("The loaded model lists other features than the fitted one")
    features_df = df.select(
        *(
            as_column(feature).cast("double").alias(feature)
            for feature in fitted.features
        )
    )
    scores_df = features_df.select(
        variant_probabilities(
            df.sparkSession, [ModelVariant(fitted), ModelVariant(loaded)]
        ).alias("pair")
    )
    mismatch_count = scores_df.filter("pair[0] != pair[1]").count()
    if mismatch_count:
        raise ValueError(
            f"The loaded model scores {mismatch_count} rows differently from the fitted one"
        )

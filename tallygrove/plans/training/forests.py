"""Train, validate and explain the random forest on the feature mart."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit

from tallygrove.model.bundle import Model
from tallygrove.model.features import available_features, compute_medians
from tallygrove.model.fitting import DEFAULT_SETTINGS, ForestSettings, train_forest
from tallygrove.model.scoring import feature_importance, score, tree_shap
from tallygrove.model.validation import (
    held_out_scores,
    summarise_metrics,
    split_metrics,
)
from tallygrove.operators.distributions import frequencies
from tallygrove.operators.metrics import DECISION_THRESHOLD
from tallygrove.operators.ranking import top_k
from tallygrove.plans.training.preparation import (
    select_labelled_rows,
    sample_for_explanation,
    with_folds,
)
from tallygrove.plans.warehouse.respondents import FEATURES, KEY, mart_features
from tallygrove.sources.schemas import DOUBLE, STRING, build_schema
from tallygrove.sources.storage import materialize, new_work_folder
from tallygrove.sources.tables import create_local_table, write_table

log = logging.getLogger(__name__)

TOP_FEATURES = 10
SAMPLE_TASKS = 8
# User-facing feature names, in Japanese.
DISPLAY_LABELS = {
    "age": "年齢",
    "education_years": "教育年数",
    "religiousness": "信仰心",
    "occupation": "職業レベル",
    "honesty_humility": "誠実-謙虚さ (H-H)",
    "emotionality": "情緒性",
    "extraversion": "外向性",
    "agreeableness": "協調性",
    "conscientiousness": "誠実性",
    "openness": "開放性",
    "years_in_relationship": "交際/結婚年数",
    "has_children": "子供の有無",
    "satisfaction_rating": "関係満足度",
    "love_rating": "愛情度",
    "desire_rating": "欲求度",
}


class TrainingSet:
    """A mart's labelled rows, persisted to a work folder because training scans subsets of them repeatedly."""

    def __init__(
        self,
        mart: DataFrame,
        settings: ForestSettings = DEFAULT_SETTINGS,
        labels: Mapping[str, str] = DISPLAY_LABELS,
    ):
        self.features = available_features(mart, FEATURES)
        self.rows = write_table(
            select_labelled_rows(mart),
            new_work_folder(mart.sparkSession, "training-rows"),
        )
        self.settings = settings
        self.labels = dict(labels)

    @cached_property
    def counts(self) -> DataFrame:
        """Value counts per feature, used to compute both the medians and the tree split thresholds."""
        return materialize(frequencies(self.rows, self.features))

    @cached_property
    def medians(self) -> dict[str, float | None]:
        return compute_medians(self.rows, self.features, self.counts)

    def fit(self) -> Model:
        model = train_forest(self.rows, self.medians, KEY, self.settings, self.counts)
        return replace(model, display_labels=self.labels)

    def cross_validate(self, medians_per_fold: bool = False) -> DataFrame:
        """Return out-of-fold scores on stratified folds. By default, every fold imputes with the global medians."""
        medians = None if medians_per_fold else self.medians
        return held_out_scores(
            materialize(with_folds(self.rows)),
            "fold",
            KEY,
            self.features,
            medians,
            self.settings,
        )

    def explain_sample(self, model: Model) -> DataFrame:
        """Return probabilities and SHAP values for the seeded sample, one row per respondent and feature."""
        sample = score(
            model, sample_for_explanation(self.rows).repartition(SAMPLE_TASKS)
        )
        return tree_shap(model, sample, [KEY, "probability"], few_rows=True)


def fit_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the class-balanced forest on all labelled respondents and return its in-sample predictions."""
    training_set = TrainingSet(mart_features(spark, data_dir), settings)
    prediction = (col("probability") > DECISION_THRESHOLD).cast("int")
    return score(training_set.fit(), training_set.rows).select(
        KEY, "label", "probability", prediction.alias("prediction")
    )


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    medians_per_fold: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each training row's out-of-fold score, with the AUC and F1 of its fold.

    Writes the mean and population standard deviation of both metrics across folds to `validation_report`.
    """
    scores = TrainingSet(mart_features(spark, data_dir), settings).cross_validate(
        medians_per_fold
    )
    metrics = split_metrics(scores, "fold")
    summary = summarise_metrics(metrics)
    log.info("Cross-validation: %s", summary)
    report = create_local_table(
        spark, summary.items(), build_schema(metric=STRING, value=DOUBLE)
    ).coalesce(1)
    write_table(
        report,
        f"{output_dir or new_work_folder(spark, 'validation')}/validation_report",
    )
    return scores.join(broadcast(metrics), "fold").selectExpr(
        KEY, "label", "fold", "probability", "auc AS fold_auc", "f1 AS fold_f1"
    )


def source_holdout_validation(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run leave-one-survey-out validation to measure how well the pooled model generalises to unseen surveys."""
    training_set = TrainingSet(mart_features(spark, data_dir), settings)
    scores = held_out_scores(
        training_set.rows, "data_source", KEY, training_set.features, settings=settings
    )
    return split_metrics(scores, "data_source").selectExpr(
        "data_source",
        f"{training_set.rows.count()}L - positives - negatives AS train_rows",
        "positives + negatives AS test_rows",
        "positives AS test_positives",
        "auc",
        "f1",
    )


def forest_top_features(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a forest and return its top ten features by Gini importance."""
    model = TrainingSet(mart_features(spark, data_dir), settings).fit()
    return top_k(
        feature_importance(spark, model),
        "importance",
        "feature",
        TOP_FEATURES,
        "importance_rank",
    )


def explain_fitted_forest(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a forest and return SHAP values for the seeded sample, with the mean absolute SHAP value per feature."""
    training_set = TrainingSet(mart_features(spark, data_dir), settings)
    model = training_set.fit()
    return training_set.explain_sample(model).select(
        KEY,
        "feature",
        "feature_value",
        "contribution",
        lit(model.expected_value).alias("base_value"),
        "probability",
        avg(F.abs("contribution"))
        .over(Window.partitionBy("feature"))
        .alias("mean_abs_contribution"),
    )

"""Model performance metrics on labelled respondents, and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull

from tallygrove.functions.coding import risk_band
from tallygrove.functions.numeric import round_half_even
from tallygrove.model.bundle import load_model
from tallygrove.model.features import fill_missing
from tallygrove.model.scoring import (
    feature_importance,
    mean_abs_contributions,
    score,
    tree_shap,
)
from tallygrove.operators.metrics import (
    DECISION_THRESHOLD,
    approximate_roc_auc,
    f1_score,
    roc_auc,
    roc_points,
)
from tallygrove.operators.ranking import top_k
from tallygrove.plans.warehouse.respondents import LABEL, build_unkeyed_mart

# Round probabilities to this many decimals so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9
CURVE_STEPS = 1_000_000


def _score_respondents(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    return score(
        load_model(spark, model_dir or data_dir),
        build_unkeyed_mart(spark, data_dir).filter(isnotnull(LABEL)),
    )


def roc_auc_by_source(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the model's exact ROC AUC per survey and overall (`all`)."""
    scored_df = _score_respondents(spark, data_dir, model_dir)
    return roc_auc(
        scored_df,
        round_half_even("probability", SCORE_DECIMALS),
        LABEL,
        ["data_source"],
        overall="all",
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate ROC AUC per survey and gender from rounded scores, for routine monitoring."""
    scored_df = _score_respondents(spark, data_dir, model_dir).fillna(
        {"gender": "unknown"}
    )
    auc_df = approximate_roc_auc(
        scored_df, "probability", LABEL, ["data_source", "gender"], SCORE_DECIMALS
    )
    return auc_df.withColumnRenamed("auc", "auc_estimate")


def f1_by_source(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the model's confusion matrix, precision, recall and F1 per survey and overall (`all`)."""
    scored_df = _score_respondents(spark, data_dir, model_dir)
    return f1_score(
        scored_df,
        col("probability") > DECISION_THRESHOLD,
        LABEL,
        ["data_source"],
        overall="all",
    )


def roc_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the full ROC and F1 curves in steps of one part per million, for decision threshold tuning."""
    points_df = roc_points(
        _score_respondents(spark, data_dir, model_dir),
        "probability",
        LABEL,
        CURVE_STEPS,
    )
    return points_df.withColumnRenamed("threshold", "threshold_ppm")


def band_calibration(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare predicted probabilities with the observed outcome rate, per survey and risk band."""
    outcome = col(LABEL).cast("int")
    return (
        _score_respondents(spark, data_dir, model_dir)
        .groupBy("data_source", risk_band("probability").alias("risk_band"))
        .agg(
            count("*").alias("row_count"),
            count_if(LABEL).alias("positives"),
            avg("probability").alias("mean_probability"),
            avg(outcome).alias("observed_rate"),
            avg((col("probability") - outcome) ** 2).alias("brier_score"),
        )
    )


def feature_influence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's Gini importance and its mean absolute SHAP value over all respondents.

    Coded answers repeat, so SHAP values are computed once per distinct feature vector and weighted by count.
    """
    model = load_model(spark, model_dir or data_dir)
    profiles_df = (
        fill_missing(build_unkeyed_mart(spark, data_dir), model.fill_values)
        .groupBy(*model.features)
        .count()
    )
    mean_abs_shap_df = mean_abs_contributions(
        tree_shap(model, profiles_df, ["count"]), weight="count"
    )
    ranked_df = top_k(
        feature_importance(spark, model),
        "importance",
        "feature",
        len(model.features),
        "importance_rank",
    )
    return ranked_df.join(mean_abs_shap_df, "feature", "left").selectExpr(
        "feature",
        "importance_rank",
        "importance AS gini_importance",
        "mean_abs_contribution",
    )

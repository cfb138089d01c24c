"""Score explanations: exact SHAP values and their summaries for display."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from tallygrove.functions.numeric import floor_to
from tallygrove.model import scoring
from tallygrove.model.bundle import Model, load_model
from tallygrove.plans.scoring.form import encode_features, once_each, read_requests
from tallygrove.sources.tables import repartition_if_needed

WATERFALL_BARS = 10
NUM_REASONS = 3
CURVE_STEP = 0.5


def _load_model_and_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None, with_copies: bool = False
) -> tuple[Model, DataFrame]:
    model = load_model(spark, model_dir or data_dir)
    requests = encode_features(read_requests(spark, data_dir), model.features)
    return model, requests if with_copies else once_each(requests, wide=True)


def request_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each request's per-feature SHAP values. Their sum plus the base value equals its probability."""
    model, requests = _load_model_and_requests(spark, data_dir, model_dir)
    return scoring.tree_shap(model, requests, ["request_id"]).withColumn(
        "base_value", lit(model.expected_value)
    )


def top_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each request's top ten signed contributions by magnitude, for a waterfall chart."""
    model, requests = _load_model_and_requests(spark, data_dir, model_dir)
    return scoring.top_contributions(model, requests, "request_id", WATERFALL_BARS)


def reason_codes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each request's top three reasons, with display label, direction and formatted contribution.

    Deduplicates after ranking, so that the shuffle carries three reasons instead of all features.
    Input with too few partitions to use all cores needs an initial shuffle anyway, so it is deduplicated first.
    """
    model, requests = _load_model_and_requests(
        spark, data_dir, model_dir, with_copies=True
    )
    deduplicate = partial(once_each, wide=True)
    needs_repartition = repartition_if_needed(requests) is not requests
    if needs_repartition:
        return scoring.reason_codes(
            model, deduplicate(requests), "request_id", NUM_REASONS
        )
    return scoring.reason_codes(model, requests, "request_id", NUM_REASONS, deduplicate)


def feature_effect_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate contributions by feature and value bin to show how each feature affects the score."""
    model, requests = _load_model_and_requests(spark, data_dir, model_dir)
    value_bin = floor_to("feature_value", CURVE_STEP).alias("value_floor")
    return (
        scoring.tree_shap(model, requests, keep=[])
        .groupBy("feature", value_bin)
        .agg(
            count("*").alias("request_count"),
            avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("min_contribution"),
            F.max("contribution").alias("max_contribution"),
        )
    )

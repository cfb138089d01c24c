"""Probabilities for scoring requests.

The model is fitted with balanced class weights on pooled surveys, so its output ranks profiles; it
is not a calibrated probability for any individual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tallygrove.functions.coding import risk_band
from tallygrove.functions.names import quoted
from tallygrove.functions.text import format_metric
from tallygrove.model.bundle import Model, load_model
from tallygrove.model.scoring import ModelVariant, score, variant_probabilities
from tallygrove.operators.histories import with_previous_row
from tallygrove.plans.scoring.form import (
    REQUEST_TIME,
    encode_features,
    duplicates_are_identical,
    once_each,
    read_requests,
)
from tallygrove.plans.warehouse.population import attach_context, context_rates
from tallygrove.plans.warehouse.staging import stg_court
from tallygrove.sources.tables import read_input, repartition_if_needed

SATISFACTION_LEVELS = (1, 2, 3, 4, 5)


def score_requests(model: Model, requests: DataFrame, *passthrough: str) -> DataFrame:
    """Return each row's `request_id`, `passthrough` SQL expressions, imputed features and `probability`."""
    return score(model, encode_features(requests, model.features, *passthrough))


def request_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each request's probability and risk band.

    Deduplicates after scoring, so that the shuffle carries two columns instead of all features.
    """
    scored = score_requests(
        load_model(spark, model_dir or data_dir),
        repartition_if_needed(read_requests(spark, data_dir)),
    )
    return once_each(scored.select("request_id", "probability")).withColumns(
        {
            "risk_percent": col("probability") * 100,
            "risk_band": risk_band("probability"),
        }
    )


def what_if_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each request at every relationship satisfaction level, holding other features constant."""
    model = load_model(spark, model_dir or data_dir)
    variants = [
        *(
            ModelVariant(model, {"satisfaction_rating": level})
            for level in SATISFACTION_LEVELS
        ),
        ModelVariant(model),
    ]
    requests = once_each(
        encode_features(read_requests(spark, data_dir), model.features)
    )
    stack_args = ", ".join(
        f"{level}, scores[{index}]" for index, level in enumerate(SATISFACTION_LEVELS)
    )
    scored = requests.select(
        "request_id", variant_probabilities(spark, variants).alias("scores")
    ).selectExpr(
        "request_id",
        f"stack({len(SATISFACTION_LEVELS)}, {stack_args}) AS (satisfaction_level, probability)",
        "element_at(scores, -1) AS actual_probability",
    )
    band = risk_band("probability")
    return scored.select(
        "request_id",
        "satisfaction_level",
        "probability",
        band.alias("risk_band"),
        "actual_probability",
        (band != risk_band("actual_probability")).alias("band_changed"),
    )


def score_changes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Number each signed-in user's requests chronologically, adding the previous score and changed feature count.

    Features are shuffled once to build the user histories, and deduplicated in the same step. An earlier
    shuffle by `request_id` is needed only if rows with the same ID have conflicting values.
    """
    model = load_model(spark, model_dir or data_dir)
    signed_in_requests = read_requests(spark, data_dir).filter("user_id IS NOT NULL")
    requests = encode_features(
        signed_in_requests, model.features, "user_id", REQUEST_TIME
    )
    if not duplicates_are_identical(requests):
        requests = once_each(requests)
    scored = score(model, requests).withColumn(
        "request_time", unix_micros("request_time")
    )
    lag_columns = ["request_id", "probability", *model.features]
    change_count_expr = " + ".join(
        f"INT({name} != previous.{name})" for name in map(quoted, model.features)
    )
    return with_previous_row(
        scored,
        "user_id",
        ["request_time", "request_id"],
        lag_columns,
        "attempt_no",
        once_each,
    ).selectExpr(
        "request_id",
        "user_id",
        "attempt_no",
        "probability",
        "previous.request_id AS previous_request_id",
        "previous.probability AS previous_probability",
        f"{change_count_expr} AS changed_features",
    )


def request_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the share of divorce filings that cite infidelity for each request's age decade."""
    requests = once_each(
        read_input(spark, data_dir, "score_requests").select("request_id", "age")
    )
    return attach_context(
        requests, context_rates(stg_court(spark, data_dir)), "age", "request_id"
    ).select(
        "request_id",
        "age_decade",
        "context_rate",
        format_metric("context_rate", "percent").alias("rate_text"),
    )

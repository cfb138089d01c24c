"""Monitor feature drift and daily reach in scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tallygrove.functions.times import utc_date
from tallygrove.operators.distributions import population_stability
from tallygrove.plans.scoring.form import (
    FORM_FIELDS,
    REQUEST_TIME,
    encode_features,
    once_each,
    read_requests,
)
from tallygrove.plans.training.preparation import select_labelled_rows
from tallygrove.plans.warehouse.respondents import FEATURES, build_unkeyed_mart
from tallygrove.sources.tables import read_input

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between training data and requests using the population stability index."""
    training_df = select_labelled_rows(build_unkeyed_mart(spark, data_dir))
    requests_df = once_each(encode_features(read_requests(spark, data_dir), FEATURES))
    drift_df = population_stability(training_df, requests_df, FEATURES, "feature")
    return drift_df.toDF(
        "feature",
        "train_count",
        "request_count",
        "train_mean",
        "request_mean",
        "stability_index",
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, distinct profiles and cumulative distinct users per UTC day.

    Only HyperLogLog sketches are shuffled. The cumulative count is a running union of the daily sketches.
    """
    # xxhash64 skips nulls, so encode missing values explicitly to preserve their position.
    numeric_exprs = [
        f"coalesce(DOUBLE({field}), DOUBLE('NaN'))"
        for field in FORM_FIELDS
        if field != "education"
    ]
    profile_hash_expr = (
        f"xxhash64(education IS NULL, education, {', '.join(numeric_exprs)}) AS profile"
    )
    daily_sketches_df = (
        read_input(spark, data_dir, "score_requests")
        .selectExpr(REQUEST_TIME, "user_id", profile_hash_expr)
        .groupBy(utc_date("request_time").alias("request_day"))
        .agg(
            count("*").alias("log_rows"),
            hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("users"),
            hll_sketch_agg("profile", HLL_PRECISION_BITS).alias("profiles"),
        )
    )
    cumulative_users_sketch = hll_union_agg("users").over(Window.orderBy("request_day"))
    return daily_sketches_df.select(
        "request_day",
        "log_rows",
        hll_sketch_estimate("users").alias("users_estimate"),
        hll_sketch_estimate(cumulative_users_sketch).alias("users_to_date_estimate"),
        hll_sketch_estimate("profiles").alias("profiles_estimate"),
    )

"""Profiling of the pooled mart: label balance, outcome rates by segment, and feature distributions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, try_divide

from tallygrove.operators import metrics
from tallygrove.operators.correlation import pairwise_correlations
from tallygrove.operators.distributions import describe_columns
from tallygrove.plans.warehouse.respondents import FEATURES, LABEL, build_unkeyed_mart

SEGMENT_COLUMNS = ["gender", "age_group", "education_level"]


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's row counts and label balance per survey and overall (`all`)."""
    balance = metrics.label_balance(
        build_unkeyed_mart(spark, data_dir), LABEL, ["data_source"], overall="all"
    )
    rollup_level_window = Window.partitionBy(col("data_source") == "all")
    return balance.withColumn(
        "row_share",
        try_divide("row_count", F.sum("row_count").over(rollup_level_window)),
    )


def outcome_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by gender, age band and education within each survey, with subtotals labelled `all`.

    Rows are pre-aggregated at the finest grain so the grouping sets expand only the aggregated counts.
    """
    labelled_df = build_unkeyed_mart(spark, data_dir).filter(isnotnull(LABEL))
    segment_counts = metrics.label_counts(
        labelled_df, LABEL, ["data_source", *SEGMENT_COLUMNS]
    ).fillna("unknown", SEGMENT_COLUMNS)
    grouping_sets = [
        ["data_source", *cols]
        for size in range(len(SEGMENT_COLUMNS) + 1)
        for cols in combinations(SEGMENT_COLUMNS, size)
    ]
    cube_df = segment_counts.groupingSets(
        grouping_sets, "data_source", *SEGMENT_COLUMNS
    ).agg(
        expr("sum(positives + negatives) AS row_count"),
        expr("sum(positives) AS positives"),
    )
    survey_window = Window.partitionBy("data_source")
    rate = col("positives") / col("row_count")
    lift = try_divide(
        rate,
        F.max("positives").over(survey_window) / F.max("row_count").over(survey_window),
    )
    return cube_df.fillna("all", SEGMENT_COLUMNS).withColumns(
        {"positive_rate": rate, "lift": lift}
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per survey: coverage, moments and exact quartiles."""
    return describe_columns(
        build_unkeyed_mart(spark, data_dir), FEATURES, "feature", by=["data_source"]
    ).selectExpr(
        "data_source",
        "feature",
        "row_count",
        "filled_count",
        "filled_count / row_count AS coverage",
        "mean AS mean_value",
        "std AS std_value",
        "min AS min_value",
        "p25",
        "p50",
        "p75",
        "max AS max_value",
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the features and the label, using pairwise complete observations."""
    correlations = pairwise_correlations(
        build_unkeyed_mart(spark, data_dir), sorted([*FEATURES, LABEL])
    )
    return correlations.withColumnsRenamed({"a": "variable_a", "b": "variable_b"})

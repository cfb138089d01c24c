"""Prepare model inputs from the mart: imputation medians, class weights, folds and the explanation sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, substring_index

from tallygrove.model import validation
from tallygrove.model.features import fill_missing, compute_medians, prepare_features
from tallygrove.operators.distributions import (
    approximate_quantiles,
    describe_columns,
    describe_frequencies,
    frequencies,
    pad_frequency_table,
)
from tallygrove.operators.ranking import sample_n
from tallygrove.operators.weighting import balanced_weight, class_sizes
from tallygrove.plans.warehouse.respondents import (
    FEATURES,
    KEY,
    LABEL,
    harmonise,
    mart_features,
    filter_partnered,
    read_surveys,
    build_unkeyed_mart,
    with_keys,
)
from tallygrove.sources.storage import materialize

SAMPLE_ROWS = 500
SAMPLE_SEED = 42
MEDIAN_RANK_ERROR = 0.001


def select_labelled_rows(mart: DataFrame) -> DataFrame:
    """Return the mart's labelled rows with the key (if present), source, binary `label` and unimputed features."""
    return prepare_features(
        mart,
        FEATURES,
        LABEL,
        keep=[name for name in (KEY, "data_source") if name in mart.columns],
    )


def with_folds(df: DataFrame) -> DataFrame:
    """Add `class_rank` and `fold`. Ordering by record ID first interleaves the surveys."""
    with_record_id = df.withColumn(
        "record_id", substring_index(KEY, "_", -1).cast("bigint")
    )
    return validation.stratified_folds(
        with_record_id, "record_id", ties=["data_source"]
    ).drop("record_id")


def sample_for_explanation(df: DataFrame) -> DataFrame:
    return sample_n(df, KEY, SAMPLE_ROWS, SAMPLE_SEED)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median over the labelled rows of all surveys, for imputation."""
    return describe_columns(
        select_labelled_rows(build_unkeyed_mart(spark, data_dir)), FEATURES, "feature"
    ).select(
        "feature",
        (array_position(lit(list(FEATURES)), col("feature")) - 1)
        .cast("int")
        .alias("feature_no"),
        expr("p50 AS median_value"),
        "filled_count",
        expr("row_count - filled_count AS missing_count"),
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians within 0.1% rank error, in one pass with bounded-size quantile sketches."""
    labelled_df = select_labelled_rows(build_unkeyed_mart(spark, data_dir))
    quantiles = approximate_quantiles(
        labelled_df, FEATURES, [0.5], MEDIAN_RANK_ERROR, "feature"
    )
    return quantiles.selectExpr(
        "feature", "filled_count", "estimates[0] AS median_estimate"
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows with numeric features, imputing missing values with the pooled medians."""
    respondents = harmonise(read_surveys(spark, data_dir))
    medians = compute_medians(
        select_labelled_rows(filter_partnered(respondents)), FEATURES
    )
    return fill_missing(
        select_labelled_rows(filter_partnered(with_keys(respondents))), medians
    ).drop("data_source")


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded sample of 500 training rows used to explain a fitted model."""
    return sample_for_explanation(training_matrix(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sample weight per training row so that both classes have the same total weight."""
    respondents = harmonise(read_surveys(spark, data_dir))
    weight = balanced_weight("label", class_sizes(filter_partnered(respondents), LABEL))
    return select_labelled_rows(filter_partnered(with_keys(respondents))).select(
        KEY, "label", weight.alias("weight")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of five stratified folds, without randomising the row order."""
    labelled_df = materialize(
        select_labelled_rows(mart_features(spark, data_dir)).select(
            KEY, "data_source", "label"
        )
    )
    return with_folds(labelled_df).select(KEY, "label", "class_rank", "fold")


def fold_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation medians for each cross-validation split, excluding its held-out fold.

    Values are counted once per fold. Non-null counts are reused by the four splits that train on
    the fold, and null counts go to the split that holds it out.
    """
    labelled_df = with_folds(
        materialize(select_labelled_rows(mart_features(spark, data_dir)))
    )
    counts = pad_frequency_table(
        frequencies(labelled_df, FEATURES, "feature", ["fold"]), "feature", FEATURES
    )
    split_counts = counts.selectExpr(
        "*", f"explode(sequence(0, {validation.NUM_FOLDS - 1})) AS split"
    )
    split_counts = split_counts.filter(
        "frequency = 0 OR (fold = split) = (value IS NULL)"
    )
    return describe_frequencies(
        split_counts, ["split", "feature"], {"median_value": 0.5}
    ).selectExpr(
        "split AS fold",
        "feature",
        "median_value",
        "filled_count AS train_values",
        "row_count - filled_count AS held_out_gaps",
    )

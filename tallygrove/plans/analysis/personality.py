"""Personality norms, and checks of the questionnaire's reliability and factor structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallygrove.functions.coding import age_band
from tallygrove.operators.correlation import principal_components
from tallygrove.operators.distributions import approximate_quantiles, describe_columns
from tallygrove.operators.questionnaire import (
    all_items_in_range,
    parse_answers,
    compute_reliability,
)
from tallygrove.operators.shaping import filter_without_pushdown, union_sources
from tallygrove.plans.ingest.questionnaires import read_items, score_questionnaire
from tallygrove.plans.warehouse.population import read_norm_populations
from tallygrove.plans.warehouse.staging import decode_factor_scores
from tallygrove.sources.schemas import DOUBLE, FACTORS, ITEMS, STRING, build_schema
from tallygrove.sources.tables import read_input

GENDER_CODES = ("1", "2", "3")
PLAUSIBLE_AGE_RANGE = (18, 100)
PERCENTILE_RANK_ERROR = 0.001
NORM_COLUMNS = (
    "factor",
    "row_count AS sample_size",
    "mean AS mean_score",
    "std AS std_score",
    "p25",
    "p50",
    "p75",
)


def norms_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-factor norms by gender and age band, combining pre-scored and newly scored questionnaires."""
    respondents = union_sources(
        [
            decode_factor_scores(read_input(spark, data_dir, "factor_scores")),
            score_questionnaire(spark, data_dir),
        ],
        build_schema(age=DOUBLE, gender=STRING, **dict.fromkeys(FACTORS, DOUBLE)),
    )
    group_cols = {
        "gender_code": when(col("gender").isin(*GENDER_CODES), col("gender")).otherwise(
            "other"
        ),
        "age_group": when(
            col("age").between(*PLAUSIBLE_AGE_RANGE), age_band("age")
        ).otherwise("other"),
    }
    norms = describe_columns(
        respondents.withColumns(group_cols), FACTORS, "factor", by=list(group_cols)
    )
    return norms.selectExpr(*group_cols, *NORM_COLUMNS)


def approx_trait_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of six traits within 0.1% rank error, using bounded-size quantile sketches."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    quantiles = union_sources(
        approximate_quantiles(
            scores, scores.columns, probabilities, PERCENTILE_RANK_ERROR, "trait_name"
        )
        for scores in read_norm_populations(spark, data_dir)
    )
    return quantiles.selectExpr("*", "posexplode(estimates)").selectExpr(
        "trait_name", "pos + 1 AS pct", "filled_count AS value_count", "col AS estimate"
    )


def item_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-rest correlations and each factor's internal consistency (Cronbach's alpha)."""
    return compute_reliability(read_items(spark, data_dir))


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five principal components of the 50 items, using respondents with all answers in range."""
    answers = parse_answers(read_items(spark, data_dir), ITEMS)
    loadings = principal_components(
        filter_without_pushdown(answers, all_items_in_range(ITEMS)),
        ITEMS,
        len(FACTORS),
        "item",
    )
    return loadings.withColumnRenamed("row_count", "respondents")

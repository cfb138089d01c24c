"""Analyses of individual surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallygrove.functions.coding import threshold_flag
from tallygrove.functions.names import ColumnOrName
from tallygrove.functions.numeric import clamp, logistic_score, months_to_years
from tallygrove.operators.distributions import value_counts
from tallygrove.operators.metrics import label_balance
from tallygrove.operators.regression import fit_logistic
from tallygrove.operators.shaping import (
    conform_columns,
    passthrough_columns,
    nan_to_null,
)
from tallygrove.operators.weighting import rake
from tallygrove.plans.warehouse.staging import decode_social
from tallygrove.sources.schemas import DOUBLE, STRING, build_schema
from tallygrove.sources.tables import create_local_table, read_input

CODED_QUESTIONS = (
    "sex",
    "educ",
    "relig",
    "attend",
    "marital",
    "hapmar",
    "xmarsex",
    "evstray",
    "partners",
)
POOLED_YEARS = 5
# Target population shares for each sex, religion and marital status code.
POPULATION_SHARES = {
    "sex": {1: 0.45, 2: 0.55},
    "relig": {1: 0.25, 2: 0.05, 3: 0.02, 4: 0.55, 5: 0.13},
    "marital": {1: 0.45, 2: 0.03, 3: 0.15, 4: 0.15, 5: 0.22},
}

# Fixed logistic model coefficients for the couples survey outcome, and the bounds used to clamp its probability.
OUTCOME_INTERCEPT = -2.0
OUTCOME_WEIGHTS = {
    "relationship_satisfaction": -0.4,
    "love": -0.3,
    "desire": -0.2,
    "attachment_avoidance": 0.15,
    "attachment_anxiety": 0.10,
    "years_in_relationship": 0.01,
}
OUTCOME_RANGE = (0.02, 0.80)

# Relationship dishonesty scores at or above this threshold are classified as dishonest.
DISHONESTY_THRESHOLD = 2.5
MIN_PAIRS = 3


def _outcome_inputs() -> dict[str, ColumnOrName]:
    return passthrough_columns(*OUTCOME_WEIGHTS) | {
        "years_in_relationship": months_to_years("relationship_length_months")
    }


def outcome_probability(low: float = 0.0, high: float = 1.0) -> Column:
    """Return the fixed logistic model's predicted probability for a couples survey row."""
    terms = [
        (column, OUTCOME_WEIGHTS[name]) for name, column in _outcome_inputs().items()
    ]
    return logistic_score(OUTCOME_INTERCEPT, terms, low, high)


def dishonest() -> Column:
    """Return a 0/1 flag for whether a personality study row is at or above `DISHONESTY_THRESHOLD`."""
    return threshold_flag(
        "relationship_dishonesty", DISHONESTY_THRESHOLD, inclusive=True
    ).cast("int")


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency table for each coded question in the population survey, ranked by count."""
    counts = value_counts(
        read_input(spark, data_dir, "social_survey"), CODED_QUESTIONS, "question"
    )
    return counts.withColumnsRenamed(
        {"value": "answer_code", "frequency": "answer_count"}
    )


def outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population survey's outcome rate by year and gender, plus a rolling five-calendar-year rate."""
    answers = decode_social(read_input(spark, data_dir, "social_survey")).filter(
        "survey_year IS NOT NULL"
    )
    rolling_window = (
        Window.partitionBy("gender")
        .orderBy(col("survey_year").cast("bigint"))
        .rangeBetween(1 - POOLED_YEARS, 0)
    )
    return label_balance(answers, "had_affair", ["survey_year", "gender"]).select(
        "survey_year",
        "gender",
        "row_count",
        "positives",
        "positive_rate",
        expr("sqrt(positive_rate * (1 - positive_rate) / row_count) AS standard_error"),
        (
            F.sum("positives").over(rolling_window)
            / F.sum("row_count").over(rolling_window)
        ).alias("five_year_rate"),
    )


def rake_social_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match the population survey to target shares of sex, religion and marital status."""
    return rake(read_input(spark, data_dir, "social_survey"), POPULATION_SHARES).select(
        "line_no", "weight"
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the couples survey with the fixed logistic model, returning raw and clamped probabilities."""
    couples = nan_to_null(read_input(spark, data_dir, "couples_survey"))
    scored_df = couples.select(
        "line_no", outcome_probability().alias("raw_probability")
    )
    return scored_df.withColumn("probability", clamp("raw_probability", *OUTCOME_RANGE))


def fit_outcome_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the fixed logistic model's coefficients on the couples survey by maximum likelihood."""
    couples = conform_columns(
        read_input(spark, data_dir, "couples_survey"),
        _outcome_inputs() | passthrough_columns("had_infidelity"),
    )
    fit = fit_logistic(couples, list(OUTCOME_WEIGHTS), "had_infidelity")
    terms = create_local_table(
        spark, fit.coefficients.items(), build_schema(term=STRING, coefficient=DOUBLE)
    )
    return terms.selectExpr(
        "*", "exp(coefficient) AS odds_ratio", f"{fit.rows}L AS rows_used"
    )


def study_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each personality study's dishonesty rate and regress dishonesty on honesty-humility."""
    answers = nan_to_null(
        read_input(spark, data_dir, "trait_survey").filter("study_id IS NOT NULL")
    ).select(
        "study_id",
        dishonest().alias("dishonest"),
        expr("nvl2(relationship_dishonesty, honesty_humility, NULL) AS x"),
        expr("nvl2(honesty_humility, relationship_dishonesty, NULL) AS y"),
    )
    is_estimable = f"count(x) >= {MIN_PAIRS} AND min(x) < max(x) AND min(y) < max(y)"
    return answers.groupBy("study_id").agg(
        expr("count(*) AS row_count"),
        expr("avg(dishonest) AS dishonesty_rate"),
        expr("count(x) AS pair_count"),
        expr("avg(x) AS honesty_mean"),
        expr(
            f"if({is_estimable}, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL) AS correlation"
        ),
        expr(
            f"if({is_estimable}, try_divide(covar_pop(x, y), var_pop(x)), NULL) AS slope"
        ),
    )

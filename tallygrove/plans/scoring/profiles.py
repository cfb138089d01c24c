"""Comparisons of each request's six personality traits with population norms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.functions.coding import translate
from tallygrove.operators.distributions import (
    column_moments,
    frequencies,
    percentile_ranks_and_z_scores,
)
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.shaping import melt, union_sources, nan_to_null
from tallygrove.plans.scoring.form import once_each
from tallygrove.plans.warehouse.population import (
    norm_frequencies,
    read_norm_populations,
)
from tallygrove.sources.schemas import TRAITS
from tallygrove.sources.tables import read_input

# Default population means displayed with a profile, and the score imputed for a missing trait.
DEFAULT_NORMS = {
    "honesty_humility": 3.4,
    "emotionality": 3.2,
    "extraversion": 3.5,
    "agreeableness": 3.1,
    "conscientiousness": 3.6,
    "openness": 3.4,
}
NEUTRAL_SCORE = 3.0
# The five-factor questionnaire measures emotionality under another name.
FACTOR_TO_TRAIT = {"neuroticism": "emotionality"}


def get_trait_means(norms: DataFrame | None) -> dict[str, float]:
    """Return the mean of each of the six traits present in `norms`, a table of `trait_name` and `mean_score`."""
    if norms is None:
        return {}
    trait_norms = norms.select(
        translate("trait_name", FACTOR_TO_TRAIT).alias("trait"), "mean_score"
    )
    return dict(
        trait_norms.filter(col("trait").isin(*TRAITS))
        .dropna()
        .groupBy("trait")
        .avg()
        .collect()
    )


def trait_score_sql(df: DataFrame, trait: str) -> str:
    """Build SQL for a trait score, defaulting to `NEUTRAL_SCORE` if it is missing."""
    return f"coalesce(nanvl(DOUBLE({trait if trait in df.columns else 'NULL'}), NULL), {NEUTRAL_SCORE}D)"


def compare_traits_to_norms(
    df: DataFrame, row_id: str, norms: DataFrame | None = None
) -> DataFrame:
    """Unpivot the six traits into rows with the score, the norm and whether the score exceeds it.

    `norms` is a table of `trait_name` and `mean_score`; missing traits fall back to `DEFAULT_NORMS`.
    """
    means = DEFAULT_NORMS | get_trait_means(norms)
    stack_args = ", ".join(
        f"'{trait}', {trait_no}, {trait_score_sql(df, trait)}, DOUBLE('{means[trait]}')"
        for trait_no, trait in enumerate(TRAITS, 1)
    )
    profile = df.selectExpr(
        row_id, f"stack({len(TRAITS)}, {stack_args}) AS (trait, trait_no, score, norm)"
    )
    return profile.selectExpr("*", "score > norm AS above_norm")


def _read_request_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "score_requests").select("request_id", *TRAITS)


def profile_vs_norm(
    spark: SparkSession, data_dir: str, norms: DataFrame | None = None
) -> DataFrame:
    """Compare each request's traits with the population means, for a radar chart."""
    return compare_traits_to_norms(
        once_each(_read_request_traits(spark, data_dir)), "request_id", norms
    )


def profile_vs_measured_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's traits with the means measured in the survey populations."""
    populations = read_norm_populations(spark, data_dir)
    moments = union_sources(
        column_moments(scores, scores.columns, "trait_name") for scores in populations
    )
    return profile_vs_norm(
        spark, data_dir, moments.withColumnRenamed("mean", "mean_score")
    )


def profile_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentile ranks and z-scores for each request's traits against the survey populations.

    Request scores are added to the population frequency table with a frequency of zero.
    Ranking that table once avoids a range join between requests and respondents.
    """
    requests = _read_request_traits(spark, data_dir)
    population = norm_frequencies(spark, data_dir).withColumn(
        "trait", translate("trait_name", FACTOR_TO_TRAIT)
    )
    ranks = percentile_ranks_and_z_scores(
        population.drop("trait_name"), frequencies(requests, TRAITS, "trait"), ["trait"]
    )
    scores = melt(nan_to_null(once_each(requests)), ["request_id"], TRAITS, "trait")
    return lookup_join(scores, ranks, ["trait", "value"], "request_id").selectExpr(
        "request_id", "trait", "value AS score", "percentile_rank", "z_score"
    )

"""Column distributions for the synthetic tables. Numeric constants are parameters of the simulated populations."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from tallygrove.functions.draws import RandomSource
from tallygrove.functions.numeric import clamp, clip_round
from tallygrove.operators.generation import TableSpec
from tallygrove.plans.analysis.surveys import (
    OUTCOME_RANGE,
    POPULATION_SHARES,
    dishonest,
    outcome_probability,
)

Distribution = Callable[[RandomSource], Column]


def shares(weights: dict) -> Distribution:
    return lambda draw: draw.weighted(weights)


def clamped_normal(
    mean: float, stddev: float, low: float, high: float, digits: int | None = None
) -> Distribution:
    """Return a clamped normal distribution, with values truncated to integers unless `digits` is given."""
    return lambda draw: clip_round(draw.normal(mean, stddev), low, high, digits)


def clamped_exponential(mean: float, low: int, high: int) -> Distribution:
    """Return a clamped exponential distribution, with values truncated to integers."""
    return lambda draw: clip_round(draw.exponential(mean), low, high)


def conditional_distribution(
    condition: str, distribution: Distribution, otherwise: object = None
) -> Distribution:
    return lambda draw: when(expr(condition), distribution(draw)).otherwise(otherwise)


def rating_distribution(mean: float, stddev: float) -> Distribution:
    return clamped_normal(mean, stddev, 1, 7, digits=1)


def trait(mean: float, stddev: float) -> Distribution:
    return clamped_normal(mean, stddev, 1, 5, digits=2)


# Sampling weight for each individual age, keyed by age range.
AGE_WEIGHTS = {
    range(18, 30): 1.5,
    range(30, 45): 1.8,
    range(45, 65): 1.6,
    range(65, 90): 0.8,
}
# The population survey's base outcome rates by sex, conditional multipliers and rate cap.
MALE_RATE, FEMALE_RATE = 0.20, 0.13
RATE_FACTORS = {
    "age BETWEEN 40 AND 60": 1.3,
    "age < 30": 0.6,
    "hapmar = 3": 2.0,
    "hapmar = 2": 1.3,
    "educ >= 16": 0.9,
    "attend >= 6": 0.7,
}
MAX_RATE = 0.95
# Sample sizes of the first ten personality studies; remaining rows are assigned to the eleventh.
STUDY_SIZES = (400, 500, 550, 450, 600, 520, 480, 550, 500, 627)


def _sample_infidelity(draw: RandomSource) -> Column:
    base_rate = when(col("sex") == 1, MALE_RATE).otherwise(FEMALE_RATE)
    factors = [
        when(expr(condition), factor).otherwise(1.0)
        for condition, factor in RATE_FACTORS.items()
    ]
    return when(
        draw.chance(clamp(reduce(mul, factors, base_rate), 0, MAX_RATE)), 1.0
    ).otherwise(2.0)


def _sample_dishonesty(draw: RandomSource) -> Column:
    return clip_round(
        4.5 - 0.8 * col("honesty_humility") + draw.normal(0, 0.5), 1, 5, digits=2
    )


SOCIAL_SURVEY: TableSpec = {
    "survey_year": lambda draw: draw.integer(1991, 2022),
    "age": shares(
        {age: weight for ages, weight in AGE_WEIGHTS.items() for age in ages}
    ),
    "sex": shares(POPULATION_SHARES["sex"]),
    "educ": clamped_normal(13.5, 3, 0, 20),
    "relig": shares(POPULATION_SHARES["relig"]),
    "attend": lambda draw: draw.integer(0, 8),
    "marital": shares(POPULATION_SHARES["marital"]),
    "hapmar": conditional_distribution(
        "marital = 1", shares({1.0: 0.63, 2.0: 0.30, 3.0: 0.07})
    ),
    "xmarsex": shares({1: 0.78, 2: 0.12, 3: 0.07, 4: 0.03}),
    "evstray": conditional_distribution("marital <= 3", _sample_infidelity),
    "partners": clamped_exponential(2, 0, 50),
}

COUPLES_SURVEY: TableSpec = {
    "age": clamped_normal(30, 8, 18, 70),
    "gender": shares({0: 0.40, 1: 0.60}),
    "relationship_satisfaction": rating_distribution(5.2, 1.3),
    "love": rating_distribution(5.5, 1.2),
    "desire": rating_distribution(4.8, 1.5),
    "relationship_length_months": clamped_exponential(48, 1, 480),
    "attachment_anxiety": rating_distribution(3.2, 1.2),
    "attachment_avoidance": rating_distribution(2.8, 1.1),
    "had_infidelity": lambda draw: draw.chance(
        outcome_probability(*OUTCOME_RANGE)
    ).cast("int"),
    "infidelity_type": conditional_distribution(
        "had_infidelity = 1",
        shares({"in_person": 0.45, "online": 0.30, "both": 0.25}),
        otherwise="none",
    ),
}

SIX_TRAITS: TableSpec = {
    "honesty_humility": trait(3.4, 0.65),
    "emotionality": trait(3.2, 0.70),
    "extraversion": trait(3.5, 0.65),
    "agreeableness": trait(3.1, 0.60),
    "conscientiousness": trait(3.6, 0.62),
    "openness": trait(3.4, 0.68),
}

TRAIT_SURVEY: TableSpec = {
    "age": clamped_normal(32, 10, 18, 75),
    "gender": shares({0: 0.38, 1: 0.62}),
    **SIX_TRAITS,
    "relationship_dishonesty": _sample_dishonesty,
    "had_relationship_dishonesty": lambda _: dishonest(),
    "in_relationship": shares({0: 0.15, 1: 0.85}),
    "relationship_length_months": conditional_distribution(
        "in_relationship = 1", clamped_exponential(36, 1, 360), otherwise=0
    ),
    "study_id": lambda draw: draw.blocks(STUDY_SIZES),
}

FACTOR_SCORES: TableSpec = {
    "age": lambda draw: clamped_normal(30, 12, 13, 80)(draw).cast("double"),
    "gender": shares({1: 0.40, 2: 0.55, 3: 0.05}),
    "extraversion": trait(3.25, 0.72),
    "agreeableness": trait(3.65, 0.60),
    "conscientiousness": trait(3.45, 0.67),
    "neuroticism": trait(2.95, 0.75),
    "openness": trait(3.60, 0.65),
}

# Valid form submissions in batches of increasing size, for load testing the scoring jobs.
SCORE_REQUESTS: TableSpec = {
    "wave": lambda draw: draw.blocks([100, 1_000, 10_000]),
    "age": lambda draw: draw.integer(18, 80),
    "education": shares({"high_school": 0.40, "college": 0.45, "graduate": 0.15}),
    "occupation": lambda draw: draw.integer(1, 7),
    "religiousness": lambda draw: draw.integer(1, 5),
    "has_children": conditional_distribution(
        "age >= 22", lambda draw: draw.chance(0.6), otherwise=False
    ),
    **SIX_TRAITS,
    "years_in_relationship": lambda draw: clip_round(
        draw.exponential(6), 0, 40, digits=1
    ),
    "satisfaction_rating": clamped_normal(4.0, 0.9, 1, 5, digits=1),
    "love_rating": rating_distribution(5.5, 1.2),
    "desire_rating": rating_distribution(4.8, 1.5),
}

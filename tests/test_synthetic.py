"""Tests that synthetic tables match their distributions within five standard errors and are partition-independent."""

import math
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest

from tallygrove.operators import generation
from tallygrove.plans import synthetic
from tallygrove.plans.scoring.form import FORM_RANGES
from tallygrove.plans.synthetic import specs
from tallygrove.sources.csv_files import read_csv
from tallygrove.sources.schemas import FACTORS, SCHEMAS, TRAITS
from tests.support import assert_same_rows, read_rows, to_tuples


def generate_sample(spark, spec):
    return generation.generate_table(spark, 100_000, spec).toArrow().to_pandas()


def assert_mean(values, expected_mean):
    assert abs(values.mean() - expected_mean) <= 5 * values.std() / math.sqrt(
        len(values)
    )


def assert_proportions(values, weights):
    assert set(values) == set(weights)
    for category, weight in weights.items():
        assert_mean(values == category, weight / sum(weights.values()))


def assert_distribution(values, cdf, low, high, digits=None):
    """Check support, mean and variance against the exact distribution after clamping and rounding or truncating."""
    step = 10.0 ** -(digits or 0)
    support = np.arange(low, high + step / 2, step).round(digits or 0)
    probabilities = np.diff(
        [0, *map(cdf, support[:-1] + (step if digits is None else step / 2)), 1]
    )
    assert set(values) <= set(support)
    mean = probabilities @ support
    assert_mean(values, mean)
    assert_mean((values - mean) ** 2, probabilities @ (support - mean) ** 2)


def exponential(mean):
    return lambda x: 1 - math.exp(-x / mean)


def test_social_survey_distributions(spark):
    df = generate_sample(spark, specs.SOCIAL_SURVEY)
    assert_proportions(df.survey_year, dict.fromkeys(range(1991, 2023), 1))
    assert_proportions(
        df.age,
        dict(
            zip(
                range(18, 90),
                [1.5] * 12 + [1.8] * 15 + [1.6] * 20 + [0.8] * 25,
                strict=True,
            )
        ),
    )
    assert_proportions(df.sex, {1: 45, 2: 55})
    assert_proportions(df.relig, {1: 25, 2: 5, 3: 2, 4: 55, 5: 13})
    assert_proportions(df.attend, dict.fromkeys(range(9), 1))
    assert_proportions(df.xmarsex, {1: 78, 2: 12, 3: 7, 4: 3})
    assert_proportions(df.marital, {1: 45, 2: 3, 3: 15, 4: 15, 5: 22})
    assert_proportions(df.hapmar.dropna(), {1: 63, 2: 30, 3: 7})
    assert_distribution(df.educ, NormalDist(13.5, 3).cdf, 0, 20)
    assert_distribution(df.partners, exponential(2), 0, 50)
    assert (df.hapmar.notna() == (df.marital == 1)).all() and (
        df.evstray.notna() == (df.marital <= 3)
    ).all()

    eligible = df[df.marital <= 3]
    risk_factors = [
        (eligible.sex == 1, 0.20 / 0.13),
        (eligible.age.between(40, 60), 1.3),
        (eligible.age < 30, 0.6),
        (eligible.hapmar == 3, 2),
        (eligible.hapmar == 2, 1.3),
        (eligible.educ >= 16, 0.9),
        (eligible.attend >= 6, 0.7),
    ]
    residuals = (eligible.evstray == 1) - 0.13 * math.prod(
        np.where(mask, factor, 1) for mask, factor in risk_factors
    )
    for mask, _ in risk_factors:
        assert_mean(residuals[mask], 0)
        assert_mean(residuals[~mask], 0)


def test_couples_survey_distributions(spark):
    df = generate_sample(spark, specs.COUPLES_SURVEY)
    assert_distribution(df.age, NormalDist(30, 8).cdf, 18, 70)
    assert_proportions(df.gender, {0: 40, 1: 60})
    assert_distribution(
        df.relationship_satisfaction, NormalDist(5.2, 1.3).cdf, 1, 7, digits=1
    )
    assert_distribution(df.love, NormalDist(5.5, 1.2).cdf, 1, 7, digits=1)
    assert_distribution(df.desire, NormalDist(4.8, 1.5).cdf, 1, 7, digits=1)
    assert_distribution(df.attachment_anxiety, NormalDist(3.2, 1.2).cdf, 1, 7, digits=1)
    assert_distribution(
        df.attachment_avoidance, NormalDist(2.8, 1.1).cdf, 1, 7, digits=1
    )
    assert_distribution(df.relationship_length_months, exponential(48), 1, 480)
    assert_mean(df.had_infidelity, 0.02)
    assert_proportions(
        df.infidelity_type[df.had_infidelity == 1],
        {"in_person": 45, "online": 30, "both": 25},
    )
    assert set(df.infidelity_type[df.had_infidelity == 0]) == {"none"}


def test_trait_survey_distributions(spark):
    df = generate_sample(spark, specs.TRAIT_SURVEY)
    normal_params = [
        (3.4, 0.65),
        (3.2, 0.70),
        (3.5, 0.65),
        (3.1, 0.60),
        (3.6, 0.62),
        (3.4, 0.68),
    ]
    for trait, params in zip(TRAITS, normal_params, strict=True):
        assert_distribution(df[trait], NormalDist(*params).cdf, 1, 5, digits=2)
    noise = (df.relationship_dishonesty - 4.5 + 0.8 * df.honesty_humility)[
        df.honesty_humility < 2.5
    ]
    assert_mean(noise, 0)
    assert_mean(noise**2, 0.25)
    assert (df.had_relationship_dishonesty == (df.relationship_dishonesty >= 2.5)).all()
    assert_mean(df.in_relationship, 0.85)
    assert (df.in_relationship == (df.relationship_length_months > 0)).all()
    assert df.study_id.is_monotonic_increasing
    assert list(np.bincount(df.study_id)) == [
        0,
        400,
        500,
        550,
        450,
        600,
        520,
        480,
        550,
        500,
        627,
        100_000 - 5177,
    ]


def test_factor_scores_have_independent_columns_and_rows(spark):
    df = generate_sample(spark, specs.FACTOR_SCORES)
    assert_distribution(df.age, NormalDist(30, 12).cdf, 13, 80)
    assert_proportions(df.gender, {1: 40, 2: 55, 3: 5})
    normal_params = [
        (3.25, 0.72),
        (3.65, 0.60),
        (3.45, 0.67),
        (2.95, 0.75),
        (3.60, 0.65),
    ]
    for factor, params in zip(FACTORS, normal_params, strict=True):
        assert_distribution(df[factor], NormalDist(*params).cdf, 1, 5, digits=2)
    df["neighbour"] = df.openness.shift()
    for a, b in combinations(df, 2):
        assert abs(df[a].corr(df[b])) < 5 / math.sqrt(len(df))


def test_generated_rows_depend_on_seed_but_not_on_partitioning(spark, monkeypatch):
    baseline = to_tuples(generation.generate_table(spark, 300, specs.COUPLES_SURVEY))
    assert (
        to_tuples(generation.generate_table(spark, 300, specs.COUPLES_SURVEY, seed=1))
        != baseline
    )
    monkeypatch.setattr(generation, "ROWS_PER_TASK", 7)
    assert (
        to_tuples(generation.generate_table(spark, 300, specs.COUPLES_SURVEY))
        == baseline
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (synthetic.synth_social, "social_survey"),
        (synthetic.synth_couples, "couples_survey"),
        (synthetic.synth_trait, "trait_survey"),
        (synthetic.synth_factor_scores, "factor_scores"),
    ],
)
def test_synthetic_table_matches_source_row_count_and_schema(
    spark, small_dir, tmp_path, job, table
):
    df = job(spark, small_dir, str(tmp_path))
    assert df.schema.simpleString() == SCHEMAS[table].simpleString().replace(
        "line_no", "row_id"
    )
    assert [row[0] for row in to_tuples(df)] == list(
        range(1, len(read_rows(small_dir, table)) + 1)
    )
    assert_same_rows(read_csv(spark, str(tmp_path / table), df.schema), df)


def test_generated_requests_are_within_form_ranges(spark, small_dir):
    df = synthetic.generate_table(spark, small_dir).toArrow().to_pandas()
    assert len(df) == len(read_rows(small_dir, "score_requests"))
    assert all(
        df[field].between(*bounds).all() for field, bounds in FORM_RANGES.items()
    )


def test_explicit_row_count_requires_no_input_data(spark):
    assert synthetic.generate_table(spark, "unused", rows=12_345).count() == 12_345

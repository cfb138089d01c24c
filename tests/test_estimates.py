"""Tests that check sketches against exact results and iterative fits against their defining equations."""

import numpy as np
import pandas as pd
import pytest

from tallygrove.operators.correlation import principal_components
from tallygrove.operators.regression import fit_logistic
from tallygrove.operators.weighting import rake
from tallygrove.plans import analysis, evaluation, training
from tallygrove.plans.analysis.surveys import OUTCOME_WEIGHTS, POPULATION_SHARES
from tallygrove.plans.evaluation.sql import (
    EXACT_DAILY_REACH,
    ROC_AUC_BY_SOURCE_AND_GENDER,
)
from tallygrove.plans.ingest.sql import ANSWERS
from tallygrove.plans.training.sql import LABELLED
from tallygrove.plans.warehouse.sql import NORM_SCORES
from tests.support import assert_same_rows, make_df, to_tuples, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, count, estimate, p):
    assert count == len(values)
    assert (values < estimate).sum() <= (p + 0.001) * count + 1
    assert (values <= estimate).sum() >= (p - 0.001) * count - 1


def test_approx_percentiles_are_within_rank_error(spark, folder):
    scores = run_sql(folder, f"FROM {NORM_SCORES}").to_pandas().dropna()
    by_trait = {
        trait: group.value.to_numpy() for trait, group in scores.groupby("trait_name")
    }
    rows = to_tuples(analysis.approx_trait_norms(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (trait, pct) for trait in sorted(by_trait) for pct in range(1, 100)
    ]
    for trait, pct, count, estimate in rows:
        assert_near_quantile(by_trait[trait], count, estimate, pct / 100)


def test_approx_medians_are_within_rank_error(spark, folder):
    labelled = run_sql(folder, LABELLED).to_pandas()
    rows = to_tuples(training.approx_feature_medians(spark, folder))
    assert len(rows) == 15
    for feature, count, estimate in rows:
        assert_near_quantile(
            labelled[feature].dropna().astype(float), count, estimate, 0.5
        )


def test_approx_roc_auc_is_close_to_exact(spark, folder):
    exact = {
        row[:4]: row[4]
        for row in to_tuples(run_sql(folder, ROC_AUC_BY_SOURCE_AND_GENDER))
    }
    binned = {
        row[:4]: row[4] for row in to_tuples(evaluation.approx_roc_auc(spark, folder))
    }
    assert binned == pytest.approx(exact, abs=0.005)


def test_approx_daily_reach_is_close_to_exact(spark, folder):
    exact = sorted(to_tuples(run_sql(folder, EXACT_DAILY_REACH)))
    for actual, expected in zip(
        sorted(to_tuples(evaluation.approx_daily_reach(spark, folder))),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=3
        )


def test_raked_weights_match_target_margins_and_are_multiplicative(spark, medium_dir):
    survey = pd.read_parquet(f"{medium_dir}/social_survey.parquet")
    survey = survey[
        survey.sex.isin([1, 2])
        & survey.relig.between(1, 5)
        & survey.marital.between(1, 5)
    ]
    weight_by_line_no = dict(to_tuples(analysis.rake_social_weights(spark, medium_dir)))
    assert set(weight_by_line_no) == set(survey.line_no)
    weights = survey.line_no.map(weight_by_line_no)
    for column, shares in POPULATION_SHARES.items():
        assert dict(
            weights.groupby(survey[column]).sum() / len(survey)
        ) == pytest.approx(shares, abs=1e-9)
    one_hot = pd.get_dummies(survey[list(POPULATION_SHARES)].astype(str)).to_numpy(
        float
    )
    assert np.allclose(
        one_hot @ np.linalg.lstsq(one_hot, np.log(weights))[0], np.log(weights)
    )


def test_raking_renormalizes_for_missing_categories_and_rejects_infeasible_targets(
    spark,
):
    df = make_df(spark, "a int, b int", [(1, 1), (2, 2), (2, 2), (None, 1)])
    assert_same_rows(
        rake(df, {"a": {1: 0.3, 2: 0.3, 3: 0.4}}),
        [(1, 1, 1.5), (2, 2, 0.75), (2, 2, 0.75)],
    )
    assert rake(df, {"a": {9: 1.0}}).count() == 0
    with pytest.raises(ArithmeticError, match="did not converge"):
        rake(df, {"a": {1: 0.5, 2: 0.5}, "b": {1: 0.1, 2: 0.9}})


def test_logistic_fit_solves_the_likelihood_equations(spark, medium_dir):
    couples = pd.read_parquet(f"{medium_dir}/couples_survey.parquet")
    couples = couples.assign(
        intercept=1.0, years_in_relationship=couples.relationship_length_months / 12
    )
    couples = couples.dropna(subset=[*OUTCOME_WEIGHTS, "had_infidelity"])
    fit = analysis.fit_outcome_logit(spark, medium_dir).toArrow().to_pandas()
    design_matrix = couples[list(fit.term)].to_numpy()
    residuals = (couples.had_infidelity != 0) - 1 / (
        1 + np.exp(-design_matrix @ fit.coefficient.to_numpy())
    )
    assert len(fit) == 7 and (fit.rows_used == len(couples)).all()
    assert np.abs(design_matrix.T @ residuals).max() < 1e-8
    assert np.allclose(fit.odds_ratio, np.exp(fit.coefficient))


@pytest.mark.parametrize("label", ["id >= 10", "false"])
def test_logistic_fit_raises_when_likelihood_has_no_maximum(spark, label):
    with pytest.raises(ArithmeticError, match="converge"):
        fit_logistic(
            spark.range(20, numPartitions=1).selectExpr(
                "DOUBLE(id) AS x", f"INT({label}) AS y"
            ),
            ["x"],
            "y",
        )


def test_item_components_match_svd(spark, folder):
    answers = run_sql(
        folder, f"FROM {ANSWERS} WHERE answer BETWEEN 1 AND 5"
    ).to_pandas()
    complete = answers.pivot(index="line_no", columns="item", values="answer").dropna()
    _, singular_values, vectors = np.linalg.svd(
        (complete - complete.mean()) / complete.std(), full_matrices=False
    )
    expected = [
        (
            rank,
            item,
            float(std**2),
            float(weight * std * np.sign(max(vector, key=abs))),
            len(complete),
        )
        for rank, std, vector in zip(
            range(1, 6),
            singular_values / np.sqrt(len(complete) - 1),
            vectors,
            strict=False,
        )
        for item, weight in zip(complete.columns, vector, strict=True)
    ]
    assert_same_rows(analysis.item_components(spark, folder), expected)


def test_pca_breaks_sign_ties_by_first_column_and_returns_nulls_for_constant_columns(
    spark,
):
    df = make_df(
        spark, "a double, b double, c double", [(1, 3, 0), (2, 2, 0), (3, 1, 0)]
    )
    assert_same_rows(
        principal_components(df, ["a", "b"], 1),
        [(1, "a", 2.0, 1.0, 3), (1, "b", 2.0, -1.0, 3)],
    )
    assert_same_rows(
        principal_components(df, ["a", "c"], 1),
        [(1, "a", None, None, 3), (1, "c", None, None, 3)],
    )

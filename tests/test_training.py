"""Training and validation tests. Model quality tests use the default settings; functional tests use a small forest."""

import numpy as np
import pandas as pd
import pytest

from tallygrove.model import fitting
from tallygrove.model.bundle import Model, load_model
from tallygrove.model.fitting import ForestSettings, train_forest
from tallygrove.model.forest import Scorer
from tallygrove.model.validation import held_out_scores, split_metrics
from tallygrove.plans import scoring, training
from tallygrove.plans.scoring.form import FORM_FIELDS
from tallygrove.plans.training import releases, sql
from tallygrove.plans.training.forests import TrainingSet
from tallygrove.plans.warehouse.respondents import FEATURES
from tallygrove.sources.storage import list_names, get_shared_folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    compute_pairwise_auc,
    to_tuples,
    run_sql,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=4)
MAIN_FEATURES = {"honesty_humility", "satisfaction_rating"}


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_default_forest_meets_cv_thresholds_and_works_in_scoring_jobs(
    spark, medium_dir, tmp_path
):
    report = as_pandas(
        training.train_model(spark, medium_dir, str(tmp_path))
    ).set_index(["section", "metric"])
    assert (
        len(report) == 52
        and (report.data_value.isna() != report.model_value.isna()).all()
    )
    data_stats = report.data_value
    model_metrics = report.model_value
    labels = run_sql(medium_dir, sql.TRAINING_MATRIX)["label"].to_pylist()
    assert dict(data_stats["data"]) == {
        "rows": len(labels),
        "positives": labels.count(1),
        "negatives": labels.count(0),
    }
    medians = run_sql(medium_dir, sql.FEATURE_MEDIANS).select(
        ["feature", "median_value"]
    )
    assert_same_rows(list(data_stats["median"].items()), medians)
    assert (
        0.70 < model_metrics["cv"]["auc_mean"] < 0.80
        and model_metrics["cv"]["f1_mean"] >= 0.42
    )
    assert model_metrics["importance"].min() >= 0 and model_metrics[
        "importance"
    ].sum() == pytest.approx(1)
    assert MAIN_FEATURES <= set(model_metrics["importance"].nlargest(3).index)
    assert MAIN_FEATURES <= set(
        model_metrics["mean_abs_contribution"].nlargest(4).index
    )

    model = load_model(spark, str(tmp_path))
    assert model.features == list(FEATURES) and model.leaves.tree_count == 200
    assert 0.45 < model.expected_value < 0.55
    scores = as_pandas(
        scoring.request_scores(spark, medium_dir, model_dir=str(tmp_path))
    )
    scores = scores.merge(
        pd.read_parquet(f"{medium_dir}/score_requests.parquet"), on="request_id"
    )
    for feature in MAIN_FEATURES:
        assert (
            scores.probability[scores[feature] <= 2].mean()
            > scores.probability[scores[feature] >= 4].mean() + 0.1
        )


def test_fitted_forest_scores_every_training_row(spark, small_dir):
    scored = training.fit_forest(spark, small_dir)
    keys_sql = f"SELECT infidelity_key, label FROM ({sql.TRAINING_MATRIX})"
    assert_matches_sql(scored.select("infidelity_key", "label"), small_dir, keys_sql)
    scores = as_pandas(scored)
    assert compute_pairwise_auc(scores.probability, scores.label) >= 0.72
    assert 0.42 < scores.groupby("label").probability.mean().mean() < 0.58
    assert (scores.prediction == (scores.probability > 0.5)).all()


def test_fold_metrics_match_values_recomputed_from_held_out_scores(spark, odd_dir):
    cv_results = training.cross_validate_forest(spark, odd_dir, SMALL_FOREST_SETTINGS)
    folds_sql = f"SELECT infidelity_key, label, fold FROM ({sql.STRATIFIED_FOLDS})"
    assert_matches_sql(
        cv_results.select("infidelity_key", "label", "fold"), odd_dir, folds_sql
    )
    for _, fold in as_pandas(cv_results).groupby("fold"):
        y_pred = fold.probability > 0.5
        assert fold.fold_auc.to_numpy() == pytest.approx(
            compute_pairwise_auc(fold.probability, fold.label)
        )
        assert fold.fold_f1.to_numpy() == pytest.approx(
            2 * fold.label[y_pred].sum() / (y_pred.sum() + fold.label.sum())
        )


def test_held_out_rows_do_not_leak_into_training(spark):
    flipped_labels = spark.range(400).selectExpr(
        "id", "id % 2 AS part", "id AS x", "INT((x < 200) = (part = 0)) AS label"
    )
    scores = held_out_scores(
        flipped_labels, "part", "id", ["x"], {"x": 0.0}, SMALL_FOREST_SETTINGS
    )
    assert all(
        auc < 0.05 for (auc,) in to_tuples(split_metrics(scores, "part").select("auc"))
    )


def test_each_survey_is_held_out_once(spark, medium_dir):
    holdout_metrics = training.source_holdout_validation(spark, medium_dir)
    split_sizes_sql = f"""
        SELECT data_source, (sum(count(*)) OVER () - count(*))::BIGINT AS train_rows, count(*) AS test_rows,
            sum(label)::BIGINT AS test_positives
        FROM ({sql.LABELLED}) GROUP BY data_source"""
    assert_matches_sql(holdout_metrics.drop("auc", "f1"), medium_dir, split_sizes_sql)
    auc_by_source = dict(to_tuples(holdout_metrics.select("data_source", "auc")))
    assert (
        0.40 < auc_by_source.pop("trait") < 0.62 and min(auc_by_source.values()) > 0.55
    )


def test_published_model_is_class_balanced_and_meets_training_auc_threshold(
    spark, small_dir
):
    nodes = training.publish_model(spark, small_dir).toArrow()
    matrix = run_sql(small_dir, sql.TRAINING_MATRIX)
    roots = nodes.to_pandas().query("node_no == 0")
    assert sorted(roots.tree_no) == list(range(200))
    assert (
        0.45 < (roots.weight_pos / (roots.weight_neg + roots.weight_pos)).mean() < 0.55
    )
    scorer = Scorer(Model(dict.fromkeys(FEATURES, 0.0), nodes).leaves)
    assert (
        compute_pairwise_auc(
            scorer(np.array([matrix[feature] for feature in FEATURES])), matrix["label"]
        )
        >= 0.72
    )
    assert not list_names(spark, get_shared_folder(spark), "grove")


def test_end_to_end_scores_correlate_with_main_features(spark, medium_dir):
    scores = as_pandas(training.raw_to_scores(spark, medium_dir))
    bands = pd.cut(
        scores.probability,
        [0, 0.15, 0.3, 0.5, 2],
        right=False,
        labels=["low", "mild", "caution", "high"],
    )
    assert (scores.risk_band == bands).all()
    scores = scores.merge(
        pd.read_parquet(f"{medium_dir}/score_requests.parquet"), on="request_id"
    )
    assert (
        scores.groupby(list(FORM_FIELDS), dropna=False).probability.nunique().max() == 1
    )
    for feature, margin in (("honesty_humility", 0.1), ("satisfaction_rating", 0)):
        assert (
            scores.probability[scores[feature] <= 2].mean()
            > scores.probability[scores[feature] >= 4].mean() + margin
        )


def test_large_training_set_limits_concurrency_to_one(spark):
    assert (
        fitting._max_concurrent_tree_groups(spark, 10**9)
        == fitting.max_concurrent_fits(spark, 10**9, ForestSettings())
        == 1
    )


def test_top_features_are_ranked(spark, small_dir):
    top_features = as_pandas(
        training.forest_top_features(spark, small_dir, SMALL_FOREST_SETTINGS)
    )
    assert (
        list(top_features.importance_rank) == list(range(1, 11))
        and top_features.feature.is_unique
    )
    assert (
        top_features.importance.is_monotonic_decreasing
        and 2 / 3 <= top_features.importance.sum() <= 1
    )


def test_sample_is_subset_of_training_matrix_and_contributions_are_additive(
    spark, small_dir
):
    sample = as_pandas(training.explanation_sample(spark, small_dir))
    matrix = run_sql(small_dir, sql.TRAINING_MATRIX)
    keys = set(sample.infidelity_key)
    assert len(keys) == 500 and sample.label.mean() == pytest.approx(
        np.mean(matrix["label"]), abs=0.1
    )
    assert_same_rows(
        list(sample.itertuples(index=False)),
        [row for row in to_tuples(matrix) if row[0] in keys],
    )

    explanations = as_pandas(
        training.explain_fitted_forest(spark, small_dir, SMALL_FOREST_SETTINGS)
    )
    feature_values = explanations.pivot(
        index="infidelity_key", columns="feature", values="feature_value"
    )
    assert np.array_equal(
        feature_values.loc[sample.infidelity_key, list(FEATURES)],
        sample[list(FEATURES)],
    )
    totals = (
        explanations.groupby("infidelity_key").contribution.transform("sum")
        + explanations.base_value
    )
    assert np.allclose(totals, explanations.probability, rtol=0, atol=1e-12)
    expected_mean_abs = (
        explanations.contribution.abs().groupby(explanations.feature).transform("mean")
    )
    assert np.allclose(explanations.mean_abs_contribution, expected_mean_abs)


def test_published_trees_are_well_formed(spark, odd_dir):
    published = training.publish_model(
        spark, odd_dir, settings=ForestSettings(trees=60, max_depth=3)
    )
    nodes = {(row.tree_no, row.node_no): row for row in published.collect()}

    def validate_and_get_depth(tree_no, node_no):
        node = nodes.pop((tree_no, node_no))
        if node.feature_no == -1:
            assert (node.left_no, node.right_no) == (-1, -1) and min(
                node.weight_neg, node.weight_pos
            ) >= 0
            return 0
        left = nodes[tree_no, node.left_no]
        right = nodes[tree_no, node.right_no]
        assert node.weight_neg == left.weight_neg + right.weight_neg
        assert node.weight_pos == left.weight_pos + right.weight_pos
        return 1 + max(
            validate_and_get_depth(tree_no, node.left_no),
            validate_and_get_depth(tree_no, node.right_no),
        )

    assert max(validate_and_get_depth(tree_no, 0) for tree_no in range(60)) == 3
    assert not nodes


def test_forest_is_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr(
        "id", "hash(id) AS x", "INT(x + 1L * hash(x) > 0) AS label"
    )
    first, second = (
        train_forest(df.repartition(n), {"x": 0.0}, "id", SMALL_FOREST_SETTINGS)
        for n in (1, 5)
    )
    assert_same_rows(first.nodes, second.nodes)


def test_all_null_feature_raises_error_with_feature_name(spark):
    with pytest.raises(ValueError, match="no labelled row has a value for love_rating"):
        train_forest(spark.range(1), {"age": 30.0, "love_rating": None}, "id")


def test_interrupted_run_resumes_from_saved_mart_then_saved_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_with_failing_steps(*steps):
        with monkeypatch.context() as patch:
            for step in steps:
                patch.setattr(*step, raise_interrupted)
            return training.raw_to_scores(
                spark, odd_dir, str(tmp_path), "monday", SMALL_FOREST_SETTINGS
            )

    build_step = (releases, "mart_features")
    fit_step = (TrainingSet, "fit")
    score_step = (releases, "read_requests")
    for steps in ([fit_step], [build_step, score_step]):
        with pytest.raises(InterruptedError):
            run_with_failing_steps(*steps)
    scores = run_with_failing_steps(build_step, fit_step)
    columns = ["request_id", "imputed_count"]
    assert_same_rows(
        scores.select(columns), scoring.encode_requests(spark, odd_dir).select(columns)
    )
    assert as_pandas(scores).probability.between(0, 1).all()

"""Tests for forest model scoring, SHAP explanations and persistence."""

import math
import random
import tracemalloc
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallygrove.model import bundle, forest, scoring
from tallygrove.model.bundle import Model, load_model, save_model
from tallygrove.model.features import impute_median, prepare_features
from tallygrove.model.shapley import Explainer, GridExplainer
from tallygrove.model.validation import check_same_scores
from tallygrove.operators import distributions
from tallygrove.plans import evaluation, warehouse
from tallygrove.plans import scoring as jobs
from tallygrove.plans.scoring import sql
from tallygrove.plans.scoring.form import encode
from tallygrove.plans.scoring.profiles import compare_traits_to_norms
from tallygrove.sources.schemas import SCHEMAS
from tallygrove.sources.tables import Warehouse
from tests.odd_tables import make_edge_case_tables, make_random_tree
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    edit_table,
    make_df,
    make_input_table,
    get_executed_plan,
    to_tuples,
    snapshot,
    write_inputs,
)


def build_model(nodes, fill_values):
    return Model(
        fill_values, make_input_table("forest_nodes", nodes).drop_columns("node_id")
    )


@pytest.fixture
def worked_example():
    nodes = [
        (0, 0, 0, 0.5, 1, 2, 73, 27),
        (0, 1, -1, 0, -1, -1, 54, 6),
        (0, 2, 1, 0.5, 3, 4, 19, 21),
        (0, 3, -1, 0, -1, -1, 18, 12),
        (0, 4, -1, 0, -1, -1, 1, 9),
    ]
    columns = SCHEMAS["forest_nodes"].names
    return build_model(
        [dict(zip(columns, node, strict=True)) for node in nodes],
        {"x": 1.0, "y": 0.5, "unused": 0.0},
    )


def worth(trees, record, known_features):
    def evaluate_subtree(tree, node_no):
        node = tree[node_no]
        cover = node["weight_neg"] + node["weight_pos"]
        if node["feature_no"] < 0:
            return node["weight_pos"] / cover
        if node["feature_no"] in known_features:
            return evaluate_subtree(
                tree,
                node[
                    (
                        "left_no"
                        if record[node["feature_no"]] <= node["threshold"]
                        else "right_no"
                    )
                ],
            )
        children = (node["left_no"], node["right_no"])
        return (
            sum(
                evaluate_subtree(tree, c)
                * (tree[c]["weight_neg"] + tree[c]["weight_pos"])
                for c in children
            )
            / cover
        )

    return sum(evaluate_subtree(tree, 0) for tree in trees) / len(trees)


def compute_brute_force_shapley(trees, record):
    features = range(len(record))
    subset_values = {
        frozenset(s): worth(trees, record, s)
        for n in range(len(record) + 1)
        for s in combinations(features, n)
    }
    return [
        sum(
            (subset_values[subset | {feature}] - value)
            / len(record)
            / math.comb(len(record) - 1, len(subset))
            for subset, value in subset_values.items()
            if feature not in subset
        )
        for feature in features
    ]


@pytest.mark.parametrize("seed", range(3))
def test_deep_forest_scores_and_shap_values_match_brute_force(seed, monkeypatch):
    monkeypatch.setattr(forest, "LEAVES_PER_INDEX", 100)
    rng, num_features = random.Random(seed), 7
    nodes = [
        make_random_tree(rng, tree_no, depth, range(num_features), [0.0, 1.0, 2.0])
        for tree_no, depth in enumerate([0, 2, 10, 6])
    ]
    trees = [{node["node_no"]: node for node in tree} for tree in nodes]
    model = build_model(sum(nodes, []), dict.fromkeys("abcdefg", 0.0))
    values = [-math.inf, -0.0, 5e-324, 1.0, 1.5, 2.0, math.nextafter(2.0, 3), math.inf]
    records = [rng.choices(values, k=num_features) for _ in range(12)]
    batch = np.array(records).T

    assert model.expected_value == pytest.approx(worth(trees, None, ()), abs=1e-14)
    assert forest.Scorer(model.leaves)(batch) == pytest.approx(
        [worth(trees, r, range(7)) for r in records], abs=1e-14
    )
    expected = np.array(
        [compute_brute_force_shapley(trees, record) for record in records]
    ).T
    for explainer in (
        Explainer(model.leaves),
        GridExplainer(model.leaves),
        GridExplainer(model.leaves, 50_000),
    ):
        assert explainer(batch) == pytest.approx(expected, abs=1e-14)


def test_equal_records_get_identical_results_in_any_batch():
    rng = random.Random(4)
    nodes = [
        node
        for tree_no in range(20)
        for node in make_random_tree(rng, tree_no, 6, range(5), [0.2, 0.5, 0.7])
    ]
    leaves = build_model(nodes, dict.fromkeys("abcde", 0.0)).leaves
    batch = np.random.default_rng(4).random((5, 1500))
    for model_fn in (forest.Scorer(leaves), Explainer(leaves), GridExplainer(leaves)):
        assert np.array_equal(model_fn(batch)[..., -1:], model_fn(batch[:, -1:]))


def build_full_tree(rng, tree_no, depth, num_features):
    """Build a perfect binary tree in which no root-to-leaf path splits on the same feature twice."""

    def build_subtree(node_no, unused_features, remaining_depth):
        node = {"tree_no": tree_no, "node_no": node_no, "threshold": rng.random()}
        if not remaining_depth:
            weights = {"weight_neg": rng.random(), "weight_pos": rng.random()}
            return [node | weights | {"feature_no": -1, "left_no": -1, "right_no": -1}]
        node |= {
            "feature_no": rng.choice(sorted(unused_features)),
            "left_no": 2 * node_no + 1,
            "right_no": 2 * node_no + 2,
        }
        left, right = (
            build_subtree(
                node[side], unused_features - {node["feature_no"]}, remaining_depth - 1
            )
            for side in ("left_no", "right_no")
        )
        return [
            node
            | {
                name: left[0][name] + right[0][name]
                for name in ("weight_neg", "weight_pos")
            },
            *left,
            *right,
        ]

    return build_subtree(0, set(range(num_features)), depth)


def test_path_index_matches_leaf_index_for_large_forest(monkeypatch):
    rng = random.Random(6)
    nodes = [
        node for tree_no in range(5) for node in build_full_tree(rng, tree_no, 10, 15)
    ]
    leaves = build_model(nodes, dict.fromkeys(range(15), 0.0)).leaves
    batch = np.random.default_rng(6).random((15, 1001))
    with monkeypatch.context() as patch:
        patch.delattr(forest, "_LeafIndex")
        path_scorer = forest.Scorer(leaves)
    assert np.array_equal(path_scorer(batch)[-1:], path_scorer(batch[:, -1:]))
    monkeypatch.setattr(forest, "MAX_TESTS", 10)
    assert path_scorer(batch) == pytest.approx(forest.Scorer(leaves)(batch), abs=1e-14)


def test_small_batches_are_merged_without_changing_scores(monkeypatch):
    rng = random.Random(6)
    original_total = forest._PathIndex.total
    batch_sizes = []
    nodes = [
        node for tree_no in range(5) for node in build_full_tree(rng, tree_no, 10, 15)
    ]
    scorer = forest.Scorer(build_model(nodes, dict.fromkeys(range(15), 0.0)).leaves)
    batches = list(np.random.default_rng(6).random((9, 15, 10_000)))
    expected = list(map(scorer, batches))

    def spy_total(index, batch):
        batch_sizes.append(batch.shape[1])
        return original_total(index, batch)

    monkeypatch.setattr(forest._PathIndex, "total", spy_total)
    assert np.array_equal(list(scorer.score_each(batches)), expected)
    assert batch_sizes == [40_000, 40_000, 10_000]


def test_splits_on_constant_features_are_skipped_without_changing_scores(monkeypatch):
    rng = random.Random(6)
    nodes = [
        node for tree_no in range(5) for node in build_full_tree(rng, tree_no, 10, 15)
    ]
    scorer = forest.Scorer(build_model(nodes, dict.fromkeys(range(15), 0.0)).leaves)
    (index,), root = scorer.indexes, nodes[0]
    monkeypatch.setattr(forest, "MAX_SHORTENED", 3)
    for constant_features, expect_skipped in (
        ([root["feature_no"]], True),
        (range(8), True),
        (range(15), True),
        (range(3), False),
    ):
        batch = np.random.default_rng(6).random((15, forest.RECORDS_PER_DESCENT))
        batch[list(constant_features)] = root["threshold"]
        assert np.array_equal(
            scorer(batch),
            np.concatenate([scorer(half) for half in np.hsplit(batch, 2)]),
        )
        splits = {
            split
            for levels, _ in index.trees_for(batch)
            for _, level in levels
            for split in level
        }
        assert (
            set(index.tests[list(splits), 0]).isdisjoint(constant_features)
            == expect_skipped
        )


def test_grid_explainer_bounds_memory_and_builds_each_lookup_table_once(monkeypatch):
    rng = random.Random(5)
    original_tabulate = GridExplainer._tabulate
    built_tables = []
    model = build_model(
        [
            node
            for tree_no in range(12)
            for node in build_full_tree(rng, tree_no, 10, 15)
        ],
        dict.fromkeys(range(15), 0.0),
    )
    batches = list(np.random.default_rng(5).random((3, 15, 20)))

    def spy_tabulate(explainer, run, grid):
        table = original_tabulate(explainer, run, grid)
        built_tables.append((run.start, table.nbytes))
        return table

    monkeypatch.setattr(GridExplainer, "_tabulate", spy_tabulate)
    explainer = GridExplainer(model.leaves)
    tracemalloc.start()
    contributions = explainer.explain_all(batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(built_tables) == len(dict(built_tables))
        and sum(dict(built_tables).values()) > 400 << 20
        and peak_bytes < 20 << 20
    )
    for batch, shap_values in zip(batches, contributions, strict=True):
        assert shap_values.sum(axis=0) + model.expected_value == pytest.approx(
            forest.Scorer(model.leaves)(batch), abs=1e-9
        )


def test_explanations_are_independent_of_records_per_pass(
    spark, worked_example, monkeypatch
):
    df = spark.range(35_000, numPartitions=1).selectExpr(
        "id", "id % 3 / 2 AS x", "id % 5 / 4 AS y", "0 AS unused"
    )
    single_pass_rows = to_tuples(scoring.explain(worked_example, df))
    monkeypatch.setattr(scoring, "RECORDS_PER_PASS", 15_000)
    assert to_tuples(scoring.explain(worked_example, df)) == single_pass_rows


def test_scores_shap_values_and_reason_codes_match_worked_example(
    spark, worked_example
):
    df = make_df(
        spark,
        "id int, x double, y int, unused double",
        [(1, None, 1, 5), (2, 0.5, 1, math.nan)],
    )
    assert worked_example.expected_value == pytest.approx(0.27)
    assert_same_rows(
        scoring.score(worked_example, df).select("id", "probability"),
        [(1, 0.9), (2, 0.1)],
    )
    contributions = [("x", 1.0, 0.3675), ("y", 1.0, 0.2625), ("unused", 5.0, 0.0)]
    assert_same_rows(
        scoring.tree_shap(worked_example, df.filter("id = 1"), []), contributions
    )
    labelled_model = replace(worked_example, display_labels={"x": "横"})
    assert to_tuples(
        scoring.reason_codes(labelled_model, df.filter("id = 2"), "id")
    ) == [
        (2, 1, "x", "横", "lowers", "-0.245"),
        (2, 2, "y", "y", "raises", "+0.075"),
        (2, 3, "unused", "unused", "lowers", "+0.000"),
    ]


def test_reason_codes_use_one_udf_pass_and_shuffle_only_to_deduplicate(spark, odd_dir):
    plan = get_executed_plan(jobs.reason_codes(spark, odd_dir))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("apply_model"),
        plan.count("Exchange"),
    ) == (1, 1, 1)


def test_what_if_scores_use_one_udf_pass(spark, odd_dir, no_automatic_broadcasts):
    plan = get_executed_plan(jobs.what_if_scores(spark, odd_dir))
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("apply_model"),
        plan.count("Exchange"),
    ) == (1, 1, 1)


def test_percentile_ranks_and_z_scores_broadcast_summary(
    spark, no_automatic_broadcasts
):
    counts_df = make_df(
        spark, "trait string, value double, frequency long", [("a", 1, 1), ("a", 3, 1)]
    )
    plan = get_executed_plan(
        distributions.percentile_ranks_and_z_scores(counts_df, counts_df, ["trait"])
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_measured_norms_avoid_ranking_and_joins(
    spark, odd_dir, no_automatic_broadcasts, monkeypatch
):
    monkeypatch.delattr(distributions, "running_totals")
    assert "Join" not in get_executed_plan(
        jobs.profile_vs_measured_norm(spark, odd_dir)
    )


def test_scoring_reads_published_warehouse_without_modifying_it(
    spark, odd_dir, tmp_path
):
    published = Warehouse(spark, f"{tmp_path}/warehouse")
    tables = {
        name: make_edge_case_tables()[name]
        for name in ("score_requests", "model_features", "forest_nodes")
    }
    data_dir = write_inputs(tmp_path / "in", tables)
    unenriched_df = jobs.score_from_warehouse(spark, data_dir, published.folder)
    assert to_tuples(
        unenriched_df.select("context_rate", "openness_gap").distinct()
    ) == [(None, None)]

    published.publish(
        lambda: warehouse.dim_context(spark, odd_dir), "dimensions", "dim_context"
    )
    published.publish(
        lambda: warehouse.dim_trait_norms(spark, odd_dir),
        "dimensions",
        "dim_trait_norms",
    )
    for name, column in (
        ("dim_context", "infidelity_filing_rate"),
        ("dim_trait_norms", "mean_score"),
    ):
        edit_table(
            published,
            "dimensions",
            name,
            lambda df, column=column: df.withColumn(column, lit(0.25)),
        )
    snapshot_before = snapshot(published.folder)
    scores_df = jobs.score_from_warehouse(spark, data_dir, published.folder)
    assessed_df = jobs.assess_requests(
        spark, data_dir, f"{tmp_path}/out", warehouse_dir=published.folder
    )
    assert scores_df.filter("request_id = 1").first().emotionality_gap == 2.75
    for result_df in (scores_df, assessed_df):
        assert_same_rows(
            result_df.select("context_rate").distinct(), [(0.25,), (None,)]
        )
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/out/profiles").select("norm").distinct()
    ) == [(0.25,)]
    assert snapshot(published.folder) == snapshot_before


def test_compare_releases_writes_band_changes_and_finds_none_for_same_model(
    spark, odd_dir, tmp_path
):
    changed_counts = []
    for new_model_dir in (None, odd_dir):
        transitions_df = evaluation.compare_releases(
            spark, odd_dir, odd_dir, new_model_dir, str(tmp_path)
        )
        changed_counts.append(
            sum(
                row.request_count
                for row in transitions_df.collect()
                if row.old_band != row.new_band
            )
        )
        assert (
            spark.read.parquet(f"{tmp_path}/moved_requests").count()
            == changed_counts[-1]
        )
    assert changed_counts[0] > 0 == changed_counts[1]


def test_check_same_scores_runs_both_models_in_one_udf_pass(
    spark, worked_example, monkeypatch
):
    input_df = make_df(
        spark, "x int, y double, unused double", [(None, 1, 1), (2, math.nan, None)]
    )
    plans = []
    original_count = type(input_df).count

    def spy_count(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_count(df)

    monkeypatch.setattr(type(input_df), "count", spy_count)
    check_same_scores(worked_example, replace(worked_example), input_df)
    assert "".join(plans).count("apply_model(") == 1


def test_new_release_replaces_model_unless_validation_fails(
    spark, worked_example, tmp_path
):
    model_dir = str(tmp_path)
    new_model = replace(
        worked_example, fill_values={"x": 0.1 + 0.2, "y": 9.0, "unused": 0.0}
    )
    df = make_df(spark, "x double, y double, unused double", [(None, 1, 1)])
    save_model(spark, replace(worked_example, display_labels={"y": "縦"}), model_dir)
    with pytest.raises(ValueError, match="scores 1 rows differently"):
        save_model(
            spark,
            new_model,
            model_dir,
            check=lambda loaded: check_same_scores(worked_example, loaded, df),
        )
    loaded = load_model(spark, model_dir)
    assert (loaded.features, loaded.display_labels) == (
        ["x", "y", "unused"],
        {"y": "縦"},
    )
    assert_same_rows(loaded.nodes, worked_example.nodes)
    save_model(spark, new_model, model_dir)
    assert load_model(spark, model_dir).fill_values == new_model.fill_values


def test_missing_and_oversized_models_raise_errors(
    spark, odd_dir, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError, match="Train a model first"):
        jobs.assess_requests(spark, odd_dir, model_dir=str(tmp_path))
    monkeypatch.setitem(bundle.MAX_ROWS, "forest_nodes", 10)
    with pytest.raises(ValueError, match="between 1 and 10 rows"):
        load_model(spark, odd_dir)


def test_features_keep_list_order_and_are_imputed_from_labelled_rows(spark):
    rows = [(True, x, True) for x in (1, 2, 4, 10)] + [
        (None, None, False),
        (False, 99, None),
    ]
    prepared_df = prepare_features(
        make_df(spark, "flag boolean, x int, y boolean", rows),
        ["x", "absent", "flag"],
        "y",
    )
    imputed_df, medians = impute_median(prepared_df, ["x", "flag"])
    assert list(medians.items()) == [("x", 3.0), ("flag", 1.0)]
    assert to_tuples(imputed_df.filter("label = 0")) == [(0, 3.0, 1.0)]


def test_encode_defaults_missing_columns_to_zero_and_imputes_nulls(spark):
    requests_df = make_df(spark, "request_id long, age int", [(1, None)])
    assert to_tuples(encode(requests_df, {"education_years": 13.0, "age": 36.0})) == [
        (1, 0.0, 36.0, 1)
    ]


def test_norms_table_overrides_defaults_where_populated(spark):
    norms_df = make_df(
        spark,
        "trait_name string, mean_score double",
        [("neuroticism", 2.9), ("openness", None)],
    )
    profile_df = compare_traits_to_norms(
        make_df(spark, "id int, openness double", [(1, 3.5)]), "id", norms_df
    )
    assert {
        (1, "emotionality", 2, 3.0, 2.9, True),
        (1, "openness", 6, 3.5, 3.4, True),
    } < set(to_tuples(profile_df))


def test_each_request_is_accepted_or_rejected_exactly_once_after_rerun(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        errors_df = jobs.validate_requests(spark, odd_dir, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "rejected")
    )
    assert_same_rows(
        rejected_df.select("request_id"), errors_df.select("request_id").distinct()
    )
    all_ids = {
        (row["request_id"],) for row in make_edge_case_tables()["score_requests"]
    }
    assert_same_rows(
        accepted_df.select("request_id").union(rejected_df.select("request_id")),
        list(all_ids),
    )
    assert accepted_df.count() >= 3


def test_assessment_overwrites_outputs_and_tolerates_missing_context(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    first_run_rows = to_tuples(jobs.assess_requests(spark, odd_dir, output_dir))
    tables = {
        name: rows
        for name, rows in make_edge_case_tables().items()
        if name != "court_stats"
    }
    rerun_df = jobs.assess_requests(
        spark, write_inputs(tmp_path / "in", tables), output_dir
    )
    assert_same_rows(rerun_df, [(*row[:-1], None) for row in first_run_rows])
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/contributions"),
        odd_dir,
        sql.TOP_CONTRIBUTIONS,
    )
    assert_matches_sql(
        spark.read.parquet(f"{output_dir}/profiles"), odd_dir, sql.PROFILE_VS_NORM
    )

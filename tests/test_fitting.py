"""Tests for histogram-based tree training against naive row-by-row reference computations."""

import math
from itertools import product

import numpy as np
import pytest

from tallygrove.model import binning, fitting
from tallygrove.model.fitting import ForestSettings, train_forest
from tallygrove.model.histograms import (
    Block,
    BootstrapSampler,
    find_best_splits,
    frontier_nodes,
)
from tallygrove.plans.training.forests import TrainingSet
from tests.support import make_df


def test_best_splits_match_exhaustive_search_at_every_depth():
    rng = np.random.default_rng(1)
    bins = 6
    weights = np.array([0.7, 1.9])
    values = rng.integers(0, bins, (1501, 5))
    labels = rng.integers(0, 2, 1501)
    block = Block(
        (2 * values + labels[:, None]).astype(np.uint8), np.ones(1501, int), bins
    )
    draws = block.draws(rng)
    splits = np.array([-1])
    row_nodes = np.ones(1501, int)

    def impurity(mask):
        negative, positive = np.bincount(labels[mask], draws[mask], 2) * weights
        return 2 * negative * positive / (negative + positive)

    for depth in range(10):
        nodes = frontier_nodes(splits)
        assert len(nodes) and set(nodes) == set(row_nodes[row_nodes >= 2**depth])
        candidate_features = rng.random((5, len(nodes))).argsort(axis=0)[:2]
        best_splits = find_best_splits(
            block.histogram(draws, splits, candidate_features).reshape(2, -1, bins, 2),
            candidate_features,
            weights,
            5,
        )
        splits = np.concatenate([splits, np.full(2**depth, -1)])
        for node, features, split, left, right in zip(
            nodes, candidate_features.T, *best_splits, strict=True
        ):
            node_mask, gains = row_nodes == node, {-1: 0}
            for feature, split_bin in product(features, range(bins)):
                child_masks = node_mask & (
                    values[:, feature] <= split_bin
                ), node_mask & (values[:, feature] > split_bin)
                if min(draws[mask].sum() for mask in child_masks) >= 5:
                    gains[feature * bins + split_bin] = impurity(node_mask) - sum(
                        map(impurity, child_masks)
                    )
            assert gains[split] == pytest.approx(max(gains.values()), abs=1e-9)
            if split >= 0:
                splits[node], row_nodes[node_mask] = split, 2 * node + (
                    values[node_mask, split // bins] > split % bins
                )
                for child, class_counts in ((2 * node, left), (2 * node + 1, right)):
                    assert np.array_equal(
                        class_counts, np.bincount(labels, draws * (row_nodes == child))
                    )


@pytest.mark.parametrize("rows", [1, 2, 50])
def test_rows_in_same_cell_are_sampled_independently(rows):
    draws = Block(np.zeros((100_000, 1), np.uint8), np.full(100_000, rows), 1).draws(
        np.random.default_rng(2)
    )
    assert (draws.mean(), draws.var()) == pytest.approx((rows, rows), rel=0.03)
    assert (draws == 0).mean() == pytest.approx(math.exp(-rows), abs=0.01)


def test_training_uses_all_rows_regardless_of_block_partitioning(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("id", "id % 20 AS x", "INT(x >= 15) AS label")
    settings = ForestSettings(trees=3, max_depth=2)
    monkeypatch.setattr(binning, "CELLS_PER_BLOCK", 4)
    model = train_forest(df, {"x": 0.0}, "id", settings)
    roots = model.nodes.to_pandas().query("node_no == 0")
    assert len(model.nodes) == 9 and list(roots.threshold) == [14.5] * 3
    assert roots[["weight_neg", "weight_pos"]].to_numpy() == pytest.approx(
        20_000, rel=0.04
    )
    monkeypatch.setattr(fitting, "ROWS_PER_PARTITION", 4)
    assert train_forest(df, {"x": 0.0}, "id", settings).nodes.equals(model.nodes)


def test_thresholds_separate_rare_values_infinities_and_fill_value(spark):
    rows = [
        (float(x), [None, math.nan, -math.inf, 1.0, math.inf][x % 5], None)
        for x in range(100)
    ]
    df = make_df(spark, "many double, few double, none double", rows)
    thresholds = binning.candidate_thresholds(
        df, {"many": 60.0, "few": 3.0, "none": 1.0}, 6
    )
    assert [bin_edges.tolist() for bin_edges in thresholds] == [
        [24.5, 49.5, 59.5, 60.5, 74.5],
        [-math.inf, 2.0, 3.0],
        [],
    ]


def test_cached_draws_reproduce_sample_without_resampling_shared_cells():
    class NoPoisson(np.random.Generator):
        poisson = None

    counts = np.array([1] * 500_000 + [2, 3, 40, 70_000])
    rng = np.random.default_rng(3)
    sampler = BootstrapSampler(counts[::-1])
    random_ints = rng.bit_generator.random_raw(125_001).view(np.uint16)[:500_000]
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    expected = np.concatenate(
        [
            poisson_cdf.searchsorted((random_ints + 0.5) / 2**16),
            rng.poisson(counts[-4:]),
        ]
    )
    cached_draws = sampler.shared_draws(np.random.default_rng(3))
    assert np.array_equal(
        sampler.draws(NoPoisson(np.random.PCG64(3)), cached_draws), expected
    )
    assert np.array_equal(sampler.draws(np.random.default_rng(3)), expected)


def test_large_fit_uses_full_task_waves_and_concurrent_tree_groups(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_cells in (cores * 375_000, cores * 1_900_000):
        partitions = fitting._num_partitions(spark, num_cells)
        assert (
            partitions % cores == 0
            and num_cells / partitions <= fitting.MAX_ROWS_PER_PARTITION
        )
        assert fitting._max_concurrent_tree_groups(spark, num_cells) > 1


def test_training_scan_prunes_columns_and_pushes_down_source_filter(spark, capsys):
    mart_df = make_df(
        spark,
        "data_source string, had_affair boolean, age int",
        [("a", True, 30), ("b", False, None)],
    )
    labels_df = TrainingSet(mart_df).rows.where("data_source = 'a'").select("label")
    labels_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<data_source:string,label:int>" in plan
        and "EqualTo(data_source,a)" in plan
    )
    assert [row.label for row in labels_df.collect()] == [1]


def make_pooled_binned_data(rng, num_rows, bins):
    """Generate binned features and labels for three sources that each populate two of six features; missing values use bin 3."""
    is_present = np.arange(6) // 2 == rng.integers(0, 3, (num_rows, 1))
    return np.where(is_present, rng.integers(0, bins, (num_rows, 6)), 3), rng.integers(
        0, 2, num_rows
    )


@pytest.mark.parametrize("bins", [32, 200])
def test_pooled_histograms_match_row_counts_and_preserve_per_segment_draws(bins):
    rng = np.random.default_rng(4)
    num_rows = 45_001
    offsets = [0, 7, 20_000]
    (values, labels), counts = make_pooled_binned_data(rng, num_rows, bins), rng.choice(
        [1, 1, 1, 2, 400], num_rows
    )
    block = Block(
        (2 * values + labels[:, None]).astype(np.min_scalar_type(2 * bins - 1)),
        counts,
        bins,
        offsets,
    )
    draws = block.draws(*map(np.random.default_rng, range(3)))
    segment_draws = [
        BootstrapSampler(segment).draws(np.random.default_rng(seed))
        for seed, segment in enumerate(np.split(counts, offsets[1:]))
    ]
    assert len(block.strata) == 3 and np.array_equal(
        draws, np.concatenate(segment_draws)
    )

    order = np.lexsort([counts, np.searchsorted(offsets, np.arange(num_rows), "right")])
    values = values[order]
    labels = labels[order]
    splits = np.array([-1])
    row_nodes = np.ones(num_rows, int)
    for depth in range(13):
        nodes = frontier_nodes(splits)
        rows = np.flatnonzero(np.isin(row_nodes, nodes))
        candidate_features = rng.random((6, len(nodes))).argsort(axis=0)[:2]
        node_indices = nodes.searchsorted(row_nodes[rows])
        expected = np.zeros((*candidate_features.shape, bins, 2))
        for histogram, features in zip(expected, candidate_features, strict=True):
            np.add.at(
                histogram,
                (node_indices, values[rows, features[node_indices]], labels[rows]),
                draws[rows],
            )
        assert len(rows) and np.array_equal(
            block.histogram(draws, splits, candidate_features), expected.ravel()
        )
        splits = np.concatenate([splits, np.full(2**depth, -1)])
        splits[nodes] = np.where(nodes % 11, rng.integers(0, 6 * bins, len(nodes)), -1)
        feature, split_bin = np.divmod(splits[row_nodes], bins)
        row_nodes = 2 * row_nodes + (values[np.arange(num_rows), feature] > split_bin)


def test_histogram_skips_per_cell_counting_for_sources_missing_a_feature(monkeypatch):
    (values, labels), original_bincount, input_sizes = (
        make_pooled_binned_data(np.random.default_rng(5), 60_000, 32),
        np.bincount,
        [],
    )
    block = Block(
        (2 * values + labels[:, None]).astype(np.uint8), np.ones(60_000, int), 32
    )

    def spy_bincount(codes, *args):
        input_sizes.append(len(codes))
        return original_bincount(codes, *args)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    histogram = block.histogram(
        np.ones(60_000, np.uint8), np.array([-1]), np.array([[0], [2], [4]])
    )
    assert (histogram.sum(), sum(input_sizes)) == (3 * 60_000, 60_000)


def test_medians_and_thresholds_reuse_the_same_value_counts(spark, monkeypatch):
    columns = [
        "STRING(id) AS infidelity_key",
        "id % 7 < 2 AS had_affair",
        "nullif(id % 70, 3) AS age",
    ]
    training_set = TrainingSet(
        spark.range(700).selectExpr(*columns), ForestSettings(trees=2, max_depth=2)
    )
    expected = train_forest(
        training_set.rows, {"age": 35.0}, "infidelity_key", training_set.settings
    )
    monkeypatch.delattr("tallygrove.model.binning.frequencies")
    monkeypatch.delattr("tallygrove.model.features.frequencies", raising=False)
    model = training_set.fit()
    assert model.fill_values == expected.fill_values and model.nodes.equals(
        expected.nodes
    )


@pytest.mark.parametrize("largest, width", [(255, 1), (256, 2), (2**32, 8)])
def test_block_stores_counts_in_smallest_lossless_dtype(spark, largest, width):
    cells_df = make_df(spark, "cell binary, count long", [(b"b", largest), (b"a", 1)])
    (block,) = binning.pack_blocks(cells_df, 2, 1).collect()
    assert len(block.counts) == 2 * width and np.frombuffer(
        block.counts, block.count_type
    ).tolist() == [1, largest]

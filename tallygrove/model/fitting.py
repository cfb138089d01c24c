"""Level-wise training of the class-balanced random forest.

Spark aggregates the rows into cells, one per combination of label and feature bins. At each level,
tasks build partial histograms of every tree's bootstrap sample by node and bin, a shuffle sums them
per tree, and only the selected splits are collected to the driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallygrove.model.binning import (
    max_bin_count,
    candidate_thresholds,
    code_dtype,
    count_cells,
    pack_blocks,
)
from tallygrove.model.bundle import MAX_ROWS, Model
from tallygrove.model.histograms import (
    Block,
    BootstrapSampler,
    find_best_splits,
    frontier_nodes,
)
from tallygrove.operators.weighting import class_sizes, class_weights
from tallygrove.session import run_concurrently
from tallygrove.sources.schemas import DOUBLE, LONG, build_schema
from tallygrove.sources.storage import cached, materialize

# Trees are independent, so they are trained in concurrent groups to hide the idle time between levels.
TREES_PER_GROVE = 50
# Every task emits statistics for every frontier node, so shuffle overhead would dominate on small partitions.
ROWS_PER_PARTITION = 250_000
# Once there is one partition per core, partitions grow to this size before more are added.
MAX_ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 2
TASKS_PER_CORE = 4
# Tasks process this many stored blocks together to amortize the per-node call overhead of building histograms.
BLOCKS_AT_ONCE = 24

SPLITS = build_schema(
    tree=LONG,
    node=LONG,
    test=LONG,
    left_neg=DOUBLE,
    left_pos=DOUBLE,
    right_neg=DOUBLE,
    right_pos=DOUBLE,
)
NODES = pa.schema(
    {
        **dict.fromkeys(["tree_no", "node_no", "feature_no"], pa.int32()),
        "threshold": pa.float64(),
        **dict.fromkeys(["left_no", "right_no"], pa.int32()),
        **dict.fromkeys(["weight_neg", "weight_pos"], pa.float64()),
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. A split needs 2 * `min_leaf_rows` rows and considers floor(sqrt(n)) of n features."""

    trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 5
    max_bins: int = 32
    seed: int = 42

    def __post_init__(self):
        if self.trees * 2 ** (self.max_depth + 1) > MAX_ROWS["forest_nodes"]:
            raise ValueError(
                f"Such a forest could have more than {MAX_ROWS['forest_nodes']} nodes"
            )


DEFAULT_SETTINGS = ForestSettings()


def train_forest(
    df: DataFrame,
    fill_values: Mapping[str, float | None],
    id_col: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    counts: DataFrame | None = None,
) -> Model:
    """Train a forest on all rows of `df`, which must have `id_col`, a 0/1 `label` and the features in `fill_values`.

    Rows are partitioned and sorted by content, so the same rows and seed give the same bootstrap
    samples on any cluster, even after task retries. `df` is scanned three times, or twice if its
    features' `frequencies` are passed as `counts`.
    """
    empty_features = [
        feature for feature, value in fill_values.items() if value is None
    ]
    if empty_features:
        raise ValueError(
            f"Cannot fit a forest: no labelled row has a value for {', '.join(empty_features)}"
        )
    spark = df.sparkSession
    train_df = df.select(id_col, "label", *fill_values)
    class_counts = class_sizes(train_df, "label")
    if not any(class_counts):
        raise ValueError("Cannot fit a forest without labelled rows")

    thresholds = candidate_thresholds(train_df, fill_values, settings.max_bins, counts)
    with cached(count_cells(train_df, fill_values, thresholds)) as cells_df:
        cell_count = cells_df.count()
        blocks_df = materialize(
            pack_blocks(cells_df, cell_count, _num_partitions(spark, cell_count))
        )

    def train_tree_group(first_tree: int) -> pa.Table:
        trees = range(first_tree, min(first_tree + TREES_PER_GROVE, settings.trees))
        return _grow_trees(
            blocks_df,
            trees,
            thresholds,
            np.array(class_weights(class_counts)),
            settings,
        )

    group_starts = range(0, settings.trees, TREES_PER_GROVE)
    node_tables = run_concurrently(
        spark,
        train_tree_group,
        group_starts,
        _max_concurrent_tree_groups(spark, cell_count),
    )
    return Model(dict(fill_values), pa.concat_tables(node_tables))


def max_concurrent_fits(
    spark: SparkSession, rows: int, settings: ForestSettings
) -> int:
    """Return how many forests to train concurrently to keep all cores busy at this row count."""
    return math.ceil(
        _max_concurrent_tree_groups(spark, rows)
        / math.ceil(settings.trees / TREES_PER_GROVE)
    )


def _max_concurrent_tree_groups(spark: SparkSession, rows: int) -> int:
    """Return how many tree groups to train concurrently.

    Each running group holds its own copy of the data, so groups run serially when the data fills the cluster.
    """
    return max(
        1,
        TASKS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // _num_partitions(spark, rows),
    )


def _num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count. Above one per core, use a multiple of the cores to avoid a partial task wave."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / (cores * MAX_ROWS_PER_PARTITION))
    return max(MIN_PARTITIONS, min(math.ceil(rows / ROWS_PER_PARTITION), waves * cores))


def _derive_seed(settings: ForestSettings) -> int:
    return random.Random(settings.seed).getrandbits(32)


def _with_bootstrap_counts(blocks_df: DataFrame, trees: range, seed: int) -> DataFrame:
    """Add `shared`, the per-tree bootstrap counts of multi-row cells, which are too slow to resample at every level."""

    def sample_partition(batches):
        for row in _iter_rows(batches):
            sampler = BootstrapSampler(np.frombuffer(row["counts"], row["count_type"]))
            counts = np.array(
                [
                    sampler.shared_draws(_bootstrap_rng(seed, tree, row["block"]))
                    for tree in trees
                ]
            )
            yield pa.RecordBatch.from_pylist(
                [row | {"shared": counts.tobytes(), "shared_type": counts.dtype.str}]
            )

    schema = "block long, cells binary, counts binary, count_type string, shared binary, shared_type string"
    return blocks_df.mapInArrow(sample_partition, schema)


def _bootstrap_rng(seed: int, tree: int, block: int) -> np.random.Generator:
    return np.random.default_rng([seed, tree, 1, block])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dicts, copying them out of the batch one at a time because they are large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _concat_blocks(rows: Sequence[dict], thresholds: Sequence[np.ndarray]) -> Block:
    """Deserialize stored blocks and concatenate them into one multi-part `Block`."""
    codes = np.frombuffer(
        b"".join(row["cells"] for row in rows), code_dtype(thresholds)
    ).reshape(-1, len(thresholds))
    counts = [np.frombuffer(row["counts"], row["count_type"]) for row in rows]
    return Block(
        codes,
        np.concatenate(counts),
        max_bin_count(thresholds),
        np.cumsum([0, *map(len, counts[:-1])]),
    )


def _grow_trees(
    blocks_df: DataFrame,
    trees: range,
    thresholds: Sequence[np.ndarray],
    weights: np.ndarray,
    settings: ForestSettings,
) -> pa.Table:
    """Grow a group of trees with one Spark job per level and return their node table."""
    capacity = 2 ** (settings.max_depth + 1)
    splits = {tree: np.full(capacity, -1, np.int32) for tree in trees}
    counts = {tree: np.zeros((capacity, 2)) for tree in trees}
    blocks_df, active_trees = (
        materialize(_with_bootstrap_counts(blocks_df, trees, _derive_seed(settings))),
        trees,
    )
    for depth in range(max(settings.max_depth, 1)):
        prior_splits = {tree: splits[tree][: 2**depth] for tree in active_trees}
        level_splits = _find_level_splits(
            blocks_df, trees, prior_splits, thresholds, weights, settings
        ).toArrow()
        active_trees = set()
        for tree, node, split, *child_counts in zip(
            *(column.to_numpy().tolist() for column in level_splits.columns),
            strict=True,
        ):
            counts[tree][node] = (
                child_counts[0] + child_counts[2],
                child_counts[1] + child_counts[3],
            )
            if split >= 0 and depth < settings.max_depth:
                (
                    splits[tree][node],
                    counts[tree][2 * node],
                    counts[tree][2 * node + 1],
                ) = (split, child_counts[:2], child_counts[2:])
                active_trees.add(tree)
        if not active_trees:
            break
    return pa.concat_tables(
        _build_node_table(tree, splits[tree], counts[tree] * weights, thresholds)
        for tree in trees
    )


def _find_level_splits(
    blocks_df: DataFrame,
    trees: range,
    splits: Mapping[int, np.ndarray],
    thresholds: Sequence[np.ndarray],
    weights: np.ndarray,
    settings: ForestSettings,
) -> DataFrame:
    """Find the best split for each frontier node below the existing `splits`.

    Each result row has the `tree`, the `node`, the encoded split (`test`) and both children's per-class sample counts.
    """
    feature_count = len(thresholds)
    bin_count = max_bin_count(thresholds)
    seed = _derive_seed(settings)
    min_leaf_rows = settings.min_leaf_rows

    def sample_features(tree: int) -> np.ndarray:
        sort_keys = np.random.default_rng([seed, tree, 0, len(splits[tree])]).random(
            (feature_count, len(frontier_nodes(splits[tree])))
        )
        return sort_keys.argsort(axis=0)[: math.isqrt(feature_count)]

    def build_histograms(batches):
        totals = {}
        candidate_features = {tree: sample_features(tree) for tree in splits}
        row_iter = _iter_rows(batches)
        while rows := list(islice(row_iter, BLOCKS_AT_ONCE)):
            block = _concat_blocks(rows, thresholds)
            multi_row_counts = [
                np.frombuffer(row["shared"], row["shared_type"]).reshape(len(trees), -1)
                for row in rows
            ]
            for tree in splits:
                rngs = [_bootstrap_rng(seed, tree, row["block"]) for row in rows]
                sample_counts = block.draws(
                    *rngs,
                    shared=[counts[trees.index(tree)] for counts in multi_row_counts],
                )
                histogram = block.histogram(
                    sample_counts, splits[tree], candidate_features[tree]
                )
                if tree in totals:
                    totals[tree] += histogram
                else:
                    totals[tree] = histogram
        for tree, total in totals.items():
            indices = np.flatnonzero(total > 0).astype(np.int32)
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "slots": [indices.tobytes()],
                    "draws": [total.take(indices).tobytes()],
                }
            )

    def select_splits(batches):
        totals = {}
        for row in _iter_rows(batches):
            if row["tree"] not in totals:
                totals[row["tree"]] = np.zeros(
                    (*sample_features(row["tree"]).shape, bin_count, 2)
                )
            indices = np.frombuffer(row["slots"], np.int32)
            sample_counts = np.frombuffer(row["draws"])
            np.add.at(totals[row["tree"]].reshape(-1), indices, sample_counts)
        level_splits = []
        for tree, total in totals.items():
            best, left, right = find_best_splits(
                total, sample_features(tree), weights, min_leaf_rows
            )
            level_splits.append(
                [
                    np.full_like(best, tree),
                    frontier_nodes(splits[tree]),
                    best,
                    *left.T,
                    *right.T,
                ]
            )
        if level_splits:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*level_splits, strict=True))), SPLITS.names
            )

    histograms_df = blocks_df.mapInArrow(
        build_histograms, "tree long, slots binary, draws binary"
    )
    return histograms_df.repartition("tree").mapInArrow(select_splits, SPLITS)


def _build_node_table(
    tree: int, splits: np.ndarray, weights: np.ndarray, thresholds: Sequence[np.ndarray]
) -> pa.Table:
    """Build a tree's node table, pruning sibling leaves that predict the same class.

    Each internal node's weights are the exact sums of its children's weights.
    """
    splits, weights = splits.copy(), weights.copy()
    for depth in reversed(range(len(splits).bit_length() - 2)):
        parents = 2**depth + np.flatnonzero(splits[2**depth : 2 ** (depth + 1)] >= 0)
        left, right = 2 * parents, 2 * parents + 1
        weights[parents] = weights[left] + weights[right]
        same_class = weights[left].argmax(axis=1) == weights[right].argmax(axis=1)
        splits[parents[same_class & (splits[left] < 0) & (splits[right] < 0)]] = -1
    nodes = np.concatenate(
        [[1], np.flatnonzero(splits[np.arange(len(splits)) // 2] >= 0)]
    )
    is_internal, (feature, split_bin) = splits[nodes] >= 0, np.divmod(
        splits[nodes], max_bin_count(thresholds)
    )
    threshold = [
        thresholds[feature_no][bin_no] if feature_no >= 0 else 0.0
        for feature_no, bin_no in zip(feature, split_bin, strict=True)
    ]
    children = (
        np.where(is_internal, nodes.searchsorted(2 * nodes + side), -1)
        for side in (0, 1)
    )
    columns = [
        np.full_like(nodes, tree),
        np.arange(len(nodes)),
        feature,
        threshold,
        *children,
        *weights[nodes].T,
    ]
    return pa.table(columns, NODES.names).cast(NODES)

"""Leaf-based forest representation for batch scoring on executors.

A batch is a matrix with one row per feature and one column per record. Every record goes through
the same operations in the same order, so identical records get bitwise identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CACHE_BYTES = 2**20
LEAVES_PER_INDEX = 4096
# Memory limits for a path index, which holds one value per possible path and one bit per record and distinct split.
MAX_PATHS = 2**20
MAX_TESTS = 2**13
# Spark's 10,000-record batches are too small to amortize the per-tree call overhead of a path index.
RECORDS_PER_DESCENT = 40_000
# Maximum number of pruned forests cached by a path index. Once it is reached, cache misses use the full trees.
MAX_SHORTENED = 16


def sort_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])


def child_row_indices(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each internal node's left and right child. `nodes` must be in `sort_nodes` order."""
    tree_offset = nodes["tree_no"].to_numpy().astype(np.int64) << 32
    keys, left, right = (
        tree_offset + nodes[name].to_numpy()
        for name in ("node_no", "left_no", "right_no")
    )
    return keys.searchsorted(left), keys.searchsorted(right)


def gini_importances(nodes: pa.Table, feature_count: int) -> np.ndarray:
    """Return each feature's impurity decrease, normalized per tree and averaged over trees with nonzero gain."""
    feature, negative, positive = (
        nodes[name].to_numpy() for name in ("feature_no", "weight_neg", "weight_pos")
    )
    (left, right), is_internal = child_row_indices(nodes), feature >= 0
    impurity = 2 * negative * positive / (negative + positive)
    gain = (impurity - impurity[left] - impurity[right])[is_internal].clip(0)
    tree = np.unique(nodes["tree_no"].to_numpy()[is_internal], return_inverse=True)[1]
    normalized_gain = np.divide(
        gain, np.bincount(tree, gain)[tree], out=np.zeros_like(gain), where=gain > 0
    )
    return np.bincount(feature[is_internal], normalized_gain, feature_count) / (
        normalized_gain.sum() or 1.0
    )


@dataclass(frozen=True)
class Leaves:
    """The forest's leaves, ordered by tree and then from left to right.

    For each leaf and feature, `low` and `high` are the inclusive bounds of the values that reach the
    leaf, and `share` is the fraction of training weight that follows its path at that feature's splits.
    `value` is the leaf's positive-class probability.
    """

    tree_count: int
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    nodes: pa.Table
    depth: int

    @classmethod
    def of(cls, nodes: pa.Table, feature_count: int) -> Leaves:
        """Extract the leaves by traversing all trees level by level. `nodes` must be in `sort_nodes` order."""
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        left, right = child_row_indices(nodes)
        cover = columns["weight_neg"] + columns["weight_pos"]

        node = np.flatnonzero(columns["node_no"] == 0)
        tree_count, depth = len(node), 0
        low, high, cover_fraction = (
            np.full((len(node), feature_count), initial)
            for initial in (-np.inf, np.inf, 1.0)
        )
        while (is_internal := columns["feature_no"][node] >= 0).any():
            if len(node) > len(nodes):
                raise ValueError("The forest's nodes do not form trees")
            parent, depth = node[is_internal], depth + 1
            feature = columns["feature_no"][parent]
            threshold = columns["threshold"][parent]
            left_idx = np.flatnonzero(is_internal) + np.arange(len(parent))
            node, low, high, cover_fraction = (
                a.repeat(1 + is_internal, axis=0)
                for a in (node, low, high, cover_fraction)
            )
            node[left_idx], node[left_idx + 1] = left[parent], right[parent]
            high[left_idx, feature] = np.minimum(high[left_idx, feature], threshold)
            low[left_idx + 1, feature] = np.maximum(
                low[left_idx + 1, feature], np.nextafter(threshold, np.inf)
            )
            for child_idx in (left_idx, left_idx + 1):
                cover_fraction[child_idx, feature] *= (
                    cover[node[child_idx]] / cover[parent]
                )
        return cls(
            tree_count,
            columns["weight_pos"][node] / cover[node],
            low,
            high,
            cover_fraction,
            nodes,
            depth,
        )

    @property
    def tested(self) -> np.ndarray:
        """Boolean mask of the features that each leaf's path splits on."""
        return (self.low > -np.inf) | (self.high < np.inf)

    @property
    def expected_value(self) -> float:
        """The prediction when no feature is known: the mean leaf value, weighted by training weight."""
        return float((self.value * self.share.prod(axis=1)).sum() / self.tree_count)


class Scorer:
    """Scores each record by averaging the positive-class probability of the leaf it reaches in each tree."""

    def __init__(self, leaves: Leaves):
        self.tree_count = leaves.tree_count
        if (
            len(leaves.value) > LEAVES_PER_INDEX
            and leaves.tree_count * 2**leaves.depth <= MAX_PATHS
        ):
            self.indexes = [_PathIndex(leaves.nodes)]
            if len(self.indexes[0].tests) <= MAX_TESTS:
                return
        chunks = [
            slice(start, start + LEAVES_PER_INDEX)
            for start in range(0, len(leaves.value), LEAVES_PER_INDEX)
        ]
        self.indexes = [
            _LeafIndex(leaves.value[chunk], leaves.low[chunk], leaves.high[chunk])
            for chunk in chunks
        ]

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return sum(index.total(batch) for index in self.indexes) / self.tree_count

    @property
    def records_at_once(self) -> int:
        """The minimum batch size for full scoring throughput."""
        return RECORDS_PER_DESCENT if isinstance(self.indexes[0], _PathIndex) else 0

    def score_each(self, batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the scores for each batch, coalescing batches when that is faster."""
        return map_coalesced_batches(self, batches, self.records_at_once)


def map_coalesced_batches(
    func: Callable[[np.ndarray], np.ndarray],
    batches: Iterable[np.ndarray],
    records: int,
) -> Iterator[np.ndarray]:
    """Apply `func` to coalesced batches and yield its per-record results for each input batch.

    Batches are buffered until they hold at least `records` records or the input ends.
    """
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        end_offsets = [first_batch.shape[1]]
        while end_offsets[-1] < records and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            end_offsets.append(end_offsets[-1] + batch.shape[1])
        yield from np.split(func(np.hstack(buffered)), end_offsets[:-1])


class _PathIndex:
    """Traverses each tree with bitsets of records and looks up each record's leaf value by its decision path.

    Each node costs one bit per record, so this is much faster than `_LeafIndex` for forests with many leaves.
    """

    def __init__(self, nodes: pa.Table):
        columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
        self.feature = columns["feature_no"]
        self.threshold = columns["threshold"]
        self.children = child_row_indices(nodes)
        self.shares = columns["weight_pos"] / (
            columns["weight_neg"] + columns["weight_pos"]
        )
        self.roots = np.flatnonzero(columns["node_no"] == 0)
        splits = np.column_stack(
            [self.feature.clip(0), np.where(self.feature >= 0, self.threshold, 0)]
        )
        self.tests, self.test_of = np.unique(splits, axis=0, return_inverse=True)
        self.trees = self._lay_out(np.arange(len(nodes)))
        self.shortened = {}

    def _lay_out(self, node_map: np.ndarray) -> list[tuple[list, np.ndarray]]:
        """Build each tree's per-level splits and per-path values, replacing node i with `node_map[i]`."""
        (left, right), trees = (node_map[child] for child in self.children), []
        for root in node_map[self.roots]:
            node = np.array([root])
            path = np.array([0])
            values = self.shares[[root]]
            levels = []
            while len(internal_idx := np.flatnonzero(self.feature[node] >= 0)):
                node = node[internal_idx]
                path = path[internal_idx]
                levels.append((internal_idx, self.test_of[node]))
                node = np.concatenate([left[node], right[node]])
                path = np.concatenate([2 * path, 2 * path + 1])
                values = values.repeat(2)
                values[path] = self.shares[node]
            trees.append((levels, values))
        return trees

    def trees_for(self, batch: np.ndarray) -> list[tuple[list, np.ndarray]]:
        """Return the trees, pruning splits on features that are constant in a large batch, such as fully imputed ones."""
        if batch.shape[1] < RECORDS_PER_DESCENT:
            return self.trees
        constants = np.where(
            batch.min(axis=1) == batch.max(axis=1), batch[:, 0], np.nan
        )
        cache_key = constants.tobytes()
        if (
            cache_key not in self.shortened
            and len(self.shortened) < MAX_SHORTENED
            and not np.isnan(constants).all()
        ):
            value, (left, right) = (
                np.where(self.feature >= 0, constants[self.feature], np.nan),
                self.children,
            )
            node_map = np.where(
                np.isnan(value),
                np.arange(len(value)),
                np.where(value > self.threshold, right, left),
            )
            while (node_map != node_map[node_map]).any():
                node_map = node_map[node_map]
            self.shortened[cache_key] = self._lay_out(node_map)
        return self.shortened.get(cache_key, self.trees)

    def total(self, batch: np.ndarray) -> np.ndarray:
        trees = self.trees_for(batch)
        split_masks = np.array(
            [
                np.packbits(batch[int(feature)] > threshold)
                for feature, threshold in self.tests
            ]
        )
        batch_size = batch.shape[1]
        max_width = max(
            [
                1,
                *(
                    len(internal_idx)
                    for levels, _ in trees
                    for internal_idx, _ in levels
                ),
            ]
        )
        totals = np.zeros(batch_size)
        leaf_values = np.empty(batch_size)
        paths = np.empty(batch_size, np.intp)
        parents, children = np.split(
            np.empty((3 * max_width, split_masks.shape[1]), np.uint8), [max_width]
        )
        for levels, values in trees:
            children[0], path_bits = 255, []
            for internal_idx, split_idx in levels:
                # All indices are in bounds; mode="wrap" lets NumPy write to `out` without buffering.
                node_masks = children.take(
                    internal_idx, axis=0, out=parents[: len(internal_idx)], mode="wrap"
                )
                right_masks = split_masks.take(
                    split_idx,
                    axis=0,
                    out=children[len(internal_idx) : 2 * len(internal_idx)],
                    mode="wrap",
                )
                right_masks &= node_masks
                np.bitwise_xor(
                    node_masks, right_masks, out=children[: len(internal_idx)]
                )
                path_bits.append(np.bitwise_or.reduce(right_masks))
            paths[:] = decode_bitsets(path_bits, batch_size)
            totals += values.take(paths, out=leaf_values, mode="wrap")
        return totals


def decode_bitsets(digits: list[np.ndarray], count: int) -> np.ndarray:
    """Decode `count` integers from one bitset per binary digit, most significant first. Works in uint8 for speed."""
    low_byte = np.zeros(count, np.uint8)
    for bitset in digits[-8:]:
        low_byte += low_byte
        low_byte += np.unpackbits(bitset, count=count)
    if len(digits) <= 8:
        return low_byte
    return (
        decode_bitsets(digits[:-8], count).astype(
            np.min_scalar_type(2 ** len(digits) - 1)
        )
        * 256
        + low_byte
    )


class _LeafIndex:
    """Finds a record's leaves by intersecting per-feature bitsets of the leaves whose range contains its value.

    Each byte of the intersection then indexes a lookup table of precomputed leaf value sums.
    """

    def __init__(
        self, values: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ):
        self.steps, self.admitted = [], []
        for low, high in zip(lower_bounds.T.copy(), upper_bounds.T.copy(), strict=True):
            bin_edges = np.unique(
                np.concatenate([[-np.inf], low, np.nextafter(high, np.inf)])
            )
            self.steps.append(bin_edges)
            self.admitted.append(
                np.packbits(
                    (low <= bin_edges[:, None]) & (bin_edges[:, None] <= high), axis=1
                )
            )
        values_by_byte = np.pad(values, (0, -len(values) % 8)).reshape(-1, 8)
        self.worth = values_by_byte @ np.unpackbits(
            np.arange(256, dtype=np.uint8)[None], axis=0
        )

    def total(self, batch: np.ndarray) -> np.ndarray:
        bins = [
            bin_edges.searchsorted(values, "right") - 1
            for bin_edges, values in zip(self.steps, batch, strict=True)
        ]
        row_offsets = np.arange(0, self.worth.size, 256)
        totals = np.empty(batch.shape[1])
        chunk_size = CACHE_BYTES // row_offsets.nbytes
        for start in range(0, len(totals), chunk_size):
            chunk = slice(start, start + chunk_size)
            matched_leaves = self.admitted[0].take(bins[0][chunk], axis=0)
            for leaf_masks, feature_bins in zip(
                self.admitted[1:], bins[1:], strict=True
            ):
                matched_leaves &= leaf_masks.take(feature_bins[chunk], axis=0)
            totals[chunk] = self.worth.take(row_offsets + matched_leaves).sum(axis=1)
        return totals

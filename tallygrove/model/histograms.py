"""Executor-side training of one tree level: build bootstrap sample histograms by node and bin, and select splits.

Nodes use binary heap indexing: the root is 1, and the children of n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import zip_longest

import numpy as np

from tallygrove.model.forest import decode_bitsets

# Inverse CDF sampling of Poisson(1): a row's sample count is the number of thresholds at or below a uniform uint16.
POISSON_CDF_THRESHOLDS = np.floor(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(8)]) * 2**16 + 0.5
).astype(np.uint16)
# A stratum needs at least this many cells to amortize its per-node call overhead.
MIN_STRATUM_CELLS = 10_000
# Number of cells sampled to choose a stratum's features.
STRATUM_PROBES = 1000
# Up to this many nodes, one scan per node is cheaper than sorting the cells by node.
MAX_SCANS = 8
# Impurity decreases below this fraction of a node's weight are treated as rounding errors.
MIN_GAIN = 1e-12


class BootstrapSampler:
    """Poisson bootstrap sampler for cells with the given row counts. Output is ordered by ascending row count.

    The sample counts of a cell's n rows sum to a single Poisson variate with mean n.
    """

    def __init__(self, counts: np.ndarray):
        self.lone = np.count_nonzero(counts == 1)
        self.shared_counts = np.sort(counts[counts != 1])

    def draws(
        self, rng: np.random.Generator, shared: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each cell's bootstrap sample count.

        Passing the `shared_draws` of an identically seeded generator as `shared` gives the same result faster.
        """
        uniforms = self._lots(rng)
        single_row_counts = np.zeros(self.lone, np.uint8)
        for threshold in POISSON_CDF_THRESHOLDS:
            single_row_counts += (uniforms >= threshold).view(np.uint8)
        return np.concatenate(
            [
                single_row_counts,
                rng.poisson(self.shared_counts) if shared is None else shared,
            ]
        )

    def shared_draws(self, rng: np.random.Generator) -> np.ndarray:
        """Return the sample counts of multi-row cells (the slow part of `draws`) in the smallest dtype that fits."""
        self._lots(rng)
        sample_counts = rng.poisson(self.shared_counts)
        return sample_counts.astype(np.min_scalar_type(sample_counts.max(initial=0)))

    def _lots(self, rng: np.random.Generator) -> np.ndarray:
        return rng.bit_generator.random_raw(self.lone // 4 + 1).view(np.uint16)[
            : self.lone
        ]


class Block:
    """Cells and their row counts. A split, encoded as `feature * bins + bin`, sends cells above that bin right.

    `offsets` divides the cells into parts that share a histogram but are each sampled with their own generator.
    """

    def __init__(
        self,
        codes: np.ndarray,
        counts: np.ndarray,
        bin_count: int,
        offsets: Sequence[int] = (0,),
    ):
        parts = np.split(counts, offsets[1:])
        order = [
            offset + np.argsort(part, kind="stable")
            for offset, part in zip(offsets, parts, strict=True)
        ]
        codes = codes.take(np.concatenate(order), axis=0).T.copy()
        self.bins = bin_count
        self.bootstraps = [BootstrapSampler(part) for part in parts]
        self.strata = [Stratum(codes, cells) for cells in _iter_strata(codes >> 1)]

    def draws(
        self, *rngs: np.random.Generator, shared: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Concatenate the results of `BootstrapSampler.draws` for each part."""
        return np.concatenate(
            [
                sampler.draws(rng, counts)
                for sampler, rng, counts in zip_longest(self.bootstraps, rngs, shared)
            ]
        )

    def histogram(
        self,
        sample_counts: np.ndarray,
        splits: np.ndarray,
        candidate_features: np.ndarray,
    ) -> np.ndarray:
        """Return a flattened histogram of sample counts by candidate feature, frontier node, bin and label.

        `candidate_features` has one column per frontier node.
        """
        histogram = np.zeros((*candidate_features.shape, 2 * self.bins))
        column_by_node = {
            node: column for column, node in enumerate(frontier_nodes(splits).tolist())
        }
        features = candidate_features.T.tolist()
        for stratum in self.strata:
            stratum_counts = sample_counts.take(stratum.cells, mode="wrap")
            for node, cells in stratum.by_node(
                stratum_counts > 0, splits.tolist(), self.bins
            ):
                column = column_by_node[node]
                stratum.count(
                    cells,
                    stratum_counts.take(cells, mode="wrap").astype(float),
                    features[column],
                    histogram[:, column],
                )
        return histogram.ravel()


class Stratum:
    """A subset of a block's cells. Features that are constant within it are evaluated and counted once, not per cell.

    All indices are in bounds; `mode="wrap"` is used only because it is NumPy's fastest `take` mode.
    """

    def __init__(self, codes: np.ndarray, cells: np.ndarray):
        self.cells = cells
        self.codes = [column.take(cells, mode="wrap") for column in codes]
        self.above = {}
        self.lowest = [int(column.min()) // 2 for column in self.codes]
        self.highest = [int(column.max()) // 2 for column in self.codes]

    def by_node(
        self, is_sampled: np.ndarray, splits: Sequence[int], bin_count: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each reachable frontier node below `splits` with the indices of its sampled cells.

        The tree is traversed with bitsets of cells. A cell's path ID encodes one bit per branch; 0 means not sampled.
        """
        paths = {}
        path_bits = []
        stack = [(1, 0, 0, np.packbits(is_sampled))]
        while stack:
            node, path, bit_pos, node_mask = stack.pop()
            if node >= len(splits):
                paths[node] = path + 1
            elif (split := splits[node]) >= 0:
                feature, split_bin = divmod(split, bin_count)
                if not self.lowest[feature] <= split_bin < self.highest[feature]:
                    stack.append(
                        (
                            2 * node + (split_bin < self.lowest[feature]),
                            path,
                            bit_pos,
                            node_mask,
                        )
                    )
                    continue
                if split not in self.above:
                    self.above[split] = np.packbits(
                        self.codes[feature] > 2 * split_bin + 1
                    )
                if bit_pos == len(path_bits):
                    path_bits.append(np.zeros_like(node_mask))
                right_mask = node_mask & self.above[split]
                node_mask ^= right_mask
                path_bits[bit_pos] |= right_mask
                stack += (2 * node, path, bit_pos + 1, node_mask), (
                    2 * node + 1,
                    path + 2**bit_pos,
                    bit_pos + 1,
                    right_mask,
                )

        cell_paths = decode_bitsets(path_bits[::-1], len(is_sampled)).astype(
            np.min_scalar_type(2 ** len(path_bits)), copy=False
        )
        cell_paths += is_sampled.view(np.uint8)
        if len(paths) <= MAX_SCANS:
            return (
                (node, np.flatnonzero(cell_paths == path))
                for node, path in paths.items()
            )
        order = cell_paths.argsort(kind="stable")
        node_paths = np.array(list(paths.values()), cell_paths.dtype)
        starts, ends = (
            cell_paths.searchsorted(node_paths, side, order).tolist()
            for side in ("left", "right")
        )
        return (
            (node, order[start:end])
            for node, start, end in zip(paths, starts, ends, strict=True)
        )

    def count(
        self,
        cells: np.ndarray,
        sample_counts: np.ndarray,
        features: Sequence[int],
        histogram: np.ndarray,
    ) -> None:
        """Add the cells' sample counts to `histogram`, which has one row per listed feature and one column per code."""
        constant_features, code_counts = [], None
        for row, feature in enumerate(features):
            if self.lowest[feature] == self.highest[feature]:
                constant_features.append((row, 2 * self.lowest[feature]))
            else:
                code_counts = np.bincount(
                    self.codes[feature].take(cells, mode="wrap"),
                    sample_counts,
                    histogram.shape[1],
                )
                histogram[row] += code_counts
        if constant_features:
            if code_counts is None:
                code_counts = np.bincount(
                    self.codes[0].take(cells, mode="wrap"),
                    sample_counts,
                    histogram.shape[1],
                )
            class_counts = code_counts.reshape(-1, 2).sum(axis=0)
            for row, code in constant_features:
                histogram[row, code : code + 2] += class_counts


def _iter_strata(bins: np.ndarray) -> Iterator[np.ndarray]:
    """Group cells by which features fall outside their most frequent bin. `bins` has one row per feature.

    Each source in a pooled dataset lacks some features, whose imputed values all fall into one bin.
    The grouping does not affect the resulting counts.
    """
    stride = bins.shape[1] // STRATUM_PROBES + 1
    unassigned = np.ones(bins.shape[1], bool)
    non_modal = np.array(
        [row != np.bincount(row[::stride]).argmax().item() for row in bins]
    )
    while np.count_nonzero(unassigned[::stride]) * stride >= 2 * MIN_STRATUM_CELLS:
        pattern_counts = Counter(
            map(tuple, non_modal.T[::stride][unassigned[::stride]].tolist())
        )
        in_stratum = unassigned & ~non_modal[
            ~np.array(pattern_counts.most_common(1)[0][0])
        ].any(axis=0)
        if np.count_nonzero(in_stratum) < MIN_STRATUM_CELLS:
            break
        yield np.flatnonzero(in_stratum)
        unassigned ^= in_stratum
    if unassigned.any():
        yield np.flatnonzero(unassigned)


def frontier_nodes(splits: np.ndarray) -> np.ndarray:
    """Return the nodes on the level below `splits`: either the root or the children of split nodes."""
    nodes = np.arange(len(splits), 2 * len(splits))
    return nodes[(splits[nodes // 2] >= 0) | (nodes == 1)]


def find_best_splits(
    histogram: np.ndarray,
    candidate_features: np.ndarray,
    class_weights: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split by Gini gain (-1 if none) and its left and right per-class sample counts."""

    def compute_impurity(counts: np.ndarray) -> np.ndarray:
        negative = counts[..., 0] * class_weights[0]
        positive = counts[..., 1] * class_weights[1]
        return (
            2
            * negative
            * positive
            / np.maximum(negative + positive, np.finfo(float).tiny)
        )

    _, node_count, bin_count, _ = histogram.shape
    left = histogram.cumsum(axis=2).swapaxes(0, 1).reshape(node_count, -1, 2)
    parent = left[:, -1:]
    right = parent - left
    is_valid = (
        np.minimum(left[..., 0] + left[..., 1], right[..., 0] + right[..., 1])
        >= min_leaf_rows
    )
    gains = (
        compute_impurity(parent) - compute_impurity(left) - compute_impurity(right)
    ) * is_valid
    node = np.arange(node_count)
    best = gains.argmax(axis=1)
    splits = candidate_features[best // bin_count, node] * bin_count + best % bin_count
    has_gain = gains[node, best] > MIN_GAIN * (parent[:, 0] @ class_weights)
    return np.where(has_gain, splits, -1), left[node, best], right[node, best]

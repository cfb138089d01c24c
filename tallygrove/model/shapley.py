"""Exact path-dependent Shapley values (TreeSHAP) of a forest for a batch of records.

The value function follows Lundberg, Erion and Lee (2018), "Consistent Individualized Feature Attribution
for Tree Ensembles". Consider a leaf with value v. For each feature j on its path, let z_j be the fraction
of training weight that satisfied the split conditions on j, and o_j be 1 if the record satisfies them,
else 0. The leaf's contribution to feature i is then

    v * (o_i - z_i) * integral from 0 to 1 of the product over j != i of (z_j + t * (o_j - z_j)) dt.

The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np

from tallygrove.model.forest import Leaves

LEAVES_PER_BATCH = 128
RECORDS_PER_BATCH = 128
MAX_GRID_CELLS = 512
SHARD_BYTES = 4 << 20
MAX_CACHED_SHARDS = 8

# Maps each feature index to the lower edges of its bins.
Grid = dict[int, list[float]]
Shard = list[tuple[Grid, np.ndarray]]


class Explainer:
    """Evaluates the formula for every leaf and record. Needs no precomputation, so it suits small samples."""

    def __init__(self, leaves: Leaves):
        self.feature_count = leaves.low.shape[1]
        self.path_length = leaves.tested.sum(axis=1).clip(1)
        self.path = np.argsort(~leaves.tested, axis=1, kind="stable")[
            :, : self.path_length.max()
        ]
        self.spans = np.array(
            [
                np.take_along_axis(a, self.path, 1).T
                for a in (leaves.low, leaves.high, leaves.share)
            ]
        )
        self.values = leaves.value / leaves.tree_count
        self.rules = [
            np.polynomial.legendre.leggauss(i + 1)
            for i in range((self.path.shape[1] + 1) // 2)
        ]

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        """Return the contributions as an array with the same shape as `batch`."""
        total = np.zeros(batch.shape)
        for leaf_start in range(0, len(self.values), LEAVES_PER_BATCH):
            for record_start in range(0, batch.shape[1], RECORDS_PER_BATCH):
                chunk = slice(record_start, record_start + RECORDS_PER_BATCH)
                total[:, chunk] += self.from_leaves(
                    slice(leaf_start, leaf_start + LEAVES_PER_BATCH), batch[:, chunk]
                )
        return total

    def from_leaves(self, leaf_slice: slice, batch: np.ndarray) -> np.ndarray:
        """Compute the contributions of a slice of leaves, using arrays of shape (path position, leaf, record)."""
        path_length = self.path_length[leaf_slice].max()
        num_records = batch.shape[1]
        features = self.path[leaf_slice, :path_length].T
        low, high, cover_fraction = self.spans[:, :path_length, leaf_slice, None]
        values = batch[features]
        delta = ((low <= values) & (values <= high)) - cover_fraction
        integral = np.zeros(delta.shape)
        for point, weight in zip(*self.rules[(path_length - 1) // 2], strict=True):
            factors = cover_fraction + (point + 1) / 2 * delta
            integral += (
                math.prod(factors, start=weight / 2 * self.values[leaf_slice, None])
                / factors
            )
        flat_indices = features[..., None] * num_records + np.arange(num_records)
        return np.bincount(
            flat_indices.ravel(), (delta * integral).ravel(), batch.size
        ).reshape(batch.shape)


class GridExplainer:
    """Computes the same values as `Explainer` from lookup tables, which is far faster for large inputs.

    The thresholds of adjacent leaves partition the feature space into a small grid, and their
    contributions are constant within a cell. The formula is therefore evaluated once per cell, and each
    record costs one lookup per grid. A deep forest's tables would not all fit in memory, so they are
    built one shard at a time, and each shard is applied to all batches before the next is built.
    """

    def __init__(self, leaves: Leaves, shard_bytes: int = SHARD_BYTES):
        self.formula = Explainer(leaves)
        self.shard_bytes = shard_bytes

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return self.explain_all([batch])[0]

    def explain_all(self, batches: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the contributions for every batch. Partial results are always summed in leaf order."""
        return self._look_up(self._shards(), batches)

    def explain_each(
        self, batches: Iterable[np.ndarray], records_per_pass: int
    ) -> Iterator[np.ndarray]:
        """Like `explain_all`, but lazily yield the results for any number of batches.

        If the lookup tables fit in a few shards, they are cached and each batch is explained as it arrives.
        Otherwise, about `records_per_pass` records are buffered at a time and the tables are rebuilt per pass.
        """
        batches = iter(batches)
        for first_batch in batches:
            shards = self._shards()
            cached_shards = list(islice(shards, MAX_CACHED_SHARDS))
            if len(cached_shards) < MAX_CACHED_SHARDS:
                yield from (
                    self._look_up(cached_shards, [batch])[0]
                    for batch in chain([first_batch], batches)
                )
                return
            buffered_batches = [first_batch]
            num_records = first_batch.shape[1]
            while (
                num_records < records_per_pass
                and (batch := next(batches, None)) is not None
            ):
                buffered_batches.append(batch)
                num_records += batch.shape[1]
            yield from self._look_up(chain(cached_shards, shards), buffered_batches)

    def _look_up(
        self, shards: Iterable[Shard], batches: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        totals = [np.zeros(batch.shape) for batch in batches]
        for shard in shards:
            for batch, total in zip(batches, totals, strict=True):
                for grid, table in shard:
                    cell_indices = np.zeros(
                        batch.shape[1], np.min_scalar_type(table.shape[1])
                    )
                    for feature, edges in grid.items():
                        cell_indices *= len(edges)
                        for edge in edges[1:]:
                            cell_indices += batch[feature] >= edge
                    cell_indices = cell_indices.astype(np.intp)
                    for feature, contributions in zip(grid, table, strict=True):
                        total[feature] += contributions.take(cell_indices)
        return totals

    def _shards(self) -> Iterator[Shard]:
        shard, size_bytes = [], 0
        for leaf_slice, grid in _group_leaves_by_grid(self.formula):
            shard.append((grid, self._tabulate(leaf_slice, grid)))
            size_bytes += shard[-1][1].nbytes
            if size_bytes >= self.shard_bytes:
                yield shard
                shard, size_bytes = [], 0
        yield shard

    def _tabulate(self, leaf_slice: slice, grid: Grid) -> np.ndarray:
        corners = np.zeros((self.formula.feature_count, *map(len, grid.values())))
        for feature, edges in zip(grid, np.ix_(*grid.values()), strict=True):
            corners[feature] = edges
        return self.formula.from_leaves(leaf_slice, corners.reshape(len(corners), -1))[
            list(grid)
        ]


def _group_leaves_by_grid(explainer: Explainer) -> Iterator[tuple[slice, Grid]]:
    """Group consecutive leaves, starting a new group when a leaf would refine the grid beyond `MAX_GRID_CELLS`."""
    lows = explainer.spans[0].T
    exclusive_highs = np.nextafter(explainer.spans[1], np.inf).T
    group_start, grid = 0, {}
    for leaf, features in enumerate(explainer.path):
        leaf_grid = {
            feature: sorted({-math.inf, low, high} - {math.inf})
            for feature, low, high in zip(
                features.tolist(),
                lows[leaf].tolist(),
                exclusive_highs[leaf].tolist(),
                strict=True,
            )
            if low > -math.inf or high < math.inf
        }
        refined_grid = grid | {
            feature: sorted({*edges, *grid.get(feature, ())})
            for feature, edges in leaf_grid.items()
        }
        if (
            leaf > group_start
            and math.prod(map(len, refined_grid.values())) > MAX_GRID_CELLS
            and refined_grid != grid
        ):
            yield slice(group_start, leaf), grid
            group_start, refined_grid = leaf, leaf_grid
        grid = refined_grid
    yield slice(group_start, len(explainer.path)), grid

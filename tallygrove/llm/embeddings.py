"""Near-duplicate embedding detection using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it when their inner product exceeds a threshold. The
directions form a random product code: one short codeword per block of coordinates. There are
millions of filters, but a vector's matches can be listed in time proportional to the number of
matches. Vectors that share a filter are then compared exactly.

Candidate pairs are never emitted. Each filter's bucket is compared in tiles of bounded size, and each
tile returns a link count and at most one edge per member. Exact duplicates are compared only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallygrove.llm.arrays import mix64, group_offsets
from tallygrove.llm.grouping import (
    connected_components,
    local_connected_components,
    find_candidate_buckets,
)
from tallygrove.llm.tables import deduplicate_by_id, scratch_tables
from tallygrove.sources.storage import materialize

CODE_BLOCKS = 4
MIN_DIMENSIONS = 64
# Expected random collisions per vector, assuming a uniform distribution. Used to size the product code.
CHANCE_MEETINGS = 0.1
SLACK_DEVIATIONS = 1.5
SCORES_AT_ONCE = 2**20
TILE_SIDES = (256, 1024)


def embedding_components(
    embeddings: DataFrame, min_cosine: float = 0.98, filters: int = 24, seed: int = 0
) -> DataFrame:
    """Cluster (vec_id, embedding, label) rows, linking same-label pairs with cosine similarity >= `min_cosine`.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the connected component) and `kept`.
    Links have no false positives. Each vector passes `filters` filters on average, and higher values
    improve recall; the default gives over 99% recall for pairs exactly at the threshold.

    Rows with a null label or a null, empty, zero or non-finite vector are never linked, nor are
    vectors of different lengths. Rows with a null id are dropped, the rest are deduplicated by id,
    and other columns are ignored.
    """
    if not 0 < min_cosine <= 1 or filters < 1:
        raise ValueError("min_cosine must lie in (0, 1] and filters must be positive")
    is_finite = "forall(embedding, x -> abs(x) < DOUBLE('Infinity'))"
    is_valid = f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    with scratch_tables(embeddings.sparkSession, "embeddings") as checkpoint:
        rows = embeddings.selectExpr("BIGINT(vec_id) AS vec_id", "embedding", "label")
        rows = deduplicate_by_id(rows, "vec_id", "embedding")
        vectors = rows.filter(is_valid).selectExpr(
            "vec_id",
            "embedding",
            "xxhash64(label, size(embedding)) AS scope",
            "array(xxhash64(label, embedding), xxhash64(embedding, label)) AS digest",
        )
        unique_vectors = checkpoint(
            vectors.groupBy("digest", "scope", "embedding").agg(
                F.min("vec_id").alias("id"), expr("count(*) copies")
            )
        )
        num_vectors = unique_vectors.count()

        def to_postings(batches):
            return _build_postings(
                batches,
                lambda dim: ProductCode(dim, num_vectors, filters, min_cosine, seed),
            )

        postings = checkpoint(
            unique_vectors.select("id", "scope", "embedding").mapInArrow(
                to_postings, "id long, bucket long"
            )
        )
        members = checkpoint(
            postings.join(checkpoint(find_candidate_buckets(postings, "id")), "bucket")
        )
        members = members.join(checkpoint(_drop_redundant_buckets(members)), "bucket")
        tiles = _assign_tiles(members, unique_vectors).groupBy(
            "scope", "bucket", "low", "high"
        )
        matches = checkpoint(
            tiles.applyInArrow(
                lambda tile: _compare_tile(tile, min_cosine),
                "id long, links long, root long",
            )
        )

        components = connected_components(matches.select("id", "root"), checkpoint)
        degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
        clusters = unique_vectors.join(degrees, "id", "left").join(
            components, "id", "left"
        )
        clusters = clusters.selectExpr(
            "digest",
            "nvl(links, 0) + copies - 1 AS links",
            "nvl(component, id) AS class",
        )
        clustered = vectors.select("vec_id", "digest").join(clusters, "digest")
        assignments = rows.select("vec_id").join(clustered, "vec_id", "left")
        result = assignments.selectExpr(
            "vec_id", "nvl(links, 0) AS n_links", "nvl(class, vec_id) AS component_id"
        )
        return materialize(result.withColumn("kept", expr("vec_id = component_id")))


class ProductCode:
    """Random filter directions for `count` vectors of one dimension, seeded to be identical in every task."""

    def __init__(
        self, embedding_dim: int, count: int, filters: int, min_cosine: float, seed: int
    ):
        rng = np.random.default_rng([seed, embedding_dim])
        block_size = math.ceil(max(embedding_dim, MIN_DIMENSIONS) / CODE_BLOCKS)
        code_dim = block_size * CODE_BLOCKS
        self.words = max(
            16, math.ceil((count * filters**2 / CHANCE_MEETINGS) ** (1 / CODE_BLOCKS))
        )
        codewords = rng.normal(size=(CODE_BLOCKS, self.words, block_size))
        codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * math.sqrt(
            CODE_BLOCKS
        )
        # A random rotation spreads each vector's norm evenly across the blocks.
        rotation = np.linalg.qr(rng.normal(size=(code_dim, embedding_dim)))[0]
        self.projection = (
            (codewords @ rotation.reshape(CODE_BLOCKS, block_size, embedding_dim))
            .reshape(-1, embedding_dim)
            .T
        )
        self.threshold = _cap_height(filters / self.words**CODE_BLOCKS, code_dim)
        # Typical difference between two linked vectors' scores for a filter near the threshold.
        score_std = math.sqrt((1 - min_cosine**2) * (1 - self.threshold**2) / code_dim)
        self.slack = SLACK_DEVIATIONS * score_std + 1e-9

    def scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return inner products indexed by (vector, block, codeword). A filter's score sums one per block."""
        return (unit_vectors @ self.projection).reshape(
            len(unit_vectors), CODE_BLOCKS, self.words
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every match, pruning branches that cannot reach the threshold.

        A vector whose best score is below or barely above the threshold would miss its neighbours,
        so its cap is widened to include all filters within `slack` of that score.
        """
        scores = self.scores(unit_vectors)
        score_gaps = scores.max(axis=2, keepdims=True) - scores
        budgets = np.maximum(
            scores.max(axis=2).sum(axis=1) - self.threshold, self.slack
        )
        rows = np.arange(len(unit_vectors))
        remaining = budgets
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for block in range(CODE_BLOCKS):
            candidate_rows, codeword_ids = np.nonzero(
                score_gaps[:, block] <= budgets[:, None]
            )
            costs = score_gaps[candidate_rows, block, codeword_ids]
            order = np.lexsort((costs, candidate_rows))
            candidate_rows = candidate_rows[order]
            codeword_ids = codeword_ids[order]
            costs = costs[order]
            starts = np.searchsorted(candidate_rows, rows)
            # Costs are below 4, so one search on a (row, cost) key finds every row's codewords within budget.
            counts = (
                np.searchsorted(
                    4 * candidate_rows + costs, 4 * rows + remaining, "right"
                )
                - starts
            )
            parents = np.repeat(np.arange(len(rows)), counts)
            selected = (
                starts[parents]
                + np.arange(len(parents))
                - group_offsets(counts)[parents]
            )
            rows = rows[parents]
            remaining = remaining[parents] - costs[selected]
            filter_ids = filter_ids[parents] * self.words + codeword_ids[selected]
        return rows, filter_ids


def _cap_height(fraction: float, dimensions: int) -> float:
    """Return the inner-product threshold of a spherical cap covering `fraction` of the unit sphere."""
    heights = np.linspace(1, -1, 20_001)
    cumulative_mass = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[
            np.searchsorted(cumulative_mass, min(fraction, 1) * cumulative_mass[-1])
        ]
    )


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_postings(
    batches: Iterable[pa.RecordBatch], code_factory
) -> Iterator[pa.RecordBatch]:
    code = None
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique().to_pylist():
            if code is None or len(code.projection) != dim:
                code = code_factory(dim)
            dim_batch = batch.filter(pc.equal(dims, dim))
            chunk_size = max(1, SCORES_AT_ONCE // max(code.projection.shape))
            for chunk in (
                dim_batch.slice(start, chunk_size)
                for start in range(0, len(dim_batch), chunk_size)
            ):
                rows, filter_ids = code.decode(_unit_vectors(chunk["embedding"]))
                buckets = mix64(chunk["scope"].to_numpy()[rows] + filter_ids).view(
                    np.int64
                )
                yield pa.record_batch(
                    {"id": chunk["id"].to_numpy()[rows], "bucket": buckets}
                )


def _collect_bucket_lists(members: DataFrame) -> DataFrame:
    """Collect each vector's buckets into `entries`, in a globally consistent order with the largest first."""
    return members.groupBy("id").agg(
        expr("sort_array(collect_list(struct(bucket_size, bucket)), false) AS entries")
    )


def _drop_redundant_buckets(members: DataFrame) -> DataFrame:
    """Drop a bucket if all its members list the same other bucket first, since they are compared there."""
    bucket_lists = _collect_bucket_lists(members).selectExpr(
        "entries[0].bucket AS first", "entries.bucket AS buckets"
    )
    by_bucket = bucket_lists.selectExpr("first", "explode(buckets) AS bucket").groupBy(
        "bucket"
    )
    first_bucket_bounds = by_bucket.agg(
        F.min("first").alias("lowest"), F.max("first").alias("highest")
    )
    return first_bucket_bounds.filter("lowest < highest OR lowest = bucket").select(
        "bucket"
    )


def _assign_tiles(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Hash-partition each bucket and replicate each member to every tile (`low`, `high`) covering its partition.

    `earlier` lists the member's preceding buckets, so a pair is counted only in its first shared bucket.
    """
    rows_per_side = f"least(greatest(8 * sqrt(entry.bucket_size), {TILE_SIDES[0]}), {TILE_SIDES[1]})"
    passthrough_cols = ["id", "copies", "scope", "embedding"]
    return (
        vectors.join(_collect_bucket_lists(members), "id")
        .selectExpr(*passthrough_cols, "entries", "entries.bucket AS buckets")
        .selectExpr(
            *passthrough_cols, "buckets", "posexplode(entries) AS (place, entry)"
        )
        .selectExpr(
            *passthrough_cols,
            "entry.bucket",
            "slice(buckets, 1, place) AS earlier",
            f"ceil(entry.bucket_size / {rows_per_side}) AS sides",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(id), sides) AS side",
            "explode(sequence(0, sides - 1)) AS other",
        )
        .selectExpr(
            *passthrough_cols,
            "bucket",
            "earlier",
            "side",
            "least(side, other) AS low",
            "greatest(side, other) AS high",
        )
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked member's link count and component root (minimum id) within this tile."""
    tile = tile.sort_by("id").combine_chunks().to_batches()[0]
    ids = tile["id"].to_numpy()
    sides = tile["side"].to_numpy()
    unit_vectors = _unit_vectors(tile["embedding"])
    group_keys = ids if tile["low"][0] == tile["high"][0] else sides
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        group_keys[:, None] != group_keys
    )

    _, bucket_indices = np.unique(
        tile["earlier"].flatten().to_numpy(), return_inverse=True
    )
    row_indices = pc.list_parent_indices(tile["earlier"]).to_numpy()
    chunk_size = SCORES_AT_ONCE // len(ids)
    for start in range(
        0, bucket_indices.max(initial=-1) + 1 if adjacency.any() else 0, chunk_size
    ):
        in_chunk = (start <= bucket_indices) & (bucket_indices < start + chunk_size)
        membership = np.zeros(
            (len(ids), bucket_indices[in_chunk].max() - start + 1), np.float32
        )
        membership[row_indices[in_chunk], bucket_indices[in_chunk] - start] = 1
        adjacency &= membership @ membership.T == 0

    roots = local_connected_components(len(ids), *np.nonzero(np.triu(adjacency)))
    degrees = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {
            "id": ids[degrees > 0],
            "links": degrees[degrees > 0],
            "root": ids[roots][degrees > 0],
        }
    )

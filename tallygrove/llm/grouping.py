"""Candidate bucketing and connected components, shared by both near-duplicate operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallygrove.llm.tables import Materializer, sized_materializer

MAX_EDGES_PER_BATCH = 1_000_000


def find_candidate_buckets(postings: DataFrame, id_col: str) -> DataFrame:
    """Return each `bucket` with at least two members, along with its `bucket_size`.

    Near-duplicates collide in many buckets. Buckets with identical members are deduplicated to the
    lowest bucket id, so every pair retains its lowest shared bucket.
    """
    bucket_stats = postings.groupBy("bucket").agg(
        count("*").alias("bucket_size"),
        F.min(id_col).alias("first"),
        bit_xor(xxhash64(id_col)).alias("signature"),
    )
    by_signature = bucket_stats.filter("bucket_size > 1").groupBy(
        "bucket_size", "first", "signature"
    )
    return by_signature.agg(F.min("bucket").alias("bucket")).select(
        "bucket", "bucket_size"
    )


def connected_components(links: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Map each `id` in a two-column edge list to its `component`, the minimum id it is connected to.

    The minimum id of each component is omitted from the output. Each task first contracts its own
    edges locally. Then large-star and small-star steps alternate (Kiveris et al., 2014) until every
    component is a star, which takes about log n iterations. Each step is a per-node min aggregation
    and a join, so the neighbours of a high-degree node are never collected.
    """
    edges = (
        links.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    )
    edges = checkpoint(
        edges.distinct().mapInArrow(_contract_edges, "id long, component long")
    )
    checkpoint = sized_materializer(checkpoint, 2 * edges.count())
    while True:
        symmetric_edges = edges.union(edges.select("component", "id"))
        nodes = checkpoint(
            symmetric_edges.groupBy("id").agg(
                F.min("component").alias("nearest"), count("*").alias("degree")
            )
        )
        if not nodes.filter("nearest < id AND degree > 1").count():
            return edges

        targets = nodes.selectExpr("id AS component", "least(id, nearest) AS target")
        large_star_edges = checkpoint(
            edges.join(targets, "component").select("id", "target")
        )
        min_edges = checkpoint(
            large_star_edges.groupBy("id").agg(F.min("target").alias("component"))
        )
        sibling_edges = (
            large_star_edges.join(min_edges, "id")
            .filter("target <> component")
            .select("target", "component")
        )
        edges = checkpoint(min_edges.union(sibling_edges).distinct())


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for an in-memory graph with nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, in batches of bounded size."""

    def build_star_edges(edges):
        ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots = ids[local_connected_components(len(ids), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"id": ids[ids != roots], "component": roots[ids != roots]}
        )

    pending = []
    for batch in batches:
        pending.append(np.array([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in pending) >= MAX_EDGES_PER_BATCH:
            yield build_star_edges(pending)
            pending = []
    if pending:
        yield build_star_edges(pending)

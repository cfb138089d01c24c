"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

1. Order. Sort shingles by ascending document frequency, then by hash. Shingles that occur in only
   one document cannot contribute to an overlap, so they count only towards the set size.
2. Partition. Split the global order into fragments, which splits each document's set into segments.
3. Count. Intersect a pair's segments within each fragment, then sum the partial overlaps.

Prefix filtering keeps only pairs that share a shingle early in the order, so boilerplate common to
many documents adds no comparisons. Pairs already in the same component are also skipped, so a large
near-duplicate cluster costs about one comparison per member. Neither rule changes the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    desc,
    expr,
    nvl,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrove.llm.arrays import (
    group_by_partition,
    hash_partition,
    lookup_sorted,
    mix64,
    group_offsets,
    find_runs,
    iter_word_hash_blocks,
)
from tallygrove.llm.grouping import connected_components, find_candidate_buckets
from tallygrove.llm.tables import Materializer, deduplicate_by_id, scratch_tables
from tallygrove.sources.storage import materialize

# A shingle's global rank packs its frequency level above this many bits of its hash.
HASH_BITS = 56
FRAGMENT_SHIFT = HASH_BITS - 2
SKETCH_WORDS = 16

# Performance tuning only; these do not affect the results.
POSTINGS_PER_PART = 1_000_000
COMMON_IN_BLOCK = 4
COMMON_IN_CORPUS = 1_000
MAX_COMMON_SHINGLES = 500_000
TILE_MEMBERS = 256
PAIRS_PER_MEMBER = 32

POSTINGS = "part long, values binary, owners binary"
CENSUS = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "gram": pa.int64(),
        "holders": pa.int64(),
    }
)
SEGMENTS = "doc_id long, size long, fragment long, ranks array<long>, remaining long, sketch array<long>"


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the minimum id in its component).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    `width`-word shingles, or a single shingle of all its words if it has fewer. Two documents are
    linked when their Jaccard similarity is at least `percent` / 100.

    Null or blank text has an empty set and is never linked. Rows with a null id are dropped, the
    rest are deduplicated by id, keeping the greatest text, and other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent must lie in 1..100")
    with scratch_tables(docs.sparkSession, "jaccard") as checkpoint:
        texts = deduplicate_by_id(
            docs.selectExpr("BIGINT(doc_id) AS doc_id", "STRING(text) AS text"),
            "doc_id",
        )
        shingle_stats = checkpoint(
            texts.mapInArrow(
                lambda batches: _compute_shingle_stats(batches, width),
                from_arrow_schema(CENSUS),
            )
        )
        doc_stats = shingle_stats.where("doc_id IS NOT NULL")
        unique_docs = checkpoint(
            doc_stats.where("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )

        segments = checkpoint(
            _partition_vertically(texts, shingle_stats, unique_docs, width, percent)
        )
        components = _find_components(segments, percent, checkpoint).toDF(
            "doc_id", "component"
        )
        clusters = unique_docs.join(components, "doc_id", "left").selectExpr(
            "digest", "nvl(component, doc_id) AS class"
        )
        assignments = doc_stats.join(clusters, "digest", "left")
        return materialize(
            assignments.selectExpr(
                "doc_id", "size AS n_shingles", "nvl(class, doc_id) AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id from each near-duplicate component."""
    representatives = jaccard_components(docs, width, percent).where(
        "doc_id = component_id"
    )
    deduped = deduplicate_by_id(docs, "doc_id", "text")
    return deduped.join(
        representatives,
        deduped["doc_id"] == representatives["component_id"],
        "left_semi",
    )


def _partition_vertically(
    texts: DataFrame,
    shingle_stats: DataFrame,
    unique_docs: DataFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Return the segments of every distinct set with enough shared shingles to reach the threshold.

    Postings are shuffled as packed arrays: first by shingle to compute document frequencies, then
    by document. The most frequent shingles would cause partition skew, so they are ranked from a
    size-limited broadcast lookup and partitioned by document instead.
    """
    sc = texts.sparkSession.sparkContext
    num_postings = shingle_stats.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        4 * sc.defaultParallelism, math.ceil(num_postings / POSTINGS_PER_PART)
    )
    frequent_shingles = sc.broadcast(_collect_frequent_shingles(shingle_stats))

    def partition_postings(batches):
        for ids, shingle_sets in _iter_shingle_sets(batches, width):
            shingles = np.concatenate(shingle_sets)
            doc_ids = np.repeat(ids, list(map(len, shingle_sets)))
            partition_keys = np.where(
                lookup_sorted(*frequent_shingles.value, shingles) > 0, doc_ids, shingles
            )
            yield _pack_postings(
                hash_partition(partition_keys, num_partitions), shingles, doc_ids
            )

    def rank_shingles(table):
        shingles, doc_ids = _unpack_postings(table)
        order = np.argsort(shingles)
        shingles = shingles[order]
        doc_ids = doc_ids[order]
        starts, lengths = find_runs(shingles)
        broadcast_freqs = lookup_sorted(*frequent_shingles.value, shingles[starts])
        doc_freqs = np.repeat(
            np.where(broadcast_freqs > 0, broadcast_freqs, lengths), lengths
        )
        shared_idx = np.flatnonzero(doc_freqs > 1)
        shared_idx = shared_idx[np.argsort(doc_ids[shared_idx])]
        freq_levels = np.minimum(3 * np.log2(doc_freqs[shared_idx] + 0.5), 127).astype(
            np.int64
        )
        ranks = freq_levels << HASH_BITS | shingles[shared_idx] & (2**HASH_BITS - 1)
        return pa.Table.from_batches(
            [
                _pack_postings(
                    hash_partition(doc_ids[shared_idx], num_partitions),
                    ranks,
                    doc_ids[shared_idx],
                )
            ]
        )

    def partition_set_sizes(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            yield _pack_postings(
                hash_partition(ids, num_partitions), batch["size"].to_numpy(), ids
            )

    ranked_postings = (
        texts.mapInArrow(partition_postings, POSTINGS)
        .groupBy("part")
        .applyInArrow(rank_shingles, POSTINGS)
    )
    set_sizes = unique_docs.select("doc_id", "size").mapInArrow(
        partition_set_sizes, POSTINGS
    )
    cogrouped = ranked_postings.groupBy("part").cogroup(set_sizes.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda ranks, sizes: _split_into_segments(ranks, sizes, percent), SEGMENTS
    )


def _collect_frequent_shingles(
    shingle_stats: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    doc_freqs = (
        shingle_stats.where("gram IS NOT NULL")
        .groupBy("gram")
        .agg(F.sum("holders").alias("holders"))
    )
    most_frequent = doc_freqs.where(col("holders") >= COMMON_IN_CORPUS).orderBy(
        desc("holders"), "gram"
    )
    table = most_frequent.limit(MAX_COMMON_SHINGLES).toArrow().sort_by("gram")
    return table["gram"].to_numpy(), table["holders"].to_numpy()


def _find_components(
    segments: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Find the connected components of the similarity graph, skipping pairs within a known component.

    Each bucket contains the documents that have a given shingle in their prefix. Each member is
    first compared with a single bucket leader per iteration, for as long as that prunes enough
    candidates. All remaining cross-component candidate pairs are then verified.
    """
    prefixes = segments.withColumn(
        "length", expr(f"INT(remaining - ({percent} * size + 99) DIV 100 + 1)")
    )
    postings = (
        prefixes.where("length > 0")
        .selectExpr(
            "doc_id",
            "size",
            "remaining",
            "posexplode(slice(ranks, 1, length)) AS (place, bucket)",
        )
        .selectExpr("bucket", "doc_id", "size", "remaining - place AS remaining")
    )
    members = keep(
        postings.join(keep(find_candidate_buckets(postings, "doc_id")), "bucket")
    )
    members = members.selectExpr("*", "doc_id AS component", "true AS outsider")
    components = members.select("doc_id", "component").limit(0)
    prev_num_pairs = math.inf
    while True:
        links = _verify_candidate_pairs(
            keep(_pairs_with_leaders(members, percent, keep)), segments, percent
        )
        components = connected_components(links.union(components), keep)
        members = keep(_filter_multi_component_buckets(members, components, keep))
        num_members, num_pairs = members.selectExpr(
            "count(*)", "nvl(sum(bucket_size) FILTER (WHERE outsider), 0)"
        ).first()
        if not num_members:
            return components
        if (
            num_pairs <= PAIRS_PER_MEMBER * num_members
            or num_pairs > 0.9 * prev_num_pairs
        ):
            links = _verify_candidate_pairs(
                keep(_pairs_across_components(members, segments, percent)),
                segments,
                percent,
            )
            return connected_components(links.union(components), keep)
        prev_num_pairs = num_pairs


def _verify_candidate_pairs(
    pairs: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose overlap, summed across fragments, meets the Jaccard threshold."""
    segments_a, segments_b = (
        segments.selectExpr(
            f"doc_id AS {side}",
            "fragment",
            f"size AS size_{side}",
            f"ranks AS ranks_{side}",
        )
        for side in "ab"
    )
    segment_pairs = pairs.join(segments_a, "a").join(segments_b, ["b", "fragment"])
    overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(
        F.sum(size(array_intersect("ranks_a", "ranks_b"))).alias("overlap")
    )
    return overlaps.where(
        _meets_jaccard_threshold("overlap", "size_a + size_b", percent)
    ).select("a", "b")


def _meets_jaccard_threshold(
    overlap_expr: str, total_size_expr: str, percent: int
) -> Column:
    return expr(
        f"{100 + percent} * ({overlap_expr}) >= {percent} * ({total_size_expr})"
    )


def _pairs_with_leaders(
    members: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Pair each document with its largest eligible bucket's leader, which has the lowest share of rarer shingles."""
    candidate = struct(
        expr("remaining / size AS typical"), "doc_id", "size", "remaining", "component"
    )
    leaders = keep(
        members.where("outsider")
        .groupBy("bucket")
        .agg(F.max(candidate).alias("leader"))
    )
    can_match = _meets_jaccard_threshold(
        "least(remaining, leader.remaining)", "size + leader.size", percent
    )
    leader_pairs = members.join(leaders, "bucket").where(
        expr("component <> leader.component") & can_match
    )
    best_leader = expr(
        "max(struct(bucket_size, leader.typical, leader.doc_id)).doc_id AS b"
    )
    return leader_pairs.groupBy(col("doc_id").alias("a")).agg(best_leader)


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame, keep: Materializer
) -> DataFrame:
    """Return members of multi-component buckets; `outsider` flags those not in the bucket's largest component."""
    assignments = members.drop("component", "outsider").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    assignments = keep(assignments.withColumn("component", nvl("component", "doc_id")))
    component_sizes = assignments.groupBy("bucket", "bucket_size", "component").count()
    largest = component_sizes.groupBy("bucket", "bucket_size").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    mixed_buckets = keep(
        largest.where("largest.count < bucket_size").selectExpr(
            "bucket", "largest.component AS main"
        )
    )
    return (
        assignments.join(mixed_buckets, "bucket")
        .withColumn("outsider", expr("component <> main"))
        .drop("main")
    )


def _pairs_across_components(
    members: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Return cross-component candidate pairs within each bucket. Large buckets are compared in tiles.

    Positional filter: the overlap cannot exceed either set's suffix length from the first common
    shingle. Bitmap filter: each differing sketch bit implies a shingle found in only one of the sets.
    """
    sketches = segments.where("sketch IS NOT NULL").selectExpr(
        "doc_id", "remaining AS shared", "sketch"
    )
    tiled = members.join(sketches, "doc_id").withColumn(
        "tiles", ceil(col("bucket_size") / TILE_MEMBERS)
    )
    probe_side = tiled.where("outsider").withColumn(
        "tile", expr("explode(sequence(0, tiles - 1))")
    )
    index_side = tiled.withColumn("tile", expr("pmod(xxhash64(doc_id), tiles)"))
    hamming_distance = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    return (
        probe_side.alias("a")
        .join(index_side.alias("b"), ["bucket", "tile"])
        .where("a.component <> b.component AND (a.doc_id < b.doc_id OR NOT b.outsider)")
        .where(
            _meets_jaccard_threshold(
                "least(a.remaining, b.remaining)", "a.size + b.size", percent
            )
        )
        .where(
            _meets_jaccard_threshold(
                f"(a.shared + b.shared - ({hamming_distance})) DIV 2",
                "a.size + b.size",
                percent,
            )
        )
        .selectExpr("a.doc_id AS a", "b.doc_id AS b")
        .distinct()
    )


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield document ids and each document's sorted, distinct shingle hashes, one block at a time."""
    for ids, word_counts, word_hashes in iter_word_hash_blocks(batches):
        # Zero padding stops shingles from crossing document boundaries and completes those of short texts.
        starts = group_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[
            np.arange(len(word_hashes))
            + width * np.repeat(np.arange(len(ids)), word_counts)
        ] = word_hashes
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            shingles = (
                shingles * np.uint64(0x9E3779B97F4A7C15)
                + padded[offset : offset + len(shingles)]
            )
        shingles = mix64(shingles).view(np.int64)
        stops = starts[:-1] + np.maximum(word_counts - width + 1, word_counts > 0)
        yield ids, [
            _sorted_unique(shingles[start:stop])
            for start, stop in zip(starts[:-1], stops, strict=True)
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_shingle_stats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row with each document's set size and digest, and a count row for each frequent shingle in a block."""

    def make_batch(num_rows, **columns):
        return pa.record_batch(
            [columns.get(name, pa.nulls(num_rows)) for name in CENSUS.names],
            schema=CENSUS,
        )

    for ids, shingle_sets in _iter_shingle_sets(batches, width):
        yield make_batch(
            len(ids),
            doc_id=ids,
            size=list(map(len, shingle_sets)),
            digest=list(map(xxhash.xxh3_128_digest, shingle_sets)),
        )
        shingles = np.sort(np.concatenate(shingle_sets))
        starts, doc_freqs = find_runs(shingles)
        is_frequent = doc_freqs >= COMMON_IN_BLOCK
        yield make_batch(
            is_frequent.sum(),
            gram=shingles[starts[is_frequent]],
            holders=doc_freqs[is_frequent],
        )


def _split_into_segments(
    ranked_postings: pa.Table, set_sizes: pa.Table, percent: int
) -> pa.Table:
    """Split each shingle set into segments at fragment boundaries.

    `remaining` is the number of shingles from the start of the segment to the end of the set. The
    first segment includes a bitmap sketch of the set, in which each shared shingle flips one bit.
    """
    (ranks, doc_ids), (sizes, unique_doc_ids) = _unpack_postings(
        ranked_postings
    ), _unpack_postings(set_sizes)
    id_order = np.argsort(unique_doc_ids)
    ids, doc_idx, shared_counts = np.unique(
        doc_ids, return_inverse=True, return_counts=True
    )
    sizes = lookup_sorted(unique_doc_ids[id_order], sizes[id_order], ids)
    can_match = ((sizes > 0) & (100 * shared_counts >= percent * sizes))[doc_idx]
    ranks = ranks[can_match]
    doc_idx = doc_idx[can_match]
    order = np.lexsort((ranks, doc_idx))
    ranks, doc_idx = ranks[order], doc_idx[order]

    set_starts, set_lengths = find_runs(doc_idx)
    set_idx = np.repeat(np.arange(len(set_starts)), set_lengths)
    sketches = np.zeros(len(set_starts) * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        sketches,
        set_idx * SKETCH_WORDS + (ranks >> 6) % SKETCH_WORDS,
        1 << (ranks & 63),
    )

    starts, lengths = find_runs(doc_idx, ranks >> FRAGMENT_SHIFT)
    segment_offsets = starts - set_starts[set_idx[starts]]
    return pa.table(
        {
            "doc_id": ids[doc_idx[starts]],
            "size": sizes[doc_idx[starts]],
            "fragment": ranks[starts] >> FRAGMENT_SHIFT,
            "ranks": pa.ListArray.from_arrays(group_offsets(lengths), ranks),
            "remaining": shared_counts[doc_idx[starts]] - segment_offsets,
            "sketch": pa.ListArray.from_arrays(
                group_offsets((segment_offsets == 0) * SKETCH_WORDS),
                sketches,
                mask=pa.array(segment_offsets > 0),
            ),
        }
    )


def _pack_postings(
    partition_ids: np.ndarray, values: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per partition, with values and document ids as two raw int64 buffers."""
    order, unique_partitions, bounds = group_by_partition(partition_ids)
    byte_offsets = pa.py_buffer((8 * bounds).astype(np.int32))
    packed = [
        pa.Array.from_buffers(
            pa.binary(),
            len(unique_partitions),
            [None, byte_offsets, pa.py_buffer(column[order])],
        )
        for column in (values, doc_ids)
    ]
    return pa.record_batch(
        [unique_partitions, *packed], names=["part", "values", "owners"]
    )


def _unpack_postings(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(table[name].to_numpy()), np.int64)
        for name in ("values", "owners")
    ]

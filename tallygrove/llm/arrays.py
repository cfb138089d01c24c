"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**21
ROW_BYTES = 64


def blocks(sizes: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling about `max_bytes`. An oversized row gets its own slice."""
    offsets = group_offsets(sizes.fill_null(0).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.Array], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split text batches into size-bounded blocks, so that memory usage is independent of Spark's batch size."""
    for texts in batches:
        yield from (
            texts[block] for block in blocks(pc.binary_length(texts), max_bytes)
        )


def iter_word_hash_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, word counts and in-order 64-bit word hashes for each block of documents.

    Text is split on ASCII whitespace, with A-Z lower-cased. Null text has no words.
    """
    for batch in batches:
        for block in blocks(pc.binary_length(batch["text"])):
            word_lists = pc.ascii_split_whitespace(
                pc.ascii_lower(batch["text"][block].fill_null(""))
            )
            words = word_lists.flatten().cast(pa.large_binary())
            encoded = words.dictionary_encode()
            vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
            )
            is_word = pc.binary_length(words).to_numpy() > 0
            counts = np.bincount(
                pc.list_parent_indices(word_lists).to_numpy()[is_word],
                minlength=len(word_lists),
            )
            yield batch["doc_id"][block].to_numpy(), counts, hashes[
                encoded.indices.to_numpy()[is_word]
            ]
            del word_lists, words, encoded
    # Arrow's pool would otherwise retain this memory across the worker's tasks, and NumPy cannot reuse it.
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_partition(values: np.ndarray, num_partitions: int | np.ndarray) -> np.ndarray:
    """Hash each 64-bit integer to a uniformly distributed partition id below `num_partitions`."""
    return ((mix64(values) >> 33).view(np.int64) * num_partitions) >> 31


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows lexicographically. Sorting one composite rank key is faster than `lexsort`."""
    keys, key_range = 0, 1
    for column in columns:
        ranks, uniques = pd.factorize(column, sort=True)
        if key_range * len(uniques) >= 2**63:
            keys, key_range = pd.factorize(keys, sort=True)[0], len(keys)
        keys = keys * len(uniques) + ranks
        key_range = key_range * len(uniques)
    return np.argsort(keys)


def group_by_partition(
    partition_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by partition id, the distinct partition ids and their offsets in that order."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    starts, lengths = find_runs(partition_ids[order])
    return order, partition_ids[order[starts]], group_offsets(lengths)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted `keys` and return its value, or zero if it is not found."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def reduce_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[Iterator[dict]], Iterable],
    schema: StructType | str,
    order: Sequence[str] = (),
    finish: Callable[[Iterator], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Stream each group's rows to `reducer`, sorted by `order`, without loading a whole group into memory.

    `reducer` yields either Arrow batches or values that `finish` converts to batches.
    """

    def reduce_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        return finish(
            result
            for _, group in groupby(rows, itemgetter(*keys))
            for result in reducer(group)
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(reduce_partition, schema)
    )

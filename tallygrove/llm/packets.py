"""Pack many small integer records into compressed packets, so that shuffling costs a few bytes per record.

A packet is one Spark row, with its target partition in `part`. Its payload is a table with one row
per field and one column per entry.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard

from tallygrove.llm.arrays import (
    BLOCK_BYTES,
    group_by_partition,
    argsort_rows,
    find_runs,
)

PACKET_SCHEMA = "part long, entries long, data binary"
MAX_ENTRIES_PER_BATCH = 500_000
SHORT_BYTES = 3
# Spark buffers entire Arrow batches, and entire Parquet pages during compression, off-heap.
PACKET_SPARK_CONF = {
    # A batch includes the row that exceeds this limit, so leave headroom for it to fit in one block.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES * 7 // 8),
    # Packets are already compressed.
    "spark.sql.parquet.compression.codec": "uncompressed",
}


def build_packets(partition_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Build one packet per partition, holding that partition's rows of the integer columns."""
    order, unique_ids, offsets = group_by_partition(partition_ids)
    table = np.array([column[order] for column in columns], np.int64)
    payloads = [
        _compress_table(table[:, start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    return pa.record_batch(
        {
            "part": unique_ids,
            "entries": np.diff(offsets),
            "data": pa.array(payloads, pa.binary()),
        }
    )


def _compress_table(table: np.ndarray) -> bytes:
    """Compress rows of integers one byte plane at a time. The first row is delta-encoded.

    Bytes beyond `SHORT_BYTES` are stored only for entries that need them, so a few hashes do not widen a whole row.
    """
    masks, planes = [], []
    for row in [np.diff(table[0], prepend=0), *table[1:]]:
        values = np.ascontiguousarray(row, "<i8").view("<u8")
        plane_mask = np.bitwise_or.reduce(values, keepdims=True).view(np.uint8) > 0
        masks.append(plane_mask)
        for byte_idx, is_used in enumerate(plane_mask.tolist()):
            if byte_idx == SHORT_BYTES and plane_mask[byte_idx:].any():
                is_wide = values >= 256**SHORT_BYTES
                planes.append(np.packbits(is_wide))
                values = values.compress(is_wide)
            if is_used:
                planes.append(values.view(np.uint8)[byte_idx::8].copy())
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(
        [bytes([len(table)]), np.packbits(masks).tobytes(), *blocks, compressor.flush()]
    )


def unpack(packet: dict) -> np.ndarray:
    data = packet["data"]
    row_count = packet["data"][0]
    entry_count = packet["entries"]
    masks = (
        np.unpackbits(np.frombuffer(data, np.uint8, row_count, 1))
        .reshape(row_count, 8)
        .tolist()
    )
    planes = io.BytesIO(zstandard.decompress(data[1 + row_count :]))
    table = np.zeros((row_count, entry_count), "<i8")
    for row_bytes, plane_mask in zip(table.view(np.uint8), masks, strict=True):
        positions, count = slice(None), entry_count
        for byte_idx, is_used in enumerate(plane_mask):
            if byte_idx == SHORT_BYTES and any(plane_mask[byte_idx:]):
                is_wide = np.unpackbits(
                    np.frombuffer(planes.read((entry_count + 7) // 8), np.uint8)
                )
                count = len(positions := np.flatnonzero(is_wide.view(bool)))
            if is_used:
                row_bytes[byte_idx::8][positions] = np.frombuffer(
                    planes.read(count), np.uint8
                )
    np.cumsum(table[0], out=table[0])
    return table


def iter_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (packet for batch in batches for packet in batch.to_pylist())


def unpack_packets(
    packets: Iterable[dict], batch_size: int = MAX_ENTRIES_PER_BATCH
) -> Iterator[np.ndarray]:
    """Decompress packets and concatenate them into tables of bounded size."""
    pending, size = [], 0
    for packet in packets:
        pending.append(unpack(packet))
        size += packet["entries"]
        if size >= batch_size:
            table, pending, size = np.hstack(pending), [], 0
            yield table
    if pending:
        yield np.hstack(pending)


def sum_by_key(table: np.ndarray, key_rows: int) -> np.ndarray:
    """Group entries by the first `key_rows` rows and sum the remaining rows. The result is sorted by key."""
    order = argsort_rows(*table[:key_rows])
    starts = find_runs(*(keys[order] for keys in table[:key_rows]))[0]
    sums = table.take(order[starts], axis=1)
    for row in range(key_rows, len(table)):
        sums[row] = np.add.reduceat(table[row, order], starts)
    return sums


def sum_packets_by_key(packets: Iterable[dict], key_rows: int = 1) -> np.ndarray:
    """Apply `sum_by_key` across all packets. Memory scales with the number of distinct keys, not of packets."""
    total = None
    for table in unpack_packets(packets):
        if total is not None:
            table, total = np.hstack([total, table]), None
        total = sum_by_key(table, key_rows)
        del table
    return total


def add_up(
    packets: Iterator[dict],
    key_rows: int,
    cut: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's packets by key and repack each slice from `cut`, so no reader loads the whole partition."""
    first = next(packets)
    for table in cut(sum_packets_by_key(chain([first], packets), key_rows)):
        yield pa.record_batch(
            {
                "part": [first["part"]],
                "entries": [table.shape[1]],
                "data": [_compress_table(table)],
            }
        )

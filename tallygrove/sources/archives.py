"""Read delimited text from ZIP archives.

Python only decompresses the archives into chunks of lines; Spark splits the lines into fields.
Chunks of large archives are repartitioned first, while small archives are parsed without a shuffle.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, posexplode_outer, split
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrove.sources.fetched import header_positions, extract_named_columns

CHUNK_BYTES = 256 << 10
SMALL_ARCHIVE_BYTES = 64 << 10
CHUNK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("status", pa.string()),
        ("member_name", pa.string()),
        ("header", pa.string()),
        ("first_row_no", pa.int64()),
        ("lines", pa.list_(pa.string())),
    ]
)
# Exceptions raised by zipfile for truncated, corrupt, encrypted or unsupported archives.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_zipped_csv(
    files_df: DataFrame, columns: Mapping[str, str], separator: str = "\t"
) -> DataFrame:
    """Read the first `.csv` member of each archive as unquoted UTF-8 text with a header row.

    `columns` maps each output column to its name in the header. The result has `file_id`, `status`
    (`loaded`, `no_data` or `unreadable`), `member_name`, `row_no` (1-based) and those columns as
    strings. An archive without data lines produces one row with a null `row_no`.
    """
    pattern = re.escape(separator)
    is_small = length("file_bytes") <= SMALL_ARCHIVE_BYTES
    small_df, large_df = (
        files_df.where(size_filter)
        .select("file_id", "file_bytes")
        .mapInArrow(_decompress_batches, from_arrow_schema(CHUNK_SCHEMA))
        for size_filter in (is_small, ~is_small)
    )
    chunks_df = small_df.union(large_df.repartition("file_id", "first_row_no"))
    chunks_df = chunks_df.withColumn(
        "positions", header_positions(split("header", pattern), list(columns.values()))
    )
    lines_df = chunks_df.select("*", posexplode_outer("lines")).withColumns(
        {"row_no": expr("first_row_no + pos"), "cells": split("col", pattern)}
    )
    return extract_named_columns(
        lines_df, ["file_id", "status", "member_name", "row_no"], list(columns)
    )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for file_id, content in zip(
            batch["file_id"].to_pylist(), batch["file_bytes"], strict=True
        ):
            for chunk in _iter_archive_chunks(content.as_py()):
                buffer.append({"file_id": file_id, **chunk})
                buffer_size += (
                    len(chunk["status"])
                    + len(chunk.get("header", ""))
                    + sum(map(len, chunk.get("lines", ())))
                )
                if buffer_size >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
                    buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)


def _iter_archive_chunks(content: bytes) -> Iterator[dict]:
    """Yield an archive's data lines one chunk at a time, regardless of its uncompressed size."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = next(
            (entry for entry in archive.infolist() if entry.filename.endswith(".csv")),
            None,
        )
        if member:
            # Validate first: the checksum is only verified at EOF, and a corrupt archive must yield no lines.
            # Members that fit in one chunk, as most do, are kept in memory; others are decompressed twice.
            with archive.open(member) as stream:
                cached_bytes = stream.read(CHUNK_BYTES)
                while stream.read(CHUNK_BYTES):
                    cached_bytes = None
    except ARCHIVE_ERRORS:
        yield {"status": "unreadable"}
        return
    if not member:
        yield {"status": "no_data"}
        return

    chunk = {"status": "loaded", "member_name": member.filename, "first_row_no": 1}
    byte_stream = (
        archive.open(member) if cached_bytes is None else io.BytesIO(cached_bytes)
    )
    with io.TextIOWrapper(byte_stream, "utf-8-sig", "replace", newline="\n") as stream:
        while text := stream.read(CHUNK_BYTES) + stream.readline():
            lines = list(filter(None, text.replace("\r\n", "\n").split("\n")))
            if lines and "header" not in chunk:
                chunk["header"] = lines.pop(0)
            if lines:
                yield chunk | {"lines": lines}
                chunk["first_row_no"] += len(lines)
    if chunk["first_row_no"] == 1:
        yield chunk

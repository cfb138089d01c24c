"""Write pages to WARC archives and read them back, reassembling segmented records.

All file I/O goes through Spark, so any shared file system works and a retried task leaves no
partial archive. Each file is read once and streamed through its task record by record, so files
can be of any size. A record's segments may be spread across files in any order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrove.llm import warc_format
from tallygrove.llm.arrays import BLOCK_BYTES, reduce_sorted_groups
from tallygrove.llm.tables import STEP_SETTINGS, deduplicate_by_id, scratch_tables
from tallygrove.llm.warc_format import WarcFormatError, parse_int64
from tallygrove.session import run_concurrently, unless_set
from tallygrove.sources.storage import list_names, materialize, rename, new_work_folder
from tallygrove.sources.tables import write_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
# Row delimiter for Spark's text reader. It can also occur in a payload, so fragments are rejoined before parsing.
RECORD_START = "\nWARC/"
# Maps output columns to WARC header fields.
TEXT_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        **dict.fromkeys(TEXT_HEADER_FIELDS, pa.string()),
        "segments": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    [
        *RECORD_SCHEMA,
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total_length", pa.int64()),
    ]
)


@dataclass(frozen=True)
class WarcLayout:
    """Record and file sizes. `segment_bytes * records_per_file` bounds the file size (128 MB uncompressed by default)."""

    segment_bytes: int = 16_384
    records_per_file: int = 8_192
    chunk_bytes: int = 4_096
    compression_level: int = 1


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    layout: WarcLayout = WarcLayout(),
    date: datetime | None = None,
) -> None:
    """Write `pages` (page_id, url, html) to .warc.gz files in a new folder, with one gzip member per record.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written
    as a response and the others as revisit records. Responses longer than one segment are split
    into continuation records.

    Null HTML becomes an empty payload. URLs are percent-encoded as needed, and missing URLs become
    about:blank. Rows with a null id are dropped, the rest are deduplicated by id, and other columns
    are ignored.
    """
    spark, crawl_id = pages.sparkSession, uuid.uuid4()
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            record
            for page in rows
            for record in _records(page, crawl_id, timestamp, layout)
        )
        members = (
            {"payload": _encode_gzip_member(record, layout)} for record in records
        )
        return _to_record_batches(members, pa.schema({"payload": pa.binary()}))

    with scratch_tables(spark, "warc") as materializer:
        pages = pages.selectExpr(
            "BIGINT(page_id) page_id",
            "BINARY(url) url",
            "BINARY(nvl(html, '')) payload",
        )
        pages = deduplicate_by_id(pages, "page_id", "payload")
        revisit_candidates = pages.where(length("payload") >= min_revisit_bytes)
        content_hashes = materializer(
            revisit_candidates.select(
                "page_id", unhex(sha2("payload", 256)).alias("content")
            )
        )
        originals = content_hashes.groupBy("content").agg(
            F.min("page_id").alias("original"), count("*").alias("copies")
        )
        revisits = content_hashes.join(
            materializer(originals.where("copies > 1")), "content"
        ).where("page_id <> original")
        with_original = pages.join(
            materializer(revisits.select("page_id", "original")), "page_id", "left"
        )
        members = with_original.mapInArrow(
            serialize_pages, "payload binary"
        ).selectExpr("STRING(payload)")
        members.write.option("maxRecordsPerFile", layout.records_per_file).text(
            folder, "none", lineSep="\0"
        )

    def rename_part_file(name):
        rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    run_concurrently(spark, rename_part_file, list_names(spark, folder, "part-"))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the .warc and .warc.gz files at `path` into one `RECORD_SCHEMA` row per logical record.

    Continuations are grouped by origin, sorted, deduplicated and validated against the declared
    total length. An HTTP response's `payload` is its dechunked body, verified against the SHA-1
    digest if one is declared. Revisit records have no payload. If `payloads` is false, payloads are
    measured and verified, then discarded. Parsed records are written to shared storage.

    Corrupt data never fails the job: the record gets a null payload and a `problem` code. If a file
    is truncated or becomes unreadable, every record that is followed by another is returned, plus
    an error row with the file and the problem. A non-empty file with no readable records also
    produces an error row.
    """

    def batch_rows(rows, schema):
        output_rows = (
            row if payloads or row.get("origin") else row | {"payload": None}
            for row in rows
        )
        return _to_record_batches(output_rows, schema)

    def parse(batches):
        return batch_rows(
            (row if "origin" in row else _decode_record(row) for row in _scan(batches)),
            SEGMENT_SCHEMA,
        )

    with unless_set(spark, STEP_SETTINGS):
        parsed = _pieces(spark, path).mapInArrow(
            parse, from_arrow_schema(SEGMENT_SCHEMA)
        )
        parsed = write_table(parsed, new_work_folder(spark, "records"))
    reassembled = reduce_sorted_groups(
        parsed.where("origin IS NOT NULL"),
        ["origin"],
        lambda group: [_reassemble_segments(group)],
        from_arrow_schema(RECORD_SCHEMA),
        order=["number", "file"],
        finish=lambda rows: batch_rows(rows, RECORD_SCHEMA),
    )
    input_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).where("length > 0")
    unparsed_files = input_files.selectExpr("_metadata.file_path AS file").join(
        parsed.select("file").distinct(), "file", "anti"
    )
    records = (
        parsed.where("origin IS NULL").select(*RECORD_SCHEMA.names).union(reassembled)
    )
    return records.unionByName(
        unparsed_files.withColumn("problem", lit("no_records")),
        allowMissingColumns=True,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of responses and revisits, giving each revisit the size and digest of its original response.

    `refers_to` is the original response's page id. If that response is missing or corrupt, the
    revisit's `problem` is set to `missing_original`.
    """
    captures = records.where("record_type IN ('response', 'revisit')")
    index = materialize(
        captures.drop("payload", "file", "date", "content_type", "declared_digest")
    )
    responses = index.where("record_type = 'response'")
    targets = responses.where("problem IS NULL").groupBy(
        col("record_id").alias("refers_to_record")
    )
    targets = materialize(
        targets.agg(
            F.min(struct("page_id", "payload_bytes", "payload_digest")).alias("target")
        )
    )
    revisits = index.where("record_type = 'revisit'").join(
        targets, "refers_to_record", "left"
    )
    resolved = revisits.withColumns(
        {
            "payload_bytes": col("target.payload_bytes"),
            "payload_digest": col("target.payload_digest"),
            "refers_to": col("target.page_id"),
            "problem": expr("if(target IS NULL, 'missing_original', problem)"),
        }
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "segments",
        "problem",
    )


def _records(
    page: dict, crawl_id: uuid.UUID, date: str, layout: WarcLayout
) -> Iterator[bytes]:
    """Yield a page's revisit record or response segments. Record ids are deterministic across task retries."""

    def make_record_id(page_id, segment=1):
        return f"<urn:uuid:{uuid.uuid5(crawl_id, f'{page_id}/{segment}')}>"

    origin_id = make_record_id(page["page_id"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_PUNCTUATION),
    }
    first_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"] is not None:
        refers_to_id = make_record_id(page["original"])
        first_fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": refers_to_id,
        }
        yield warc_format.serialize_record(
            first_fields, warc_format.HTTP_RESPONSE_HEADER
        )
        return
    block = warc_format.encode_chunked_response(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        fields = first_fields
        if segment_number > 1:
            segment_id = make_record_id(page["page_id"], segment_number)
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": segment_id,
                **common_fields,
                "WARC-Segment-Origin-ID": origin_id,
            }
        if len(offsets) > 1:
            fields["WARC-Segment-Number"] = segment_number
        if segment_number == len(offsets) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield warc_format.serialize_record(
            fields, block[offset : offset + layout.segment_bytes]
        )


def _encode_gzip_member(record: bytes, layout: WarcLayout) -> bytes:
    """Compress a record to a gzip member, omitting the trailing zero byte that the writer's line separator restores.

    That byte is the most significant byte of the record length. It is nonzero for records of 16 MB
    or more, so an empty member is appended to supply the zero.
    """
    compressor = zlib.compressobj(layout.compression_level, wbits=31)
    member = compressor.compress(record) + compressor.flush()
    return member + _encode_gzip_member(b"", layout) if member[-1] else member[:-1]


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read each `file`, decompressed, as consecutive rows in one partition, with roughly one record per `piece`.

    Spark never splits compressed files. Uncompressed files may be split, so their rows are
    repartitioned by file and sorted back into order.
    """

    def read_fragments(pattern):
        text = spark.read.option("ignoreCorruptFiles", True).text(
            path, lineSep=RECORD_START, pathGlobFilter=pattern
        )
        sort_key = (
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
        )
        return text.selectExpr(
            "_metadata.file_path AS file", "BINARY(value) AS piece", sort_key
        )

    uncompressed = (
        read_fragments("*.warc")
        .repartition("file")
        .sortWithinPartitions("file", "place")
    )
    return read_fragments("*.warc.gz").drop("place").union(uncompressed.drop("place"))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row per physical record, with the raw block as `payload`. Segments also have an `origin`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, group in groupby(rows, itemgetter("file")):
        fragments = (
            RECORD_START.encode() + row["piece"] if index else row["piece"]
            for index, row in enumerate(group)
        )
        try:
            for fields, block in warc_format.parse_records(fragments):
                row = {
                    column: fields.get(name)
                    for column, name in TEXT_HEADER_FIELDS.items()
                }
                row |= {
                    "file": path,
                    "page_id": parse_int64(fields.get("page-id")),
                    "payload": block,
                }
                if (
                    "warc-segment-number" in fields
                    or row["record_type"] == "continuation"
                ):
                    row["origin"] = (
                        fields.get("warc-segment-origin-id") or row["record_id"] or path
                    )
                    row["number"] = parse_int64(fields.get("warc-segment-number"))
                    row["total_length"] = parse_int64(
                        fields.get("warc-segment-total-length")
                    )
                yield row | {"segments": 1}
        except WarcFormatError as error:
            yield {"file": path, "payload": None, "problem": str(error)}


def _reassemble_segments(segments: Iterator[dict]) -> dict:
    """Concatenate one origin's segments, which must be sorted by number, and decode the resulting record."""
    first = last = next(segments)
    blocks = [first["payload"]]
    problem = None if first["number"] == 1 else "missing_segment"
    for segment in segments:
        if segment["number"] != last["number"]:
            blocks.append(b"" if problem else segment["payload"])
            if segment["number"] != len(blocks):
                problem = "missing_segment"
        elif segment["payload"] != last["payload"]:
            problem = "conflicting_segments"
        last = segment
    if not problem and last["total_length"] != sum(map(len, blocks)):
        problem = (
            "missing_segment" if last["total_length"] is None else "wrong_total_length"
        )
    block = None if problem else b"".join(blocks)
    reassembled = {
        "record_id": first["origin"],
        "segments": len(blocks),
        "payload": block,
        "problem": problem,
    }
    return _decode_record(first | reassembled | {"origin": None})


def _decode_record(row: dict) -> dict:
    """Replace a logical record's raw block with its payload, add its size and digest, and verify the digest."""
    payload = row["payload"]
    if payload is None or row["record_type"] == "revisit":
        return row | {"payload": None}
    try:
        if row["record_type"] == "response" and (
            row["content_type"] or ""
        ).lower().startswith("application/http"):
            payload = warc_format.extract_response_payload(payload)
        digest = warc_format.payload_digest(payload)
        algorithm, _, declared_digest = (
            (row["declared_digest"] or "").upper().partition(":")
        )
        if (
            algorithm == "SHA1"
            and len(declared_digest) == len(digest)
            and declared_digest != digest
        ):
            raise WarcFormatError("wrong_digest")
    except WarcFormatError as error:
        return row | {"payload": None, "problem": str(error)}
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row["payload"] or b"") + 512
        if buffer_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)

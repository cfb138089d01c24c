"""Tests for WARC reading and writing. Pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import itertools

import pytest
from pyspark.sql.functions import count, lit, regexp_extract

from tallygrove.llm import jobs, sql, warc_format
from tallygrove.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from tallygrove.session import unless_set
from tests.llm.corpus import RandomTextGenerator
from tests.support import assert_matches_sql, assert_same_rows, make_df

SCHEMA = "page_id long, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"5;note=x\r\nHello\r\nA\r\n, archive!\r\n0\r\nExpires: never\r\n\r\n"
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(block, **fields):
    header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    header += f"Content-Type: application/http;\r\n msgtype=response\r\ncontent-length: {len(block)}\r\n"
    return b"WARC/1.0\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def segments(origin_id, block=CHUNKED_RESPONSE, total=None, **first_segment_fields):
    """Split the block into 12 segment records, so that numeric and lexicographic segment order differ."""
    chunks = [
        block[len(block) * i // 12 : len(block) * (i + 1) // 12] for i in range(12)
    ]
    lengths = {12: total or len(block)}
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": origin_id}
    return [
        record(
            chunks[0],
            Type="response",
            Record_ID=origin_id,
            Segment_Number=1,
            **first_segment_fields,
        )
    ] + [
        record(
            chunk,
            **continuation_fields,
            Segment_Number=n,
            Segment_Total_Length=lengths.get(n),
        )
        for n, chunk in enumerate(chunks[1:], 2)
    ]


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    nested_warc = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é"
    htmls = {
        9: "same",
        -3: "same",
        4: None,
        5: "",
        6: nested_warc * 40,
        7: "日本語" * 999,
        2**62: RandomTextGenerator(1).text(60_000),
    }
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in htmls.items()
    ]
    rows += [
        rows[0],
        (None, "x", "no id"),
        (10, None, "a"),
        (11, "http://example.org/é x\r\nWARC-Type: revisit", "b"),
    ]
    pages = make_df(spark, SCHEMA, rows).withColumn("original", lit(1))
    write_warc(
        pages,
        f"{tmp_path}/out",
        layout=WarcLayout(segment_bytes=500, records_per_file=100, chunk_bytes=7),
    )

    files = list(tmp_path.glob("out/*.warc.gz"))
    assert len(files) > 10
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"Type: continuation")
            for file in files
        )
        > 1000
    )
    records = read_warc(spark, f"{tmp_path}/out")
    htmls, originals = htmls | {10: "a", 11: "b"}, {9: -3, 5: 4}
    expected = [
        (page_id, None if page_id in originals else (html or "").encode(), None)
        for page_id, html in htmls.items()
    ]
    assert_same_rows(records.select("page_id", "payload", "problem"), expected)
    index = {row.page_id: row for row in resolve_revisits(records).collect()}
    for page_id, html in htmls.items():
        record_type = "revisit" if page_id in originals else "response"
        assert index[page_id][1:5] == (
            len((html or "").encode()),
            digest(html),
            record_type,
            originals.get(page_id),
        )
    assert (index[10].url, index[11].url) == (
        "about:blank",
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    )


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    raw_records = [
        *segments("<whole>", Payload_Digest=f"sha1:{digest('Hello, archive!')}") * 2,
        *segments("<no start>")[1:],
        *segments("<no end>")[:-1],
        *segments("<gap>")[:4] + segments("<gap>")[5:],
        *segments("<length>", total=3),
        *segments("<two versions>")
        + segments("<two versions>", CHUNKED_RESPONSE.replace(b"Hello", b"Hullo")),
        *segments("<framing>", CHUNKED_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        *segments("<digest>", Payload_Digest=f"sha1:{digest('other')}"),
        record(
            b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain", Type="response", Record_ID="<plain>"
        ),
        record(b"", Type="revisit", Record_ID="<orphan>", Refers_To="<gap>"),
    ]
    RandomTextGenerator(2).shuffle(raw_records)
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*raw_records[1::2], record(bytes(range(256)))]))[
            :-99
        ]
    )
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    records = read_warc(spark, str(tmp_path))
    assert_same_rows(
        records.select("record_id", "payload", "problem"),
        [
            ("<whole>", b"Hello, archive!", None),
            ("<plain>", b"5\r\nplain", None),
            ("<orphan>", None, None),
            *(
                (origin_id, None, "missing_segment")
                for origin_id in ("<no start>", "<no end>", "<gap>")
            ),
            ("<length>", None, "wrong_total_length"),
            ("<two versions>", None, "conflicting_segments"),
            ("<framing>", None, "bad_chunking"),
            ("<digest>", None, "wrong_digest"),
            (None, None, "truncated_archive"),
            (None, None, "bad_record_start"),
        ],
    )
    assert (
        resolve_revisits(records).filter("record_type = 'revisit'").first().problem
        == "missing_original"
    )


def test_preserves_binary_payloads_across_input_splits(spark, tmp_path):
    rng = RandomTextGenerator(3)
    parts = [b"\nWARC/", b"\nWARC", b"\r\n\r\n", b"\n", b"\xff\x00", record(b"nested")]
    blocks = {
        f"<{n}>": b"".join(rng.choices(parts, k=n % 9)) + rng.randbytes(n % 5)
        for n in range(300)
    }
    archive = b"".join(
        record(block, Type="resource", Record_ID=record_id)
        for record_id, block in blocks.items()
    )
    (tmp_path / "plain é.warc").write_bytes(archive)
    (tmp_path / "one member.warc.gz").write_bytes(gzip.compress(archive))
    with unless_set(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        records = read_warc(spark, str(tmp_path)).select(
            "record_id", "payload", "problem"
        )
    assert_same_rows(
        records, [(record_id, block, None) for record_id, block in blocks.items()] * 2
    )


def test_reports_gzip_member_truncated_at_any_offset(spark, tmp_path):
    members = [
        gzip.compress(record(b"a\nWARC/b", Type="resource", Record_ID=f"<{n}>"))
        for n in range(3)
    ]
    end_offsets = list(itertools.accumulate(map(len, members)))
    for size in range(end_offsets[-1] + 1):
        (tmp_path / f"{size}.warc.gz").write_bytes(b"".join(members)[:size])
    by_file = read_warc(spark, str(tmp_path), payloads=False).groupBy(
        regexp_extract("file", r"(\d+)\.warc", 1)
    )
    counts = by_file.agg(
        count("payload_digest"), count("problem"), count("payload")
    ).collect()
    assert sorted(int(row[0]) for row in counts) == list(range(1, end_offsets[-1] + 1))
    for size, record_count, error_count, payload_count in counts:
        complete_members = sum(end <= int(size) for end in end_offsets)
        assert (size, error_count, payload_count) == (
            size,
            int(size) not in end_offsets,
            0,
        )
        assert complete_members - error_count <= record_count <= complete_members


def test_parses_records_lazily_from_unbounded_stream():
    stream = (bytes([byte]) for byte in itertools.cycle(record(CHUNKED_RESPONSE)))
    assert [
        block for _, block in itertools.islice(warc_format.parse_records(stream), 3)
    ] == [CHUNKED_RESPONSE] * 3


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nHel", b"5\r\nHello\r\n", b"-1\r\n\r\n", b"zz\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(warc_format.WarcFormatError):
        warc_format.extract_response_payload(HTTP_HEADERS + body)


def test_respects_min_revisit_bytes_and_handles_large_unsegmented_record(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (5, "u", "x" * 2**24),
    ]
    write_warc(
        make_df(spark, SCHEMA, rows),
        f"{tmp_path}/out",
        min_revisit_bytes=3,
        layout=WarcLayout(segment_bytes=2**25),
    )
    index = resolve_revisits(read_warc(spark, f"{tmp_path}/out")).select(
        "page_id", "payload_bytes", "refers_to"
    )
    assert_same_rows(
        index, [(1, 2, None), (2, 2, None), (3, 3, None), (4, 3, 3), (5, 2**24, None)]
    )


def test_empty_table(spark, tmp_path):
    write_warc(make_df(spark, SCHEMA, []), f"{tmp_path}/out")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/out")).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, medium_dir), medium_dir, sql.ARCHIVE_PAGES
    )

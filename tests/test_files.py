"""Tests for CSV and archive ingestion. All file contents, including corrupt ones, are synthetic."""

import csv
import io
import logging
import math
import random
import re
import statistics
import zipfile
from fractions import Fraction

import pytest
from pyspark.sql.types import StructType

from tallygrove.plans import ingest, warehouse
from tallygrove.plans.ingest.survey_files import FILE_SCHEMAS
from tallygrove.plans.warehouse import sql
from tallygrove.sources import archives, fetched
from tallygrove.sources.csv_files import read_csv, write_csv
from tallygrove.sources.fetched import read_records
from tallygrove.sources.schemas import DOUBLE, FACTORS, INT, RAW_TABLES, STRING
from tallygrove.sources.tables import Warehouse
from tests.odd_tables import NOTES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    read_rows,
    to_tuples,
    write_inputs,
)

FILES_SCHEMA = "file_id long, file_name string, file_bytes binary"
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def build_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_header_and_records(file):
    text = (
        file["file_bytes"].decode("utf-8-sig")
        if file["file_name"].endswith(".csv")
        else ""
    )
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return header, records


def parse_typed_records(file):
    """Yield each record's typed values using Python's CSV reader, or None for a malformed record."""

    def cast_cell(cell, data_type):
        if not cell or data_type == STRING:
            return cell or None
        if not NUMBER_PATTERN.fullmatch(cell):
            raise ValueError(cell)
        if data_type == DOUBLE:
            return float(cell)
        number = Fraction(cell)
        limit = 2**31 if data_type == INT else 2**63
        if number.denominator != 1 or not -limit <= number < limit:
            raise ValueError(cell)
        return int(number)

    header, records = read_header_and_records(file)
    for record in records:
        try:
            cells = dict(zip(header[::-1], record[::-1], strict=True))
            yield {
                field.name: cast_cell(cells.get(field.name), field.dataType)
                for field in FILE_SCHEMAS[file["feed"]]
            }
        except ValueError:
            yield None


def read_first_csv_member(file):
    """Return the name and tab-separated rows of an archive's first CSV member, or (None, []) if unavailable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
        member = [name for name in archive.namelist() if name.endswith(".csv")][0]
    except (zipfile.BadZipFile, IndexError):
        return None, []
    return member, [
        line.split("\t")
        for line in re.split("\r?\n", archive.read(member).decode())
        if line
    ]


def archive_scores(file):
    _, lines = read_first_csv_member(file)
    for row_no, line in enumerate(lines[1:], 1):
        cells = dict(zip(lines[0], line, strict=False))
        numbers = {
            name: float(cell)
            for name, cell in cells.items()
            if NUMBER_PATTERN.fullmatch(cell.strip(" "))
        }
        factors = []
        for prefix in "EACNO":
            items = [f"{prefix}{item_no}" for item_no in range(1, 11)]
            odd, even = (
                [numbers[item] for item in subset if item in numbers]
                for subset in (items[::2], items[1::2])
            )
            forward, reverse = (even, odd) if prefix == "A" else (odd, even)
            if forward and reverse:
                factors.append(
                    round(
                        (
                            sum(forward) / len(forward)
                            + (6 - sum(reverse) / len(reverse))
                        )
                        / 2
                        * 100
                    )
                    / 100
                )
        if len(factors) == 5:
            yield file["file_id"], row_no, numbers.get("age"), cells.get(
                "gender"
            ) or None, *factors


def feed(data_dir, *feed_names):
    return [
        file for file in read_rows(data_dir, "downloads") if file["feed"] in feed_names
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "\u2028",
        "\ufeff",
        "\0",
        "null",
        "'",
    ]
    texts = [
        *NOTES,
        None,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(1500)),
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7e308, math.inf, None]
    rows = [(text, 2**62 + n, numbers[n % 5], text) for n, text in enumerate(texts)]
    df = make_df(spark, "first string, id long, x double, last string", rows)
    write_csv(df.limit(3), str(tmp_path / "out"))
    actual = to_tuples(write_csv(df, str(tmp_path / "out")).orderBy("id"))
    assert actual == [
        (first or None, row_id, x, last or None) for first, row_id, x, last in rows
    ]


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        "year,motive,rate\r\n2020,不貞行為,0.1\r\n2021,,\r\n".encode()
    )
    assert to_tuples(read_csv(spark, str(tmp_path))) == [
        (2020, "不貞行為", 0.1),
        (2021, None, None),
    ]


@pytest.mark.parametrize(
    "content", ["a,b\n1,junk\n", "a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n"]
)
def test_malformed_csv_fails_fast(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_records_are_validated_individually(spark):
    lines = [
        "n,extra,note",
        '1.0,,"a,""b""\r\nc"',
        "",
        "1e2,x, d ",
        "1.5,,",
        "2147483648,,",
        " 1,,",
        "1,",
        '"7",,""',
    ]
    files = [
        (1, "a.csv", "\ufeff".encode() + "\r\n".join(lines).encode()),
        (2, "empty.csv", b""),
        (3, "opaque.sav", b"n\n1\n"),
        (4, "latin.csv", b"n\n\xff\n"),
        (
            5,
            "ids.csv",
            b"id,id\n9007199254740993.0,x\n9223372036854775808,x\n9007199254740993.5,x",
        ),
    ]
    records = read_records(
        make_df(spark, FILES_SCHEMA, files),
        StructType.fromDDL("n int, id long, note string"),
    )
    valid_rows = [
        (1, 1, 1, None, 'a,"b"\r\nc'),
        (1, 2, 100, None, " d "),
        (1, 7, 7, None, None),
    ]
    valid_rows.append((5, 1, None, 2**53 + 1, None))
    assert_same_rows(
        records.filter("reason IS NULL AND row_no > 0").drop("reason", "record"),
        valid_rows,
    )
    assert_same_rows(
        records.filter("reason IS NOT NULL OR row_no IS NULL").select(
            "file_id", "row_no", "reason", "record"
        ),
        [
            (1, 3, "bad_value:n", "1.5,,"),
            (1, 4, "bad_value:n", "2147483648,,"),
            (1, 5, "bad_value:n", " 1,,"),
            (1, 6, "wrong_field_count", "1,"),
            (2, None, None, None),
            (3, None, "not_csv", None),
            (4, None, "not_utf8", None),
            (5, 2, "bad_value:id", "9223372036854775808,x"),
            (5, 3, "bad_value:id", "9007199254740993.5,x"),
        ],
    )


def test_integers_are_validated_with_exact_arithmetic(spark):
    edge_cases = "1e-400 2147483647.00000001e0 21474836.47e2 -2147483648.0 2147483648e0 0e999 -.0 1e400".split()
    generated = [
        f"{mantissa}e{exp}"
        for mantissa in ("1200", "-0.012", "+001.20", "12.")
        for exp in range(-4, 13)
    ]
    file = {
        "feed": "couples",
        "file_name": "a.csv",
        "file_bytes": "\n".join(["age", *edge_cases, *generated]).encode(),
    }
    expected = [
        (row_no, row and row["age"], not row)
        for row_no, row in enumerate(parse_typed_records(file), 1)
    ]
    assert expected[:3] == [(1, None, True), (2, None, True), (3, 2**31 - 1, False)]
    records = read_records(
        make_df(spark, FILES_SCHEMA, [(1, "a.csv", file["file_bytes"])]),
        FILE_SCHEMAS["couples"],
    )
    assert_same_rows(
        records.selectExpr("row_no", "age", "reason <=> 'bad_value:age'"), expected
    )


def test_large_file_is_split_into_bounded_batches(spark):
    content = ("a,b\n" + f"1,{'é' * 500}\n" * 3000 + "1,2\n" * 200_000).encode()
    batches = fetched.split_files(make_df(spark, FILES_SCHEMA, [(1, "f.csv", content)]))
    counts, sizes = zip(
        *to_tuples(
            batches.selectExpr("size(records)", "length(array_join(records, ''))")
        ),
        strict=True,
    )
    assert (
        sum(counts) == 203_000
        and max(counts) == fetched.RECORDS_PER_RUN
        and max(sizes) < fetched.RUN_BYTES + 502
    )


def test_quoted_fields_are_preserved_across_batches(spark, monkeypatch):
    monkeypatch.setattr(fetched, "RECORDS_PER_RUN", 100)
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('",\n\r a\\', k=rng.randint(0, 6))) for _ in "ab"]
        for _ in range(500)
    ]
    rows.append(['""x' * 50_000, "long"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], *rows])
    files = make_df(spark, FILES_SCHEMA, [(1, "f.csv", buffer.getvalue().encode())])
    records = read_records(files, StructType.fromDDL("a string, b string")).select(
        "row_no", "a", "b", "reason"
    )
    assert_same_rows(
        records, [(n, a or None, b or None, None) for n, (a, b) in enumerate(rows, 1)]
    )


def test_couples_ingest_loads_valid_records_and_quarantines_invalid(
    spark, medium_dir, tmp_path, caplog
):
    parsed = [
        (f["file_id"], n, row)
        for f in feed(medium_dir, "couples")
        for n, row in enumerate(parse_typed_records(f), 1)
    ]
    valid = [(file_id, n, *row.values()) for file_id, n, row in parsed if row]
    with caplog.at_level(logging.INFO, "tallygrove"):
        assert_same_rows(
            ingest.ingest_couples_files(spark, medium_dir, str(tmp_path)), valid
        )
    assert f"Loaded {len(valid)} couples records" in caplog.text
    assert spark.read.parquet(str(tmp_path / "couples_report")).first()[:2] == (
        len(valid),
        len(parsed) - len(valid),
    )
    quarantine = (
        spark.read.parquet(str(tmp_path / "couples_quarantine"))
        .select("file_id", "row_no")
        .dropna()
    )
    assert_same_rows(
        quarantine, [(file_id, n) for file_id, n, row in parsed if not row]
    )


def test_trait_file_report(spark, medium_dir):
    def summarize(file):
        parsed = list(parse_typed_records(file))
        honesty, flags = (
            [float(row[name]) for row in parsed if row and row[name] is not None]
            for name in ("honesty_humility", "had_relationship_dishonesty")
        )
        means = [
            statistics.mean(values) if values else None for values in (honesty, flags)
        ]
        stddev = statistics.stdev(honesty) if len(honesty) > 1 else None
        return (
            file["file_id"],
            len(parsed) - parsed.count(None),
            parsed.count(None),
            means[0],
            stddev,
            means[1],
        )

    assert_same_rows(
        ingest.ingest_trait_files(spark, medium_dir),
        [summarize(f) for f in feed(medium_dir, "trait")],
    )


def test_inferred_file_schemas(spark, medium_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(fetched, "RECORDS_PER_RUN", 5)

    def infer_schema(file):
        header, records = read_header_and_records(file)
        expected = FILE_SCHEMAS[file["feed"]].names
        yield from (
            (file["file_id"], name, "absent", None, None)
            for name in set(expected) - set(header)
        )
        for name in set(header):
            cells = {
                record[header.index(name)]
                for record in records
                if len(record) == len(header)
            } - {""}
            patterns = {
                "empty": "",
                "bigint": "[+-]?[0-9]+",
                "double": NUMBER_PATTERN,
                "string": "(?s).*",
            }
            dtype = next(
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, c) for c in cells)
            )
            yield file["file_id"], name, (
                "present" if name in expected else "extra"
            ), header.index(name) + 1, dtype

    duplicate_columns_file = {
        "file_id": -1,
        "feed": "trait",
        "file_name": "x.csv",
        "file_bytes": b"age,Age,age,\n+1,,x,1.\nshort\n",
    }
    files = [*feed(medium_dir, "couples", "trait"), duplicate_columns_file]
    expected = [
        row
        for file in files
        if file["file_name"].endswith(".csv")
        for row in infer_schema(file)
    ]
    assert_same_rows(
        ingest.infer_file_schemas(spark, write_inputs(tmp_path, {"downloads": files})),
        expected,
    )


def test_ingests_archives_from_table_and_directory(spark, medium_dir, tmp_path, caplog):
    files = feed(medium_dir, "questionnaire")
    expected = [row for file in files for row in archive_scores(file)]
    with caplog.at_level(logging.INFO, "tallygrove"):
        assert_same_rows(
            ingest.ingest_questionnaire_archives(spark, medium_dir, f"{tmp_path}/out"),
            expected,
        )
    assert (
        to_tuples(
            spark.read.parquet(f"{tmp_path}/out/factor_report").select("row_count")
        )
        == [(len(expected),)] * 5
    )
    assert "archives as unreadable" in caplog.text
    assert f"openness: {len(expected)} rows" in caplog.text

    for file in files:
        (tmp_path / f"wave {file['file_id']}.zip").write_bytes(file["file_bytes"])
    scores_from_dir = ingest.ingest_questionnaire_archives(
        spark, medium_dir, files_dir=str(tmp_path)
    )
    assert_same_rows(scores_from_dir.drop("file_id"), [row[1:] for row in expected])


def test_corrupt_archives_yield_no_lines_and_large_archives_are_chunked(
    spark, monkeypatch
):
    monkeypatch.setattr(archives, "CHUNK_BYTES", 16)
    monkeypatch.setattr(archives, "SMALL_ARCHIVE_BYTES", 1000)
    long_member = (
        "\nb\tx\ta\r\n"
        + "".join(f"{n}\té\t{-n}\tsurplus\r\n\n" for n in range(1, 2001))
        + "short"
    )
    contents = [
        build_zip_archive({"notes.txt": "", "z.csv": long_member, "a.csv": "a\n0\n"}),
        build_zip_archive({"z.csv": long_member})[:-30],
        build_zip_archive({"z.csv": long_member}, zipfile.ZIP_STORED).replace(
            b"short", b"shirt"
        ),
        build_zip_archive({"Z.CSV": "a\n1\n"}),
        build_zip_archive({"empty.csv": ""}),
        b"",
    ]
    files = make_df(
        spark,
        FILES_SCHEMA,
        [(n, "f.zip", content) for n, content in enumerate(contents)],
    )
    lines = [(0, "loaded", "z.csv", n, str(-n), str(n)) for n in range(1, 2001)]
    status_rows = [
        (1, "unreadable", None),
        (2, "unreadable", None),
        (3, "no_data", None),
        (4, "loaded", "empty.csv"),
    ]
    expected = [*lines, (0, "loaded", "z.csv", 2001, None, "short")]
    expected += [
        (*row, None, None, None) for row in [*status_rows, (5, "unreadable", None)]
    ]
    assert_same_rows(
        archives.read_zipped_csv(files, {"first": "a", "second": "b"}), expected
    )


def test_downloads_to_warehouse_deduplicates_refetched_files(
    spark, medium_dir, tmp_path
):
    downloads = read_rows(medium_dir, "downloads")
    downloads += [
        file | {"file_id": 2**50 + offset} for offset, file in enumerate(downloads[::7])
    ]
    newest_first = sorted(downloads, key=lambda file: -file["file_id"])
    earliest_downloads = {
        (file["feed"], file["file_name"], file["file_bytes"]): file
        for file in newest_first
    }.values()

    ingested = {"couples_survey": [], "trait_survey": [], "factor_scores": []}
    rejected = []
    for file in sorted(earliest_downloads, key=lambda file: file["file_id"]):
        if file["feed"] == "questionnaire":
            for _, _, age, gender, *factors in archive_scores(file):
                is_integer = (
                    NUMBER_PATTERN.fullmatch((gender or "").strip(" "))
                    and Fraction(gender).denominator == 1
                )
                scores = dict(zip(FACTORS, factors, strict=True))
                gender_code = int(Fraction(gender)) if is_integer else None
                ingested["factor_scores"].append(
                    {"age": age, "gender": gender_code, **scores}
                )
        else:
            ingested[f"{file['feed']}_survey"] += filter(
                None, parse_typed_records(file)
            )
            rejected += [
                (file["file_id"], n)
                for n, row in enumerate(parse_typed_records(file), 1)
                if not row
            ]
    base_tables = {
        table: read_rows(medium_dir, table)
        for table in RAW_TABLES
        if table not in ingested
    }
    numbered = {
        table: [row | {"line_no": n} for n, row in enumerate(rows, 1)]
        for table, rows in ingested.items()
    }
    expected_dir = write_inputs(tmp_path / "expected", base_tables | numbered)

    data_dir = write_inputs(tmp_path / "in", base_tables | {"downloads": newest_first})
    published = Warehouse(spark, f"{tmp_path}/out")
    assert_matches_sql(
        warehouse.downloads_to_warehouse(spark, data_dir, published.folder),
        expected_dir,
        sql.MART_FEATURES,
    )
    assert_matches_sql(
        published.read_table("dimensions", "dim_trait_norms"),
        expected_dir,
        sql.DIM_TRAIT_NORMS,
    )
    for table in ingested:
        assert_matches_sql(
            published.read_table("raw", table), expected_dir, f"SELECT * FROM {table}"
        )
    quarantine = published.read_table("raw", "quarantine")
    assert_same_rows(quarantine.select("file_id", "row_no").dropna(), rejected)
    assert {"unreadable", "not_csv", "wrong_field_count"} <= {
        row.reason for row in quarantine.collect()
    }

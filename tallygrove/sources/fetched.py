"""Read downloaded files as rows of `file_id`, `file_name` and `file_bytes`, and parse their CSV records.

Each file has its own header, and each record is identified by its position in the file. Spark's
CSV reader supports neither, so the task that reads a file only splits it into chunks of complete
records. Column expressions then parse and validate the fields.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    lit,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from tallygrove.functions.names import ColumnOrName, as_column, quoted
from tallygrove.functions.numeric import DECIMAL_PATTERN, parse_integer
from tallygrove.sources.schemas import LONG, STRING, build_schema
from tallygrove.sources.tables import read_input, repartition_if_needed

RECORDS_PER_RUN = 2000
RUN_BYTES = 256 << 10
RUN = build_schema(
    file_problem=STRING, header=STRING, first_row_no=LONG, records=ArrayType(STRING)
)
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CELL = rf'(?:"{QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = re.compile(rf"(?!\r?\n|\Z){CELL}(?:,{CELL})*+".encode())


def read_feed(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the files for the given feeds from the downloads table."""
    return repartition_if_needed(
        read_input(spark, data_dir, "downloads").where(col("feed").isin(*feeds)),
        "file_id",
    )


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files in `folder` in the downloads table's format. `file_id` is a hash of the path."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_name", "content AS file_bytes"
    )


def split_files(files_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each file into chunks of records and repartition them, so large files are parsed in parallel.

    Each chunk has its file's `header` (an array of names), `first_row_no` and `records` (an array of
    strings). Every file produces at least one chunk. If the file has no `.csv` extension or is not
    valid UTF-8, that chunk is empty and has `file_problem` set.
    """
    schema = StructType([*files_df.select("file_id", *keep).schema, *RUN])
    arrow_schema = to_arrow_schema(schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for metadata, content in zip(
                batch.drop_columns("file_bytes").to_pylist(),
                batch["file_bytes"],
                strict=True,
            ):
                for chunk in _iter_record_chunks(
                    metadata["file_name"], memoryview(content.as_buffer())
                ):
                    buffer.append(metadata | chunk)
                    buffer_size += (
                        1
                        + len(chunk.get("header") or "")
                        + sum(map(len, chunk["records"]))
                    )
                    if buffer_size >= RUN_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    chunks_df = files_df.select("file_id", *keep, "file_name", "file_bytes").mapInArrow(
        split_batches, schema
    )
    header = nvl(split_cells(col("header")), array())
    return chunks_df.repartition("file_id", "first_row_no").withColumn("header", header)


def _iter_record_chunks(name: str, content: memoryview) -> Iterator[dict]:
    """Yield a file's records in chunks of bounded size, without copying the whole file."""
    if not name.endswith(".csv"):
        yield {"file_problem": "not_csv", "first_row_no": 1, "records": []}
        return
    try:
        blocks = (
            bytes(content[start : start + RUN_BYTES])
            for start in range(0, len(content), RUN_BYTES)
        )
        for _ in codecs.iterdecode(blocks, "utf-8"):
            pass
    except UnicodeDecodeError:
        yield {"file_problem": "not_utf8", "first_row_no": 1, "records": []}
        return

    has_bom = bytes(content[:3]) == codecs.BOM_UTF8
    records = (match[0].decode() for match in RECORD.finditer(content, 3 * has_bom))
    chunk = {"header": next(records, None), "first_row_no": 1, "records": []}
    chunk_size = 0
    for row_no, record in enumerate(records, 1):
        if len(chunk["records"]) >= RECORDS_PER_RUN or chunk_size >= RUN_BYTES:
            yield chunk
            chunk = chunk | {"first_row_no": row_no, "records": []}
            chunk_size = 0
        chunk["records"].append(record)
        chunk_size += len(record)
    yield chunk


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(cell: Column) -> Column:
        unquoted = regexp_replace(cell, f'^"({QUOTED_TEXT})"?', "$1")
        return when(
            cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(cell)

    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({CELL})"), 1)
    return when(record.contains('"'), transform(raw_cells, unquote)).otherwise(
        split(record, ",")
    )


def header_positions(header: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return transform(
        lit(list(names)), lambda name: (array_position(header, name) - 1).cast("int")
    )


def extract_named_columns(
    rows: DataFrame, keep: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Extract named string columns from the `cells` array at `positions`. Empty and missing fields are null."""
    column_exprs = [
        f"nullif(get(cells, positions[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
    return rows.selectExpr(*keep, *column_exprs)


def read_records(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file's records and validate them against `schema`, matching columns by name.

    The result has `file_id`, `row_no` (1-based) and the typed columns. Invalid records also have a
    `reason` and their raw text in `record`. A file without records produces one row with a null
    `row_no`, and a `reason` if the file is unreadable.
    """
    chunks_df = split_files(files_df).withColumns(
        {"positions": header_positions("header", schema.names), "width": size("header")}
    )
    records_df = chunks_df.select("*", posexplode_outer("records")).withColumn(
        "cells", split_cells(col("col"))
    )
    metadata_exprs = [
        "file_id",
        "BIGINT(first_row_no + pos) AS row_no",
        "nvl(file_problem, if(array_size(cells) != width, 'wrong_field_count', NULL)) AS reason",
        "col AS record",
    ]
    cells_df = extract_named_columns(records_df, metadata_exprs, schema.names)

    numeric_exprs = {}
    for data_type in dict.fromkeys(
        field.dataType for field in schema if field.dataType != StringType()
    ):
        names, parsed_column = [
            field.name for field in schema if field.dataType == data_type
        ], f"_{data_type.typeName()}_cells"
        cells_df = cells_df.withColumn(
            parsed_column, _parse_numbers(array(*map(as_column, names)), data_type)
        )
        numeric_exprs |= {
            name: f"{parsed_column}[{index}]" for index, name in enumerate(names)
        }

    error_exprs = [
        f"if({quoted(name)} IS NOT NULL AND {numeric_expr} IS NULL, 'bad_value:{name}', NULL)"
        for name, numeric_expr in numeric_exprs.items()
    ]
    typed_df = cells_df.selectExpr(
        "file_id",
        "row_no",
        *(
            f"{numeric_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in schema.names
        ),
        f"coalesce({', '.join(['reason', *error_exprs])}) AS reason",
        "record",
    )
    return typed_df.withColumn("record", expr("nvl2(reason, record, NULL)"))


def _parse_numbers(cells: Column, kind: DataType) -> Column:
    """Parse each field as numeric type `kind`, or null if invalid. Integers may be written as `1.0` or `1e2`."""

    def parse(cell: Column) -> Column:
        if isinstance(kind, IntegralType):
            return parse_integer(cell, kind)
        return when(cell.rlike(DECIMAL_PATTERN), cell.try_cast(kind))

    return transform(cells, parse)

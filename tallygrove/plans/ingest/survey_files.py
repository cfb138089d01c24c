"""Ingest fetched CSV files from the couples survey and the personality studies."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    count_if,
    expr,
    get,
    greatest,
    lit,
    size,
    stddev_samp,
    transform,
    when,
    zip_with,
)

from tallygrove.functions.coding import decode
from tallygrove.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN
from tallygrove.sources.csv_files import write_csv
from tallygrove.sources.fetched import (
    read_feed,
    read_files,
    read_records,
    split_cells,
    split_files,
)
from tallygrove.sources.schemas import SCHEMAS, without_line_no
from tallygrove.sources.storage import cached, new_work_folder
from tallygrove.sources.tables import write_table

log = logging.getLogger(__name__)

FILE_SCHEMAS = {
    feed: without_line_no(SCHEMAS[f"{feed}_survey"]) for feed in ("couples", "trait")
}
VALID_RECORD_FILTER = "reason IS NULL AND row_no IS NOT NULL"
INVALID_RECORD_FILTER = "reason IS NOT NULL AND row_no IS NOT NULL"
# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
INFERRED_TYPES = ["empty", "bigint", "double", "string"]


def ingest_couples_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the couples files from the downloads table or `files_dir`, and return the valid records.

    Writes the valid and invalid record counts and the outcome rate to `couples_report`.
    """
    output_dir = output_dir or new_work_folder(spark, "couples")
    with cached(
        _read_validated_records(spark, data_dir, files_dir, "couples")
    ) as records_df:
        valid_df = _write_and_quarantine(records_df, output_dir, "couples")
        rate_expr = f"avg(CAST(had_infidelity != 0 AS INT)) FILTER (WHERE {VALID_RECORD_FILTER}) AS outcome_rate"
        report_df = records_df.selectExpr(
            f"count_if({VALID_RECORD_FILTER}) AS good_records",
            f"count_if({INVALID_RECORD_FILTER}) AS bad_records",
            rate_expr,
        )
        stats = write_table(report_df, f"{output_dir}/couples_report").first()
    log.info("Loaded %d couples records and quarantined %d; outcome rate %s", *stats)
    return valid_df


def ingest_trait_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the personality-study files from the downloads table or `files_dir`, and return a per-file report."""
    output_dir = output_dir or new_work_folder(spark, "trait")
    with cached(
        _read_validated_records(spark, data_dir, files_dir, "trait")
    ) as records_df:
        _write_and_quarantine(records_df, output_dir, "trait")
        flagged_df = records_df.selectExpr(
            "file_id",
            f"{VALID_RECORD_FILTER} AS good",
            f"{INVALID_RECORD_FILTER} AS bad",
            "if(good, honesty_humility, NULL) AS honesty",
            "if(good, had_relationship_dishonesty, NULL) AS dishonest",
        )
        report_df = flagged_df.groupBy("file_id").agg(
            count_if("good").alias("good_records"),
            count_if("bad").alias("bad_records"),
            avg("honesty").alias("honesty_mean"),
            stddev_samp("honesty").alias("honesty_std"),
            avg("dishonest").alias("dishonesty_rate"),
        )
        return write_table(report_df, f"{output_dir}/trait_file_report")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each fetched CSV file, and compare its columns with the feed's schema.

    Each chunk of records is reduced to one type per column with array functions, without exploding cells into rows.
    """
    files_df = read_feed(spark, data_dir, *FILE_SCHEMAS).filter(
        col("file_name").endswith(".csv")
    )
    column_count = size("header")
    cell_types = transform(
        "records", lambda record: transform(split_cells(record), _infer_type_index)
    )
    widest_types = aggregate(
        F.filter(cell_types, lambda types: size(types) == column_count),
        array_repeat(lit(0), column_count),
        lambda acc, types: zip_with(acc, types, lambda a, b: greatest(a, b)),
    )
    expected_cols = decode(
        "feed", {feed: lit(schema.names) for feed, schema in FILE_SCHEMAS.items()}
    )
    chunks_df = split_files(files_df, ["feed"]).select(
        "file_id",
        "header",
        widest_types.alias("types"),
        expected_cols.alias("expected"),
    )
    columns_df = chunks_df.selectExpr(
        "*", "explode(array_union(header, expected)) AS column_name"
    ).selectExpr(
        "*",
        "INT(nullif(array_position(header, column_name), 0)) AS column_no",
        "nvl2(column_no, if(array_contains(expected, column_name), 'present', 'extra'), 'absent') AS status",
    )
    inferred_type = get(lit(INFERRED_TYPES), expr("max(get(types, column_no - 1))"))
    return columns_df.groupBy("file_id", "column_name", "status", "column_no").agg(
        inferred_type.alias("inferred_type")
    )


def _infer_type_index(cell: Column) -> Column:
    """Return the index in INFERRED_TYPES of the narrowest type that can represent the cell's value."""
    return (
        when(cell == "", 0)
        .when(cell.rlike(INTEGER_PATTERN), 1)
        .when(cell.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3)
    )


def _read_validated_records(
    spark: SparkSession, data_dir: str, files_dir: str | None, feed: str
) -> DataFrame:
    files_df = (
        read_files(spark, files_dir) if files_dir else read_feed(spark, data_dir, feed)
    )
    return read_records(files_df, FILE_SCHEMAS[feed])


def _write_and_quarantine(
    records_df: DataFrame, output_dir: str, feed: str
) -> DataFrame:
    """Write valid records as CSV, and invalid records and unreadable files to a quarantine table."""
    valid_df = write_csv(
        records_df.filter(VALID_RECORD_FILTER).drop("reason", "record"),
        f"{output_dir}/{feed}_records",
    )
    quarantine_df = records_df.filter("reason IS NOT NULL").select(
        "file_id", "row_no", "reason", "record"
    )
    write_table(quarantine_df, f"{output_dir}/{feed}_quarantine")
    return valid_df

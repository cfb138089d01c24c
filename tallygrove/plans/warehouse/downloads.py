"""Ingest downloaded files and publish the warehouse in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trim

from tallygrove.functions.numeric import parse_integer
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.shaping import union_sources
from tallygrove.plans.ingest import questionnaires
from tallygrove.plans.ingest.survey_files import FILE_SCHEMAS, VALID_RECORD_FILTER
from tallygrove.plans.warehouse.build import publish_layers
from tallygrove.session import run_concurrently
from tallygrove.sources.fetched import read_feed, read_records
from tallygrove.sources.schemas import (
    INT,
    LONG,
    RAW_TABLES,
    SCHEMAS,
    STRING,
    build_schema,
)
from tallygrove.sources.storage import materialize, new_work_folder
from tallygrove.sources.tables import Warehouse, validate_input_schema, read_input

FEED_TABLES = {
    "couples": "couples_survey",
    "trait": "trait_survey",
    questionnaires.FEED: "factor_scores",
}
QUARANTINE_SCHEMA = build_schema(
    feed=STRING, file_id=LONG, row_no=LONG, reason=STRING, record=STRING
)


def downloads_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest the three feeds in the downloads table, build the warehouse from them, and return its mart.

    Repeated downloads are deduplicated. Valid records are numbered by file and position; invalid
    records and unreadable files go to `raw/quarantine`. The other four raw tables come from
    `data_dir`. All tables are published atomically, so a failed run leaves the previous release readable.
    """
    provided_tables = [
        table for table in RAW_TABLES if table not in FEED_TABLES.values()
    ]
    run_concurrently(
        spark,
        lambda table: validate_input_schema(spark, data_dir, table),
        ["downloads", *provided_tables],
    )
    duplicate_files = materialize(
        find_duplicate_files(read_input(spark, data_dir, "downloads"))
    )
    warehouse = Warehouse(
        spark, output_dir or new_work_folder(spark, "warehouse"), run_id
    )

    with warehouse.release() as release:

        def ingest_feed(feed: str) -> DataFrame:
            files = lookup_join(
                read_feed(spark, data_dir, feed),
                duplicate_files,
                ["file_id"],
                "file_id",
            )
            valid_df, quarantined_df = _split_valid_and_quarantined(
                files.filter("first_file_id IS NULL"), feed
            )
            table = FEED_TABLES[feed]
            numbered_df = number_rows(
                valid_df, "file_id", "line_no", ties=["row_no"]
            ).select(SCHEMAS[table].names)
            release.publish(lambda: numbered_df, "raw", table)
            return quarantined_df.withColumn("feed", lit(feed))

        quarantine = union_sources(
            run_concurrently(spark, ingest_feed, FEED_TABLES), QUARANTINE_SCHEMA
        )
        release.publish(lambda: quarantine, "raw", "quarantine")
        publish_layers(
            release,
            dict.fromkeys(RAW_TABLES, f"{release.folder}/raw")
            | dict.fromkeys(provided_tables, data_dir),
        )
    return warehouse.read_table("marts", "mart_features")


def find_duplicate_files(downloads: DataFrame) -> DataFrame:
    """Map each duplicate `file_id` to `first_file_id`, the lowest ID with the same feed, name and content hash."""
    dedup_keys = ["feed", "file_name", "digest"]
    files = materialize(
        downloads.selectExpr(
            "file_id", "feed", "file_name", "sha2(file_bytes, 256) AS digest"
        )
    )
    file_groups = files.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("first_file_id"), count("*").alias("fetches")
    )
    joined_df = lookup_join(
        files, file_groups.filter("fetches > 1"), dedup_keys, "file_id"
    )
    return joined_df.filter("file_id > first_file_id").select(
        "file_id", "first_file_id"
    )


def _split_valid_and_quarantined(
    files: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid records and quarantine entries with their rejection reasons."""
    if feed in FILE_SCHEMAS:
        records = materialize(read_records(files, FILE_SCHEMAS[feed]))
        return records.filter(VALID_RECORD_FILTER), records.filter(
            "reason IS NOT NULL"
        ).select("file_id", "row_no", "reason", "record")
    archive_rows = materialize(questionnaires.score_archive_rows(files))
    scores = questionnaires.filter_complete_scores(archive_rows).withColumn(
        "gender", parse_integer(trim("gender"), INT)
    )
    return scores, archive_rows.filter("status != 'loaded'").selectExpr(
        "file_id", "status AS reason"
    )

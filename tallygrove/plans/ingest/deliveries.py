"""Incrementally load CSV deliveries into the raw layer, mapping publisher headers to the table schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, replace, url_decode

from tallygrove.functions.coding import translate
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.shaping import nan_to_null
from tallygrove.session import run_concurrently
from tallygrove.sources.csv_files import read_csv, read_header
from tallygrove.sources.schemas import (
    LONG,
    RAW_TABLES,
    SCHEMAS,
    STRING,
    build_schema,
    without_line_no,
)
from tallygrove.sources.storage import list_names, make_folder, materialize, rename
from tallygrove.sources.tables import (
    create_local_table,
    input_path,
    stamp_table,
    read_commit_marker,
    write_table,
)

# Maps a column name to the alias it may have in delivered files.
DELIVERED_AS = {
    "survey_year": "year",
    "stat_year": "year",
    "group_name": "group",
    "stat_source": "source",
}
# English names of the Japanese motives and marriage durations in the published statistics.
MOTIVES = {
    "不貞行為": "infidelity",
    "性格が合わない": "personality_mismatch",
    "暴力を振るう": "domestic_violence",
    "異常性格": "abnormal_personality",
    "浪費する": "extravagance",
    "家庭を捨てて省みない": "family_abandonment",
    "精神的に虐待する": "psychological_abuse",
}
DURATIONS = {
    "0-4年": "0-4_years",
    "5-9年": "5-9_years",
    "10-14年": "10-14_years",
    "15-19年": "15-19_years",
    "20-24年": "20-24_years",
    "25-29年": "25-29_years",
    "30年以上": "30+_years",
}
LOAD_PREFIX = "load-"
RECEIPT = build_schema(table_name=STRING, first_line_no=LONG, row_count=LONG)


class TableLoadStats(NamedTuple):
    """Load statistics for one table in a delivery. The fingerprint covers record content and order."""

    first_line_no: int
    row_count: int
    fingerprint: int | None


def load_delivery(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    delivery_id: str | None = None,
    motives: Mapping[str, str] = MOTIVES,
    durations: Mapping[str, str] = DURATIONS,
) -> DataFrame:
    """Append `<delivery_dir>/<table>/*.csv` to the raw tables and return the line range loaded per table.

    Line numbers continue from earlier deliveries, ordered by file name and position. Columns are matched
    by name or publisher alias, and statistics without English labels are translated.

    Loads are idempotent on `delivery_id`, which defaults to the delivery directory. Reloading a delivery
    adds no rows, and raises an error if its records have changed. A missing column or malformed record
    fails the load before any rows are appended. Concurrent writers are not supported.
    """
    delivery_id = delivery_id or delivery_dir.rstrip("/")
    raw_dir = f"{warehouse_dir}/raw"
    tables = [
        table
        for table in RAW_TABLES
        if list_names(spark, f"{delivery_dir}/{table}", "", ".csv")
    ]
    if not tables:
        raise FileNotFoundError(
            f"No CSV files in a folder of {delivery_dir} that is named after a raw table"
        )
    committed_loads = _recover_committed_loads(spark, raw_dir)
    existing_stats = dict(committed_loads).get(delivery_id)
    staging_dir = f"{raw_dir}/_loads/{LOAD_PREFIX}{len(committed_loads):08d}"

    def stage_table(table: str) -> TableLoadStats:
        df = read_delivery_files(
            spark, table, f"{delivery_dir}/{table}/*.csv", motives, durations
        )
        signature = df.selectExpr(
            "count(*)", "bit_xor(xxhash64(to_json(struct(*))))"
        ).first()
        line_offset = sum(
            load_stats[table].row_count
            for _, load_stats in committed_loads
            if table in load_stats
        )
        if not existing_stats:
            write_table(
                df.withColumn("line_no", col("line_no") + line_offset),
                f"{staging_dir}/{table}",
            )
        return TableLoadStats(line_offset + 1, *signature)

    load_stats = dict(
        zip(tables, run_concurrently(spark, stage_table, tables), strict=True)
    )
    if not existing_stats:
        stamp_table(spark, staging_dir, json.dumps([delivery_id, load_stats]))
        _move_into_tables(spark, staging_dir, load_stats, raw_dir)
    elif _get_content_signatures(existing_stats) != _get_content_signatures(load_stats):
        raise ValueError(
            f"Delivery {delivery_id} was loaded with other records; give a new one its own delivery_id"
        )
    return create_local_table(
        spark,
        [
            (table, *stats[:2])
            for table, stats in (existing_stats or load_stats).items()
        ],
        RECEIPT,
    )


def read_delivery_files(
    spark: SparkSession,
    table: str,
    csv_path: str,
    motives: Mapping[str, str],
    durations: Mapping[str, str],
) -> DataFrame:
    """Read delivered files into the raw table's schema. Line numbers start at 1 and are independent of input splits."""
    target_schema = without_line_no(SCHEMAS[table])
    header = read_header(spark, csv_path) or target_schema.names
    renames = {
        DELIVERED_AS[name]: name
        for name in target_schema.names
        if name in DELIVERED_AS and name not in header
    }
    derived_cols = {
        "motive_en": translate("motive", motives),
        "group_en": translate("group_name", durations),
    }
    missing_cols = [
        name
        for name in target_schema.names
        if name not in {renames.get(source_col, source_col) for source_col in header}
    ]
    if missing_required_cols := [
        name for name in missing_cols if name not in derived_cols
    ]:
        raise ValueError(
            f"The files for {table} have no column {', '.join(missing_required_cols)}"
        )

    column_types = {field.name: field.dataType for field in target_schema}
    source_schema = build_schema(
        **{name: column_types.get(renames.get(name, name), STRING) for name in header}
    )
    source_df = read_csv(spark, csv_path, source_schema).selectExpr(
        "*",
        "_metadata.file_name _file",
        "_metadata.file_block_start _block",
        "monotonically_increasing_id() _place",
    )
    numbered_df = nan_to_null(
        _add_line_numbers(materialize(source_df))
    ).withColumnsRenamed(renames)
    return numbered_df.withColumns(
        {name: derived_cols[name] for name in missing_cols}
    ).select(SCHEMAS[table].names)


def _add_line_numbers(rows: DataFrame) -> DataFrame:
    """Add `line_no`. Sorts only one row per file block, which is safe because Spark already holds the block list."""
    blocks_df = rows.groupBy("_file", "_block").agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    # Decode file names, since Spark's percent-encoding would change the sort order.
    file_name = url_decode(replace("_file", lit("+"), lit("%2B")))
    preceding_row_count = F.sum("size").over(Window.orderBy(file_name, "_block")) - col(
        "size"
    )
    offsets_df = blocks_df.select(
        "_file", "_block", (preceding_row_count + 1 - col("first")).alias("_shift")
    )
    return lookup_join(rows, offsets_df, ["_file", "_block"], "_place").withColumn(
        "line_no", expr("_place + _shift")
    )


def _get_content_signatures(shares: Mapping[str, TableLoadStats]) -> dict[str, tuple]:
    return {
        table: (stats.row_count, stats.fingerprint) for table, stats in shares.items()
    }


def _recover_committed_loads(
    spark: SparkSession, raw_dir: str
) -> list[tuple[str, dict[str, TableLoadStats]]]:
    """Return the loads that have a commit marker, completing the latest one if it was interrupted after commit."""
    load_dirs = [
        f"{raw_dir}/_loads/{name}"
        for name in list_names(spark, f"{raw_dir}/_loads", LOAD_PREFIX)
    ]
    commits = [
        json.loads(marker)
        for load_dir in load_dirs
        if (marker := read_commit_marker(spark, load_dir))
    ]
    loads = [
        (
            delivery_id,
            {table: TableLoadStats(*stats) for table, stats in load_stats.items()},
        )
        for delivery_id, load_stats in commits
    ]
    if loads:
        _move_into_tables(spark, load_dirs[len(loads) - 1], loads[-1][1], raw_dir)
    return loads


def _move_into_tables(
    spark: SparkSession, folder: str, shares: Mapping[str, TableLoadStats], raw_dir: str
) -> None:
    for table in shares:
        make_folder(spark, input_path(raw_dir, table))
        for name in list_names(spark, f"{folder}/{table}", "part-"):
            rename(
                spark,
                f"{folder}/{table}/{name}",
                f"{input_path(raw_dir, table)}/{name}",
            )

"""Load the seven raw tables into the warehouse's raw layer via CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrove.functions.names import quoted
from tallygrove.operators.shaping import union_sources, nan_to_null
from tallygrove.session import run_concurrently
from tallygrove.sources.csv_files import write_csv
from tallygrove.sources.schemas import INT, RAW_TABLES, STRING, build_schema
from tallygrove.sources.storage import new_work_folder
from tallygrove.sources.tables import (
    create_local_table,
    input_path,
    read_input,
    write_table,
)


def load_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV, load the files into the raw layer, and profile every loaded column."""
    output_dir = output_dir or new_work_folder(spark, "raw")

    def export_and_load(table: str) -> DataFrame:
        csv_df = write_csv(
            nan_to_null(read_input(spark, data_dir, table)), f"{output_dir}/csv/{table}"
        )
        return write_table(csv_df, input_path(f"{output_dir}/raw", table))

    return profile_columns(
        dict(
            zip(
                RAW_TABLES,
                run_concurrently(spark, export_and_load, RAW_TABLES),
                strict=True,
            )
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, min/max values and total string length per column, scanning each column once.

    Pre-aggregates by value so that distinct counts do not require collecting all values in a single task.
    """
    column_types = [
        (table, column, dtype)
        for table, df in tables.items()
        for column, dtype in df.dtypes
    ]
    columns = [
        _ProfiledColumn(column_no, *entry)
        for column_no, entry in enumerate(column_types)
    ]

    def unpivot_columns(
        table: str, same_type_cols: Iterable[_ProfiledColumn]
    ) -> DataFrame:
        struct_exprs = [
            f"struct({column.number} AS column_no, {quoted(column.name)} AS value)"
            for column in same_type_cols
        ]
        return tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")

    def compute_stats(dtype: str) -> DataFrame:
        cols_by_table = groupby(
            (column for column in columns if column.kind == dtype),
            key=lambda column: column.table,
        )
        value_counts_df = (
            union_sources(unpivot_columns(*group) for group in cols_by_table)
            .groupBy("column_no", "value")
            .count()
        )
        numeric_expr, length_expr = (
            ("NULL", "length(value)") if dtype == "string" else ("value", "NULL")
        )
        return value_counts_df.groupBy("column_no").agg(
            expr("sum(count) AS row_count"),
            expr("sum(nvl2(value, count, 0)) AS filled_count"),
            expr("count(value) AS distinct_count"),
            expr(f"min(DOUBLE({numeric_expr})) AS min_value"),
            expr(f"max(DOUBLE({numeric_expr})) AS max_value"),
            expr(f"sum(count * BIGINT({length_expr})) AS total_chars"),
        )

    stats_df = union_sources(
        map(compute_stats, sorted({column.kind for column in columns}))
    )
    schema = build_schema(
        column_no=INT, table_name=STRING, column_name=STRING, kind=STRING
    )
    metadata_df = create_local_table(stats_df.sparkSession, columns, schema)
    return metadata_df.join(stats_df, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("row_count", "filled_count", "distinct_count")
        ),
        "min_value",
        "max_value",
        "if(kind = 'string', coalesce(total_chars, 0), NULL) AS total_chars",
    )


class _ProfiledColumn(NamedTuple):
    number: int
    table: str
    name: str
    kind: str

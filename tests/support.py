"""Test helpers for building small input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.sources.schemas import SCHEMAS
from tallygrove.sources.storage import materialize
from tallygrove.sources.tables import create_local_table


def make_df(spark, schema, rows):
    return create_local_table(spark, rows, StructType.fromDDL(schema))


def make_input_table(name, rows):
    """Build an Arrow table from dict rows using the declared schema. Omitted columns are null."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
    return (
        table.append_column("node_id", [range(len(table))])
        if name == "forest_nodes"
        else table
    )


def write_inputs(data_dir, tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(result):
    """Convert a DataFrame, Arrow table or list to tuples, casting timestamp columns to epoch microseconds."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within floating-point tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def matches(a, b):
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_doubles else a == b
        )

    actual_rows = sorted(to_tuples(actual), key=sort_key)
    expected_rows = sorted(to_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(matches, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""

    def get_schema(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} instead of {get_schema(expected)}"
    assert_same_rows(actual, expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df):
    """Execute a DataFrame and return each shuffle's column and row counts. Adaptive execution must be disabled."""

    def iter_exchange_stats(node):
        if node.nodeName() == "Exchange":
            yield node.output().size(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        for child_index in range(node.children().size()):
            yield from iter_exchange_stats(node.children().apply(child_index))

    df.collect()
    return list(iter_exchange_stats(df._jdf.queryExecution().executedPlan()))


def snapshot(directory):
    """Return the contents of every file under a directory, keyed by path."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def edit_table(warehouse, layer, name, transform):
    """Overwrite a published table in place to simulate a manual correction."""
    edited_df = materialize(transform(warehouse.read_table(layer, name)))
    edited_df.write.mode("overwrite").parquet(warehouse.table_path(layer, name))


def compute_pairwise_auc(scores, labels):
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    score_diffs = scores[labels, None] - scores[~labels]
    return (
        float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)
        if score_diffs.size
        else None
    )

"""Helpers for reading corpus tables, building row keys and materializing intermediate results."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tallygrove.functions.names import quoted
from tallygrove.session import unless_set
from tallygrove.sources.storage import scratch_folder
from tallygrove.sources.tables import input_path, write_table

Materializer = Callable[[DataFrame], DataFrame]

NARROW_ROWS_PER_FILE = 250_000
STEP_SETTINGS = {
    # Each step's result is written to shared storage, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table scan only if it has so few row groups that most cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < cores / 2
        and df.select(spark_partition_id()).distinct().count() < cores / 2
    ):
        return df.repartition(cores)
    return df


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a Parquet table in shared storage and reads it back.

    These tables survive executor loss. Spark also knows their size and can split skewed keys when
    joining against them, which it cannot do when an aggregation feeds the join directly.
    The tables are deleted when the context exits, so checkpoint any result needed afterwards.
    """
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder, unless_set(spark, STEP_SETTINGS):
        yield lambda df: write_table(df, f"{folder}/{next(table_ids)}")


def sized_materializer(keep: Materializer, rows: int) -> Materializer:
    """Wrap `keep` with a coalesce sized for about `rows` narrow rows, to avoid many small files per loop iteration."""
    num_files = math.ceil(rows / NARROW_ROWS_PER_FILE)
    return lambda df: keep(
        df.coalesce(max(num_files, df.sparkSession.sparkContext.defaultParallelism))
    )


def row_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_results(
    docs: DataFrame, results: DataFrame, on: Column | None = None, **columns: Column
) -> DataFrame:
    """Left-join `results`, matching its `key` to `on` (default: `row_key()`), and add or replace `columns`.

    All other columns of `results` are dropped, and column names shared with `docs` cause no ambiguity.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    keyed = docs.withColumn(join_key, row_key() if on is None else on)
    doc_columns = {name.lower(): keyed[quoted(name)] for name in docs.columns}
    new_columns = {name: column.alias(name) for name, column in columns.items()}
    return keyed.join(results, keyed[join_key] == results["key"], "left").select(
        *(doc_columns | new_columns).values()
    )


def deduplicate_by_id(df: DataFrame, id_column: str, *order: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the highest `order` values for each id.

    If there are no duplicates, only the id column is shuffled.
    """
    valid_df = df.filter(col(id_column).isNotNull())
    if (
        valid_df.select(id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_df
    row = struct("*")
    return (
        valid_df.groupBy(id_column)
        .agg(max_by(row, struct(*order, to_json(row))).alias("row"))
        .select("row.*")
    )

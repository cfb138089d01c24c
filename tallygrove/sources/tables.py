"""Parquet tables: inputs, published warehouse layers and small constant tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.session import run_concurrently
from tallygrove.sources.schemas import SCHEMAS
from tallygrove.sources.storage import exists, list_names, read_text, write_text_atomic

VIEW_LAYER = "staging"
RELEASE_PREFIX = "release-"

# A single directory for all input tables, or a mapping from table name to directory.
DataDir = str | Mapping[str, str]


def input_path(data_dir: DataDir, name: str) -> str:
    return f"{data_dir[name] if isinstance(data_dir, Mapping) else data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def validate_input_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError if a declared column is missing from the stored table or has a different type."""
    actual_types = dict(spark.read.parquet(input_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {name} does not match its declared schema: {'; '.join(mismatches)}"
        )


def repartition_if_needed(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work if it would otherwise leave most cores idle.

    A small input may have one split per core but only a single Parquet row group, so its non-empty
    partitions are counted. Uses hash partitioning on `unique_key` if given, and round-robin otherwise.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if cores / 2 <= num_partitions <= cores:
        num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    return df.repartition(cores, *unique_key) if num_partitions < cores / 2 else df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be scanned without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(df: DataFrame, path: str, stamp: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it.

    If given, `stamp` is written to a commit marker after the last data file. Overwriting removes the
    marker, so its presence guarantees that the table is complete and identifies the run that wrote it.
    """
    df.write.mode("overwrite").parquet(path)
    if stamp is not None:
        stamp_table(df.sparkSession, path, stamp)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently with `write_table`, each to `<folder>/<name>`."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


def stamp_table(spark: SparkSession, path: str, stamp: str) -> None:
    write_text_atomic(spark, f"{path}/_STAMP", stamp)


def read_commit_marker(spark: SparkSession, path: str) -> str | None:
    """Return the commit marker's value, or None if the table is missing or partially written."""
    return read_text(spark, f"{path}/_STAMP")


def releases(spark: SparkSession, folder: str) -> list[str]:
    """List the release directories in `folder`, newest first, including uncommitted ones."""
    return [
        f"{folder}/{name}"
        for name in reversed(list_names(spark, folder, RELEASE_PREFIX))
    ]


def next_release_path(spark: SparkSession, folder: str) -> str:
    versions = [
        int(release.rpartition(RELEASE_PREFIX)[2])
        for release in releases(spark, folder)
    ]
    return f"{folder}/{RELEASE_PREFIX}{max(versions, default=0) + 1:06d}"


@dataclass(frozen=True)
class Release:
    """The tables written by one run, invisible to warehouse readers until the release is committed."""

    spark: SparkSession
    folder: str

    def publish(
        self, build_df: Callable[[], DataFrame], layer: str, name: str
    ) -> DataFrame:
        """Publish a table or view and read it back. Tables already committed by this run are reused."""
        if layer == VIEW_LAYER:
            build_df().createOrReplaceTempView(name)
            return self.spark.table(name)
        path = input_path(f"{self.folder}/{layer}", name)
        if read_commit_marker(self.spark, path) is not None:
            return self.spark.read.parquet(path)
        return write_table(build_df(), path, stamp="")


@dataclass(frozen=True)
class Warehouse:
    """A layered warehouse under one directory. Staging is published as views, other layers as tables.

    Tables are stored in numbered releases at `<release>/<layer>/<name>.parquet`. Reads resolve to the
    latest committed release that contains the table, so nothing is overwritten in place.
    """

    spark: SparkSession
    folder: str
    run_id: str | None = None

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Open a release that is committed atomically on success and left uncommitted on failure.

        A restart with the same `run_id` resumes the release that it started.
        """
        latest_release = releases(self.spark, self.folder)[:1]
        if (
            self.run_id
            and latest_release
            and read_text(self.spark, f"{latest_release[0]}/_RUN") == self.run_id
        ):
            folder = latest_release[0]
        else:
            folder = next_release_path(self.spark, self.folder)
            write_text_atomic(self.spark, f"{folder}/_RUN", self.run_id or "")
        yield Release(self.spark, folder)
        if read_commit_marker(self.spark, folder) is None:
            stamp_table(self.spark, folder, self.run_id or "")

    def publish(
        self, build_df: Callable[[], DataFrame], layer: str, name: str
    ) -> DataFrame:
        """Publish a new version of a single table or view and read it back."""
        with self.release() as release:
            return release.publish(build_df, layer, name)

    def table_path(self, layer: str, name: str) -> str | None:
        """Return the path of a table's latest committed version, or None if it was never published."""
        for release in releases(self.spark, self.folder):
            path = input_path(f"{release}/{layer}", name)
            if (
                exists(self.spark, path)
                and read_commit_marker(self.spark, release) is not None
            ):
                return path
        return None

    def read_table(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view."""
        if layer == VIEW_LAYER:
            return self.spark.table(name)
        if path := self.table_path(layer, name):
            return self.spark.read.parquet(path)
        raise FileNotFoundError(
            f"No complete table {layer}/{name} in {self.folder}: build the warehouse first"
        )

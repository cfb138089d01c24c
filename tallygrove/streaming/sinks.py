"""Idempotent Parquet sinks for `foreachBatch`, which may replay a batch or fail partway through one.

Each write is keyed by batch ID and becomes visible only once its commit marker exists, so replaying
a batch has no effect and readers never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators.shaping import union_sources
from tallygrove.sources.storage import list_names
from tallygrove.sources.tables import read_commit_marker, write_table

BATCH_PREFIX = "batch-"
BATCHES_PER_SNAPSHOT = 16


class AppendTable:
    """An append-only table with one directory per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.holds(batch_id):
            _run_without_writing(batch_df)
        else:
            write_table(batch_df, self.path(batch_id), stamp=str(batch_id))

    def read(self) -> DataFrame:
        batch_ids = [
            int(name.removeprefix(BATCH_PREFIX))
            for name in list_names(self.spark, self.folder, BATCH_PREFIX)
        ]
        committed_ids = (
            batch_ids if batch_ids and self.holds(batch_ids[-1]) else batch_ids[:-1]
        )
        if not committed_ids:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet")
        return self.spark.read.parquet(*map(self.path, committed_ids))

    def holds(self, batch_id: int) -> bool:
        return read_commit_marker(self.spark, self.path(batch_id)) is not None

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH_PREFIX}{batch_id:010d}"


class SnapshotTable:
    """A full-refresh table. Writes alternate between two directories so the previous version stays readable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def replace(self, batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, min(self._versions())[1], stamp=str(batch_id))

    def read(self) -> DataFrame:
        batch_id, path = self.latest()
        if batch_id < 0:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet")
        return self.spark.read.parquet(path)

    def latest(self) -> tuple[int, str]:
        """Return the last committed batch ID (-1 if there is none) and its snapshot path."""
        return max(self._versions())

    def _versions(self) -> list[tuple[int, str]]:
        paths = [f"{self.folder}/version-{suffix}" for suffix in "ab"]
        return [
            (int(read_commit_marker(self.spark, path) or -1), path) for path in paths
        ]


class UpsertTable:
    """A keyed merge-on-read table. Rows are combined by `merge`, which must accept its own output as input.

    Rewriting a large table for every batch would cause heavy write amplification. Instead, batches are
    stored as deltas that are merged at read time and periodically compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.spark = spark
        self.snapshot = SnapshotTable(spark, folder)
        self.changes = AppendTable(spark, folder)
        self.merge = merge
        self.batches_per_snapshot = batches_per_snapshot

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id % self.batches_per_snapshot:
            self.changes.append(self.merge(batch_df), batch_id)
        elif batch_id > self.snapshot.latest()[0]:
            existing_dfs = [
                batch_df.sparkSession.read.schema(batch_df.schema).parquet(path)
                for path in self._paths()
            ]
            self.snapshot.replace(
                self.merge(union_sources([batch_df, *existing_dfs])), batch_id
            )
        else:
            _run_without_writing(batch_df)

    def read(self) -> DataFrame:
        paths = self._paths()
        return (
            self.merge(self.spark.read.parquet(*paths))
            if len(paths) > 1
            else self.snapshot.read()
        )

    def _paths(self) -> list[str]:
        batch_id, snapshot = self.snapshot.latest()
        delta_ids = range(batch_id + 1, batch_id + self.batches_per_snapshot)
        return (
            [snapshot, *map(self.changes.path, filter(self.changes.holds, delta_ids))]
            if batch_id >= 0
            else []
        )


def _run_without_writing(batch_df: DataFrame) -> None:
    """Run a replayed batch against the noop sink. Stateful operators only commit state if the batch is executed."""
    batch_df.write.format("noop").mode("append").save()

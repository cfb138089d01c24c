"""Incrementally load survey deliveries into the feature mart."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tallygrove.functions.coding import decode
from tallygrove.plans.warehouse.respondents import (
    DECODERS,
    KEY,
    RESPONDENT_SCHEMA,
    feature_mart,
    harmonise,
    with_keys,
)
from tallygrove.sources.schemas import LONG, STRING, build_schema
from tallygrove.sources.storage import exists, list_names
from tallygrove.sources.tables import (
    input_path,
    read_input,
    read_commit_marker,
    write_table,
)

log = logging.getLogger(__name__)

LOAD_PREFIX = "load-"
STORED_MART_SCHEMA = StructType(
    [*RESPONDENT_SCHEMA, *build_schema(record_id=LONG, **{KEY: STRING})]
)


class SourceLineRange(NamedTuple):
    """Row count and inclusive line number range for one source in one load."""

    rows: int
    first: int
    last: int

    def overlaps(self, other: SourceLineRange) -> bool:
        return self.first <= other.last and other.first <= self.last


class IncrementalMart:
    """An append-only mart stored as one folder per delivery.

    A load becomes visible once its commit marker is written, so an interrupted load leaves the mart unchanged.
    The markers also record each source's row count and line range, which give the ID offsets and identify
    overlapping loads, so merge cost scales with the delivery rather than the mart. Supports a single writer only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self) -> DataFrame:
        return feature_mart(self._scan(list(self._loads())))

    def merge(self, delivery: Mapping[str, DataFrame]) -> int:
        """Append new respondents from raw surveys keyed by source name, and return the number added.

        Previously loaded lines are skipped. Raises ValueError if such a line has different answers,
        since that means its line number was reused for another respondent.
        """
        loads = self._loads()
        incoming_df = harmonise(delivery)
        incoming_ranges = _get_line_ranges_by_source(incoming_df)

        overlapping_paths = [
            path
            for path, ranges in loads.items()
            if any(
                ranges[source].overlaps(incoming_ranges[source])
                for source in ranges.keys() & incoming_ranges.keys()
            )
        ]
        if overlapping_paths:
            range_filters = (
                (col("data_source") == source) & col("line_no").between(first, last)
                for source, (_, first, last) in incoming_ranges.items()
            )
            existing_df = self._scan(overlapping_paths).filter(
                reduce(or_, range_filters)
            )
            _check_line_conflicts(incoming_df, existing_df)
            incoming_df = incoming_df.join(
                existing_df, ["data_source", "line_no"], "left_anti"
            )
            incoming_ranges = _get_line_ranges_by_source(incoming_df)

        if incoming_ranges:
            offsets = {
                source: sum(
                    ranges[source].rows for ranges in loads.values() if source in ranges
                )
                for source in incoming_ranges
            }
            keyed_df = with_keys(incoming_df, decode("data_source", offsets))
            write_table(
                keyed_df,
                f"{self.folder}/{LOAD_PREFIX}{len(loads):08d}",
                stamp=json.dumps(incoming_ranges),
            )
        return sum(row_count for row_count, _, _ in incoming_ranges.values())

    def _loads(self) -> dict[str, dict[str, SourceLineRange]]:
        paths = [
            f"{self.folder}/{name}"
            for name in list_names(self.spark, self.folder, LOAD_PREFIX)
        ]
        return {
            path: {
                source: SourceLineRange(*line_range)
                for source, line_range in json.loads(commit_marker).items()
            }
            for path in paths
            if (commit_marker := read_commit_marker(self.spark, path))
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(STORED_MART_SCHEMA).parquet(*paths)


def merge_delivery(spark: SparkSession, data_dir: str, mart_dir: str) -> DataFrame:
    """Merge the surveys found in `data_dir` into the mart at `mart_dir`, and return the updated mart."""
    delivery = {
        source: read_input(spark, data_dir, f"{source}_survey")
        for source in DECODERS
        if exists(spark, input_path(data_dir, f"{source}_survey"))
    }
    if not delivery:
        raise FileNotFoundError(f"No survey in {data_dir}")
    mart = IncrementalMart(spark, mart_dir)
    log.info("Added %d respondents", mart.merge(delivery))
    return mart.read()


def _check_line_conflicts(incoming_df: DataFrame, existing_df: DataFrame) -> None:
    join_keys = ["data_source", "line_no"]
    row_hash = xxhash64(to_json(struct(*RESPONDENT_SCHEMA.names)))
    joined_df = incoming_df.select(*join_keys, row_hash.alias("new")).join(
        existing_df.select(*join_keys, row_hash.alias("old")), join_keys
    )
    if conflict := joined_df.filter("new != old").first():
        raise ValueError(
            f"Line {conflict.line_no} of {conflict.data_source} is already in the mart with other answers"
        )


def _get_line_ranges_by_source(respondents: DataFrame) -> dict[str, SourceLineRange]:
    line_ranges = respondents.groupBy("data_source").agg(
        count("*"), F.min("line_no"), F.max("line_no")
    )
    return {
        source: SourceLineRange(*line_range)
        for source, *line_range in line_ranges.collect()
    }

"""Bin training rows and pack them into compact blocks for tree training."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, signum

from tallygrove.model.features import fill_missing
from tallygrove.operators.distributions import VALUE_POSITION, frequencies
from tallygrove.operators.ordering import running_totals

# Random sampling is done per block, so changing this size changes the trained forest.
CELLS_PER_BLOCK = 50_000


def candidate_thresholds(
    df: DataFrame,
    fill_values: Mapping[str, float],
    max_bins: int,
    counts: DataFrame | None = None,
) -> list[np.ndarray]:
    """Return each feature's split thresholds, the midpoints between adjacent bins, in ascending order.

    Low-cardinality features get one bin per value. Other features use exact quantiles of the
    non-missing values, plus a dedicated bin for the fill value, which may account for most rows.
    Pass the features' precomputed `frequencies` as `counts` to avoid scanning `df`.
    """
    features = list(fill_values)
    feature_index = array_position(lit(features), col("column")) - 1
    fill_value = get(
        lit([float(value) for value in fill_values.values()]), feature_index.cast("int")
    )
    counts = (
        frequencies(df, features)
        if counts is None
        else counts.filter(feature_index >= 0)
    )
    counts = counts.filter("value IS NOT NULL").withColumn("different", lit(1))
    ranked = running_totals(
        counts, expr(VALUE_POSITION), ["frequency", "different"], ["column"], ["value"]
    )
    quantile = f"frequency_before * {max_bins - 2} DIV frequency_total"
    bins = ranked.groupBy(
        feature_index.alias("feature_no"),
        expr(f"if(different_total < {max_bins}, different_before, {quantile}) AS bin"),
        signum(col("value") - fill_value).alias("side"),
    )
    bin_ranges = [{(value, value)} for value in fill_values.values()]
    for row in bins.agg(
        expr("min(value) AS low"), expr("max(value) AS high")
    ).collect():
        bin_ranges[row.feature_no].add((row.low, row.high))
    return [
        _midpoints(*np.array(sorted(feature_ranges), float).T)
        for feature_ranges in bin_ranges
    ]


def count_cells(
    df: DataFrame, fill_values: Mapping[str, float], thresholds: Sequence[np.ndarray]
) -> DataFrame:
    """Count rows per `cell`, a group of rows with the same label and bins that no tree can distinguish.

    Each cell is encoded as one code per feature: `2 * bin + label`.
    """
    dtype = code_dtype(thresholds)

    def encode(batches):
        for batch in batches:
            labels, *columns = (column.to_numpy() for column in batch.columns)
            if ((labels < 0) | (labels > 1)).any():
                raise ValueError("Labels must be 0 or 1")
            bins = [
                bin_edges.searchsorted(values)
                for bin_edges, values in zip(thresholds, columns, strict=True)
            ]
            codes = (2 * np.column_stack(bins) + labels[:, None]).astype(
                dtype, order="C"
            )
            cells = pa.Array.from_buffers(
                pa.binary(codes.strides[0]), len(codes), [None, pa.py_buffer(codes)]
            )
            yield pa.record_batch({"cell": cells.cast(pa.binary())})

    imputed = fill_missing(
        df.select(col("label").cast("int"), *fill_values), fill_values
    )
    return imputed.mapInArrow(encode, "cell binary").groupBy("cell").count()


def pack_blocks(cells: DataFrame, cell_count: int, num_partitions: int) -> DataFrame:
    """Pack cells into one row per `block`, hashing and sorting by content so input partitioning has no effect.

    Blocks are reread at every tree level, so `counts` uses the smallest dtype that fits, stored in `count_type`.
    """

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        counts = table["count"].to_numpy()
        counts = counts.astype(np.min_scalar_type(counts.max()))
        packed = {
            "cells": [b"".join(table["cell"].to_numpy())],
            "counts": [counts.tobytes()],
        }
        return pa.table(
            {"block": table["block"][:1], **packed, "count_type": [counts.dtype.str]}
        )

    num_blocks = math.ceil(max(cell_count, 1) / CELLS_PER_BLOCK)
    bucketed = cells.withColumn(
        "block", expr(f"INT(pmod(xxhash64(cell), {num_blocks}))")
    )
    packed = bucketed.groupBy("block").applyInArrow(
        pack, "block int, cells binary, counts binary, count_type string"
    )
    return packed.repartitionById(min(num_partitions, num_blocks), "block")


def max_bin_count(thresholds: Sequence[np.ndarray]) -> int:
    """Return the maximum number of bins across all features."""
    return 1 + max(map(len, thresholds))


def code_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(2 * max_bin_count(thresholds) - 1)


def _midpoints(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return midpoints between bins, using the lower value where none exists (infinities or adjacent doubles)."""
    with np.errstate(invalid="ignore"):
        midpoints = highs[:-1] / 2 + lows[1:] / 2
    return np.where(midpoints < lows[1:], midpoints, highs[:-1])

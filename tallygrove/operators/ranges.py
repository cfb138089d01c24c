"""Range partitioning into ranges of roughly equal size, regardless of key distribution."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, nvl

MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 16

RangeBounds = list[list[int]]


def range_key(*columns: str) -> Column:
    """Build a composite sort key from integer columns, with nulls first."""
    return array(*(nvl(col(name).cast("long"), lit(-(2**63))) for name in columns))


def sample_range_bounds(
    df: DataFrame, key: Column, row_count: int, target_ranges: float
) -> RangeBounds:
    """Return 2^k - 1 ascending bounds that split `df` into about `target_ranges` evenly sized ranges.

    The bounds are collected once from a bounded sample, so they affect partitioning but not results.
    """
    num_ranges = min(2 ** math.ceil(math.log2(max(target_ranges, 1))), MAX_RANGES)
    if num_ranges == 1 or not row_count:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * num_ranges / row_count)
    sample = sorted(
        value for (value,) in df.select(key).sample(fraction, seed=0).collect()
    )
    return (
        [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]
        if sample
        else []
    )


def with_range_id(
    df: DataFrame, key: Column, bounds: Sequence[Sequence[int]]
) -> DataFrame:
    """Add `_range`, the number of bounds at or below the key, using a binary search unrolled into projections."""
    df = df.withColumns({"_key": key, "_range": lit(0)})
    stride = len(bounds) + 1
    while stride > 1:
        midpoints_sql = f"from_json('{json.dumps(bounds[stride // 2 - 1 :: stride])}', 'array<array<bigint>>')"
        df = df.withColumn(
            "_range", expr(f"2 * _range + if(_key >= {midpoints_sql}[_range], 1, 0)")
        )
        stride //= 2
    return df.drop("_key")

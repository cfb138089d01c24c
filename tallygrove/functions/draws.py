"""Deterministic random draws that depend only on the seed, column name and row id.

Unlike `rand`, the results are stable across task retries and repartitioning.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, floor, get, lit, log, sqrt

from tallygrove.functions.names import quoted


class RandomSource:
    """Random value generator for one column. Each call produces a new, independent draw per row."""

    def __init__(self, seed: int, name: str, row_id: str):
        self._streams = (f"{seed}/{name}/{stream_id}".encode() for stream_id in count())
        self._row_id = quoted(row_id)

    def uniform(self, low: float = 0.0, high: float = 1.0) -> Column:
        return low + expr(self._unit_interval()) * (high - low)

    def integer(self, low: int, high: int) -> Column:
        """Sample an integer uniformly from `low` to `high`, inclusive."""
        return (floor(self.uniform(0, high - low + 1)) + low).cast("int")

    def weighted(self, weights: Mapping[object, float]) -> Column:
        """Sample a key with probability proportional to its weight."""
        *edges, total = accumulate(weights.values())
        index = _bucket_index(
            self._unit_interval(), [f"{edge / total!r}D" for edge in edges]
        )
        return get(lit(list(weights)), index)

    def normal(self, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.uniform()) * -2)
        return mean + stddev * radius * cos(self.uniform(0, math.tau))

    def exponential(self, mean: float) -> Column:
        return log(self.uniform()) * -mean

    def chance(self, probability: Column | float) -> Column:
        """Return true with the given probability, which may vary by row."""
        return self.uniform() < probability

    def blocks(self, sizes: Sequence[int]) -> Column:
        """Assign 1-based block numbers to consecutive row id ranges; any remaining rows form one final block."""
        return (
            _bucket_index(self._row_id, [str(end + 1) for end in accumulate(sizes)]) + 1
        ).cast("bigint")

    def _unit_interval(self) -> str:
        """Return SQL for a uniform draw strictly between 0 and 1, using the top 52 bits of a salted hash."""
        salt = int.from_bytes(
            hashlib.blake2b(next(self._streams), digest_size=7).digest(), "big"
        )
        return f"((shiftrightunsigned(xxhash64({salt}L, {self._row_id}), 12) + 0.5D) / {2**52}D)"


def _bucket_index(value_sql: str, edges: Sequence[str]) -> Column:
    if not edges:
        return lit(0)
    cases = " ".join(
        f"WHEN {value_sql} < {edge} THEN {index}" for index, edge in enumerate(edges)
    )
    return expr(f"CASE {cases} ELSE {len(edges)} END")

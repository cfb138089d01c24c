"""Bloom filtering of the large side of a join before the shuffle, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

BLOOM_FILTER_WORDS = 2**21


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, hash_column: str) -> DataFrame:
    """Return all rows whose 64-bit hash occurs in `keys_df`, plus possible false positives.

    Each hash sets three bits in one word of a Bloom filter. The filter is capped at `BLOOM_FILTER_WORDS`
    rows, so it can always be broadcast; the false positive rate rises beyond roughly ten million hashes.
    """
    slot = f"{hash_column} & {BLOOM_FILTER_WORDS - 1}"
    mask = " | ".join(
        f"shiftleft(1L, INT(shiftright({hash_column}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom = keys_df.groupBy(expr(f"{slot} AS filter_slot")).agg(
        expr(f"bit_or({mask}) AS filter_bits")
    )
    return df.join(
        broadcast(bloom),
        expr(f"filter_slot = {slot} AND (({mask}) & ~filter_bits) = 0"),
        "left_semi",
    )

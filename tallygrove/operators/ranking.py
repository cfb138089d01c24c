"""Top-k reports and fixed-size samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)


def top_k(
    df: DataFrame, order_by: str, tiebreaker: str, k: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows by descending numeric `order_by`, then ascending `tiebreaker`, ranked from 1."""
    top_df = df.orderBy(desc(order_by), tiebreaker).limit(k)
    sort_struct = struct(
        isnull(order_by), -col(order_by), tiebreaker, struct(*df.columns).alias("row")
    )
    ranked_df = top_df.agg(
        sort_array(collect_list(sort_struct)).alias("entries")
    ).select(posexplode("entries"))
    return ranked_df.select((col("pos") + 1).alias(rank_col), "col.row.*")


def sample_n(df: DataFrame, row_id: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Return a uniform sample of exactly `n` rows (or all, if fewer), independent of partitioning.

    Selects the rows with the lowest seeded hashes of their unique ID. Each task keeps at most `n` rows.
    """
    return df.orderBy(xxhash64(lit(seed), row_id), row_id).limit(n)

"""Left joins that enrich a large table while preserving all of its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod

from tallygrove.sources.storage import materialize

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 1024


def star_join(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each dimension on its key in `dimensions`, skipping columns already in the fact table.

    No dimension is broadcast, because a respondent dimension is as large as the fact table.
    """
    for join_key, dimension_df in dimensions.items():
        duplicate_cols = (set(dimension_df.columns) & set(fact_df.columns)) - {join_key}
        fact_df = fact_df.join(dimension_df.drop(*duplicate_cols), join_key, "left")
    return fact_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a narrow lookup table on join keys that may be heavily skewed in `df`.

    The lookup is counted first and broadcast if it is small. Otherwise the join is salted with a hash
    of `id_col` to spread hot keys, and each lookup row is replicated for the salts in use.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_df), list(join_keys), "left")
    salted_df = df.withColumn("_salt", pmod(F.hash(id_col), NUM_SALT_BUCKETS))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")

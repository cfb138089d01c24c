"""Per-user event ordering and sessionization that tolerate heavy skew on the user key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    expr,
    lag,
    lit,
    max_by,
    rank,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tallygrove.functions.times import to_microseconds, period_start
from tallygrove.operators.ranges import (
    RangeBounds,
    sample_range_bounds,
    range_key,
    with_range_id,
)
from tallygrove.sources.storage import materialize

ROWS_PER_RANGE = 2_000_000


def with_previous_row(
    df: DataFrame,
    user_col: str,
    order_by: Sequence[str],
    lag_cols: Sequence[str],
    number: str,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number each user's rows from 1 and add `previous`, a struct of the preceding row's `lag_cols`.

    `user_col` and `order_by` must be non-null integer columns that together identify a row. The table is
    partitioned into near-equal ranges, with one window per user and range. Only users on a boundary span
    ranges, so propagating their counts and last rows takes at most two rows per range.

    If `deduplicate` is given, the input may contain duplicates, which count once. Duplicates are adjacent
    in the window and are dropped there, avoiding an extra shuffle. The function is only used to count the
    rows of boundary users and to deduplicate hot keys that would overload a single task.
    """
    df = materialize(df)
    key = range_key(user_col, *order_by)
    row_count = df.count()
    bounds = sample_range_bounds(
        df,
        key,
        row_count,
        max(
            row_count / ROWS_PER_RANGE,
            4 * df.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    ranged_df = with_range_id(df, key, bounds)
    row_struct = struct(*lag_cols)

    boundary_df = ranged_df.filter(
        col(user_col).isin(sorted({bound[0] for bound in bounds}))
    )
    range_summary_df = boundary_df.groupBy(user_col, "_range").agg(
        count("*").alias("rows"), max_by(row_struct, struct(*order_by)).alias("last")
    )
    if deduplicate:
        counts = (
            deduplicate(boundary_df)
            .groupBy(user_col, "_range")
            .agg(count("*").alias("rows"))
        )
        range_summary_df = range_summary_df.drop("rows").join(
            counts, [user_col, "_range"]
        )
        ranged_df = _deduplicate_hot_keys(ranged_df, key, bounds, deduplicate)
    range_window = Window.partitionBy(user_col).orderBy("_range")
    carryover_df = range_summary_df.select(
        user_col,
        "_range",
        (F.sum("rows").over(range_window) - col("rows")).alias("_rows_before"),
        lag("last").over(range_window).alias("_last_before"),
    )

    event_window = Window.partitionBy(user_col, "_range").orderBy(*order_by)
    row_number = F.row_number().over(event_window)
    is_duplicate = lit(False)
    if deduplicate:
        row_number, is_duplicate = dense_rank().over(
            event_window
        ), row_number > rank().over(event_window)
    # Lagging `row_struct` directly would build it before the shuffle, so its columns would be shuffled and sorted twice.
    previous = struct(*(lag(name).over(event_window).alias(name) for name in lag_cols))
    return (
        ranged_df.withColumns(
            {number: row_number, "previous": previous, "_copy": is_duplicate}
        )
        .filter("NOT _copy")
        .join(broadcast(carryover_df), [user_col, "_range"], "left")
        .select(
            *df.columns,
            (zeroifnull("_rows_before") + col(number)).alias(number),
            when(col(number) > 1, col("previous"))
            .otherwise(col("_last_before"))
            .alias("previous"),
        )
    )


def sessionize_spans(
    spans: DataFrame,
    user_col: str,
    start: str,
    end: str,
    gap: timedelta,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Merge each user's time spans that are at most `gap` apart into sessions. The output can be merged again.

    `aggregations` maps each additional column to its SQL aggregate function. Spans that start within
    one period of length `gap` always share a session and are pre-aggregated before the shuffle, so the
    window processes at most one row per user and period, regardless of skew.
    """
    agg_exprs = [
        expr(f"{function}({name}) AS {name}")
        for name, function in {start: "min", end: "max", **aggregations}.items()
    ]
    periods_df = spans.groupBy(user_col, period_start(start, gap)).agg(*agg_exprs)

    user_window = Window.partitionBy(user_col).orderBy(start)
    previous_max_end = F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = periods_df.withColumn(
        "_opens",
        unix_micros(start) - unix_micros(previous_max_end) > to_microseconds(gap),
    )
    sessionized_df = flagged_df.withColumn(
        "_visit", count_if("_opens").over(user_window)
    )
    return sessionized_df.groupBy(user_col, "_visit").agg(*agg_exprs).drop("_visit")


def _deduplicate_hot_keys(
    df: DataFrame,
    key: Column,
    bounds: RangeBounds,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate keys that repeat in `bounds`, since those have enough duplicates to fill a whole range."""
    hot_keys = sorted(
        {tuple(bound) for bound, next_bound in pairwise(bounds) if bound == next_bound}
    )
    if not hot_keys:
        return df
    is_hot_key = key.isin([lit(list(hot_key)) for hot_key in hot_keys])
    return df.filter(~is_hot_key).unionByName(deduplicate(df.filter(is_hot_key)))

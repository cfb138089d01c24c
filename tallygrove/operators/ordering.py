"""Row numbers and running totals over groups that may be too large for one task.

A window over a whole group would sort it in a single task. Instead, rows are range-partitioned by
sort key into ranges of roughly equal size. Each range is summed in its own window, then offset by
the total of all preceding ranges. The offsets table stays small, with one row per group and range,
regardless of key distribution. Rows are shuffled once, and the result is independent of the range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import IntegralType

from tallygrove.functions.names import ColumnOrName, as_column, quoted
from tallygrove.operators.ranges import sample_range_bounds, range_key, with_range_id
from tallygrove.sources.storage import materialize

MAX_WINDOW_ROWS = 250_000


def number_rows(
    df: DataFrame,
    order_by: ColumnOrName,
    name: str,
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
    offset: Column | int = 0,
    group_size: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers within each group, starting at `offset` + 1.

    Rows are sorted by the integer column `order_by`, then by the tiebreaker columns in `ties`.
    `group_size` names an optional output column for the group's row count. The key columns are
    scanned several times, so `df` must be deterministic.
    """
    cumulative_df = _with_running_totals(
        df.selectExpr("*", "1 AS _rows"), order_by, ["_rows"], by, ties
    )
    size_cols = [F.col("_rows_total").alias(group_size)] if group_size else []
    return cumulative_df.select(
        *map(as_column, df.columns),
        (expr("_rows_before + 1") + offset).alias(name),
        *size_cols,
    )


def running_totals(
    counts: DataFrame,
    position: ColumnOrName,
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `<col>_before` (sum of the group's preceding rows) and `<col>_total` for each value column.

    `counts` is materialized so it is computed only once. `position` must be an integer sort key
    with few duplicates per group.
    """
    output_cols = [
        f"{col}_{suffix}" for col in value_cols for suffix in ("before", "total")
    ]
    cumulative_df = _with_running_totals(
        materialize(counts), position, value_cols, by, ties
    )
    return cumulative_df.selectExpr(*map(quoted, [*counts.columns, *output_cols]))


def _with_running_totals(
    df: DataFrame,
    position: ColumnOrName,
    value_cols: Sequence[str],
    by: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    df, order = df.withColumn("_position", as_column(position)), ["_position", *ties]
    if not by or any(df.schema[name].nullable for name in by):
        # Wrap the group keys in a non-null struct so the join below does not drop rows.
        df, by = df.withColumn("_group", struct(*by)), ["_group"]
    integer_ties = takewhile(
        lambda name: isinstance(df.schema[name].dataType, IntegralType), ties
    )
    sort_key = range_key("_position", *integer_ties)
    row_count = df.count()
    bounds = sample_range_bounds(
        df, sort_key, row_count, row_count / max(MAX_WINDOW_ROWS, 1)
    )
    if not bounds:
        return _running_totals_single_window(df, by, order, value_cols)

    ranged_df = with_range_id(df, sort_key, bounds)
    partition_keys = ["_range", *by]
    range_totals = ranged_df.groupBy(*partition_keys).agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )
    offsets = materialize(
        _running_totals_single_window(range_totals, by, ["_range"], value_cols).drop(
            *value_cols
        )
    )
    within_exprs = (
        f"{_window_sum_sql(col, partition_keys, order, '1 PRECEDING')} AS {col}_within"
        for col in value_cols
    )
    before_exprs = {
        f"{col}_before": expr(f"{col}_before + {col}_within") for col in value_cols
    }
    return (
        ranged_df.selectExpr("*", *within_exprs)
        .join(offsets, partition_keys)
        .withColumns(before_exprs)
    )


def _running_totals_single_window(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{_window_sum_sql(col, by, order, '1 PRECEDING')} AS {col}_before"
            for col in value_cols
        ),
        *(
            f"{_window_sum_sql(col, by, order, 'UNBOUNDED FOLLOWING')} AS {col}_total"
            for col in value_cols
        ),
    )


def _window_sum_sql(
    value_col: str, by: Sequence[str], order: Sequence[str], frame_end: str
) -> str:
    window = f"PARTITION BY {', '.join(map(quoted, by))} ORDER BY {', '.join(map(quoted, order))}"
    return f"coalesce(sum({value_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}), 0)"

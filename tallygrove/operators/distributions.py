"""Frequencies, moments and quantiles of numeric columns.

Exact quantiles are computed from a frequency table, which map-side aggregation keeps very small for rating
scales. Unlike Spark's `percentile`, this works even when the distinct values do not fit in one task's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from tallygrove.functions.names import quoted
from tallygrove.functions.numeric import floor_to
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.ordering import running_totals
from tallygrove.operators.shaping import union_sources
from tallygrove.sources.schemas import DOUBLE, LONG, STRING, build_schema
from tallygrove.sources.tables import create_local_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MAX_SKETCHES = 16_384
# Integer sort key, non-decreasing in `value`, with twelve digits of precision across the full range of doubles.
VALUE_POSITION = (
    f"CAST(signum(value) * least(log2(abs(value)) + 1075, 2100) * {2**40}D AS BIGINT)"
)


def frequencies(
    df: DataFrame, columns: Sequence[str], name: str = "column", by: Sequence[str] = ()
) -> DataFrame:
    """Count the `frequency` of each `value` per column and group. NaN is treated as null."""
    # Encode names as positions and null as NaN so the grouping keys stay in the aggregation's fast hash map.
    values_sql = ", ".join(
        f"coalesce(DOUBLE({quoted(column)}), DOUBLE('NaN'))" for column in columns
    )
    long_df = df.selectExpr(*map(quoted, by), f"posexplode(array({values_sql}))")
    counts = long_df.groupBy(*by, "pos", "col").agg(expr("count(*) AS frequency"))
    return counts.select(
        *by, _name_at_pos(columns, name), expr("nanvl(col, NULL) AS value"), "frequency"
    )


def describe_frequencies(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute summary statistics per group from a table of `value` and `frequency`.

    Returns `row_count` (including nulls), `filled_count` (non-null), `mean`, sample `std`, `min`, `max`
    and each quantile, interpolated linearly at position p * (n - 1) of the sorted values.
    """
    return _summarise(_with_cumulative_counts(counts, by), by, quantiles)


def percentile_ranks_and_z_scores(
    counts: DataFrame, query_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the exact `percentile_rank` and `z_score` of each distinct `value` in `query_df`.

    Each value is compared with its group in `counts`. Ties get half weight (mid-rank).
    """
    probes_df = query_df.selectExpr(
        *map(quoted, by), "value", "0L AS frequency", "true AS asked"
    )
    union_df = (
        counts.withColumn("asked", lit(False))
        .unionByName(probes_df)
        .filter("value IS NOT NULL")
    )
    merged_df = union_df.groupBy(*by, "value").agg(
        expr("sum(frequency) AS frequency"), expr("bool_or(asked) AS asked")
    )
    cumulative_df = _with_cumulative_counts(merged_df, by)
    query_stats_df = lookup_join(
        cumulative_df.filter("asked"), _summarise(cumulative_df, by, {}), by, "value"
    )
    return query_stats_df.selectExpr(
        *map(quoted, by),
        "value",
        "try_divide(100 * (filled_before + filled / 2), filled_total) AS percentile_rank",
        "try_divide(value - mean, std) AS z_score",
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the number of rows preceding each value in its group, plus the group's total count and sum."""
    weight_exprs = [
        "nvl2(value, frequency, 0L) AS filled",
        "value * nullif(frequency, 0) AS mass",
    ]
    weighted_df = counts.selectExpr("*", *weight_exprs)
    return running_totals(
        weighted_df, expr(VALUE_POSITION), ["filled", "mass"], by, ties=["value"]
    )


def _summarise(
    cumulative_df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Aggregate statistics per group. The value at sorted position p is the largest with `filled_before` <= p."""
    agg_exprs = [
        "sum(frequency) AS row_count",
        "sum(filled) AS filled_count",
        "try_divide(sum(mass), sum(filled)) AS mean",
        "sum(filled * power(value - try_divide(mass_total, filled_total), 2)) FILTER (WHERE filled > 0) AS squares",
        "min(value) FILTER (WHERE filled > 0) AS min",
        "max(value) FILTER (WHERE filled > 0) AS max",
    ]
    select_exprs = [
        "CASE WHEN min < max THEN sqrt(squares / (filled_count - 1)) WHEN filled_count > 1 THEN 0D END AS std"
    ]
    for name, probability in quantiles.items():
        position = f"{probability}D * (filled_total - 1)"
        low = f"{name}_low"
        high = f"{name}_high"
        fraction = f"({probability}D * (filled_count - 1) % 1)"
        agg_exprs.append(
            f"max(value) FILTER (WHERE filled_before <= floor({position})) AS {low}"
        )
        agg_exprs.append(
            f"max(value) FILTER (WHERE filled_before <= ceil({position})) AS {high}"
        )
        select_exprs.append(
            f"if({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction}) AS {name}"
        )
    summary_df = cumulative_df.groupBy(*by).agg(*map(expr, agg_exprs))
    return summary_df.selectExpr(
        *map(quoted, by),
        "row_count",
        "filled_count",
        "mean",
        *select_exprs,
        "min",
        "max",
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], name: str = "column", by: Sequence[str] = ()
) -> DataFrame:
    """Run `describe_frequencies` for each column and group in one scan. If ungrouped, every column gets a row."""
    counts = frequencies(df, columns, name, by)
    return describe_frequencies(
        counts if by else pad_frequency_table(counts, name, columns), [*by, name]
    )


def pad_frequency_table(
    counts: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    """Add a zero-count row per column to a frequency table, so that empty input still produces a summary."""
    schema = build_schema(**{name: STRING}, value=DOUBLE, frequency=LONG)
    padding_df = create_local_table(
        counts.sparkSession, [(column, None, 0) for column in columns], schema
    )
    return counts.unionByName(padding_df, allowMissingColumns=True)


def column_quartiles(
    df: DataFrame, columns: Sequence[str], name: str = "column"
) -> DataFrame:
    """Compute each column's exact `p25`, `p50` and `p75`."""
    return describe_columns(df, columns, name).select(name, *QUARTILES)


def column_moments(
    df: DataFrame, columns: Sequence[str], name: str = "column"
) -> DataFrame:
    """Compute each column's `row_count` (including nulls), `mean` and sample `std` in a single aggregation."""
    values = [f"nanvl(DOUBLE({quoted(column)}), NULL)" for column in columns]
    moments_sql = ", ".join(
        f"struct(avg({value}) AS mean, stddev_samp({value}) AS std)" for value in values
    )
    summary_df = df.selectExpr(
        "count(*) AS row_count", f"array({moments_sql}) AS moments"
    )
    return summary_df.select("*", posexplode("moments")).select(
        _name_at_pos(columns, name), "row_count", "col.*"
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
    name: str = "column",
) -> DataFrame:
    """Compute each column's exact `filled_count` and an array of quantile `estimates` from bounded-size sketches.

    A single task merges all of a column's sketches, so the number of input partitions is capped too.
    """
    null_row_df = create_local_table(
        df.sparkSession,
        [[None] * len(columns)],
        build_schema(**dict.fromkeys(columns, DOUBLE)),
    )
    values_sql = ", ".join(f"nanvl({quoted(column)}, NULL)" for column in columns)
    long_df = (
        union_sources([df, null_row_df], null_row_df.schema)
        .coalesce(MAX_SKETCHES)
        .selectExpr(f"posexplode(array({values_sql}))")
    )
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    estimates_df = long_df.groupBy("pos").agg(
        expr("count(col) AS filled_count"),
        expr(
            f"percentile_approx(col, array({probabilities_sql}), {round(2 / rank_error)}) AS estimates"
        ),
    )
    return estimates_df.select(_name_at_pos(columns, name), "filled_count", "estimates")


def _name_at_pos(columns: Sequence[str], name: str) -> Column:
    return get(lit(list(columns)), "pos").alias(name)


def value_counts(
    df: DataFrame, columns: Sequence[str], name: str = "column"
) -> DataFrame:
    """Return each coded column's non-null values with their `frequency`, `share` and `frequency_rank`.

    The columns need a common numeric type. Ties are broken by value. Ranking is range-partitioned, so a
    column may have more distinct values than a single task could sort.
    """
    long_df = df.unpivot([], list(columns), name, "value")
    counts = (
        long_df.groupBy(name, "value")
        .agg(expr("count(*) AS frequency"))
        .dropna(subset="value")
    )
    keyed_df = counts.selectExpr("*", "1 AS codes", f"{VALUE_POSITION} AS place")
    ranked_df = running_totals(
        keyed_df,
        -col("frequency"),
        ["codes", "frequency"],
        [name],
        ties=["place", "value"],
    )
    select_exprs = [
        "frequency / frequency_total AS share",
        "INT(codes_before + 1) AS frequency_rank",
    ]
    return ranked_df.selectExpr(quoted(name), "value", "frequency", *select_exprs)


def population_stability(
    expected: DataFrame, actual: DataFrame, columns: Sequence[str], name: str = "column"
) -> DataFrame:
    """Compute each column's population `stability_index` (PSI) and its non-null count and mean in both tables.

    Bins have unit width, and each observed bin is smoothed by adding 0.5 to both counts. The index is
    the sum of (a - e) * ln(a / e) over the bin proportions. Both sets of proportions sum to 1, so the
    logarithm can use counts instead, which avoids a separate pass to compute the totals.
    """
    sides = {"expected": expected, "actual": actual}
    counts = union_sources(
        frequencies(df, columns, name).withColumn("side", lit(side))
        for side, df in sides.items()
    )
    bins_df = (
        counts.filter("value IS NOT NULL")
        .groupBy(name, floor_to("value", 1))
        .agg(
            *(
                expr(f"sum(if(side = '{side}', frequency, 0)) AS {side}")
                for side in sides
            ),
            *(
                expr(
                    f"sum(value * frequency) FILTER (WHERE side = '{side}') AS {side}_sum"
                )
                for side in sides
            ),
        )
    )
    all_columns_df = create_local_table(
        expected.sparkSession,
        [(column,) for column in columns],
        build_schema(**{name: STRING}),
    )
    mean_log_ratio = {
        side: f"sum(({side} + 0.5D) * ln((actual + 0.5D) / (expected + 0.5D))) / sum({side} + 0.5D)"
        for side in sides
    }
    psi_sql = f"greatest({mean_log_ratio['actual']} - {mean_log_ratio['expected']}, 0D)"
    return (
        bins_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy(name)
        .agg(
            *(expr(f"coalesce(sum({side}), 0) AS {side}_count") for side in sides),
            *(
                expr(f"try_divide(sum({side}_sum), sum({side})) AS {side}_mean")
                for side in sides
            ),
            expr(
                f"CASE WHEN sum(expected) > 0 AND sum(actual) > 0 THEN {psi_sql} END AS stability_index"
            ),
        )
    )

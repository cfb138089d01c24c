"""Projections, filters and unions for sources with different schemas. None of these operations shuffle."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when
from pyspark.sql.types import StructType

from tallygrove.functions.names import ColumnOrName, as_column, quoted


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and propagate it through sums."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.replace(math.nan, None, float_cols) if float_cols else df


def conform_columns(
    df: DataFrame, columns: Mapping[str, ColumnOrName], source_name: str | None = None
) -> DataFrame:
    """Select each source column or expression under its target name, adding `data_source` if `source_name` is set."""
    if source_name is not None:
        columns = {**columns, "data_source": lit(source_name)}
    return df.select(*map(as_column, columns.values())).toDF(*columns)


def passthrough_columns(*names: str) -> dict[str, str]:
    """Build an identity mapping for `conform_columns` that passes columns through unchanged."""
    return {name: name for name in names}


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with null."""
    existing_cols = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({existing_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def union_sources(
    dfs: Iterable[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union the sources by column name, keeping duplicates. Each is first padded to `schema`, if given."""
    aligned_dfs = [df if schema is None else pad_to_schema(df, schema) for df in dfs]
    return reduce(lambda acc, df: acc.unionByName(df), aligned_dfs)


def cast_flags(df: DataFrame, columns: Iterable[str], target_type: str) -> DataFrame:
    """Cast flags between numeric and boolean types: 0 becomes false, non-zero becomes true, and true becomes 1."""
    return df.withColumns(
        {name: expr(f"CAST({quoted(name)} AS {target_type})") for name in columns}
    )


def select_cohort(df: DataFrame, *conditions: ColumnOrName) -> DataFrame:
    """Keep rows that satisfy every condition. A condition that evaluates to null excludes the row."""
    return reduce(lambda cohort, condition: cohort.filter(condition), conditions, df)


def has_valid_codes(allowed_codes: Mapping[str, Collection]) -> Column:
    """Return a predicate that checks that each column contains one of its allowed codes."""
    return reduce(
        lambda a, b: a & b,
        (as_column(name).isin(*codes) for name, codes in allowed_codes.items()),
    )


def filter_valid_codes(
    df: DataFrame, allowed_codes: Mapping[str, Collection]
) -> DataFrame:
    """Keep rows whose codes are all allowed. Nulls are treated as invalid."""
    return df.filter(has_valid_codes(allowed_codes))


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of `columns`. The explicit null checks allow predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    ).dropna(subset=list(columns))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown.

    Catalyst would push a plain filter below the projection, recomputing the columns for each
    reference. A generator that emits zero or one row per input row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot `columns` to long format, with the column name in `variable_col` and a double in `value_col`."""
    cast_exprs = [
        f"CAST({quoted(column)} AS DOUBLE) AS {quoted(column)}" for column in columns
    ]
    return df.selectExpr(*map(quoted, id_cols), *cast_exprs).unpivot(
        list(id_cols), None, variable_col, value_col
    )

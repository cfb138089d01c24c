"""Numeric feature preparation and missing value imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tallygrove.functions.names import quoted
from tallygrove.operators.distributions import (
    describe_frequencies,
    frequencies,
    pad_frequency_table,
)


def available_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features that are columns of `df`, preserving their order in `features`."""
    columns = set(df.columns)
    return [feature for feature in features if feature in columns]


def prepare_features(
    df: DataFrame, features: Sequence[str], label_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled rows, with `label_col` cast to a 0/1 `label` and the available features cast to double."""
    feature_exprs = [
        f"CAST({name} AS DOUBLE) AS {name}"
        for name in map(quoted, available_features(df, features))
    ]
    labelled_df = df.filter(isnotnull(label_col))
    return labelled_df.selectExpr(
        *map(quoted, keep), f"CAST({quoted(label_col)} AS INT) AS label", *feature_exprs
    )


def compute_medians(
    df: DataFrame, features: Sequence[str], counts: DataFrame | None = None
) -> dict[str, float | None]:
    """Return each feature's exact median, in feature order. Features with no values map to None.

    Pass the features' precomputed `frequencies` as `counts` to avoid scanning `df`.
    """
    counts = pad_frequency_table(
        frequencies(df, features) if counts is None else counts, "column", features
    )
    medians = dict(
        describe_frequencies(counts, ["column"]).select("column", "p50").collect()
    )
    return {feature: medians[feature] for feature in features}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast each feature to double and replace null and NaN with its fill value."""

    def build_fill_expr(name: str) -> str:
        literal = (
            "NULL" if fill_values[name] is None else f"DOUBLE('{fill_values[name]}')"
        )
        return f"coalesce(nanvl(CAST({quoted(name)} AS DOUBLE), {literal}), {literal}) AS {quoted(name)}"

    missing_cols = set(fill_values) - set(df.columns)
    if missing_cols:
        raise ValueError(f"No column for: {', '.join(sorted(missing_cols))}")
    return df.selectExpr(
        *(
            build_fill_expr(name) if name in fill_values else quoted(name)
            for name in df.columns
        )
    )


def impute_median(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Impute missing values with exact medians. The medians are also returned because scoring needs them."""
    medians = compute_medians(df, features)
    return fill_missing(df, medians), medians

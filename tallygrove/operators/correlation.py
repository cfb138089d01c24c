"""Pairwise correlations and principal component analysis (PCA) over many columns.

Each task uses matrix products to reduce its rows to a few partial sums per column pair, which is far
cheaper than one SQL aggregate per pair. Spark then merges the partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tallygrove.functions.names import quoted
from tallygrove.sources.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tallygrove.sources.tables import create_local_table

PAIR_SUMS_SCHEMA = build_schema(
    a=STRING,
    b=STRING,
    rows=LONG,
    products=DOUBLE,
    **{
        f"{stat}_{side}": DOUBLE
        for stat in ("mean", "squares", "min", "max")
        for side in "ab"
    },
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair (`a` listed before `b`) over pairwise-complete rows.

    The correlation is null if either column is constant in those `pair_count` rows.
    """
    numeric_df = df.selectExpr(
        *(f"CAST({quoted(name)} AS DOUBLE) AS {quoted(name)}" for name in columns)
    )
    pairs = [
        (a, b, 0) for position, a in enumerate(columns) for b in columns[position + 1 :]
    ]
    all_pairs_df = create_local_table(df.sparkSession, pairs, PAIR_SUMS_SCHEMA[:3])
    partials_df = numeric_df.mapInArrow(
        _compute_pair_sums, PAIR_SUMS_SCHEMA
    ).unionByName(all_pairs_df, allowMissingColumns=True)

    pair_window = Window.partitionBy("a", "b")
    pair_count = F.sum("rows").over(pair_window)
    partials_df = partials_df.withColumns(
        {
            f"shift_{side}": col(f"mean_{side}")
            - try_divide(expr(f"sum(rows * mean_{side})").over(pair_window), pair_count)
            for side in "ab"
        }
    )
    merged_df = partials_df.groupBy("a", "b").agg(
        expr("sum(rows) AS pair_count"),
        expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b) AS varies"),
        expr("sum(products + rows * shift_a * shift_b) AS products"),
        expr("sum(squares_a + rows * shift_a * shift_a) AS squares_a"),
        expr("sum(squares_b + rows * shift_b * shift_b) AS squares_b"),
    )
    pearson_sql = "try_divide(products, sqrt(squares_a) * sqrt(squares_b))"
    clamped_sql = f"CASE WHEN varies THEN if(abs({pearson_sql}) > 1, signum({pearson_sql}), {pearson_sql}) END"
    return merged_df.selectExpr("a", "b", "pair_count", f"{clamped_sql} AS correlation")


def _compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's partial sums. Matrix entry [i, j] covers column i in rows where column j is present."""
    offset = None
    counts = sums = squares = products = 0.0
    mins, maxs = np.inf, -np.inf
    for batch in batches:
        names = np.array(batch.schema.names)
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        if offset is None:
            # Centre on approximate means to avoid catastrophic cancellation when the means are subtracted.
            offset = (np.nansum(values, axis=1) / is_valid.sum(axis=1).clip(1))[:, None]
        centred = np.where(is_valid, values - offset, 0.0)
        indicators = is_valid.astype(float)
        counts = counts + indicators @ indicators.T
        sums = sums + centred @ indicators.T
        squares = squares + centred**2 @ indicators.T
        products = products + centred @ centred.T
        subsets = (
            [values]
            if is_valid.all()
            else [values.compress(mask, axis=1) for mask in is_valid]
        )
        mins = np.fmin(
            mins,
            np.transpose(
                [np.fmin.reduce(subset, 1, initial=np.inf) for subset in subsets]
            ),
        )
        maxs = np.fmax(
            maxs,
            np.transpose(
                [np.fmax.reduce(subset, 1, initial=-np.inf) for subset in subsets]
            ),
        )
    if offset is None:
        return

    means = sums / counts.clip(1)
    a, b = np.triu_indices(len(names), 1)
    arrays = [
        names[a],
        names[b],
        counts[a, b].astype(np.int64),
        (products - sums * means.T)[a, b],
    ]
    for matrix in np.broadcast_arrays(
        means + offset, squares - sums * means, mins, maxs
    ):
        arrays += [matrix[a, b], matrix[b, a]]
    yield pa.record_batch(arrays, names=PAIR_SUMS_SCHEMA.names)


def principal_components(
    df: DataFrame, columns: Sequence[str], num_components: int, name: str = "column"
) -> DataFrame:
    """Compute the loadings of the leading principal components from the correlation matrix of complete rows.

    Each component's sign is chosen so that its largest loading is positive. Eigenvalues and loadings are
    null if any correlation is undefined. Only the matrix, one value per column pair, is collected to the driver.
    """
    column_index = {column: index for index, column in enumerate(columns)}
    matrix = np.eye(len(columns))
    pairs = pairwise_correlations(df, columns).collect()
    for a, b, _, correlation in pairs:
        matrix[column_index[a], column_index[b]] = matrix[
            column_index[b], column_index[a]
        ] = correlation

    components = [(None, [None] * len(columns))] * num_components
    if not np.isnan(matrix).any():
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        components = [
            (
                float(eigenvalue),
                (_normalise_sign(vector) * np.sqrt(eigenvalue)).tolist(),
            )
            for eigenvalue, vector in zip(
                eigenvalues.clip(0)[::-1][:num_components],
                eigenvectors.T[::-1],
                strict=False,
            )
        ]
    rows = [
        (component, column, eigenvalue, loading, pairs[0].pair_count)
        for component, (eigenvalue, loadings) in enumerate(components, 1)
        for column, loading in zip(columns, loadings, strict=True)
    ]
    schema = build_schema(
        component=INT,
        **{name: STRING},
        eigenvalue=DOUBLE,
        loading=DOUBLE,
        row_count=LONG,
    )
    return create_local_table(df.sparkSession, rows, schema)


def _normalise_sign(vector: np.ndarray) -> np.ndarray:
    """Orient `vector` so its largest-magnitude entry is positive, using the first if tied within rounding error."""
    magnitudes = np.abs(vector)
    return vector * np.sign(vector[np.argmax(magnitudes >= magnitudes.max() - 1e-12)])

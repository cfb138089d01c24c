"""Batch and streaming model inference. Neither scoring nor explaining requires a shuffle.

The model is broadcast once, and only the feature columns are sent to Python, in Arrow batches.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
)

from tallygrove.functions.coding import translate
from tallygrove.functions.names import ColumnOrName, as_column
from tallygrove.functions.text import format_metric, round_for_display
from tallygrove.model.bundle import Model
from tallygrove.model.features import fill_missing
from tallygrove.model.forest import Scorer, map_coalesced_batches
from tallygrove.model.shapley import Explainer, GridExplainer
from tallygrove.session import share
from tallygrove.sources.schemas import DOUBLE, STRING, build_schema
from tallygrove.sources.tables import create_local_table

# If a forest's lookup tables are too large to cache, each task rebuilds them once per this many records.
RECORDS_PER_PASS = 2**20
STRONGEST = "array<struct<feature_no: int, contribution: double>>"

Batches = Iterator[Sequence[pa.Array]]
Transform = Callable[[DataFrame], DataFrame]


class ModelVariant(NamedTuple):
    """A model and the constant feature overrides to apply before scoring."""

    model: Model
    fixed: Mapping[str, float] = {}


def score(model: Model, df: DataFrame) -> DataFrame:
    """Impute missing features with the model's fill values and add `probability`."""
    scorer = Scorer(model.leaves)

    def score_batches(batches: Batches) -> Iterator[pa.Array]:
        return map(pa.array, scorer.score_each(map(_to_matrix, batches)))

    probability = _apply_model_udf(
        df.sparkSession, score_batches, "double", model.features
    )
    return fill_missing(df, model.fill_values).withColumn("probability", probability)


def score_deduplicated(model: Model, df: DataFrame, id_col: str) -> DataFrame:
    """Like `score`, but score and keep only the first row per `id_col` within each Arrow batch."""
    scorer = Scorer(model.leaves)

    def score_batches(batches: Batches) -> Iterator[pa.Array]:
        for ids, *columns in batches:
            first_indices = np.unique(ids, return_index=True)[1]
            probabilities = np.full(len(ids), np.nan)
            probabilities[first_indices] = scorer(_to_matrix(columns)[:, first_indices])
            yield pa.array(probabilities)

    probability = _apply_model_udf(
        df.sparkSession, score_batches, "double", [id_col, *model.features]
    )
    return (
        fill_missing(df, model.fill_values)
        .withColumn("probability", probability)
        .filter("NOT isnan(probability)")
    )


def variant_probabilities(
    spark: SparkSession, variants: Sequence[ModelVariant]
) -> Column:
    """Return an array column with each variant's probability, computed in a single UDF.

    The feature columns must be doubles. Each model imputes missing values with its own fill values.
    """
    features = list(
        dict.fromkeys(feature for model, _ in variants for feature in model.features)
    )
    scorers = {
        model: Scorer(model.leaves) for model in {model for model, _ in variants}
    }
    variant_specs = [
        (scorers[model], model.fill_values, dict(overrides))
        for model, overrides in variants
    ]
    batch_size = max(scorer.records_at_once for scorer in scorers.values())

    def score_variants(batch: np.ndarray) -> np.ndarray:
        inputs = dict(zip(features, batch, strict=True))
        results = []
        for scorer, fill_values, overrides in variant_specs:
            values = inputs | {
                name: np.full(batch.shape[1], value)
                for name, value in overrides.items()
            }
            imputed = [
                np.where(np.isnan(values[name]), fill, values[name])
                for name, fill in fill_values.items()
            ]
            results.append(scorer(np.array(imputed)))
        return np.column_stack(results)

    def score_batches(batches: Batches) -> Iterator[pa.Array]:
        for results in map_coalesced_batches(
            score_variants, map(_to_matrix, batches), batch_size
        ):
            yield _to_list_array(results.ravel(), len(variant_specs))

    return _apply_model_udf(spark, score_batches, "array<double>", features)


def explain(model: Model, df: DataFrame, few_rows: bool = False) -> DataFrame:
    """Impute missing features and add `contributions`, an array of Shapley values in feature order.

    `few_rows` skips building the lookup tables, which only pay off above roughly a thousand rows.
    """
    explainer = Explainer(model.leaves) if few_rows else GridExplainer(model.leaves)

    def explain_batches(batches: Batches) -> Iterator[pa.Array]:
        return (
            _to_list_array(values.ravel(), values.shape[1])
            for values in _iter_contributions(explainer, batches)
        )

    contributions = _apply_model_udf(
        df.sparkSession, explain_batches, "array<double>", model.features
    )
    return fill_missing(df, model.fill_values).withColumn(
        "contributions", contributions
    )


def tree_shap(
    model: Model, df: DataFrame, keep: Sequence[str], few_rows: bool = False
) -> DataFrame:
    """Explode `explain` output to one row per input row and `feature`, with `feature_value` and `contribution`."""
    explained_df = explain(model, df, few_rows).withColumn(
        "values", array(*model.features)
    )
    return explained_df.select(
        *keep, "values", posexplode_outer("contributions")
    ).select(
        *keep,
        feature_name(model, "pos").alias("feature"),
        get("values", "pos").alias("feature_value"),
        col("col").alias("contribution"),
    )


def mean_abs_contributions(
    contributions: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute each feature's `mean_abs_contribution` from `tree_shap` output, optionally weighted by `weight`."""
    row_weight = col(weight) if weight else lit(1)
    mean = F.sum(F.abs("contribution") * row_weight) / F.sum(row_weight)
    return contributions.groupBy("feature").agg(mean.alias("mean_abs_contribution"))


def with_top_contributions(model: Model, df: DataFrame, k: int) -> DataFrame:
    """Add `strongest`, the top `k` (`feature_no`, `contribution`) entries by absolute contribution.

    Ties are broken by feature name. Ranking happens inside the UDF, which avoids a window and a shuffle.
    """
    top_k = _apply_model_udf(
        df.sparkSession, _make_contribution_ranker(model, k), STRONGEST, model.features
    )
    return fill_missing(df, model.fill_values).withColumn("strongest", top_k)


def score_with_top_contributions(model: Model, df: DataFrame, k: int) -> DataFrame:
    """Combine `score` and `with_top_contributions` in one UDF, so a task needs one Python worker instead of two."""
    scorer = Scorer(model.leaves)
    ranker = _make_contribution_ranker(model, k)

    def score_and_rank_batches(batches: Batches) -> Iterator[pa.Array]:
        pending_scores = deque()

        def enqueue_scores(columns: Sequence[pa.Array]) -> Sequence[pa.Array]:
            pending_scores.append(pa.array(scorer(_to_matrix(columns))))
            return columns

        for top_k in ranker(map(enqueue_scores, batches)):
            yield pa.StructArray.from_arrays(
                [pending_scores.popleft(), top_k], ["probability", "strongest"]
            )

    result = _apply_model_udf(
        df.sparkSession,
        score_and_rank_batches,
        f"struct<probability: double, strongest: {STRONGEST}>",
        model.features,
    )
    scored_df = fill_missing(df, model.fill_values).withColumn("probability", result)
    return scored_df.withColumns(
        {name: col("probability")[name] for name in ("probability", "strongest")}
    )


def feature_name(model: Model, feature_no: ColumnOrName) -> Column:
    return get(lit(model.features), feature_no)


def explode_top_contributions(
    model: Model, ranked_df: DataFrame, id_col: str, rank_col: str = "contribution_rank"
) -> DataFrame:
    """Explode `with_top_contributions` output into rows with a 1-based `rank_col`, `feature` and `contribution`."""
    exploded_df = ranked_df.select(id_col, posexplode_outer("strongest")).select(
        id_col, "pos", "col.*"
    )
    feature = feature_name(model, "feature_no").alias("feature")
    return exploded_df.select(
        id_col, (col("pos") + 1).alias(rank_col), feature, "contribution"
    )


def top_contributions(
    model: Model,
    df: DataFrame,
    id_col: str,
    k: int,
    rank_col: str = "contribution_rank",
    after_ranking: Transform | None = None,
) -> DataFrame:
    """Return each input row's top `k` signed contributions by magnitude, one per output row.

    `after_ranking` is applied to the result of `with_top_contributions`, which still has one row per input row.
    """
    ranked_df = with_top_contributions(model, df, k)
    return explode_top_contributions(
        model,
        after_ranking(ranked_df) if after_ranking else ranked_df,
        id_col,
        rank_col,
    )


def reason_codes(
    model: Model,
    df: DataFrame,
    id_col: str,
    k: int = 3,
    deduplicate: Transform | None = None,
) -> DataFrame:
    """Return each row's top `k` reason codes, formatted for display. A zero contribution is labelled "lowers".

    The input may contain duplicates if `deduplicate` is given. It receives only the ID and the reasons,
    rounded for display, which shuffles far less data than the features would.
    """
    positions = range(min(k, len(model.features)))

    def deduplicate_reasons(ranked_df: DataFrame) -> DataFrame:
        features = [
            get("strongest.feature_no", i).alias(f"_feature_{i}") for i in positions
        ]
        values = [
            round_for_display(get("strongest.contribution", i)).alias(f"_value_{i}")
            for i in positions
        ]
        structs_sql = ", ".join(
            f"struct(_feature_{i} AS feature_no, _value_{i} AS contribution)"
            for i in positions
        )
        deduplicated_df = deduplicate(ranked_df.select(id_col, *features, *values))
        return deduplicated_df.select(
            id_col, expr(f"array({structs_sql}) AS strongest")
        )

    return top_contributions(
        model,
        df,
        id_col,
        k,
        "reason_rank",
        deduplicate_reasons if deduplicate else None,
    ).select(
        id_col,
        "reason_rank",
        "feature",
        translate("feature", model.display_labels).alias("display_label"),
        expr("if(contribution > 0, 'raises', 'lowers') AS direction"),
        format_metric("contribution", "signed").alias("contribution_text"),
    )


def feature_importance(spark: SparkSession, model: Model) -> DataFrame:
    """Return each `feature` with its Gini `importance`."""
    return create_local_table(
        spark,
        model.importances.items(),
        build_schema(feature=STRING, importance=DOUBLE),
    )


def _apply_model_udf(
    spark: SparkSession,
    apply: Callable[[Batches], Iterator[pa.Array]],
    result: str,
    columns: Sequence[str],
) -> Column:
    broadcast_fn = share(spark, apply)

    def apply_model(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return broadcast_fn.value(
            batch if isinstance(batch, tuple) else (batch,) for batch in batches
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into every expression that uses its result.
    return arrow_udf(apply_model, result).asNondeterministic()(*map(as_column, columns))


def _make_contribution_ranker(
    model: Model, k: int
) -> Callable[[Batches], Iterator[pa.Array]]:
    explainer = GridExplainer(model.leaves)
    name_order = np.argsort(model.features).astype(np.int32)

    def select_top_k(contributions: np.ndarray) -> pa.Array:
        top_indices = name_order[
            np.argsort(-np.abs(contributions[:, name_order]), kind="stable")[:, :k]
        ]
        fields = [
            top_indices.ravel(),
            np.take_along_axis(contributions, top_indices, 1).ravel(),
        ]
        return _to_list_array(
            pa.StructArray.from_arrays(fields, ["feature_no", "contribution"]),
            top_indices.shape[1],
        )

    return lambda batches: map(select_top_k, _iter_contributions(explainer, batches))


def _iter_contributions(
    explainer: Explainer | GridExplainer, batches: Batches
) -> Iterator[np.ndarray]:
    """Iterate over each batch's contribution matrix, with one row per record."""
    matrices = map(_to_matrix, batches)
    if isinstance(explainer, Explainer):
        return map(np.transpose, map(explainer, matrices))
    return map(np.transpose, explainer.explain_each(matrices, RECORDS_PER_PASS))


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array([column.to_numpy(zero_copy_only=False) for column in columns])


def _to_list_array(values: np.ndarray | pa.Array, list_size: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, list_size), values)

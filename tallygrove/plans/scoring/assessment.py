"""End-to-end scoring job that produces all user-facing results for every request."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from tallygrove.functions.coding import risk_band
from tallygrove.model.bundle import Model, load_model
from tallygrove.model.scoring import (
    feature_name,
    explode_top_contributions,
    score_with_top_contributions,
)
from tallygrove.plans.scoring.explanations import NUM_REASONS, WATERFALL_BARS
from tallygrove.plans.scoring.form import encode_features, once_each, read_requests
from tallygrove.plans.scoring.profiles import profile_vs_norm
from tallygrove.plans.scoring.published import read_published_lookups
from tallygrove.plans.warehouse.population import attach_context, context_rates
from tallygrove.plans.warehouse.staging import stg_court
from tallygrove.sources.storage import exists, materialize, new_work_folder
from tallygrove.sources.tables import Warehouse, input_path, write_tables

log = logging.getLogger(__name__)


def load_optional_context_rates(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load filing rates by age decade. Return None if court statistics are missing, so scoring can continue."""
    if exists(spark, input_path(data_dir, "court_stats")):
        return context_rates(stg_court(spark, data_dir))
    log.warning("No court statistics in %s; context rates will be null", data_dir)
    return None


def assess_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each request's probability, risk band, top three reasons and population context.

    Overwrites the `scores`, `contributions` and `profiles` tables and returns `scores`. Uses the warehouse's
    published context rates and norms if one is given, otherwise the raw statistics and default norms.
    """
    model = load_model(spark, model_dir or data_dir)
    if warehouse_dir:
        rates, norms = read_published_lookups(Warehouse(spark, warehouse_dir))
    else:
        rates = load_optional_context_rates(spark, data_dir)
        norms = None
    requests = once_each(
        encode_features(
            read_requests(spark, data_dir),
            model.features,
            "user_id",
            "age AS stated_age",
        )
    )
    scored = materialize(
        score_with_top_contributions(model, requests, WATERFALL_BARS).drop(
            *model.features
        )
    )
    scores = attach_context(scored, rates, "stated_age", "request_id").select(
        "request_id",
        "user_id",
        "probability",
        risk_band("probability").alias("risk_band"),
        lit(model.expected_value).alias("base_value"),
        *_reason_columns(model),
        "context_rate",
    )
    tables = {
        "scores": scores,
        "contributions": explode_top_contributions(model, scored, "request_id"),
        "profiles": profile_vs_norm(spark, data_dir, norms),
    }
    return write_tables(tables, output_dir or new_work_folder(spark, "assessment"))[
        "scores"
    ]


def _reason_columns(model: Model) -> Iterator[Column]:
    for rank in range(1, NUM_REASONS + 1):
        reason = get("strongest", rank - 1)
        yield feature_name(model, reason["feature_no"]).alias(f"reason_{rank}")
        yield reason["contribution"].alias(f"contribution_{rank}")

"""Scoring against published warehouse tables, so corrections to them take effect without a rebuild."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.coding import risk_band
from tallygrove.model.bundle import load_model
from tallygrove.model.scoring import score
from tallygrove.plans.scoring.form import encode_features, once_each, read_requests
from tallygrove.plans.scoring.profiles import trait_score_sql, get_trait_means
from tallygrove.plans.warehouse import population
from tallygrove.session import run_concurrently
from tallygrove.sources.schemas import TRAITS
from tallygrove.sources.storage import new_work_folder
from tallygrove.sources.tables import Warehouse, write_table

log = logging.getLogger(__name__)

LOOKUPS = {
    "dim_context": population.dim_context,
    "dim_trait_norms": population.dim_trait_norms,
}


def read_published_lookups(
    warehouse: Warehouse,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Read filing rates by age decade and trait norms. Return None for a missing table, so scoring can continue."""

    def read_dimension(name: str) -> DataFrame | None:
        if warehouse.table_path("dimensions", name):
            return warehouse.read_table("dimensions", name)
        log.warning("No %s in %s; going on without it", name, warehouse.folder)
        return None

    context, norms = map(read_dimension, LOOKUPS)
    return (
        None if context is None else population.context_rates_from_dimension(context)
    ), norms


def score_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each request's probability, risk band, published context rate and differences from published trait norms.

    A supplied warehouse is read-only, and missing lookups yield nulls. Without one, the two dimensions
    are first published from the raw tables. The result overwrites the `scores` table.
    """
    model = load_model(spark, model_dir or data_dir)
    warehouse = Warehouse(spark, warehouse_dir or new_work_folder(spark, "warehouse"))
    if not warehouse_dir:
        with warehouse.release() as release:

            def publish_dimension(name: str) -> None:
                release.publish(
                    lambda: LOOKUPS[name](spark, data_dir), "dimensions", name
                )

            run_concurrently(spark, publish_dimension, LOOKUPS)
    rates, norms = read_published_lookups(warehouse)

    requests = read_requests(spark, data_dir)
    means = {
        trait: f"DOUBLE('{mean}')" for trait, mean in get_trait_means(norms).items()
    }
    gap_exprs = {
        f"{trait}_gap": f"{trait_score_sql(requests, trait)} - {means.get(trait, 'NULL')}"
        for trait in TRAITS
    }
    passthrough = [
        "age AS stated_age",
        *(f"{expr} AS {name}" for name, expr in gap_exprs.items()),
    ]
    scored = score(
        model, once_each(encode_features(requests, model.features, *passthrough))
    )
    scores = population.attach_context(
        scored, rates, "stated_age", "request_id"
    ).select(
        "request_id",
        "probability",
        risk_band("probability").alias("risk_band"),
        "context_rate",
        *gap_exprs,
    )
    return write_table(
        scores, f"{output_dir or new_work_folder(spark, 'scores')}/scores"
    )

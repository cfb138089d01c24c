"""Measure how users' risk bands would change if a new model replaced the current one."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from tallygrove.functions.coding import RISK_LABELS, risk_band
from tallygrove.model.bundle import CANDIDATE_TABLES, load_model
from tallygrove.model.scoring import ModelVariant, variant_probabilities
from tallygrove.plans.scoring.form import encode_features, once_each, read_requests
from tallygrove.sources.schemas import STRING, build_schema
from tallygrove.sources.storage import materialize, new_work_folder
from tallygrove.sources.tables import (
    create_local_table,
    repartition_if_needed,
    write_table,
)


def compare_releases(
    spark: SparkSession,
    data_dir: str,
    old_model_dir: str | None = None,
    new_model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count requests per risk band transition between two models, including all sixteen band pairs.

    By default, compares the stored model with the candidate in `data_dir`. Both models score in a single pass.
    Overwrites the `moved_requests` table with the requests that change band.
    """
    old_model = load_model(spark, old_model_dir or data_dir)
    new_model = (
        load_model(spark, new_model_dir)
        if new_model_dir
        else load_model(spark, data_dir, CANDIDATE_TABLES)
    )
    requests_df = encode_features(
        repartition_if_needed(read_requests(spark, data_dir)),
        list(old_model.fill_values | new_model.fill_values),
    )
    score_pairs_df = requests_df.select(
        "request_id",
        variant_probabilities(
            spark, [ModelVariant(old_model), ModelVariant(new_model)]
        ).alias("pair"),
    )
    scored_df = once_each(
        score_pairs_df.selectExpr(
            "request_id", "pair[0] AS old_probability", "pair[1] AS new_probability"
        )
    )
    banded_df = materialize(scored_df).withColumns(
        {
            f"{version}_band": risk_band(f"{version}_probability")
            for version in ("old", "new")
        }
    )
    write_table(
        banded_df.filter("old_band != new_band"),
        f"{output_dir or new_work_folder(spark, 'releases')}/moved_requests",
    )

    band_pairs_df = create_local_table(
        spark,
        product(RISK_LABELS, repeat=2),
        build_schema(old_band=STRING, new_band=STRING),
    )
    transitions_df = (
        banded_df.unionByName(band_pairs_df, allowMissingColumns=True)
        .groupBy("old_band", "new_band")
        .agg(
            count("request_id").alias("request_count"),
            avg("old_probability").alias("mean_old_probability"),
            avg("new_probability").alias("mean_new_probability"),
        )
    )
    share = try_divide(
        "request_count", F.sum("request_count").over(Window.partitionBy("old_band"))
    )
    return transitions_df.select(
        *transitions_df.columns[:3],
        share.alias("old_band_share"),
        *transitions_df.columns[3:],
    )

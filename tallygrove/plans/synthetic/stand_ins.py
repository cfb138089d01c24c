"""Seeded synthetic tables matching the real tables' row counts, for work that must not use real responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import generation
from tallygrove.operators.distributions import value_counts
from tallygrove.operators.generation import TableSpec
from tallygrove.plans.synthetic import specs
from tallygrove.sources.csv_files import write_csv
from tallygrove.sources.storage import new_work_folder
from tallygrove.sources.tables import read_input, write_table

log = logging.getLogger(__name__)

SEED = 42


def generate_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = specs.SCORE_REQUESTS,
    reference_table: str = "score_requests",
    seed: int = SEED,
    rows: int | None = None,
) -> DataFrame:
    """Generate a table from `spec` (scoring requests by default). `rows` defaults to `reference_table`'s row count."""
    rows = (
        read_input(spark, data_dir, reference_table).count() if rows is None else rows
    )
    return generation.generate_table(spark, rows, spec, seed)


def synth_social(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic population survey whose outcome rate is a product of risk factors.

    Also writes the count and share of each outcome code to `social_report`.
    """
    output_dir = output_dir or new_work_folder(spark, "synthetic")
    survey = _write_synthetic_table(
        spark, data_dir, "social_survey", specs.SOCIAL_SURVEY, output_dir, seed
    )
    report = write_table(
        value_counts(survey, ["evstray"]), f"{output_dir}/social_report"
    )
    for _, code, count, share, _ in report.collect():
        log.info("evstray %d: %d rows, share %.3f", code, count, share)
    return survey


def synth_couples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic couples survey whose outcome follows a fixed logistic model."""
    return _write_synthetic_table(
        spark, data_dir, "couples_survey", specs.COUPLES_SURVEY, output_dir, seed
    )


def synth_trait(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic personality studies in which dishonesty correlates negatively with honesty-humility."""
    return _write_synthetic_table(
        spark, data_dir, "trait_survey", specs.TRAIT_SURVEY, output_dir, seed
    )


def synth_factor_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate a synthetic norm population with five independent factors."""
    return _write_synthetic_table(
        spark, data_dir, "factor_scores", specs.FACTOR_SCORES, output_dir, seed
    )


def _write_synthetic_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    spec: TableSpec,
    output_dir: str | None,
    seed: int,
) -> DataFrame:
    """Write a generated DataFrame as CSV and return it. Recomputing gives the same rows and is cheaper than parsing."""
    df = generate_table(spark, data_dir, spec, table, seed)
    write_csv(df, f"{output_dir or new_work_folder(spark, 'synthetic')}/{table}")
    return df

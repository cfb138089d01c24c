"""Run a streaming job by name against its input directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.model.bundle import Model, load_model
from tallygrove.plans.scoring.assessment import load_optional_context_rates
from tallygrove.plans.warehouse.respondents import DECODERS
from tallygrove.streaming import requests, surveys
from tallygrove.streaming.jobs import FILES_PER_BATCH, read_input_stream


def run_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run the named stream on Parquet files arriving in `<data_dir>/<input table>/` and return its output table.

    Valid names are request_scores, hourly_bands, latest_scores, visits, factor_norms, archive_scores
    and label_balance. `every` is the trigger interval, such as "1 minute". If it is omitted, the
    stream processes all available data and stops.
    """

    def read_source(table: str) -> DataFrame:
        return read_input_stream(spark, f"{data_dir}/{table}", table, files_per_batch)

    def load_requests_and_model() -> tuple[DataFrame, Model]:
        return read_source("score_requests"), load_model(spark, model_dir or data_dir)

    streams = {
        "request_scores": lambda: requests.start_request_scores_stream(
            *load_requests_and_model(),
            load_optional_context_rates(spark, data_dir),
            output_dir,
            every,
        ),
        "hourly_bands": lambda: requests.start_hourly_bands_stream(
            *load_requests_and_model(), output_dir, every
        ),
        "latest_scores": lambda: requests.start_latest_scores_stream(
            *load_requests_and_model(), output_dir, every
        ),
        "visits": lambda: requests.start_visits_stream(
            *load_requests_and_model(), output_dir, every
        ),
        "factor_norms": lambda: surveys.start_factor_norms_stream(
            read_source("questionnaire_items"), output_dir, every
        ),
        "archive_scores": lambda: surveys.start_archive_scores_stream(
            read_source("downloads"), output_dir, every
        ),
        "label_balance": lambda: surveys.start_label_balance_stream(
            {source: read_source(f"{source}_survey") for source in DECODERS},
            output_dir,
            every,
        ),
    }
    if name not in streams:
        raise ValueError(f"Unknown stream {name!r}: choose from {', '.join(streams)}")
    return streams[name]().finish()

"""Compute five-factor scores from questionnaire answers in a table or in fetched archives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tallygrove.functions.numeric import to_numeric
from tallygrove.operators.distributions import column_moments
from tallygrove.operators.questionnaire import (
    FIVE_FACTOR_KEY,
    FactorKey,
    has_all_factors,
    score_items,
    with_factor_scores,
)
from tallygrove.operators.shaping import filter_without_pushdown
from tallygrove.sources.archives import read_zipped_csv
from tallygrove.sources.csv_files import write_csv
from tallygrove.sources.fetched import read_feed, read_files
from tallygrove.sources.schemas import FACTORS, ITEMS
from tallygrove.sources.storage import cached, new_work_folder
from tallygrove.sources.tables import input_path, repartition_if_needed, write_table

log = logging.getLogger(__name__)

FEED = "questionnaire"
HEADER_NAMES = {
    "age": "age",
    "gender": "gender",
    **{item: item.upper() for item in ITEMS},
}


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unscored questionnaires with whichever item columns the table has."""
    return repartition_if_needed(
        spark.read.parquet(input_path(data_dir, "questionnaire_items")), "line_no"
    )


def score_answers(answers_df: DataFrame, key: FactorKey = FIVE_FACTOR_KEY) -> DataFrame:
    """Return age, gender and factor scores for respondents with a score for every factor."""
    missing_cols = {
        name: lit(None).cast("string")
        for name in ("age", "gender")
        if name not in answers_df.columns
    }
    scored_df = score_items(answers_df.withColumns(missing_cols), key)
    return scored_df.select("line_no", to_numeric("age").alias("age"), "gender", *key)


def score_archive_rows(archives_df: DataFrame) -> DataFrame:
    """Read archives with `read_zipped_csv` and add five nullable factor scores to every row."""
    return with_factor_scores(read_zipped_csv(archives_df, HEADER_NAMES))


def filter_complete_scores(scored_df: DataFrame) -> DataFrame:
    """Filter the output of `score_archive_rows` to rows with all five factor scores."""
    complete_df = filter_without_pushdown(scored_df, has_all_factors())
    return complete_df.select(
        "file_id", "row_no", to_numeric("age").alias("age"), "gender", *FACTORS
    )


def archive_log(scored_df: DataFrame) -> DataFrame:
    """Aggregate the output of `score_archive_rows` into a status, line count and scored count per archive."""
    return scored_df.groupBy("file_id", "status", "member_name").agg(
        F.count("row_no").alias("line_count"),
        count_if(has_all_factors()).alias("scored_count"),
    )


def score_questionnaire(
    spark: SparkSession, data_dir: str, key: FactorKey = FIVE_FACTOR_KEY
) -> DataFrame:
    """Compute factor scores from Likert items. Non-numeric answers are ignored; out-of-range numbers are included."""
    return score_answers(read_items(spark, data_dir), key)


def ingest_questionnaire_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Score the ZIP archives in the downloads table, or in `files_dir`, and write the scores as CSV.

    Unreadable or empty archives are recorded in `skipped_archives` without failing the job.
    `factor_report` holds each factor's row count, mean and standard deviation.
    """
    output_dir = output_dir or new_work_folder(spark, "questionnaires")
    archives_df = (
        read_files(spark, files_dir, "*.zip")
        if files_dir
        else read_feed(spark, data_dir, FEED)
    )
    with cached(score_archive_rows(archives_df)) as scored_df:
        complete_df = write_csv(
            filter_complete_scores(scored_df), f"{output_dir}/factor_scores"
        )
        skipped_df = scored_df.filter("status != 'loaded'").select("file_id", "status")
        for status, count in (
            write_table(skipped_df, f"{output_dir}/skipped_archives")
            .groupBy("status")
            .count()
            .collect()
        ):
            log.warning(
                "Skipped %d archives as %s; see %s/skipped_archives",
                count,
                status,
                output_dir,
            )
        moments_df = column_moments(
            scored_df.filter(has_all_factors()), FACTORS, "factor"
        )
        for factor, row_count, mean, std in write_table(
            moments_df, f"{output_dir}/factor_report"
        ).collect():
            log.info(
                "%s: %d rows, mean %s, standard deviation %s",
                factor,
                row_count,
                mean,
                std,
            )
    return complete_df

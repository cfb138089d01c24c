"""Streaming jobs for questionnaires, archives and survey responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallygrove.operators.distributions import (
    describe_frequencies,
    frequencies,
    pad_frequency_table,
)
from tallygrove.operators.questionnaire import score_items
from tallygrove.operators.shaping import union_sources
from tallygrove.plans.analysis.personality import NORM_COLUMNS
from tallygrove.plans.ingest.questionnaires import (
    FEED,
    archive_log,
    filter_complete_scores,
    score_archive_rows,
)
from tallygrove.plans.warehouse.respondents import LABEL, harmonise
from tallygrove.sources.schemas import FACTORS
from tallygrove.sources.storage import cached
from tallygrove.streaming.jobs import StreamJob, start
from tallygrove.streaming.sinks import AppendTable, SnapshotTable


def start_factor_norms_stream(
    answers: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Score incoming questionnaires and maintain the `factor_norms` table, with exact quartiles.

    The state holds one count per factor and score. It stays small because scores have two decimal places.
    """
    table = SnapshotTable(answers.sparkSession, f"{output_dir}/factor_norms")

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        norms = describe_frequencies(
            pad_frequency_table(counts, "factor", FACTORS), ["factor"]
        )
        table.replace(norms.selectExpr(*NORM_COLUMNS), batch_id)

    writer = frequencies(
        score_items(answers), FACTORS, "factor"
    ).writeStream.outputMode("complete")
    return StreamJob(
        start(writer.foreachBatch(write_batch), output_dir, interval), table.read
    )


def start_archive_scores_stream(
    downloads: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append scores from incoming archives to `factor_scores`, and one row per archive to `archive_log`."""
    scores_table = AppendTable(downloads.sparkSession, f"{output_dir}/factor_scores")
    log_table = AppendTable(downloads.sparkSession, f"{output_dir}/archive_log")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores_table.append(filter_complete_scores(batch_df), batch_id)
            log_table.append(archive_log(batch_df), batch_id)

    writer = score_archive_rows(
        downloads.filter(col("feed") == FEED)
    ).writeStream.foreachBatch(write_batch)
    return StreamJob(start(writer, output_dir, interval), log_table.read)


def start_label_balance_stream(
    surveys: Mapping[str, DataFrame], output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain the `label_balance` table from raw survey streams, keyed by source name.

    Rows are filtered by the same rules as the fact table; rejected rows are counted as `excluded`.
    """
    received = [
        raw.select(lit(source).alias("data_source"), lit("received"))
        for source, raw in surveys.items()
    ]
    label_expr = f"CASE WHEN {LABEL} THEN 'positives' WHEN NOT {LABEL} THEN 'negatives' ELSE 'unlabelled' END"
    eligible = (
        harmonise(surveys).filter("has_partner").selectExpr("data_source", label_expr)
    )
    label_classes = ("positives", "negatives", "unlabelled")
    counts = (
        union_sources(df.toDF("data_source", "kind") for df in [*received, eligible])
        .groupBy("data_source")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("received", *label_classes)
            )
        )
    )
    balance = counts.selectExpr(
        "data_source",
        "received",
        "received - positives - negatives - unlabelled AS excluded",
        *label_classes,
        "try_divide(positives, positives + negatives) AS positive_rate",
    )
    table = SnapshotTable(balance.sparkSession, f"{output_dir}/label_balance")
    writer = balance.writeStream.outputMode("complete").foreachBatch(table.replace)
    return StreamJob(start(writer, output_dir, interval), table.read)

"""Jobs that train and publish a model."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallygrove.functions.coding import risk_band
from tallygrove.model.bundle import Model, load_model, save_model, is_saved_by_run
from tallygrove.model.fitting import DEFAULT_SETTINGS, ForestSettings
from tallygrove.model.scoring import mean_abs_contributions, score
from tallygrove.model.validation import (
    check_same_scores,
    summarise_metrics,
    split_metrics,
)
from tallygrove.operators.metrics import label_balance
from tallygrove.plans.scoring.form import encode, once_each, read_requests
from tallygrove.plans.training.forests import DISPLAY_LABELS, TrainingSet
from tallygrove.plans.warehouse.respondents import LABEL, mart_features
from tallygrove.sources.schemas import DOUBLE, STRING, build_schema
from tallygrove.sources.storage import new_work_folder
from tallygrove.sources.tables import Warehouse, create_local_table, write_table

log = logging.getLogger(__name__)

REPORT = build_schema(
    section=STRING, metric=STRING, data_value=DOUBLE, model_value=DOUBLE
)


def release(
    training_set: TrainingSet, model_dir: str, run_id: str | None = None
) -> Model:
    """Fit and save a model, promoting it only after the reloaded copy reproduces every training row's score."""
    model = training_set.fit()
    training_df = training_set.rows
    return save_model(
        training_df.sparkSession,
        model,
        model_dir,
        run_id,
        check=lambda loaded: check_same_scores(model, loaded, training_df),
    )


def publish_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
    display_labels: Mapping[str, str] = DISPLAY_LABELS,
) -> DataFrame:
    """Fit a forest, save it for the scoring jobs, and return its nodes as loaded from storage."""
    training_set = TrainingSet(mart_features(spark, data_dir), settings, display_labels)
    return release(
        training_set, model_dir or new_work_folder(spark, "model")
    ).node_table(spark)


def train_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    warehouse_dir: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
    display_labels: Mapping[str, str] = DISPLAY_LABELS,
) -> DataFrame:
    """Cross-validate, fit, explain and save the model, and report on data, medians, folds and features.

    Reads the mart published in `warehouse_dir`; if omitted, the mart is first published from the raw surveys.
    The class balance of each survey is written to `label_report` in the model directory.
    """
    if warehouse_dir:
        mart = Warehouse(spark, warehouse_dir).read_table("marts", "mart_features")
    else:
        mart = _publish_mart(
            Warehouse(spark, new_work_folder(spark, "warehouse")), data_dir
        )
    training_set = TrainingSet(mart, settings, display_labels)

    model_dir = model_dir or new_work_folder(spark, "model")
    label_report = write_table(
        label_balance(mart, LABEL, ["data_source"], overall="all"),
        f"{model_dir}/label_report",
    )
    balance_by_source = {row.data_source: row for row in label_report.collect()}
    for source, row in sorted(balance_by_source.items()):
        log.info(
            "%s: %d rows, %d positive, %d negative",
            source,
            row.row_count,
            row.positives,
            row.negatives,
        )
    positives = balance_by_source["all"].positives
    negatives = balance_by_source["all"].negatives
    data_metrics = {
        "data": {
            "rows": positives + negatives,
            "positives": positives,
            "negatives": negatives,
        },
        "median": training_set.medians,
    }

    cv_summary = summarise_metrics(split_metrics(training_set.cross_validate(), "fold"))
    model = release(training_set, model_dir)
    model_metrics = {
        "cv": cv_summary,
        "importance": model.importances,
        "mean_abs_contribution": dict(
            mean_abs_contributions(training_set.explain_sample(model)).collect()
        ),
    }

    rows = [
        (section, name, value, None)
        for section, values in data_metrics.items()
        for name, value in values.items()
    ]
    rows += [
        (section, name, None, value)
        for section, values in model_metrics.items()
        for name, value in values.items()
    ]
    return create_local_table(spark, rows, REPORT)


def raw_to_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the mart, train and save a model, and score every request with the reloaded model.

    A restart with the same `output_dir` and `run_id` resumes from the published mart or the saved model.
    """
    warehouse = Warehouse(
        spark, output_dir or new_work_folder(spark, "raw-to-scores"), run_id
    )
    model_dir = f"{warehouse.folder}/model"
    if is_saved_by_run(spark, model_dir, run_id):
        model = load_model(spark, model_dir)
    else:
        model = release(
            TrainingSet(_publish_mart(warehouse, data_dir), settings), model_dir, run_id
        )

    def score_requests() -> DataFrame:
        scored = score(
            model, once_each(encode(read_requests(spark, data_dir), model.fill_values))
        )
        return scored.select(
            "request_id",
            "imputed_count",
            "probability",
            risk_band("probability").alias("risk_band"),
        )

    return warehouse.publish(score_requests, "marts", "request_scores")


def _publish_mart(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return warehouse.publish(
        lambda: mart_features(warehouse.spark, data_dir), "marts", "mart_features"
    )

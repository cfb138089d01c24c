"""Streaming jobs that score requests and maintain tables derived from the scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, desc, row_number

from tallygrove.functions.coding import risk_band
from tallygrove.functions.times import period_start
from tallygrove.model.bundle import Model
from tallygrove.model.scoring import score_deduplicated
from tallygrove.operators.histories import sessionize_spans
from tallygrove.plans.scoring.form import REQUEST_TIME, encode_features, once_each
from tallygrove.plans.scoring.scores import score_requests
from tallygrove.plans.warehouse.population import attach_context
from tallygrove.streaming.jobs import StreamJob, start, start_with_rocksdb_state
from tallygrove.streaming.sinks import SnapshotTable, UpsertTable

VISIT_GAP = timedelta(minutes=30)


def start_request_scores_stream(
    requests: DataFrame,
    model: Model,
    rates: DataFrame | None,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Append each request's probability, risk band and population context to the `scores` table exactly once."""
    spark = requests.sparkSession
    path = f"{output_dir}/scores"
    scored = score_deduplicated_requests(model, requests, "age AS stated_age")
    scores = attach_context(scored, rates, "stated_age", "request_id").select(
        "request_id",
        "probability",
        risk_band("probability").alias("risk_band"),
        "context_rate",
    )
    query = start_with_rocksdb_state(
        spark,
        scores.writeStream.format("parquet").option("path", path),
        output_dir,
        interval,
    )
    return StreamJob(query, lambda: spark.read.schema(scores.schema).parquet(path))


def start_hourly_bands_stream(
    requests: DataFrame, model: Model, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain the `hourly_bands` table: request count and mean score per UTC hour and risk band."""
    hour = period_start("request_time", timedelta(hours=1))
    band = risk_band("probability")
    hourly_stats = (
        score_deduplicated_requests(model, requests, REQUEST_TIME)
        .groupBy(hour.alias("hour_start"), band.alias("risk_band"))
        .agg(
            count("*").alias("request_count"),
            avg("probability").alias("mean_probability"),
        )
    )
    table = SnapshotTable(requests.sparkSession, f"{output_dir}/hourly_bands")
    writer = hourly_stats.writeStream.outputMode("complete").foreachBatch(table.replace)
    return StreamJob(
        start_with_rocksdb_state(requests.sparkSession, writer, output_dir, interval),
        table.read,
    )


def start_latest_scores_stream(
    requests: DataFrame, model: Model, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Upsert each signed-in user's most recent score into the `latest_scores` table.

    The merge is independent of arrival order, so late and replayed requests need no streaming state.
    """
    scored = score_requests(
        model, requests.filter("user_id IS NOT NULL"), "user_id", REQUEST_TIME
    ).select(
        "user_id",
        "request_id",
        "request_time",
        "probability",
        risk_band("probability").alias("risk_band"),
    )
    table = UpsertTable(
        requests.sparkSession, f"{output_dir}/latest_scores", latest_per_user
    )
    return StreamJob(
        start(scored.writeStream.foreachBatch(table.upsert), output_dir, interval),
        table.read,
    )


def start_visits_stream(
    requests: DataFrame, model: Model, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain the `visits` table by sessionizing each user's requests with a maximum gap of 30 minutes.

    Each request starts as a single-request visit and is then merged. Unlike a session window with a
    watermark, this lets an arbitrarily late request merge two stored visits.
    """
    scored = score_deduplicated_requests(
        model, requests.filter("user_id IS NOT NULL"), "user_id", REQUEST_TIME
    )
    single_request_visits = scored.selectExpr(
        "user_id",
        "request_time AS visit_start",
        "request_time AS visit_end",
        "1L AS request_count",
        "probability AS min_probability",
        "probability AS max_probability",
    )
    table = UpsertTable(requests.sparkSession, f"{output_dir}/visits", whole_visits)
    writer = single_request_visits.writeStream.foreachBatch(table.upsert)
    return StreamJob(
        start_with_rocksdb_state(requests.sparkSession, writer, output_dir, interval),
        table.read,
    )


def score_deduplicated_requests(
    model: Model, requests: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Score requests and deduplicate replays with no time limit, keeping one state key per request.

    Streaming `dropDuplicates` shuffles every duplicate. Each Arrow batch is therefore deduplicated
    before scoring, so that a frequently replayed request does not skew one task.
    """
    scored = score_deduplicated(
        model,
        encode_features(requests, model.features, *passthrough_cols),
        "request_id",
    )
    return once_each(scored.drop(*model.features))


def latest_per_user(scores: DataFrame) -> DataFrame:
    """Return the latest score for each user.

    Spark also applies the window group limit before the shuffle, so a very active user is not a hot key.
    """
    newest_first = Window.partitionBy("user_id").orderBy(
        desc("request_time"), desc("request_id")
    )
    return (
        scores.withColumn("place", row_number().over(newest_first))
        .filter("place = 1")
        .drop("place")
    )


def whole_visits(parts: DataFrame) -> DataFrame:
    """Sessionize single requests and stored visits, merging those at most `VISIT_GAP` apart."""
    aggregations = {
        "request_count": "sum",
        "min_probability": "min",
        "max_probability": "max",
    }
    return sessionize_spans(
        parts, "user_id", "visit_start", "visit_end", VISIT_GAP, aggregations
    )

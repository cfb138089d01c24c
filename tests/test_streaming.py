"""Tests that each stream matches the batch result after failing during a micro-batch and restarting."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tallygrove.plans import analysis, ingest, scoring
from tallygrove.plans.scoring.sql import SCORED, risk_band_sql
from tallygrove.plans.warehouse.population import attach_context
from tallygrove.sources import tables
from tallygrove.sources.schemas import FACTORS
from tallygrove.streaming.catalog import run_stream
from tallygrove.streaming.jobs import ROCKSDB_STATE_SETTINGS
from tallygrove.streaming.sinks import AppendTable, SnapshotTable, UpsertTable
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_df,
    make_input_table,
    read_rows,
    to_tuples,
    run_sql,
    write_inputs,
)
from tests.test_files import read_first_csv_member

MICROSECONDS_PER_HOUR = 3_600_000_000
SOURCES = ("marriage", "social", "couples", "trait")


def stop(*_):
    raise InterruptedError("stopped by the test")


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Run a stream over three files per table, failing once after a batch is written but not yet committed."""
    data_dir = write_inputs(tmp_path / "in", make_edge_case_tables())
    stamp_table = tables.stamp_table

    def run(
        name,
        input_tables,
        failure_patch=(tables, "stamp_table", lambda *args: stop(stamp_table(*args))),
    ):
        def process_part(part):
            for table, rows in input_tables.items():
                (tmp_path / "in" / table).mkdir(exist_ok=True)
                pq.write_table(
                    make_input_table(table, rows[part::3]),
                    f"{data_dir}/{table}/{part}.parquet",
                )
            return run_stream(
                spark, name, data_dir, str(tmp_path / "out"), files_per_batch=1
            )

        assert process_part(0).count() > 0
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(*failure_patch)
            process_part(1)
        return process_part(2)

    return run


@pytest.fixture(scope="module")
def requests():
    return {"score_requests": make_edge_case_tables()["score_requests"]}


@pytest.fixture(scope="module")
def in_time_order(odd_dir):
    columns = f"user_id, request_id, epoch_us(request_time), probability, {risk_band_sql('probability')}"
    return to_tuples(
        run_sql(
            odd_dir,
            f"SELECT {columns} FROM ({SCORED}) ORDER BY request_time, request_id",
        )
    )


def test_request_scores(spark, odd_dir, interrupted, requests):
    expected = scoring.request_scores(spark, odd_dir).join(
        scoring.request_context(spark, odd_dir), "request_id"
    )
    columns = ["request_id", "probability", "risk_band", "context_rate"]

    def inject_sink_failure(*args):
        failure = raise_error("stopped by the test").cast("double")
        return attach_context(*args).withColumn("context_rate", failure)

    failure_patch = (
        "tallygrove.streaming.requests.attach_context",
        inject_sink_failure,
    )
    assert_same_rows(
        interrupted("request_scores", requests, failure_patch), expected.select(columns)
    )
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS)


def test_hourly_bands(interrupted, requests, in_time_order):
    groups = defaultdict(list)
    for _, _, event_time, probability, risk_band in in_time_order:
        groups[event_time - event_time % MICROSECONDS_PER_HOUR, risk_band].append(
            probability
        )
    expected = [
        (*key, len(scores), sum(scores) / len(scores)) for key, scores in groups.items()
    ]
    assert_same_rows(interrupted("hourly_bands", requests), expected)


def test_latest_scores(interrupted, requests, in_time_order):
    latest_by_user = {row[0]: row for row in in_time_order if row[0] is not None}
    assert_same_rows(
        interrupted("latest_scores", requests), list(latest_by_user.values())
    )


def test_visits(interrupted, requests, in_time_order):
    visits, open_visits = [], {}
    for user_id, _, event_time, score, _ in in_time_order:
        if (
            user_id not in open_visits
            or event_time - open_visits[user_id][2] > MICROSECONDS_PER_HOUR / 2
        ):
            open_visits[user_id] = [
                user_id,
                event_time,
                event_time,
                0,
                math.inf,
                -math.inf,
            ]
            visits.append(open_visits[user_id])
        count, min_score, max_score = open_visits[user_id][3:]
        open_visits[user_id][2:] = (
            event_time,
            count + 1,
            min(min_score, score),
            max(max_score, score),
        )
    assert_same_rows(
        interrupted("visits", requests),
        [visit for visit in visits if visit[0] is not None],
    )


def test_factor_norms(spark, odd_dir, interrupted):
    scores = ingest.score_questionnaire(spark, odd_dir).toArrow().to_pandas()
    expected = [
        (
            factor,
            len(values),
            *map(
                float,
                [values.mean(), values.std(), *np.quantile(values, [0.25, 0.5, 0.75])],
            ),
        )
        for factor, values in scores[list(FACTORS)].items()
    ]
    input_tables = {
        "questionnaire_items": make_edge_case_tables()["questionnaire_items"]
    }
    assert_same_rows(interrupted("factor_norms", input_tables), expected)


def test_label_balance(spark, odd_dir, interrupted):
    input_tables = {
        f"{source}_survey": make_edge_case_tables()[f"{source}_survey"]
        for source in SOURCES
    }
    expected = [
        (
            source,
            len(input_tables[f"{source}_survey"]),
            len(input_tables[f"{source}_survey"]) - valid_count,
            *metrics,
        )
        for source, valid_count, *metrics, _ in to_tuples(
            analysis.label_balance(spark, odd_dir)
        )
        if source != "all"
    ]
    assert_same_rows(interrupted("label_balance", input_tables), expected)


def test_archives(spark, medium_dir, interrupted, tmp_path):
    downloads = read_rows(medium_dir, "downloads")
    log = interrupted("archive_scores", {"downloads": downloads})
    scores = ingest.ingest_questionnaire_archives(spark, medium_dir)
    assert_same_rows(
        AppendTable(spark, str(tmp_path / "out" / "factor_scores")).read(), scores
    )
    assert_same_rows(
        log.select("file_id"),
        [(f["file_id"],) for f in downloads if f["feed"] == "questionnaire"],
    )
    assert_same_rows(
        log.where("scored_count > 0").select("file_id", "scored_count"),
        scores.groupBy("file_id").count(),
    )
    members = [
        (file["file_id"], *read_first_csv_member(file))
        for file in downloads
        if file["feed"] == "questionnaire"
    ]
    line_counts = [
        (file_id, member, len(lines[1:]))
        for file_id, member, lines in members
        if member
    ]
    assert_same_rows(
        log.where("status = 'loaded'").select("file_id", "member_name", "line_count"),
        line_counts,
    )
    skipped = log.where("status != 'loaded'").drop("file_id").distinct()
    assert_same_rows(skipped, [("no_data", None, 0, 0), ("unreadable", None, 0, 0)])


def test_upserts_are_idempotent_across_snapshots_and_replayed_batches(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), 2
    )
    for batch_id in range(5):
        for _ in range(2):
            table.upsert(
                make_df(spark, "k string, n long", [("a", 1), ("a", 1)]), batch_id
            )
        assert to_tuples(table.read()) == [("a", 2 * batch_id + 2)]


@pytest.mark.parametrize(
    ("kind", "write"), [(AppendTable, "append"), (SnapshotTable, "replace")]
)
def test_uncommitted_batches_are_not_visible_to_readers(
    spark, tmp_path, monkeypatch, kind, write
):
    table = kind(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    getattr(table, write)(spark.range(1), 0)
    monkeypatch.setattr(tables, "stamp_table", stop)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            getattr(table, write)(spark.range(5), 1)
    assert table.read().count() == 1

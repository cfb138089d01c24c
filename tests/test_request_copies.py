"""Tests that replayed requests are deduplicated with minimal shuffle. All request data is synthetic."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, row_number, struct

from tallygrove.functions.text import format_metric, round_for_display
from tallygrove.operators import histories
from tallygrove.operators.histories import with_previous_row
from tallygrove.plans import scoring as jobs
from tallygrove.plans.scoring import sql
from tallygrove.plans.scoring.form import duplicates_are_identical, once_each
from tallygrove.sources.storage import materialize
from tests.odd_tables import START, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_input_table,
    get_executed_plan,
    to_tuples,
    collect_shuffle_stats,
    write_inputs,
)

FEATURE_COUNT = 15


@pytest.fixture
def log_of(tmp_path):
    model_tables = {
        name: make_edge_case_tables()[name]
        for name in ("model_features", "forest_nodes")
    }
    return lambda rows: write_inputs(tmp_path, {**model_tables, "score_requests": rows})


@pytest.fixture
def split_log_of(spark, tmp_path):
    """Return a function that writes a request log with one file per core, each containing the given rows."""
    model_tables = {
        name: make_edge_case_tables()[name]
        for name in ("model_features", "forest_nodes")
    }

    def write_log(rows):
        log_dir = tmp_path / "split" / "score_requests.parquet"
        log_dir.mkdir(parents=True)
        for part in range(spark.sparkContext.defaultParallelism):
            pq.write_table(
                make_input_table("score_requests", rows),
                log_dir / f"part-{part}.parquet",
            )
        return write_inputs(log_dir.parent, model_tables)

    return write_log


@pytest.fixture
def fixed_plans(spark):
    original_aqe_setting = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", original_aqe_setting)


def make_request(request_id, user_id, minute, **answers):
    received_at = None if minute is None else START + timedelta(minutes=minute)
    return {
        "request_id": request_id,
        "user_id": user_id,
        "received_at": received_at,
        **answers,
    }


def make_skewed_request_log():
    """Return 600 requests, half from one user, plus a duplicate of every third and 300 duplicates of one request."""
    rows = [
        make_request(i, 7 if i % 2 else i % 90, i % 40, age=20 + i % 7, openness=i % 5)
        for i in range(600)
    ]
    return rows + rows[::3] + rows[4:5] * 300


def test_score_changes_shuffle_features_once_and_reduce_heavy_duplicates(
    spark, log_of, fixed_plans, monkeypatch
):
    data_dir = log_of(make_skewed_request_log())
    shuffles = []

    def materialize_spy(df):
        shuffles.extend(collect_shuffle_stats(df.select("*")))
        return materialize(df)

    monkeypatch.setattr(histories, "materialize", materialize_spy)
    changes = jobs.score_changes(spark, data_dir)
    shuffles.extend(collect_shuffle_stats(changes))
    assert (
        600
        <= sum(
            row_count
            for column_count, row_count in shuffles
            if column_count > FEATURE_COUNT
        )
        <= 801
    )
    assert_matches_sql(changes, data_dir, sql.SCORE_CHANGES)


def test_with_previous_row_shuffles_only_input_columns_and_range_id(spark, fixed_plans):
    events = spark.range(500).selectExpr("id % 50 AS who", "id", "id * 2 AS value")
    assert (4, 500) in collect_shuffle_stats(
        with_previous_row(events, "who", ["id"], ["id", "value"], "number")
    )


def test_with_previous_row_deduplicates_history_spanning_range_partitions(spark):
    events = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 50, id % 101) AS who", "id % 7 AS t", "id AS request_id"
    )
    window = Window.partitionBy("who").orderBy("t", "request_id")
    expected = events.select(
        "*", row_number().over(window), lag("request_id").over(window)
    )
    copy_count_sql = "if(request_id IN (10, 11), 2000, 1 + request_id % 3)"
    replayed = events.selectExpr(
        "*", f"explode(sequence(1, {copy_count_sql})) AS copy"
    ).drop("copy")
    actual = with_previous_row(
        replayed, "who", ["t", "request_id"], ["request_id"], "number", once_each
    )
    assert_same_rows(
        actual.selectExpr(*events.columns, "number", "previous.request_id AS before"),
        expected,
    )


@pytest.mark.parametrize(
    "again",
    [
        make_request(2, 8, 2),
        make_request(2, 7, 9),
        make_request(2, 7, None),
        make_request(2, 7, 2, age=70),
    ],
)
def test_score_changes_keep_one_row_for_conflicting_duplicates(spark, log_of, again):
    rows = [make_request(1, 7, 1), make_request(2, 7, 2), make_request(3, 7, 3), again]
    changes = jobs.score_changes(spark, log_of(rows)).drop(
        "probability", "previous_probability"
    )
    assert_same_rows(changes, [(1, 7, 1, None, None), (2, 7, 2, 1, 0), (3, 7, 3, 2, 0)])


def test_score_changes_deduplicate_null_id_or_timestamp_and_drop_anonymous_requests(
    spark, log_of
):
    rows = [
        make_request(None, 7, 1, age=70),
        make_request(5, 7, None, openness=math.nan),
        make_request(6, 7, 1),
        make_request(9, None, 1),
    ]
    changes = jobs.score_changes(spark, log_of(rows * 2)).drop(
        "probability", "previous_probability"
    )
    assert_same_rows(
        changes, [(5, 7, 1, None, None), (None, 7, 2, 5, 1), (6, 7, 3, None, 1)]
    )


def test_empty_log_has_no_score_changes(spark, log_of):
    assert to_tuples(jobs.score_changes(spark, log_of([]))) == []


@pytest.mark.parametrize(
    "again", [(1, 3, None), (1, 4, None), (1, None, None), (1, None, 3)]
)
def test_duplicates_are_identical_only_when_values_and_nulls_match(spark, again):
    first = (1, 3, None)
    assert duplicates_are_identical(
        make_df(spark, "request_id long, x int, y int", [first, (2, 5, 5), again])
    ) == (again == first)


def test_contributions_shuffle_only_request_id_and_features(spark, log_of, fixed_plans):
    data_dir = log_of(make_skewed_request_log())
    contributions = jobs.request_contributions(spark, data_dir)
    assert collect_shuffle_stats(contributions) == [(1 + FEATURE_COUNT, 600)]
    assert_matches_sql(contributions, data_dir, sql.REQUEST_CONTRIBUTIONS)


def test_contributions_use_single_source_row_for_duplicate_or_null_id(spark, log_of):
    rows = [
        make_request(1, 7, 1, age=20, openness=5),
        make_request(None, 7, 1, age=30, openness=2),
    ]
    rows += [row | {"age": 70, "openness": 1} for row in rows]
    values = jobs.request_contributions(spark, log_of(rows)).select(
        "request_id", "feature", "feature_value"
    )
    expected = [
        (1, "age", 20.0),
        (1, "openness", 5.0),
        (None, "age", 30.0),
        (None, "openness", 2.0),
    ]
    assert_same_rows(values.filter("feature IN ('age', 'openness')"), expected)


def test_empty_log_has_no_contributions(spark, log_of):
    assert to_tuples(jobs.request_contributions(spark, log_of([]))) == []


def test_reason_codes_shuffle_only_request_id_and_features(spark, log_of, fixed_plans):
    data_dir = log_of(make_skewed_request_log())
    reasons = jobs.reason_codes(spark, data_dir)
    assert collect_shuffle_stats(reasons) == [(1 + FEATURE_COUNT, 600)]
    assert_matches_sql(reasons, data_dir, sql.REASON_CODES)


def test_duplicate_or_null_id_gets_three_reason_codes(spark, log_of):
    rows = [
        make_request(request_id, None, 1, age=age)
        for request_id in (1, None)
        for age in (None, 20, 70)
    ]
    ranks = jobs.reason_codes(spark, log_of(rows)).select("request_id", "reason_rank")
    assert_same_rows(
        ranks, [(request_id, rank) for request_id in (1, None) for rank in (1, 2, 3)]
    )


def test_reason_codes_for_multi_file_log_shuffle_only_request_id_and_three_reasons(
    spark, split_log_of, fixed_plans
):
    data_dir = split_log_of(make_skewed_request_log())
    reasons = jobs.reason_codes(spark, data_dir)
    assert get_executed_plan(reasons).count("ArrowEvalPython") == 1
    assert collect_shuffle_stats(reasons) == [
        (1 + 2 * 3, 600 * spark.sparkContext.defaultParallelism)
    ]
    assert_matches_sql(reasons, data_dir, sql.REASON_CODES)


def test_reason_codes_for_edge_cases_are_independent_of_file_layout(
    spark, log_of, split_log_of
):
    rows = [
        make_request(request_id, None, 1, age=age)
        for request_id in (-1, None)
        for age in (None, 20, 70)
    ]
    rows += make_edge_case_tables()["score_requests"]
    multi_file = jobs.reason_codes(spark, split_log_of(rows))
    single_file = jobs.reason_codes(spark, log_of(rows))
    assert multi_file.dtypes == single_file.dtypes
    assert_same_rows(multi_file, single_file)


def test_empty_log_has_no_reason_codes(spark, log_of, split_log_of):
    assert (
        to_tuples(jobs.reason_codes(spark, log_of([])))
        == to_tuples(jobs.reason_codes(spark, split_log_of([])))
        == []
    )


def test_round_for_display_preserves_formatted_text_and_sign(spark):
    edge_cases = make_df(
        spark,
        "value double",
        [(value,) for value in (None, math.nan, -0.0, 1e-300, -1e-300)],
    )
    values = (
        spark.range(-20_000, 20_001)
        .selectExpr("id / 20000D AS value")
        .union(edge_cases)
    )
    exact = col("value")
    rounded = round_for_display("value")
    formatted = [
        struct(format_metric(value, "signed"), value > 0) for value in (exact, rounded)
    ]
    assert values.filter(~formatted[0].eqNullSafe(formatted[1])).isEmpty()

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tallygrove.cli import main
from tallygrove.plans import analysis, warehouse
from tallygrove.plans.warehouse import build, population, respondents, sql, staging
from tallygrove.plans.warehouse.build import PRIMARY_KEYS, validate_keys
from tallygrove.plans.warehouse.refresh import IncrementalMart, merge_delivery
from tallygrove.plans.warehouse.respondents import read_surveys
from tallygrove.sources import tables
from tallygrove.sources.tables import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    edit_table,
    make_df,
    get_executed_plan,
    to_tuples,
    snapshot,
    write_inputs,
)


def stop(*_):
    raise InterruptedError


def test_joined_star_schema_matches_mart(spark, odd_dir):
    assert_matches_sql(
        warehouse.mart_from_star(spark, odd_dir), odd_dir, sql.MART_FEATURES
    )


def test_joined_mart_reflects_dimension_updates_even_after_failed_rebuild(
    spark, odd_dir, tmp_path, monkeypatch
):
    published = Warehouse(spark, str(tmp_path))
    warehouse.build_warehouse(spark, odd_dir, published.folder)
    corrected_age = expr("if(person_key = 'marriage_1', 123, age)")
    edit_table(
        published,
        "dimensions",
        "dim_person",
        lambda df: df.withColumn("age", corrected_age),
    )
    edit_table(
        published,
        "dimensions",
        "dim_relationship",
        lambda df: df.filter("relationship_key != 'couples_2'"),
    )
    snapshot_before = snapshot(tmp_path)

    expected = {
        row.infidelity_key: row.asDict()
        for row in published.read_table("marts", "mart_features").collect()
    }
    expected["marriage_1"]["age"] = 123.0
    expected["couples_2"] |= dict.fromkeys(respondents.RELATIONSHIP_COLUMNS)
    expected = [row.values() for row in expected.values()]
    assert_same_rows(
        warehouse.mart_from_star(spark, "unused", published.folder), expected
    )
    assert snapshot(tmp_path) == snapshot_before

    empty_person_relation = (
        "dimensions",
        lambda keyed_df: respondents.person_dimension(keyed_df).limit(0),
    )
    monkeypatch.setitem(build.RELATIONS, "dim_person", empty_person_relation)
    with pytest.raises(ValueError, match="missing in dim_person"):
        warehouse.build_warehouse(spark, odd_dir, published.folder)
    assert_same_rows(
        warehouse.mart_from_star(spark, "unused", published.folder), expected
    )


def test_staged_statistics(spark, odd_dir):
    assert_matches_sql(staging.stg_court(spark, odd_dir), odd_dir, sql.STG_COURT)
    assert_matches_sql(staging.stg_vital(spark, odd_dir), odd_dir, sql.STG_VITAL)


def test_mart_aggregation_prunes_columns_and_skips_row_numbering(spark, odd_dir):
    plan = get_executed_plan(analysis.label_balance(spark, odd_dir))
    assert "Join" not in plan and "line_no" not in plan
    assert "ReadSchema: struct<affairs:double>" in plan and "In(marital" in plan


def test_raw_schema_mismatch_fails_build_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", make_edge_case_tables())
    pq.write_table(pa.table({"line_no": ["1"]}), f"{data_dir}/vital_stats.parquet")
    with pytest.raises(
        ValueError,
        match="vital_stats.*line_no should be bigint but is string; stat_year .* absent",
    ):
        warehouse.build_warehouse(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restart_reuses_committed_tables_and_rewrites_incomplete_tables(
    spark, tmp_path, monkeypatch
):
    first_run, second_run = (
        Warehouse(spark, str(tmp_path), run_id) for run_id in ("monday", "tuesday")
    )
    first_run.publish(lambda: spark.range(3), "facts", "t")
    assert first_run.publish(stop, "facts", "t").count() == 3

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "stamp_table", stop)
        second_run.publish(lambda: spark.range(5), "facts", "t")
    assert second_run.read_table("facts", "t").count() == 3
    with pytest.raises(FileNotFoundError, match="No complete table"):
        second_run.read_table("facts", "never_published")
    assert second_run.publish(lambda: spark.range(5), "facts", "t").count() == 5

    second_run.publish(lambda: spark.range(2), "staging", "some_view")
    assert second_run.read_table("staging", "some_view").count() == 2


def test_validate_keys_reports_missing_null_and_duplicate_keys(spark):
    star_tables = {
        name: make_df(spark, f"{key} string", [("a",), ("b",)])
        for name, key in PRIMARY_KEYS.items()
    }
    star_tables["fct_outcome"] = star_tables["fct_outcome"].selectExpr(
        "*",
        *(
            f"infidelity_key AS {name}_key"
            for name in ("person", "personality", "relationship")
        ),
    )
    validate_keys(star_tables)
    star_tables["dim_person"] = make_df(
        spark, "person_key string", [("a",), ("a",), (None,)]
    )
    with pytest.raises(
        ValueError,
        match="1 missing in dim_person; 1 null in dim_person; 1 repeated in dim_person$",
    ):
        validate_keys(star_tables)


def test_context_keys_never_collide(spark, odd_dir):
    court = staging.stg_court(spark, odd_dir)
    vital = staging.stg_vital(spark, odd_dir)
    keys = sorted(
        to_tuples(
            population.context_dimension(court, vital, vital_offset=3).select(
                "context_key"
            )
        )
    )
    assert keys == [(key,) for key in range(1, len(keys) + 1)]


def test_incremental_merges_match_full_mart_despite_overlaps_replays_and_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    def merge_batch(predicate):
        batch = {
            source: raw_df.filter(predicate)
            for source, raw_df in read_surveys(spark, odd_dir).items()
        }
        return IncrementalMart(spark, str(tmp_path)).merge(batch)

    assert IncrementalMart(spark, str(tmp_path)).read().count() == 0
    assert merge_batch("line_no < 0") > 0
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "stamp_table", stop)
        merge_batch("line_no >= 0")
    assert merge_batch("line_no < 0") == 0
    assert merge_batch("line_no >= -100") > 0
    assert_matches_sql(
        IncrementalMart(spark, str(tmp_path)).read(), odd_dir, sql.MART_FEATURES
    )


def test_late_arriving_row_is_added_without_changing_existing_keys(spark, tmp_path):
    for lines in ([10, 30], [20, 30]):
        data_dir = write_inputs(
            tmp_path / str(lines[0]),
            {"marriage_survey": [{"line_no": n, "age": n} for n in lines]},
        )
        mart = merge_delivery(spark, data_dir, str(tmp_path / "mart"))
    assert dict(to_tuples(mart.select("infidelity_key", "age"))) == {
        "marriage_1": 10,
        "marriage_2": 30,
        "marriage_3": 20,
    }
    conflict_dir = write_inputs(
        tmp_path / "reused", {"marriage_survey": [{"line_no": 20, "age": 55}]}
    )
    with pytest.raises(
        ValueError,
        match="Line 20 of marriage is already in the mart with other answers",
    ):
        merge_delivery(spark, conflict_dir, str(tmp_path / "mart"))


def test_cli_runs_job(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "outcome_trend",
            "--data-dir",
            odd_dir,
            "--result-dir",
            str(tmp_path / "trend"),
        ]
    )
    assert "five_year_rate" in spark.read.parquet(str(tmp_path / "trend")).columns
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "build_warehouse" in capsys.readouterr().out

"""Compare every job that has a SQL equivalent against DuckDB, using sample and edge-case tables."""

import importlib

import pytest

from tallygrove.plans import analysis, evaluation, ingest, scoring, training, warehouse
from tests.support import assert_matches_sql, get_executed_plan


def find_jobs_with_sql():
    for package in (ingest, warehouse, training, scoring, evaluation, analysis):
        sql_module = importlib.import_module(f"{package.__name__}.sql")
        for name in package.__all__:
            if hasattr(sql_module, name.upper()):
                yield pytest.param(
                    getattr(package, name), getattr(sql_module, name.upper()), id=name
                )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    plan = get_executed_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert_matches_sql(result_df, data_dir, sql)

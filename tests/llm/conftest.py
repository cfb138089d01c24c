import pytest

from tallygrove.llm import tables
from tests.support import get_executed_plan


@pytest.fixture
def steps(monkeypatch):
    """Record the executed plan and row count of every intermediate table that an operator writes."""
    recorded_writes = []
    original_write_table = tables.write_table

    def write_and_record(df, path):
        table = original_write_table(df, path)
        recorded_writes.append((get_executed_plan(df), table.count()))
        return table

    monkeypatch.setattr(tables, "write_table", write_and_record)
    return recorded_writes


@pytest.fixture
def only_dataframe_functions(steps):
    yield
    assert steps
    for plan, _ in steps:
        assert not any(
            node in plan
            for node in ("Python", "InPandas", "InArrow", "Cartesian", "NestedLoop")
        )

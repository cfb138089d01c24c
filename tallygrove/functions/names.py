"""Helpers for referencing and quoting columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallygrove.session import cache_per_context

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return _quoted_col(column) if isinstance(column, str) else column


@cache_per_context
def _quoted_col(name: str) -> Column:
    return col(quoted(name))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that reserved words such as `group` work."""
    return "`" + name.replace("`", "``") + "`"

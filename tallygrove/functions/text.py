"""Column expressions for building keys and formatting values for display."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, lpad, rint, when

from tallygrove.functions.names import ColumnOrName, as_column

MAX_AGE_DECADE = 60


def prefixed_key(prefix: ColumnOrName, number: ColumnOrName) -> Column:
    """Build a key that is unique across sources, such as `social_12`."""
    return concat(prefix, lit("_"), as_column(number).cast("string"))


def decade_label(age: ColumnOrName) -> Column:
    """Return the age group used in published statistics: `30-39` for 34, and `60+` for 60 or over."""
    start = floor(as_column(age) / 10) * 10
    decade = concat(start.cast("string"), lit("-"), (start + 9).cast("string"))
    return when(start >= MAX_AGE_DECADE, f"{MAX_AGE_DECADE}+").otherwise(decade)


def format_metric(column: ColumnOrName, style: Literal["signed", "percent"]) -> Column:
    """Format a contribution as `+0.052` (signed) or a rate as `14.5%` (percent), preserving nulls."""
    value = as_column(column)
    thousandths = rint(F.abs(value) * 1000).try_cast("bigint")
    sign = when(value < 0, "-")
    if style == "signed":
        return concat(sign.otherwise("+"), _format_fixed_point(thousandths, 3))
    if style == "percent":
        return concat(sign.otherwise(""), _format_fixed_point(thousandths, 1), lit("%"))
    raise ValueError(f"Unknown style {style!r}: use 'signed' or 'percent'")


def round_for_display(column: ColumnOrName) -> Column:
    """Round to three decimals like `format_metric`, but leave values that would round to zero, to keep their sign."""
    value = as_column(column)
    rounded = rint(value * 1000) / 1000
    return when(rounded != 0, rounded).otherwise(value)


def _format_fixed_point(unscaled: Column, scale: int) -> Column:
    int_part = floor(unscaled / 10**scale)
    fraction = unscaled % 10**scale
    return concat(
        int_part.cast("string"), lit("."), lpad(fraction.cast("string"), scale, "0")
    )

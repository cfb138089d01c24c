"""Numeric expressions for survey responses. Nulls propagate rather than being replaced with a bound or zero."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    exp,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    nvl,
    nvl2,
    octet_length,
    regexp_extract,
    repeat,
    rint,
    rtrim,
    trim,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from tallygrove.functions.names import ColumnOrName, as_column

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PARTS_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"


def to_numeric(column: ColumnOrName) -> Column:
    """Parse a string as a finite ASCII decimal number, ignoring surrounding spaces; return null if invalid.

    Spark's built-in cast is too lenient for survey responses: it accepts `NaN`, `Infinity` and `3d`.
    Nearly all responses are single digits, which take a fast path that skips the regex and the cast.
    """
    text = as_column(column)
    number = text.try_cast("double")
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    is_number = trim(text).rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf)
    return when(is_digit, F.ascii(text) - float(ord("0"))).when(is_number, number)


def parse_integer(column: ColumnOrName, dtype: DataType) -> Column:
    """Parse an integer-valued decimal string, such as `1.0` or `1e2`; return null if invalid or out of range.

    The digits and exponent are checked directly, because casting to double would round away small fractions.
    """
    text = as_column(column)
    sign, int_part, fraction, exponent = (
        regexp_extract(text, NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, fraction), lit("0"))
    num_zeros = (
        zeroifnull(exponent.try_cast("double")) + length(int_part) - length(digits)
    )
    expanded = when(
        num_zeros.between(0, 18),
        concat(sign, digits, repeat(lit("0"), num_zeros.cast("int"))),
    )
    int_text = when(text.rlike(INTEGER_PATTERN), text)
    return int_text.when(
        text.rlike(DECIMAL_PATTERN), when(digits == "", "0").otherwise(expanded)
    ).try_cast(dtype)


def row_mean(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-null values in `columns`, or null if there are none."""
    if not columns:
        return lit(None).cast("double")
    zero = lit(0.0)
    total = reduce(add, [nvl(column, zero) for column in columns])
    non_null_count = reduce(add, [nvl2(column, lit(1.0), zero) for column in columns])
    return try_divide(total, non_null_count)


def likert_score(
    positive_items: Sequence[ColumnOrName],
    negative_items: Sequence[ColumnOrName],
    pivot: float = 6,
) -> Column:
    """Average the positive-item mean and the reverse-scored negative-item mean, rounded to two decimal places.

    Both means have equal weight however many items were answered, so the score is null if either is null.
    """
    return round_half_even(
        (row_mean(positive_items) + (pivot - row_mean(negative_items))) / 2, 2
    )


def round_half_even(column: ColumnOrName, digits: int) -> Column:
    """Round in double arithmetic to match array libraries: 1.015 rounds to 1.01, whereas `bround` returns 1.02."""
    scale = 10.0**digits
    return rint(as_column(column) * scale) / scale


def clamp(column: ColumnOrName, low: float, high: float) -> Column:
    """Clamp to `low`..`high`, preserving nulls, which `least` and `greatest` alone would replace with a bound."""
    return when(isnotnull(column), least(greatest(column, lit(low)), lit(high)))


def clip_round(
    column: ColumnOrName, low: float, high: float, digits: int | None = None
) -> Column:
    """Clamp, then round to `digits` decimal places, or truncate toward zero to an int if `digits` is None."""
    clamped = clamp(column, low, high)
    return clamped.cast("int") if digits is None else round_half_even(clamped, digits)


def floor_to(column: ColumnOrName, step: float) -> Column:
    """Round down to a multiple of `step`, as a double. Safe for values outside the bigint range."""
    value = as_column(column)
    return when(
        F.abs(value) < step * 2**53, floor(value / step) * float(step)
    ).otherwise(value)


def months_to_years(column: ColumnOrName) -> Column:
    return as_column(column) / 12.0


def logistic_score(
    intercept: float,
    weights: Iterable[tuple[ColumnOrName, float]],
    low: float = 0.0,
    high: float = 1.0,
) -> Column:
    """Return the sigmoid of a linear predictor, clamped to `low`..`high`."""
    logit = reduce(
        add,
        [as_column(column) * weight for column, weight in weights],
        lit(float(intercept)),
    )
    return clamp(1 / (1 + exp(-logit)), low, high)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return nvl(try_divide(numerator, denominator), lit(0.0))

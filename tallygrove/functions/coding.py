"""Column expressions that map codes and measurements to labels, bands and flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from tallygrove.functions.names import ColumnOrName, as_column

# Upper edges and labels for each band; the last label covers all remaining values.
EDUCATION_EDGES = (12, 16)
EDUCATION_LABELS = ("high_school", "college", "graduate")
AGE_EDGES = (25, 30, 35, 40, 45, 50, 55, 60)
AGE_LABELS = (
    "18-24",
    "25-29",
    "30-34",
    "35-39",
    "40-44",
    "45-49",
    "50-54",
    "55-59",
    "60+",
)
RISK_EDGES = (0.15, 0.30, 0.50)
RISK_LABELS = ("low", "mild", "caution", "high")


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs. Callers can chain `when` or `otherwise`."""
    first, *rest = cases
    case_expr = when(*first)
    for condition, result in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr


def decode(column: ColumnOrName, mapping: Mapping) -> Column:
    """Map codes to labels, returning null for unmapped or null codes."""
    code = as_column(column)
    return case_when((code == key, label) for key, label in mapping.items())


def decode_binary(
    column: ColumnOrName,
    code: int,
    if_match: str,
    default: str,
    keep_null: bool = False,
) -> Column:
    """Map `code` to `if_match` and all other values to `default`, including null unless `keep_null` is set."""
    label = decode(column, {code: if_match}).otherwise(default)
    return when(isnotnull(column), label) if keep_null else label


def recode_numeric(column: ColumnOrName, mapping: Mapping[object, float]) -> Column:
    """Map categories to numeric values, returning null for unmapped or null categories."""
    return decode(
        column, {category: float(number) for category, number in mapping.items()}
    )


def translate(column: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace strings using `mapping`, leaving unmapped values unchanged."""
    return (
        decode(column, mapping).otherwise(as_column(column))
        if mapping
        else as_column(column)
    )


def bucketize(
    column: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    include_edge: bool = False,
    keep_null: bool = False,
) -> Column:
    """Bin values into labelled buckets by ascending upper `edges`, defaulting to the last label.

    Nulls also get the last label unless `keep_null` is set.
    """
    value = as_column(column)
    conditions = [value <= edge if include_edge else value < edge for edge in edges]
    label = case_when(zip(conditions, labels[:-1], strict=True)).otherwise(labels[-1])
    return when(isnotnull(value), label) if keep_null else label


def education_band(years: ColumnOrName, keep_null: bool = False) -> Column:
    """Bin years of schooling into education levels, with inclusive upper edges."""
    return bucketize(
        years, EDUCATION_EDGES, EDUCATION_LABELS, include_edge=True, keep_null=keep_null
    )


def age_band(age: ColumnOrName, keep_null: bool = False) -> Column:
    """Bin ages, using five-year bands from 25 to 59. The first band has no lower bound."""
    return bucketize(age, AGE_EDGES, AGE_LABELS, keep_null=keep_null)


def risk_band(probability: ColumnOrName) -> Column:
    """Bin a probability into a risk band for display, from `low` to `high`."""
    return bucketize(probability, RISK_EDGES, RISK_LABELS, keep_null=True)


def label_quadrant(
    x: ColumnOrName,
    y: ColumnOrName,
    cut: float,
    labels: Sequence[str],
    keep_null: bool = False,
) -> Column:
    """Label a point by which coordinates exceed `cut`: neither, only `x`, only `y`, or both.

    A point with a null coordinate gets the last label unless `keep_null` is set.
    """
    neither, only_x, only_y, both = labels
    high_x = threshold_flag(x, cut)
    high_y = threshold_flag(y, cut)
    label = case_when(
        [
            (~high_x & ~high_y, neither),
            (high_x & ~high_y, only_x),
            (~high_x & high_y, only_y),
        ]
    )
    return label.when(high_x & high_y, both) if keep_null else label.otherwise(both)


def threshold_flag(column: ColumnOrName, cut: float, inclusive: bool = False) -> Column:
    """Flag values above `cut` (at or above it if `inclusive`), preserving nulls."""
    return as_column(column) >= cut if inclusive else as_column(column) > cut

"""Data quality checks on the raw survey tables before they are combined."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from tallygrove.functions.coding import case_when
from tallygrove.functions.names import quoted
from tallygrove.functions.numeric import clip_round, months_to_years
from tallygrove.operators.distributions import column_moments
from tallygrove.operators.shaping import (
    conform_columns,
    has_valid_codes,
    union_sources,
    nan_to_null,
)
from tallygrove.plans.warehouse.staging import EVER_MARRIED, YES_NO
from tallygrove.sources.schemas import (
    DOUBLE,
    FACTORS,
    INT,
    SCHEMAS,
    TRAITS,
    without_line_no,
)
from tallygrove.sources.tables import read_input


class ValidRange(NamedTuple):
    """Inclusive range of valid values for a column."""

    low: int
    high: int
    whole_numbers: bool = True

    def allows(self, column: str) -> str:
        """Return a SQL predicate that is true when the column's value is valid for this range."""
        quoted_col = quoted(column)
        in_range = f"{quoted_col} >= {self.low} AND {quoted_col} <= {self.high}"
        return (
            f"({in_range} AND {quoted_col} % 1 = 0)"
            if self.whole_numbers
            else f"({in_range})"
        )


FLAG_RANGE = ValidRange(0, 1)
TRAIT_SCALE = ValidRange(1, 5, whole_numbers=False)
RATING_SCALE = ValidRange(1, 7, whole_numbers=False)
STUDY_AGE_RANGE = ValidRange(18, 75)

# Valid ranges for the coded and rating columns of each survey.
CODEBOOK = {
    "marriage_survey": {
        "rate_marriage": ValidRange(1, 5),
        "religious": ValidRange(1, 4),
        "occupation": ValidRange(1, 6),
        "occupation_husb": ValidRange(1, 6),
    },
    "social_survey": {
        "sex": ValidRange(1, 2),
        "educ": ValidRange(0, 20),
        "relig": ValidRange(1, 5),
        "attend": ValidRange(0, 8),
        "marital": ValidRange(1, 5),
        "hapmar": ValidRange(1, 3),
        "xmarsex": ValidRange(1, 4),
        "evstray": ValidRange(1, 2),
    },
    "couples_survey": {
        "gender": FLAG_RANGE,
        "had_infidelity": FLAG_RANGE,
        "relationship_satisfaction": RATING_SCALE,
        "love": RATING_SCALE,
        "desire": RATING_SCALE,
        "attachment_anxiety": RATING_SCALE,
        "attachment_avoidance": RATING_SCALE,
    },
    "trait_survey": {
        "gender": FLAG_RANGE,
        "had_relationship_dishonesty": FLAG_RANGE,
        "in_relationship": FLAG_RANGE,
        **dict.fromkeys((*TRAITS, "relationship_dishonesty"), TRAIT_SCALE),
    },
}


def audit_value_ranges(
    df: DataFrame, valid_ranges: Mapping[str, ValidRange]
) -> DataFrame:
    """Count each column's valid, missing and invalid values in one aggregation."""
    audit_exprs = [f"""struct(
            '{name}' AS column_name,
            count_if({valid_range.allows(name)}) AS valid_count,
            count_if({quoted(name)} IS NULL) AS missing_count,
            count_if(NOT {valid_range.allows(name)}) AS invalid_count,
            min(DOUBLE({quoted(name)})) FILTER (WHERE NOT {valid_range.allows(name)}) AS min_invalid,
            max(DOUBLE({quoted(name)})) FILTER (WHERE NOT {valid_range.allows(name)}) AS max_invalid
        )""" for name, valid_range in valid_ranges.items()]
    return (
        nan_to_null(df)
        .selectExpr(f"array({', '.join(audit_exprs)}) AS audits")
        .selectExpr("inline(audits)")
    )


def codebook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and codebook violations in the coded and rating columns of each survey."""
    return union_sources(
        audit_value_ranges(read_input(spark, data_dir, table), valid_ranges).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, valid_ranges in CODEBOOK.items()
    )


def survey_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a delivery with the row count, mean and standard deviation of every numeric survey column."""

    def compute_moments(table: str) -> DataFrame:
        numeric_cols = [
            field.name
            for field in without_line_no(SCHEMAS[table])
            if field.dataType in (INT, DOUBLE)
        ]
        moments_df = column_moments(
            read_input(spark, data_dir, table), numeric_cols, "column_name"
        )
        return moments_df.selectExpr(f"'{table}' AS table_name", "*")

    summary_df = union_sources(map(compute_moments, [*CODEBOOK, "factor_scores"]))
    return summary_df.withColumnsRenamed({"mean": "mean_value", "std": "std_value"})


def staging_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by staging outcome: `kept` for training or the norms, or the first rule they fail."""
    rules = {
        "marriage_survey": {"no_label": isnotnull("affairs")},
        "social_survey": {
            "not_ever_married": has_valid_codes({"marital": EVER_MARRIED}),
            "no_label": has_valid_codes({"evstray": YES_NO}),
        },
        "couples_survey": {"no_label": isnotnull("had_infidelity")},
        "trait_survey": {
            "no_partner": col("in_relationship") != 0,
            "no_label": isnotnull("had_relationship_dishonesty"),
        },
        "factor_scores": {
            "incomplete": expr(
                " AND ".join(f"{factor} IS NOT NULL" for factor in FACTORS)
            )
        },
    }

    def classify_rows(table: str) -> DataFrame:
        failure_reason = case_when(
            (~condition.eqNullSafe(True), reason)
            for reason, condition in rules[table].items()
        )
        df = nan_to_null(read_input(spark, data_dir, table))
        return conform_columns(
            df, {"table_name": lit(table), "outcome": failure_reason.otherwise("kept")}
        )

    outcomes_df = union_sources(map(classify_rows, rules))
    counts_df = outcomes_df.groupBy("table_name", "outcome").agg(
        expr("count(*) AS row_count")
    )
    return counts_df.withColumn(
        "share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("table_name")),
    )


def clamp_trait_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp ages and trait scores to their valid ranges, preserving nulls and counting clamped values per row."""
    valid_ranges = {"age": STUDY_AGE_RANGE, **dict.fromkeys(TRAITS, TRAIT_SCALE)}
    clamped_count_expr = " + ".join(
        f"if(NOT {valid_range.allows(name)}, 1, 0)"
        for name, valid_range in valid_ranges.items()
    )
    return conform_columns(
        nan_to_null(read_input(spark, data_dir, "trait_survey")),
        {
            "line_no": "line_no",
            "age": clip_round("age", STUDY_AGE_RANGE.low, STUDY_AGE_RANGE.high),
            **{
                trait: clip_round(trait, TRAIT_SCALE.low, TRAIT_SCALE.high, digits=2)
                for trait in TRAITS
            },
            "whole_years": months_to_years("relationship_length_months").cast("int"),
            "clamped_count": expr(clamped_count_expr),
        },
    )

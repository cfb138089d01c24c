"""Staging layer: rename columns, decode values and assign record IDs for the raw tables.

The `decode_*` functions are row-level transformations that keep `line_no`, so they also work for
streams and for jobs that need no respondent keys. Missing answers fall through to a rule's
"otherwise" branch, if it has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallygrove.functions.coding import (
    decode,
    decode_binary,
    education_band,
    label_quadrant,
    threshold_flag,
)
from tallygrove.functions.names import ColumnOrName
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.shaping import (
    cast_flags,
    complete_cases,
    conform_columns,
    filter_valid_codes,
    passthrough_columns,
    nan_to_null,
)
from tallygrove.session import cache_per_context
from tallygrove.sources.schemas import FACTORS, TRAITS
from tallygrove.sources.tables import read_input

# Survey response codes.
MARRIAGE_RATINGS = {
    1: "very_unhappy",
    2: "somewhat_unhappy",
    3: "average",
    4: "happier_than_average",
    5: "very_happy",
}
MARITAL_STATUSES = {
    1: "married",
    2: "widowed",
    3: "divorced",
    4: "separated",
    5: "never_married",
}
MARITAL_HAPPINESS = {1: "very_happy", 2: "pretty_happy", 3: "not_too_happy"}
YES_NO = {1: True, 2: False}
EVER_MARRIED = (1, 2, 3, 4)

# Attachment styles, ordered by which scores exceed the threshold: neither, anxiety, avoidance, both.
ATTACHMENT_THRESHOLD = 2.5
ATTACHMENT_STYLES = ("secure", "anxious", "avoidant", "fearful_avoidant")


def _decode_gender(column: str, male: int) -> Column:
    return decode_binary(column, male, "male", "female")


@cache_per_context
def _marriage_columns() -> dict[str, ColumnOrName]:
    return {
        **passthrough_columns("line_no", "age"),
        "marriage_satisfaction_label": decode("rate_marriage", MARRIAGE_RATINGS),
        "marriage_satisfaction": "rate_marriage",
        "years_married": "yrs_married",
        "num_children": "children",
        "has_children": threshold_flag("children", 0),
        "religiousness": "religious",
        "education_years": "educ",
        "education_level": education_band("educ"),
        "occupation": "occupation",
        "occupation_spouse": "occupation_husb",
        "affair_time_spent": "affairs",
        "had_affair": threshold_flag("affairs", 0),
    }


@cache_per_context
def _social_columns() -> dict[str, ColumnOrName]:
    return {
        **passthrough_columns("line_no", "survey_year", "age"),
        "gender": _decode_gender("sex", male=1),
        "education_years": "educ",
        "education_level": education_band("educ"),
        "religion_code": "relig",
        "religious_attendance": "attend",
        "marital_status": decode("marital", MARITAL_STATUSES),
        "marital_happiness": decode("hapmar", MARITAL_HAPPINESS),
        "marital_happiness_score": "hapmar",
        "had_affair": decode("evstray", YES_NO),
        "extramarital_attitude": "xmarsex",
        "num_partners_last_year": "partners",
    }


@cache_per_context
def _couples_columns() -> dict[str, ColumnOrName]:
    return {
        **passthrough_columns("line_no", "age"),
        "gender": _decode_gender("gender", male=0),
        **passthrough_columns(
            "relationship_satisfaction", "love", "desire", "relationship_length_months"
        ),
        **passthrough_columns("attachment_anxiety", "attachment_avoidance"),
        "attachment_style": label_quadrant(
            "attachment_anxiety",
            "attachment_avoidance",
            ATTACHMENT_THRESHOLD,
            ATTACHMENT_STYLES,
        ),
        "had_affair": "had_infidelity",
        "infidelity_type": "infidelity_type",
    }


@cache_per_context
def _trait_columns() -> dict[str, ColumnOrName]:
    return {
        **passthrough_columns("line_no", "age"),
        "gender": _decode_gender("gender", male=0),
        **passthrough_columns(*TRAITS, "relationship_dishonesty"),
        "had_dishonesty": "had_relationship_dishonesty",
        **passthrough_columns(
            "in_relationship", "relationship_length_months", "study_id"
        ),
    }


def decode_marriage(raw: DataFrame) -> DataFrame:
    return conform_columns(nan_to_null(raw), _marriage_columns(), "marriage")


def decode_social(raw: DataFrame) -> DataFrame:
    valid_df = filter_valid_codes(raw, {"marital": EVER_MARRIED, "evstray": YES_NO})
    return conform_columns(nan_to_null(valid_df), _social_columns(), "social")


def decode_couples(raw: DataFrame) -> DataFrame:
    return conform_columns(
        cast_flags(nan_to_null(raw), ["had_infidelity"], "boolean"),
        _couples_columns(),
        "couples",
    )


def decode_trait(raw: DataFrame) -> DataFrame:
    typed_df = cast_flags(
        nan_to_null(raw), ["had_relationship_dishonesty", "in_relationship"], "boolean"
    )
    return conform_columns(typed_df, _trait_columns(), "trait")


def decode_factor_scores(raw: DataFrame) -> DataFrame:
    complete_df = nan_to_null(complete_cases(raw, FACTORS))
    return conform_columns(
        complete_df,
        passthrough_columns("line_no", "age", "gender", *FACTORS),
        "questionnaire",
    )


def with_record_id(decoded_df: DataFrame) -> DataFrame:
    """Replace one source's `line_no` with `record_id`, a 1-based row number in `line_no` order."""
    other_columns = [name for name in decoded_df.columns if name != "line_no"]
    return number_rows(decoded_df, "line_no", "record_id", by=["data_source"]).select(
        "record_id", *other_columns
    )


def stg_marriage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the marriage survey. The label is true if time spent on affairs is greater than zero."""
    return with_record_id(
        decode_marriage(read_input(spark, data_dir, "marriage_survey"))
    )


def stg_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the population survey's ever-married respondents who answered the outcome question."""
    return with_record_id(decode_social(read_input(spark, data_dir, "social_survey")))


def stg_couples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the couples survey, classifying each respondent's attachment style."""
    return with_record_id(decode_couples(read_input(spark, data_dir, "couples_survey")))


def stg_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the personality studies, including respondents without a partner."""
    return with_record_id(decode_trait(read_input(spark, data_dir, "trait_survey")))


def stg_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the normative sample: respondents who have all five factor scores."""
    return with_record_id(
        decode_factor_scores(read_input(spark, data_dir, "factor_scores"))
    )


def stg_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the court statistics on the motives for divorce filings."""
    return nan_to_null(read_input(spark, data_dir, "court_stats"))


def stg_vital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the divorce rates by age and by length of marriage."""
    return nan_to_null(read_input(spark, data_dir, "vital_stats"))

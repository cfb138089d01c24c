"""Schema definitions for all input tables.

`line_no` is a row's position in the source data. It is unique and non-null, but may have gaps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

TRAITS = (
    "honesty_humility",
    "emotionality",
    "extraversion",
    "agreeableness",
    "conscientiousness",
    "openness",
)
FACTORS = (
    "extraversion",
    "agreeableness",
    "conscientiousness",
    "neuroticism",
    "openness",
)
ITEMS = tuple(f"{factor[0]}{number}" for factor in FACTORS for number in range(1, 11))


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def without_line_no(schema: StructType) -> StructType:
    """Drop `line_no` from the schema, leaving the columns present in a source file."""
    return StructType([field for field in schema if field.name != "line_no"])


SCHEMAS = {
    "marriage_survey": build_schema(
        line_no=LONG,
        rate_marriage=DOUBLE,
        age=DOUBLE,
        yrs_married=DOUBLE,
        children=DOUBLE,
        religious=DOUBLE,
        educ=DOUBLE,
        occupation=DOUBLE,
        occupation_husb=DOUBLE,
        affairs=DOUBLE,
    ),
    "social_survey": build_schema(
        line_no=LONG,
        survey_year=INT,
        age=INT,
        sex=INT,
        educ=INT,
        relig=INT,
        attend=INT,
        marital=INT,
        hapmar=DOUBLE,
        xmarsex=INT,
        evstray=DOUBLE,
        partners=INT,
    ),
    "couples_survey": build_schema(
        line_no=LONG,
        age=INT,
        gender=INT,
        relationship_satisfaction=DOUBLE,
        love=DOUBLE,
        desire=DOUBLE,
        relationship_length_months=INT,
        attachment_anxiety=DOUBLE,
        attachment_avoidance=DOUBLE,
        had_infidelity=INT,
        infidelity_type=STRING,
    ),
    "trait_survey": build_schema(
        line_no=LONG,
        age=INT,
        gender=INT,
        **dict.fromkeys(TRAITS, DOUBLE),
        relationship_dishonesty=DOUBLE,
        had_relationship_dishonesty=INT,
        in_relationship=INT,
        relationship_length_months=INT,
        study_id=LONG,
    ),
    "factor_scores": build_schema(
        line_no=LONG, age=DOUBLE, gender=INT, **dict.fromkeys(FACTORS, DOUBLE)
    ),
    "questionnaire_items": build_schema(
        line_no=LONG, age=STRING, gender=STRING, **dict.fromkeys(ITEMS, STRING)
    ),
    "court_stats": build_schema(
        line_no=LONG,
        stat_year=INT,
        gender=STRING,
        age_group=STRING,
        motive=STRING,
        motive_en=STRING,
        filing_rate=DOUBLE,
        stat_source=STRING,
    ),
    "vital_stats": build_schema(
        line_no=LONG,
        stat_year=INT,
        category=STRING,
        group_name=STRING,
        group_en=STRING,
        divorce_rate=DOUBLE,
        stat_source=STRING,
    ),
    "downloads": build_schema(
        file_id=LONG,
        feed=STRING,
        file_name=STRING,
        fetched_at=TIMESTAMP,
        file_bytes=BINARY,
    ),
    "score_requests": build_schema(
        request_id=LONG,
        user_id=LONG,
        requested_at=TIMESTAMP,
        received_at=TIMESTAMP,
        age=INT,
        education=STRING,
        occupation=INT,
        religiousness=INT,
        has_children=BOOLEAN,
        **dict.fromkeys(TRAITS, DOUBLE),
        years_in_relationship=DOUBLE,
        satisfaction_rating=DOUBLE,
        love_rating=DOUBLE,
        desire_rating=DOUBLE,
    ),
    "model_features": build_schema(
        feature=STRING, feature_no=INT, fill_value=DOUBLE, display_label=STRING
    ),
    "forest_nodes": build_schema(
        tree_no=INT,
        node_no=INT,
        feature_no=INT,
        threshold=DOUBLE,
        left_no=INT,
        right_no=INT,
        weight_neg=DOUBLE,
        weight_pos=DOUBLE,
    ),
    "star_fact": build_schema(
        **dict.fromkeys(
            ["infidelity_key", "person_key", "personality_key", "relationship_key"],
            LONG,
        ),
        had_affair=BOOLEAN,
        affair_intensity=DOUBLE,
        dishonesty_score=DOUBLE,
        infidelity_type=STRING,
        data_source=STRING,
    ),
    "star_dimensions": build_schema(
        dimension_key=LONG,
        person=build_schema(
            **dict.fromkeys(
                ["gender", "age_group", "education_level", "data_source"], STRING
            ),
            **dict.fromkeys(
                ["age", "education_years", "religiousness", "occupation"], DOUBLE
            ),
        ),
        personality=build_schema(**dict.fromkeys(TRAITS, DOUBLE), data_source=STRING),
        relationship=build_schema(
            **dict.fromkeys(["years_in_relationship", "num_children"], DOUBLE),
            **dict.fromkeys(
                ["satisfaction_rating", "love_rating", "desire_rating"], DOUBLE
            ),
            has_children=BOOLEAN,
            attachment_style=STRING,
            data_source=STRING,
        ),
    ),
}
SCHEMAS |= {
    "candidate_features": SCHEMAS["model_features"],
    "candidate_nodes": SCHEMAS["forest_nodes"],
}

RAW_TABLES = (
    "marriage_survey",
    "social_survey",
    "couples_survey",
    "trait_survey",
    "factor_scores",
    "court_stats",
    "vital_stats",
)

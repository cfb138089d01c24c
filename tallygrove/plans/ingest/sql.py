"""Independent DuckDB reference queries for the ingest jobs that read plain tables. Used only in tests."""

from tallygrove.plans.warehouse.sql import (
    FACTORS,
    TRAITS,
    nan_to_null_sql,
    union_all_sql,
)
from tallygrove.sources.schemas import RAW_TABLES, SCHEMAS, STRING


def number(expr: str) -> str:
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


ITEM_KEY = f"""(
SELECT factor, unnest(range(1, 11)) AS item_no, factor[1] || item_no AS item,
    (item_no % 2 = 1) != (factor = 'agreeableness') AS positive
FROM (SELECT unnest({FACTORS}) AS factor)
)"""

ANSWERS = f"""(
SELECT line_no, factor, item, positive, {number("cell")} AS answer
FROM (UNPIVOT questionnaire_items ON COLUMNS('^[eacno][0-9]+$') INTO NAME item VALUE cell)
JOIN {ITEM_KEY} USING (item)
)"""

SCORE_QUESTIONNAIRE = f"""
WITH scores AS (
    SELECT line_no, factor, avg(answer) FILTER (positive) AS up, avg(answer) FILTER (NOT positive) AS down,
        round_even((up + (6 - down)) / 2 * 100, 0) / 100 AS score
    FROM {ANSWERS} GROUP BY line_no, factor
)
SELECT line_no, {number("any_value(age)")} AS age, any_value(gender) AS gender,
    {", ".join(f"max(score) FILTER (factor = '{factor}') AS {factor}" for factor in FACTORS)}
FROM questionnaire_items JOIN scores USING (line_no)
GROUP BY line_no HAVING count(score) = 5
"""

LOAD_RAW_TABLES = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, count(cell) AS filled_count,
        count(DISTINCT cell) AS distinct_count, {agg_exprs}
    FROM (SELECT {value_expr} AS cell FROM {nan_to_null_sql(table)})
    """
    for table in RAW_TABLES
    for field in SCHEMAS[table]
    for value_expr, agg_exprs in [
        (
            (
                f"nullif({field.name}, '')",
                "coalesce(sum(length(cell)), 0)::BIGINT AS total_chars",
            )
            if field.dataType == STRING
            else (
                field.name,
                "min(cell)::DOUBLE AS min_value, max(cell)::DOUBLE AS max_value",
            )
        )
    ]
)

SURVEY_MOMENTS = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        avg({column}) AS mean_value, stddev_samp({column}) AS std_value
    FROM {nan_to_null_sql(table)}
    """
    for table in (
        "marriage_survey",
        "social_survey",
        "couples_survey",
        "trait_survey",
        "factor_scores",
    )
    for column in SCHEMAS[table].names
    if column not in ("line_no", "study_id", "infidelity_type")
)

STAGING_ATTRITION = f"""
SELECT table_name, outcome, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM (
    SELECT 'marriage_survey' AS table_name, if(affairs IS NULL, 'no_label', 'kept') AS outcome
    FROM {nan_to_null_sql("marriage_survey")}
    UNION ALL
    SELECT 'social_survey', if(marital BETWEEN 1 AND 4, if(evstray IN (1, 2), 'kept', 'no_label'), 'not_ever_married')
    FROM social_survey
    UNION ALL
    SELECT 'couples_survey', if(had_infidelity IS NULL, 'no_label', 'kept') FROM couples_survey
    UNION ALL
    SELECT 'trait_survey',
        if(in_relationship != 0, if(had_relationship_dishonesty IS NULL, 'no_label', 'kept'), 'no_partner')
    FROM trait_survey
    UNION ALL
    SELECT 'factor_scores', if({" + ".join(FACTORS)} IS NULL, 'incomplete', 'kept') FROM {nan_to_null_sql("factor_scores")}
)
GROUP BY table_name, outcome
"""

ALLOWED_VALUES = [
    ("marriage_survey", "rate_marriage", "IN (1, 2, 3, 4, 5)"),
    ("marriage_survey", "religious", "IN (1, 2, 3, 4)"),
    ("marriage_survey", "occupation occupation_husb", "IN (1, 2, 3, 4, 5, 6)"),
    ("social_survey", "sex evstray", "IN (1, 2)"),
    ("social_survey", "educ", "BETWEEN 0 AND 20"),
    ("social_survey", "relig marital", "BETWEEN 1 AND 5"),
    ("social_survey", "attend", "BETWEEN 0 AND 8"),
    ("social_survey", "hapmar", "IN (1, 2, 3)"),
    ("social_survey", "xmarsex", "BETWEEN 1 AND 4"),
    ("couples_survey", "gender had_infidelity", "IN (0, 1)"),
    ("couples_survey", "relationship_satisfaction love desire", "BETWEEN 1 AND 7"),
    ("couples_survey", "attachment_anxiety attachment_avoidance", "BETWEEN 1 AND 7"),
    ("trait_survey", "gender had_relationship_dishonesty in_relationship", "IN (0, 1)"),
    ("trait_survey", " ".join([*TRAITS, "relationship_dishonesty"]), "BETWEEN 1 AND 5"),
]

CODEBOOK_AUDIT = union_all_sql(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (valid) AS valid_count,
        count(*) - count(value) AS missing_count, count(*) FILTER (NOT valid) AS invalid_count,
        min(value) FILTER (NOT valid) AS min_invalid, max(value) FILTER (NOT valid) AS max_invalid
    FROM (SELECT {column}::DOUBLE AS value, {column} {predicate} AS valid FROM {nan_to_null_sql(table)})
    """ for table, columns, predicate in ALLOWED_VALUES for column in columns.split())

CLAMP_TRAIT_SCORES = f"""
SELECT line_no, if(age < 18, 18, if(age > 75, 75, age)) AS age,
    {", ".join(f"round_even(if({t} < 1, 1, if({t} > 5, 5, {t})) * 100, 0) / 100 AS {t}" for t in TRAITS)},
    trunc(relationship_length_months / 12)::INT AS whole_years,
    (if(raw.age NOT BETWEEN 18 AND 75, 1, 0)
        + {" + ".join(f"if(raw.{trait} NOT BETWEEN 1 AND 5, 1, 0)" for trait in TRAITS)}) AS clamped_count
FROM {nan_to_null_sql("trait_survey")} raw
"""

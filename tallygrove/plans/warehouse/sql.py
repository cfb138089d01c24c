"""Independent DuckDB SQL reference implementations of the warehouse jobs. Only run by tests."""

TRAITS = [
    "honesty_humility",
    "emotionality",
    "extraversion",
    "agreeableness",
    "conscientiousness",
    "openness",
]
FACTORS = [
    "extraversion",
    "agreeableness",
    "conscientiousness",
    "neuroticism",
    "openness",
]
FEATURES = [
    *("age", "education_years", "religiousness", "occupation"),
    *TRAITS,
    *(
        "years_in_relationship",
        "has_children",
        "satisfaction_rating",
        "love_rating",
        "desire_rating",
    ),
]


def nan_to_null_sql(table: str) -> str:
    """Build a subquery that replaces NaN with null in `table`."""
    is_nan = "typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'"
    return f"(SELECT CASE WHEN {is_nan} THEN NULL ELSE COLUMNS(*) END FROM {table})"


def unpivot_sql(query: str, columns: list[str], name_column: str) -> str:
    """Build a subquery that unpivots `columns` into `name_column` and a double `value`, keeping all input columns."""
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return f"(SELECT *, unnest({columns}) AS {name_column}, unnest([{values}]) AS value FROM ({query}))"


def union_all_sql(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


RECORD_ID = "row_number() OVER (ORDER BY line_no) AS record_id"
EDUCATION_LEVEL = "if(educ <= 12, 'high_school', if(educ <= 16, 'college', 'graduate')) AS education_level"
AGE_BAND = """if(age < 25, '18-24', if(age < 60,
    concat(5 * floor(age / 5)::INT, '-', 5 * floor(age / 5)::INT + 4), '60+'))"""
QUARTILES = "quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75"
NORMS = f"avg(value) AS mean_score, stddev_samp(value) AS std_score, {QUARTILES}"

STG_MARRIAGE = f"""
SELECT {RECORD_ID}, age,
    ['very_unhappy', 'somewhat_unhappy', 'average', 'happier_than_average', 'very_happy']
        [list_position([1, 2, 3, 4, 5]::DOUBLE[], rate_marriage)] AS marriage_satisfaction_label,
    rate_marriage AS marriage_satisfaction, yrs_married AS years_married, children AS num_children,
    children > 0 AS has_children, religious AS religiousness, educ AS education_years, {EDUCATION_LEVEL},
    occupation, occupation_husb AS occupation_spouse, affairs AS affair_time_spent,
    affairs > 0 AS had_affair, 'marriage' AS data_source
FROM {nan_to_null_sql("marriage_survey")}
"""

STG_SOCIAL = f"""
SELECT {RECORD_ID}, survey_year, age, if(sex = 1, 'male', 'female') AS gender,
    educ AS education_years, {EDUCATION_LEVEL}, relig AS religion_code, attend AS religious_attendance,
    ['married', 'widowed', 'divorced', 'separated'][marital] AS marital_status,
    ['very_happy', 'pretty_happy', 'not_too_happy'][list_position([1, 2, 3]::DOUBLE[], hapmar)] AS marital_happiness,
    hapmar AS marital_happiness_score, evstray = 1 AS had_affair, xmarsex AS extramarital_attitude,
    partners AS num_partners_last_year, 'social' AS data_source
FROM {nan_to_null_sql("social_survey")}
WHERE marital BETWEEN 1 AND 4 AND evstray IN (1, 2)
"""

STG_COUPLES = f"""
SELECT {RECORD_ID}, age, if(gender = 0, 'male', 'female') AS gender,
    relationship_satisfaction, love, desire, relationship_length_months, attachment_anxiety, attachment_avoidance,
    ['secure', 'anxious', 'avoidant', 'fearful_avoidant']
        [coalesce(1 + (attachment_anxiety > 2.5)::INT + 2 * (attachment_avoidance > 2.5)::INT, 4)] AS attachment_style,
    had_infidelity != 0 AS had_affair, infidelity_type, 'couples' AS data_source
FROM {nan_to_null_sql("couples_survey")}
"""

STG_TRAIT = f"""
SELECT {RECORD_ID}, age, if(gender = 0, 'male', 'female') AS gender, {", ".join(TRAITS)},
    relationship_dishonesty, had_relationship_dishonesty != 0 AS had_dishonesty,
    in_relationship != 0 AS in_relationship, relationship_length_months, study_id, 'trait' AS data_source
FROM {nan_to_null_sql("trait_survey")}
"""

STG_FACTOR_SCORES = f"""
SELECT {RECORD_ID}, age, gender, {", ".join(FACTORS)}, 'questionnaire' AS data_source
FROM {nan_to_null_sql("factor_scores")}
WHERE {" + ".join(FACTORS)} IS NOT NULL
"""

STG_COURT = f"SELECT * FROM {nan_to_null_sql('court_stats')}"

STG_VITAL = f"SELECT * FROM {nan_to_null_sql('vital_stats')}"

STAGED = f"""(
SELECT concat(data_source, '_', record_id) AS respondent, data_source != 'trait' OR in_relationship AS partnered, *
FROM ({union_all_sql([STG_MARRIAGE, STG_SOCIAL, STG_COUPLES, STG_TRAIT])})
)"""

DIM_PERSON = f"""
SELECT respondent AS person_key, gender, age, {AGE_BAND} AS age_group, education_level, education_years,
    coalesce(religiousness, religious_attendance) AS religiousness, occupation, data_source
FROM {STAGED}
"""

DIM_PERSONALITY = f"SELECT respondent AS personality_key, {', '.join(TRAITS)}, data_source FROM {STAGED}"

DIM_RELATIONSHIP = f"""
SELECT respondent AS relationship_key,
    coalesce(years_married, relationship_length_months / 12) AS years_in_relationship, has_children, num_children,
    if(marital_happiness IS NULL, coalesce(marriage_satisfaction, relationship_satisfaction),
        7 - 2 * marital_happiness_score) AS satisfaction_rating,
    love AS love_rating, desire AS desire_rating, attachment_style, data_source
FROM {STAGED} WHERE partnered
"""

FCT_OUTCOME = f"""
SELECT respondent AS infidelity_key, respondent AS person_key, respondent AS personality_key,
    respondent AS relationship_key, coalesce(had_affair, had_dishonesty) AS had_affair,
    affair_time_spent AS affair_intensity, relationship_dishonesty AS dishonesty_score, infidelity_type, data_source
FROM {STAGED} WHERE partnered
"""

MART_FEATURES = f"""
SELECT infidelity_key, fact.data_source, had_affair, affair_intensity, dishonesty_score,
    person.* EXCLUDE (person_key, data_source),
    personality.* EXCLUDE (personality_key, data_source),
    relationship.* EXCLUDE (relationship_key, data_source)
FROM ({FCT_OUTCOME}) fact
JOIN ({DIM_PERSON}) person USING (person_key)
JOIN ({DIM_PERSONALITY}) personality USING (personality_key)
JOIN ({DIM_RELATIONSHIP}) relationship USING (relationship_key)
"""

DIM_CONTEXT = f"""
WITH filings AS (SELECT {RECORD_ID}, * FROM ({STG_COURT}) WHERE motive_en = 'infidelity' AND age_group != 'all'),
divorces AS (SELECT {RECORD_ID}, * FROM ({STG_VITAL}))
SELECT record_id AS context_key, gender, age_group, filing_rate AS infidelity_filing_rate, NULL AS divorce_rate,
    stat_year, 'judicial' AS stat_type, stat_source
FROM filings
UNION ALL
SELECT record_id + (SELECT greatest(count(*), 1000) FROM filings), NULL, group_en, NULL, divorce_rate,
    stat_year, category, stat_source
FROM divorces
"""

NORM_SCORES = f"""(
SELECT trait_name, value FROM {unpivot_sql(STG_FACTOR_SCORES, FACTORS, "trait_name")}
UNION ALL SELECT 'honesty_humility', honesty_humility FROM ({STG_TRAIT})
)"""

DIM_TRAIT_NORMS = f"""
SELECT reference_key, trait_name, if(reference_key = 6, 'hexaco', 'big_five') AS model_type, {NORMS},
    count(scores.trait_name) AS sample_size
FROM (SELECT unnest(range(1, 7)) AS reference_key, unnest({[*FACTORS, "honesty_humility"]}) AS trait_name)
LEFT JOIN {NORM_SCORES} scores USING (trait_name)
GROUP BY ALL
"""

PUBLISHED = {
    "stg_marriage": ("staging", STG_MARRIAGE),
    "stg_social": ("staging", STG_SOCIAL),
    "stg_couples": ("staging", STG_COUPLES),
    "stg_trait": ("staging", STG_TRAIT),
    "stg_factor_scores": ("staging", STG_FACTOR_SCORES),
    "stg_court": ("staging", STG_COURT),
    "stg_vital": ("staging", STG_VITAL),
    "dim_person": ("dimensions", DIM_PERSON),
    "dim_personality": ("dimensions", DIM_PERSONALITY),
    "dim_relationship": ("dimensions", DIM_RELATIONSHIP),
    "dim_context": ("dimensions", DIM_CONTEXT),
    "dim_trait_norms": ("dimensions", DIM_TRAIT_NORMS),
    "fct_outcome": ("facts", FCT_OUTCOME),
    "mart_features": ("marts", MART_FEATURES),
}

BUILD_WAREHOUSE = union_all_sql(f"""
    SELECT '{name}' AS relation_name, '{layer}' AS layer, if('{layer}' = 'staging', 'view', 'table') AS kind,
        count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count,
        coalesce(sum(list_sum(gaps)), 0)::BIGINT AS null_cells
    FROM (SELECT list_value(*COLUMNS(*)) AS gaps FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({query})))
    """ for name, (layer, query) in PUBLISHED.items())

DIMENSIONS = ["person", "personality", "relationship"]
EDITED = {
    name: nan_to_null_sql(
        f"(SELECT dimension_key AS {name}_key, unnest({name}) FROM star_dimensions WHERE {name} IS NOT NULL)"
    )
    for name in DIMENSIONS
}

MART_FROM_EDITED_STAR = f"""
SELECT infidelity_key, fact.data_source, had_affair, affair_intensity, dishonesty_score,
    gender, age, age_group, education_level, education_years, religiousness, occupation, {", ".join(TRAITS)},
    years_in_relationship, has_children, num_children, satisfaction_rating, love_rating, desire_rating, attachment_style
FROM {nan_to_null_sql("star_fact")} fact
{" ".join(f"LEFT JOIN {subquery} USING ({name}_key)" for name, subquery in EDITED.items())}
"""

STAR_KEY_AUDIT = union_all_sql(f"""
    WITH facts AS (SELECT {name}_key AS id FROM star_fact), held AS (SELECT {name}_key AS id FROM {subquery})
    SELECT '{name}' AS dimension, (SELECT count(*) FROM facts) AS fact_rows,
        (SELECT count(*) FROM facts WHERE id IS NULL) AS null_keys,
        (SELECT count(id) FROM facts ANTI JOIN held USING (id)) AS dangling_keys,
        (SELECT count(*) FROM held) AS dimension_rows,
        (SELECT count(*) FROM held ANTI JOIN facts USING (id)) AS unused_rows,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(*) n FROM facts JOIN held USING (id) GROUP BY id))
            AS most_facts_per_row
    """ for name, subquery in EDITED.items())

DERIVED_FIELD_RULES = [
    ("person", "age_group", "age", AGE_BAND),
    (
        "person",
        "education_level",
        "education_years",
        EDUCATION_LEVEL.partition(" AS ")[0].replace("educ", "education_years"),
    ),
    ("relationship", "has_children", "num_children", "(num_children > 0)"),
]

STAR_CONTRADICTIONS = union_all_sql(
    f"""
    SELECT {name}_key AS dimension_key, '{name}.{field}' AS field, {source_column} AS number, {expected}::VARCHAR AS expected
    FROM {EDITED[name]} WHERE {source_column} IS NOT NULL AND {violation_condition}
    """
    for name, field, source_column, expected, violation_condition in [
        *(
            (name, field, source_column, rule, f"{field} != {rule}")
            for name, field, source_column, rule in DERIVED_FIELD_RULES
        ),
        *(
            ("personality", trait, trait, "'1 to 5'", f"({trait} < 1 OR {trait} > 5)")
            for trait in TRAITS
        ),
    ]
)

"""Independent DuckDB reference queries for the analysis jobs. Used only by tests."""

from tallygrove.plans.ingest.sql import ANSWERS, ITEM_KEY, SCORE_QUESTIONNAIRE
from tallygrove.plans.training.sql import LABELLED
from tallygrove.plans.warehouse.sql import (
    AGE_BAND,
    FACTORS,
    FEATURES,
    MART_FEATURES,
    NORMS,
    QUARTILES,
    STG_FACTOR_SCORES,
    STG_SOCIAL,
    nan_to_null_sql,
    unpivot_sql,
)

LABEL_BALANCE = f"""
SELECT coalesce(data_source, 'all') AS data_source, count(*) AS row_count, count(*) FILTER (had_affair) AS positives,
    count(*) FILTER (NOT had_affair) AS negatives, count(*) - count(had_affair) AS unlabelled,
    avg(had_affair::INT) AS positive_rate, count(*) / nullif(max(count(*)) OVER (), 0) AS row_share
FROM ({MART_FEATURES}) GROUP BY ROLLUP (data_source)
"""

OUTCOME_BY_SEGMENT = f"""
SELECT data_source, coalesce(g, 'all') AS gender, coalesce(a, 'all') AS age_group,
    coalesce(e, 'all') AS education_level,
    count(*) AS row_count, sum(label)::BIGINT AS positives, avg(label) AS positive_rate,
    avg(label) / nullif(any_value(source_rate), 0) AS lift
FROM (
    SELECT data_source, coalesce(gender, 'unknown') AS g, age_group AS a, coalesce(education_level, 'unknown') AS e,
        label, avg(label) OVER (PARTITION BY data_source) AS source_rate
    FROM ({LABELLED})
)
GROUP BY data_source, CUBE (g, a, e)
"""

FEATURE_PROFILE = f"""
SELECT data_source, feature, count(*) AS row_count, count(value) AS filled_count, count(value) / count(*) AS coverage,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value, {QUARTILES},
    max(value) AS max_value
FROM {unpivot_sql(MART_FEATURES, FEATURES, "feature")} GROUP BY ALL
"""

CORRELATION_COLUMNS = [*FEATURES, "had_affair"]

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT infidelity_key, name, value FROM {unpivot_sql(MART_FEATURES, CORRELATION_COLUMNS, "name")} WHERE value IS NOT NULL
),
measured AS (
    SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS pairs,
        if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b ON a.infidelity_key = b.infidelity_key AND a.name < b.name GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(pairs, 0) AS pair_count, correlation
FROM (SELECT *, unnest({CORRELATION_COLUMNS}) AS variable_b FROM (SELECT unnest({CORRELATION_COLUMNS}) AS variable_a))
LEFT JOIN measured USING (variable_a, variable_b)
WHERE variable_a < variable_b
"""

QUESTIONS = [
    "sex",
    "educ",
    "relig",
    "attend",
    "marital",
    "hapmar",
    "xmarsex",
    "evstray",
    "partners",
]

ANSWER_FREQUENCIES = f"""
SELECT question, value AS answer_code, count(*) AS answer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY question) AS share,
    row_number() OVER (PARTITION BY question ORDER BY count(*) DESC, value)::INT AS frequency_rank
FROM {unpivot_sql("SELECT * FROM social_survey", QUESTIONS, "question")}
WHERE NOT isnan(value) GROUP BY question, value
"""

OUTCOME_TREND = f"""
SELECT DISTINCT survey_year, gender, count(*) OVER that_year AS row_count,
    (sum(had_affair::INT) OVER that_year)::BIGINT AS positives, positives / row_count AS positive_rate,
    sqrt(positive_rate * (1 - positive_rate) / row_count) AS standard_error,
    avg(had_affair::INT) OVER (PARTITION BY gender ORDER BY survey_year RANGE 4 PRECEDING) AS five_year_rate
FROM ({STG_SOCIAL}) WHERE survey_year IS NOT NULL
WINDOW that_year AS (PARTITION BY gender, survey_year)
"""

LOGISTIC_SCORES = f"""
SELECT line_no,
    1 / (1 + exp(2 + 0.4 * relationship_satisfaction + 0.3 * love + 0.2 * desire - 0.15 * attachment_avoidance
        - 0.10 * attachment_anxiety - relationship_length_months / 1200)) AS raw_probability,
    if(raw_probability < 0.02, 0.02, if(raw_probability > 0.8, 0.8, raw_probability)) AS probability
FROM {nan_to_null_sql("couples_survey")}
"""

STUDY_SUMMARIES = f"""
SELECT study_id, count(*) AS row_count, avg((y >= 2.5)::INT) AS dishonesty_rate,
    count(x + y) AS pair_count, regr_avgx(y, x) AS honesty_mean,
    if(pair_count >= 3 AND regr_sxx(y, x) * regr_syy(y, x) > 0, corr(y, x), NULL) AS correlation,
    if(correlation IS NOT NULL, regr_slope(y, x), NULL) AS slope
FROM (SELECT study_id, honesty_humility AS x, relationship_dishonesty AS y FROM {nan_to_null_sql("trait_survey")})
WHERE study_id IS NOT NULL GROUP BY study_id
"""

NORM_GROUPS = f"""
SELECT *, if(gender IN ('1', '2', '3'), gender, 'other') AS gender_code,
    if(age BETWEEN 18 AND 100, {AGE_BAND}, 'other') AS age_group
FROM (SELECT * REPLACE (gender::VARCHAR AS gender) FROM ({STG_FACTOR_SCORES}) UNION ALL BY NAME ({SCORE_QUESTIONNAIRE}))
"""

NORMS_BY_GROUP = f"""
SELECT gender_code, age_group, factor, count(*) AS sample_size, {NORMS}
FROM {unpivot_sql(NORM_GROUPS, FACTORS, "factor")} GROUP BY ALL
"""

ITEM_RELIABILITY = f"""
WITH keyed AS (
    SELECT item, if(positive, answer, 6 - answer) AS value, sum(value) OVER form AS total
    FROM {ANSWERS} WHERE answer BETWEEN 1 AND 5
    WINDOW form AS (PARTITION BY line_no, factor) QUALIFY count(*) OVER form = 10
)
SELECT item, factor, count(value) AS respondents, avg(value) AS item_mean,
    if(var_samp(value) * var_samp(total - value) > 0, corr(value, total - value), NULL) AS item_rest_correlation,
    10 / 9 * (1 - sum(var_samp(value)) OVER (PARTITION BY factor) / nullif(var_samp(total), 0)) AS factor_alpha
FROM {ITEM_KEY} LEFT JOIN keyed USING (item) GROUP BY item, factor
"""

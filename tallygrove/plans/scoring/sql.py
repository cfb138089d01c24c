"""Independent DuckDB SQL reference implementations of the scoring jobs, used only in tests.

Scores are computed by traversing each tree node by node, and Shapley values by enumerating subsets.
"""

from tallygrove.plans.warehouse.sql import (
    FEATURES,
    NORM_SCORES,
    TRAITS,
    nan_to_null_sql,
    unpivot_sql,
    union_all_sql,
)


def risk_band_sql(score: str) -> str:
    return f"if({score} < 0.15, 'low', if({score} < 0.3, 'mild', if({score} < 0.5, 'caution', 'high')))"


def filled(query: str, features_table: str = "model_features") -> str:
    """Build SQL that imputes null features in `query` with the model's fill values."""
    fill_exprs = ", ".join(
        f"coalesce({name}::DOUBLE, (SELECT fill_value FROM {features_table} WHERE feature = '{name}')) AS {name}"
        for name in FEATURES
    )
    return f"SELECT * REPLACE ({fill_exprs}) FROM ({query})"


def with_probability(
    query: str,
    row_id: str,
    features_table: str = "model_features",
    nodes_table: str = "forest_nodes",
) -> str:
    return f"""
    WITH RECURSIVE records AS MATERIALIZED (SELECT {row_id} AS id, * FROM ({query})),
    cells AS MATERIALIZED (
        SELECT id, feature_no, value
        FROM (SELECT id, unnest({FEATURES}) AS feature, unnest([{", ".join(FEATURES)}]) AS value FROM records)
        JOIN {features_table} USING (feature)
    ),
    walk AS (
        SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM {nodes_table})) AS tree_no, 0 AS node_no FROM records
        UNION ALL
        SELECT id, tree_no, if(value <= threshold, left_no, right_no)
        FROM walk JOIN {nodes_table} USING (tree_no, node_no) JOIN cells USING (id, feature_no)
    )
    SELECT * FROM records JOIN (
        SELECT id, favg(weight_pos / (weight_neg + weight_pos)) AS probability
        FROM walk JOIN {nodes_table} USING (tree_no, node_no) WHERE feature_no = -1 GROUP BY id
    ) USING (id)
    """


def shapley_values_sql(query: str, row_id: str) -> str:
    """Build SQL for Shapley values, computed per leaf over the features on its path. Subsets are bitmasks."""
    return f"""
    WITH RECURSIVE nodes AS (SELECT *, weight_neg + weight_pos AS cover FROM forest_nodes),
    edges AS MATERIALIZED (
        SELECT child.node_id AS child, parent.node_id AS parent, parent.feature_no, parent.threshold,
            child.node_no = parent.left_no AS is_left, child.cover / parent.cover AS share
        FROM nodes parent JOIN nodes child
            ON child.tree_no = parent.tree_no AND child.node_no IN (parent.left_no, parent.right_no)
    ),
    ancestry AS (
        SELECT node_id AS leaf, node_id AS child FROM nodes WHERE feature_no = -1
        UNION ALL SELECT leaf, parent FROM ancestry JOIN edges USING (child)
    ),
    players AS MATERIALIZED (
        SELECT leaf, feature_no, product(share) AS share,
            max(threshold) FILTER (NOT is_left) AS above, min(threshold) FILTER (is_left) AS at_most,
            1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature_no)::INT - 1) AS flag,
            (count(*) OVER (PARTITION BY leaf))::INT AS size
        FROM ancestry JOIN edges USING (child) GROUP BY leaf, feature_no
    ),
    subsets AS MATERIALIZED (
        SELECT leaf, known, bit_count(known) AS members, product(if(known & flag = 0, share, 1)) AS reach
        FROM (SELECT *, unnest(range(1 << size))::INT AS known FROM players) GROUP BY leaf, known
    ),
    payoffs AS MATERIALIZED (
        SELECT s.leaf, passed.known AS passed, p.feature_no,
            sum(weight_pos / cover * s.reach / gamma(size + 1) * if(s.known & flag != 0,
                gamma(s.members) * gamma(size - s.members + 1),
                -gamma(s.members + 1) * gamma(size - s.members))) AS payoff
        FROM subsets s JOIN subsets passed ON s.leaf = passed.leaf AND s.known & passed.known = s.known
        JOIN players p ON p.leaf = s.leaf JOIN nodes ON node_id = s.leaf
        GROUP BY ALL
    ),
    cells AS MATERIALIZED (
        SELECT {row_id}, dense_rank() OVER (ORDER BY {row_id})::INT AS id, feature, feature_no, value
        FROM {unpivot_sql(query, FEATURES, "feature")} JOIN model_features USING (feature)
    ),
    outcomes AS (
        SELECT id, leaf, bit_or(if(value <= above OR value > at_most, 0, flag)) AS passed
        FROM cells JOIN players USING (feature_no) GROUP BY ALL
    ),
    totals AS (SELECT id, feature_no, sum(payoff) AS total FROM outcomes JOIN payoffs USING (leaf, passed) GROUP BY ALL)
    SELECT {row_id}, feature, value AS feature_value,
        coalesce(total, 0) / (SELECT count(*) FROM nodes WHERE node_no = 0) AS contribution,
        (SELECT avg(weight_pos / cover) FROM nodes WHERE node_no = 0) AS base_value
    FROM cells LEFT JOIN totals USING (id, feature_no)
    """


REQUESTS = f"""
SELECT DISTINCT *, coalesce(requested_at, received_at) AS request_time,
    [12, 16, 18][list_position(['high_school', 'college', 'graduate'], education)] AS education_years
FROM {nan_to_null_sql("score_requests")}
"""
ENCODED = filled(
    f"SELECT *, {' + '.join(f'({name} IS NULL)::INT' for name in FEATURES)} AS gaps FROM ({REQUESTS})"
)
SCORED = with_probability(ENCODED, "request_id")

ENCODE_REQUESTS = (
    f"SELECT request_id, {', '.join(FEATURES)}, gaps AS imputed_count FROM ({ENCODED})"
)

REQUEST_SCORES = f"""
SELECT request_id, probability, 100 * probability AS risk_percent, {risk_band_sql("probability")} AS risk_band FROM ({SCORED})
"""

RANGES = [
    ("age", 18, 80),
    ("occupation love_rating desire_rating", 1, 7),
    (" ".join(["religiousness", *TRAITS, "satisfaction_rating"]), 1, 5),
    ("years_in_relationship", 0, 40),
]
OUT_OF_RANGE = union_all_sql(f"""
    SELECT request_id, field_name, if(value IS NULL, 'missing', if(value < {low}, 'too_low', 'too_high')) AS problem,
        value AS bad_value
    FROM {unpivot_sql(REQUESTS, fields.split(), "field_name")} WHERE value IS NULL OR value NOT BETWEEN {low} AND {high}
    """ for fields, low, high in RANGES)

VALIDATE_REQUESTS = f"""
SELECT * FROM ({OUT_OF_RANGE})
UNION ALL
SELECT request_id, 'education', if(education IS NULL, 'missing', 'unknown_choice'), NULL
FROM ({REQUESTS}) WHERE education_years IS NULL
UNION ALL
SELECT request_id, 'has_children', 'missing', NULL FROM ({REQUESTS}) WHERE has_children IS NULL
"""

SATISFACTION_SCENARIOS = f"SELECT * REPLACE (unnest([1, 2, 3, 4, 5])::DOUBLE AS satisfaction_rating) FROM ({ENCODED})"

WHAT_IF_SCORES = f"""
SELECT request_id, varied.satisfaction_rating::INT AS satisfaction_level, varied.probability,
    {risk_band_sql("varied.probability")} AS risk_band, actual.probability AS actual_probability,
    risk_band != {risk_band_sql("actual.probability")} AS band_changed
FROM ({with_probability(SATISFACTION_SCENARIOS, "row_number() OVER ()")}) varied JOIN ({SCORED}) actual USING (request_id)
"""

SCORE_CHANGES = f"""
SELECT request_id, user_id, row_number() OVER history AS attempt_no, probability,
    lag(request_id) OVER history AS previous_request_id, lag(probability) OVER history AS previous_probability,
    {" + ".join(f"({name} != lag({name}) OVER history)::INT" for name in FEATURES)} AS changed_features
FROM ({SCORED}) WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY request_time, request_id)
"""

REQUEST_CONTEXT = f"""
SELECT request_id, age_decade, context_rate, printf('%.1f%%', 100 * context_rate) AS rate_text
FROM (
    SELECT request_id, 10 * floor(age / 10)::BIGINT AS d, if(age >= 60, '60+', d || '-' || (d + 9)) AS age_decade
    FROM ({REQUESTS})
)
LEFT JOIN (
    SELECT age_group AS age_decade, avg(filing_rate) AS context_rate
    FROM {nan_to_null_sql("court_stats")} WHERE motive_en = 'infidelity' GROUP BY ALL
) USING (age_decade)
"""

REQUEST_CONTRIBUTIONS = shapley_values_sql(ENCODED, "request_id")

RANKED = f"""(
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY abs(contribution) DESC, feature)::INT AS place
FROM ({REQUEST_CONTRIBUTIONS})
)"""

TOP_CONTRIBUTIONS = f"""
SELECT request_id, place AS contribution_rank, feature, contribution FROM {RANKED} WHERE place <= 10
"""

REASON_CODES = f"""
SELECT request_id, place AS reason_rank, feature, coalesce(display_label, feature) AS display_label,
    if(contribution > 0, 'raises', 'lowers') AS direction, printf('%+.3f', contribution) AS contribution_text
FROM {RANKED} JOIN model_features USING (feature) WHERE place <= 3
"""

FEATURE_EFFECT_CURVES = f"""
SELECT feature, floor(2 * feature_value) / 2 AS value_floor, count(*) AS request_count,
    avg(contribution) AS mean_contribution, min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM ({REQUEST_CONTRIBUTIONS}) GROUP BY ALL
"""

ASSESS_REQUESTS = f"""
SELECT request_id, user_id, probability, {risk_band_sql("probability")} AS risk_band, base_value,
    {", ".join(f"features[{n}] AS reason_{n}, sizes[{n}] AS contribution_{n}" for n in (1, 2, 3))}, context_rate
FROM ({SCORED})
JOIN (
    SELECT request_id, any_value(base_value) AS base_value,
        list(feature ORDER BY place) AS features, list(contribution ORDER BY place) AS sizes
    FROM {RANKED} GROUP BY request_id
) USING (request_id)
JOIN ({REQUEST_CONTEXT}) USING (request_id)
"""

PROFILE_VS_NORM = f"""
SELECT request_id, trait, list_position({TRAITS}, trait) AS trait_no, coalesce(value, 3) AS score,
    [3.4, 3.2, 3.5, 3.1, 3.6, 3.4][trait_no]::DOUBLE AS norm, score > norm AS above_norm
FROM {unpivot_sql(REQUESTS, TRAITS, "trait")}
"""

POPULATIONS = f"""(
SELECT replace(trait_name, 'neuroticism', 'emotionality') AS trait, value AS other
FROM {NORM_SCORES} WHERE value IS NOT NULL
)"""

PROFILE_VS_MEASURED_NORM = f"""
SELECT request_id, trait, trait_no, score, coalesce(mean, fixed.norm) AS norm,
    score > coalesce(mean, fixed.norm) AS above_norm
FROM ({PROFILE_VS_NORM}) fixed
LEFT JOIN (SELECT trait, avg(other) AS mean FROM {POPULATIONS} GROUP BY trait) USING (trait)
"""

PROFILE_PERCENTILES = f"""
WITH scores AS (SELECT request_id, trait, value AS score FROM {unpivot_sql(REQUESTS, TRAITS, "trait")})
SELECT request_id, trait, score, percentile_rank, z_score
FROM scores LEFT JOIN (
    SELECT trait, score,
        100 * (count(*) FILTER (other < score) + count(*) FILTER (other = score) / 2) / count(*) AS percentile_rank,
        (score - avg(other)) / nullif(stddev_samp(other), 0) AS z_score
    FROM (SELECT DISTINCT trait, score FROM scores) JOIN {POPULATIONS} USING (trait)
    GROUP BY trait, score
) USING (trait, score)
"""

TRAIT_GAP_COLUMNS = ", ".join(f"""coalesce({trait}, 3) - (
        SELECT avg(value) FROM {NORM_SCORES} WHERE replace(trait_name, 'neuroticism', 'emotionality') = '{trait}'
    ) AS {trait}_gap""" for trait in TRAITS)

SCORE_FROM_WAREHOUSE = f"""
SELECT request_id, probability, risk_band, context_rate, {TRAIT_GAP_COLUMNS}
FROM ({REQUESTS}) JOIN ({REQUEST_SCORES}) USING (request_id) JOIN ({REQUEST_CONTEXT}) USING (request_id)
"""

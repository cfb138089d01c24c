"""Independent DuckDB reference queries for the results the evaluation jobs return or estimate. Used only in tests."""

from tallygrove.plans.scoring.sql import (
    REQUEST_SCORES,
    REQUESTS,
    risk_band_sql,
    filled,
    shapley_values_sql,
    with_probability,
)
from tallygrove.plans.training.sql import FEATURE_LIST, LABELLED
from tallygrove.plans.warehouse.sql import (
    FEATURES,
    MART_FEATURES,
    nan_to_null_sql,
    unpivot_sql,
)

SCORED = with_probability(filled(LABELLED), "row_number() OVER ()")
SCORED_WITH_OVERALL = (
    f"SELECT * REPLACE (unnest([data_source, 'all']) AS data_source) FROM ({SCORED})"
)


def roc_auc_sql(query: str, group_cols: str) -> str:
    """Build a ROC AUC query using the rank sum of the positives, with average ranks for tied scores."""
    return f"""
    SELECT {group_cols}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS place FROM ({query})
        WINDOW by_score AS (PARTITION BY {group_cols} ORDER BY round(probability, 9))
    )
    GROUP BY {group_cols}
    """


ROC_AUC_BY_SOURCE = roc_auc_sql(SCORED_WITH_OVERALL, "data_source")

ROC_AUC_BY_SOURCE_AND_GENDER = roc_auc_sql(
    f"SELECT * REPLACE (coalesce(gender, 'unknown') AS gender) FROM ({SCORED})",
    "data_source, gender",
)

F1_BY_SOURCE = f"""
SELECT data_source,
    count(*) FILTER (probability > 0.5 AND had_affair) AS tp,
    count(*) FILTER (probability > 0.5 AND NOT had_affair) AS fp,
    count(*) FILTER (probability <= 0.5 AND had_affair) AS fn,
    count(*) FILTER (probability <= 0.5 AND NOT had_affair) AS tn,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM ({SCORED_WITH_OVERALL}) GROUP BY data_source
"""

ROC_CURVE = f"""
SELECT threshold_ppm, tp, fp, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
    2 * tp / (tp + fp + max(tp) OVER ()) AS f1
FROM (
    SELECT DISTINCT threshold_ppm,
        (sum(label) OVER from_top)::BIGINT AS tp, (sum(1 - label) OVER from_top)::BIGINT AS fp
    FROM (SELECT label, floor(probability * 1000000)::INT AS threshold_ppm FROM ({SCORED}))
    WINDOW from_top AS (ORDER BY threshold_ppm DESC)
)
"""

BAND_CALIBRATION = f"""
SELECT data_source, {risk_band_sql("probability")} AS risk_band, count(*) AS row_count, sum(label)::BIGINT AS positives,
    avg(probability) AS mean_probability, avg(label) AS observed_rate, avg((probability - label) ** 2) AS brier_score
FROM ({SCORED}) GROUP BY ALL
"""

FEATURE_INFLUENCE = f"""
WITH impurities AS (SELECT *, 2 * weight_neg * weight_pos / (weight_neg + weight_pos) AS impurity FROM forest_nodes),
gains AS (
    SELECT n.tree_no, n.feature_no, n.impurity - l.impurity - r.impurity AS gain,
        sum(gain) OVER (PARTITION BY n.tree_no) AS tree_gain
    FROM impurities n
    JOIN impurities l ON l.tree_no = n.tree_no AND l.node_no = n.left_no
    JOIN impurities r ON r.tree_no = n.tree_no AND r.node_no = n.right_no
    QUALIFY tree_gain > 0
),
importances AS (
    SELECT feature, coalesce(sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM gains), 0) AS gini_importance
    FROM model_features LEFT JOIN gains USING (feature_no) GROUP BY feature
)
SELECT feature, row_number() OVER (ORDER BY gini_importance DESC, feature)::INT AS importance_rank,
    gini_importance, mean_abs_contribution
FROM importances LEFT JOIN (
    SELECT feature, avg(abs(contribution)) AS mean_abs_contribution
    FROM ({shapley_values_sql(filled(MART_FEATURES), "infidelity_key")}) GROUP BY feature
) USING (feature)
"""

REQUEST_DRIFT = f"""
WITH bins AS (
    SELECT feature, count(*) FILTER (training) AS t, count(*) FILTER (NOT training) AS r,
        sum(value) FILTER (training) AS t_sum, sum(value) FILTER (NOT training) AS r_sum
    FROM (
        SELECT feature, value, true AS training FROM {unpivot_sql(LABELLED, FEATURES, "feature")}
        UNION ALL SELECT feature, value, false FROM {unpivot_sql(REQUESTS, FEATURES, "feature")}
    )
    WHERE value IS NOT NULL GROUP BY feature, floor(value)
),
shares AS (
    SELECT *, (t + 0.5) / (sum(t) OVER whole + 0.5 * count(*) OVER whole) AS t_share,
        (r + 0.5) / (sum(r) OVER whole + 0.5 * count(*) OVER whole) AS r_share
    FROM bins WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, coalesce(sum(t), 0)::BIGINT AS train_count, coalesce(sum(r), 0)::BIGINT AS request_count,
    sum(t_sum) / sum(t) AS train_mean, sum(r_sum) / sum(r) AS request_mean,
    if(sum(t) > 0 AND sum(r) > 0, sum((r_share - t_share) * ln(r_share / t_share)), NULL) AS stability_index
FROM {FEATURE_LIST} LEFT JOIN shares USING (feature) GROUP BY feature
"""

EXACT_DAILY_REACH = f"""
WITH requests AS (
    SELECT * EXCLUDE (request_id, requested_at, received_at),
        make_timestamp(epoch_us(coalesce(requested_at, received_at)))::DATE AS request_day
    FROM {nan_to_null_sql("score_requests")}
)
SELECT request_day, count(*) AS log_rows, count(DISTINCT user_id) AS users,
    (SELECT count(DISTINCT user_id) FROM requests WHERE request_day <= today.request_day) AS users_to_date,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (user_id) FROM requests)
        WHERE request_day = today.request_day) AS profiles
FROM requests today GROUP BY request_day
"""

CANDIDATE_SCORED = with_probability(
    filled(REQUESTS, "candidate_features"),
    "request_id",
    "candidate_features",
    "candidate_nodes",
)

COMPARE_RELEASES = f"""
WITH bands AS (SELECT unnest(['low', 'mild', 'caution', 'high'])),
moves AS (
    SELECT earlier.risk_band AS old_band, {risk_band_sql("later.probability")} AS new_band,
        earlier.probability AS old_probability, later.probability AS new_probability
    FROM ({REQUEST_SCORES}) earlier JOIN ({CANDIDATE_SCORED}) later USING (request_id)
)
SELECT old_band, new_band, count(old_probability) AS request_count,
    request_count / nullif(sum(request_count) OVER (PARTITION BY old_band), 0) AS old_band_share,
    avg(old_probability) AS mean_old_probability, avg(new_probability) AS mean_new_probability
FROM (SELECT * FROM bands a(old_band), bands b(new_band)) LEFT JOIN moves USING (old_band, new_band)
GROUP BY old_band, new_band
"""

"""Independent DuckDB reference queries for the preparation jobs. Used only by tests."""

from tallygrove.plans.warehouse.sql import FEATURES, MART_FEATURES, unpivot_sql

LABELLED = f"SELECT *, had_affair::INT AS label FROM ({MART_FEATURES}) WHERE had_affair IS NOT NULL"
FEATURE_LIST = f"(SELECT unnest({FEATURES}) AS feature, unnest(range({len(FEATURES)}))::INT AS feature_no)"

FEATURE_MEDIANS = f"""
SELECT feature, feature_no, median(value) AS median_value, count(value) AS filled_count,
    count(label) - count(value) AS missing_count
FROM {FEATURE_LIST} LEFT JOIN {unpivot_sql(LABELLED, FEATURES, "feature")} USING (feature)
GROUP BY ALL
"""

TRAINING_MATRIX = f"""
SELECT infidelity_key, label,
    {", ".join(f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}" for name in FEATURES)}
FROM ({LABELLED})
"""

BALANCED_WEIGHTS = f"""
SELECT infidelity_key, label,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM ({LABELLED})
"""

WITH_FOLDS = f"""
SELECT *, ((class_rank - 1) * 5 // count(*) OVER (PARTITION BY label))::INT AS fold
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY label ORDER BY split_part(infidelity_key, '_', 2)::BIGINT, data_source
    ) AS class_rank
    FROM ({LABELLED})
)
"""

STRATIFIED_FOLDS = f"SELECT infidelity_key, label, class_rank, fold FROM ({WITH_FOLDS})"

FOLD_MEDIANS = f"""
SELECT held_out AS fold, feature, median(value) FILTER (cells.fold != held_out) AS median_value,
    count(value) FILTER (cells.fold != held_out) AS train_values,
    count(*) FILTER (cells.fold = held_out AND value IS NULL) AS held_out_gaps
FROM (SELECT feature, unnest([0, 1, 2, 3, 4]) AS held_out FROM {FEATURE_LIST})
LEFT JOIN {unpivot_sql(WITH_FOLDS, FEATURES, "feature")} cells USING (feature)
GROUP BY held_out, feature
"""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lit, row_number, udf
from pyspark.sql.types import StructType

from tallygrove.operators import distributions, histories, metrics, ordering, shaping
from tallygrove.operators.correlation import pairwise_correlations
from tallygrove.operators.joins import lookup_join, star_join
from tallygrove.operators.ordering import number_rows, running_totals
from tallygrove.operators.questionnaire import Factor, compute_reliability, score_items
from tallygrove.operators.ranking import sample_n, top_k
from tallygrove.operators.weighting import balanced_weight, class_sizes
from tests.support import (
    assert_same_rows,
    make_df,
    compute_pairwise_auc,
    get_executed_plan,
    to_tuples,
)


def test_sources_are_renamed_null_padded_and_unioned(spark):
    first_df = shaping.conform_columns(
        make_df(spark, "`group` string", [("a",), ("a",)]), {"name": "group"}, "one"
    )
    second_df = shaping.conform_columns(
        make_df(spark, "years int", [(3,)]), {"age": "years"}, "two"
    )
    union_df = shaping.union_sources(
        [first_df, second_df],
        StructType.fromDDL("name string, age double, data_source string"),
    )
    assert to_tuples(union_df) == [
        ("a", None, "one"),
        ("a", None, "one"),
        (None, 3.0, "two"),
    ]


def test_filters_drop_null_and_nan(spark):
    df = make_df(
        spark, "a double, b int", [(1, 1), (math.nan, 1), (None, 1), (2, None), (2, 5)]
    )
    assert to_tuples(shaping.complete_cases(df, ["a", "b"])) == [(1, 1), (2, 5)]
    assert to_tuples(shaping.filter_valid_codes(df, {"a": [1, 2], "b": [1]})) == [
        (1, 1)
    ]
    assert to_tuples(shaping.select_cohort(df, "a = 2", col("b") != 1)) == [(2, 5)]


@pytest.mark.parametrize(("partitions", "window_rows"), [(1, 1000), (7, 20), (3, 0)])
def test_running_totals_with_single_window_and_range_partitioning(
    spark, partitions, window_rows, monkeypatch
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(partitions)
    boundaries = [-(2**63) + 3, -(2**40), -(2**16), 0, 2**16, 2**40, 2**63 - 3]
    rows = [
        (g, boundary + step, rng.randrange(9))
        for g in ("a", "b", None)
        for boundary in boundaries
        for step in range(-3, 3)
    ]
    expected = [
        (
            group,
            position,
            amount,
            sum(a for g, p, a in rows if g == group and p < position),
            total,
        )
        for group, position, amount in rows
        for total in [sum(a for g, _, a in rows if g == group)]
    ]
    df = make_df(
        spark, "g string, position long, amount long", rng.sample(rows, len(rows))
    ).repartition(partitions)
    assert_same_rows(running_totals(df, "position", ["amount"], ["g"]), expected)


def test_large_group_gets_consecutive_row_numbers(spark):
    numbered_df = number_rows(
        spark.range(300_000).selectExpr("id", "id * 3 - 5 AS line"),
        "line",
        "number",
        offset=1000,
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert to_tuples(
        numbered_df.selectExpr("count(*)", "count_if(number = id + 1001)")
    ) == [(300_000, 300_000)]


@pytest.mark.parametrize("position", ["id", "(id - 50000) * 184000000000000", "0"])
def test_number_rows_materializes_one_small_offset_table_for_any_key_distribution(
    spark, monkeypatch, position
):
    checkpoints = []
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 10_000)
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: checkpoints.append(df.checkpoint()) or checkpoints[-1],
    )
    numbered_df = number_rows(
        spark.range(100_000).selectExpr("id", f"{position} AS line"),
        "line",
        "number",
        ties=["id"],
    )
    assert numbered_df.where("number = id + 1").count() == 100_000
    (offsets_df,) = checkpoints
    offsets = sorted(row["_rows_before"] for row in offsets_df.collect())
    assert len(offsets) == 16 and np.diff([*offsets, 100_000]).max() < 15_000


@pytest.mark.parametrize("window_rows", [10_000, 500])
def test_quantiles_are_exact_for_any_distribution(spark, window_rows, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    rng = np.random.default_rng(3)
    columns = {
        "smooth": rng.normal(size=400),
        "narrow": 1e3 + rng.random(400) / 100,
        "wide": rng.choice([-1, 1], 400) * 10.0 ** rng.uniform(-320, 100, 400),
        "tied": rng.choice([0.0, -0.0, 1.0, 7.0], 400),
    }
    df = make_df(
        spark,
        ", ".join(f"{name} double" for name in columns),
        zip(*columns.values(), strict=True),
    )
    expected = [
        (
            name,
            400,
            400,
            *map(
                float,
                [
                    v.mean(),
                    v.std(ddof=1),
                    *np.quantile(v, [0.25, 0.5, 0.75]),
                    v.min(),
                    v.max(),
                ],
            ),
        )
        for name, v in columns.items()
    ]
    assert_same_rows(distributions.describe_columns(df, list(columns)), expected)


def test_value_counts_are_ranked_without_skew_when_most_counts_tie(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 500)
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: checkpoints.append(df.checkpoint()) or checkpoints[-1],
    )
    values = (
        [number / 8 for number in range(-1999, 1999)]
        + [3.0] * 2000
        + [-1.5, 0.0, math.inf, -math.inf]
    )
    df = make_df(spark, "x double", [(value,) for value in [*values, None, math.nan]])
    ranked = sorted(Counter(values).items(), key=lambda entry: (-entry[1], entry[0]))
    expected = [
        ("x", value, count, count / len(values), rank)
        for rank, (value, count) in enumerate(ranked, 1)
    ]
    assert_same_rows(distributions.value_counts(df, ["x"]), expected)
    offsets = sorted(row["codes_before"] for row in checkpoints[-1].collect())
    assert np.diff([*offsets, len(ranked)]).max() < 1000
    assert distributions.value_counts(df.limit(0), ["x"]).collect() == []


def test_moments_and_quartiles_ignore_missing_values_but_count_all_rows(spark):
    df = make_df(
        spark,
        "x double, one int, none int",
        [(1, 5, None), *((x, None, None) for x in (2, 4, 10, math.nan))],
    )
    moments = [
        ("x", 5, 4.25, math.sqrt(16.25)),
        ("one", 5, 5.0, None),
        ("none", 5, None, None),
    ]
    assert_same_rows(distributions.column_moments(df, df.columns), moments)
    quartiles = [
        ("x", 1.75, 3.0, 5.5),
        ("one", 5.0, 5.0, 5.0),
        ("none", None, None, None),
    ]
    assert_same_rows(distributions.column_quartiles(df, df.columns), quartiles)
    assert_same_rows(
        distributions.column_quartiles(df.limit(0), ["x"]), [("x", None, None, None)]
    )


def test_star_join_keeps_facts_without_a_dimension_row(spark):
    fact_df = make_df(spark, "k string, source string", [("a", "s"), ("b", "s")])
    dimension_df = make_df(
        spark, "k string, age int, source string", [("a", 30, "s"), ("c", 40, "s")]
    )
    assert_same_rows(
        star_join(fact_df, {"k": dimension_df}), [("a", "s", 30), ("b", "s", None)]
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, limit):
    rows = [("hot", row_id) for row_id in range(200)] + [("unknown", 200), (None, 201)]
    lookup_df = make_df(spark, "k string, rate double", [("hot", 0.5), ("unused", 0.1)])
    joined_df = lookup_join(
        make_df(spark, "k string, id long", rows),
        lookup_df,
        ["k"],
        "id",
        max_broadcast_rows=limit,
    )
    assert ("_salt" in get_executed_plan(joined_df)) == (limit == 0)
    assert_same_rows(
        joined_df, [(k, row_id, 0.5 if k == "hot" else None) for k, row_id in rows]
    )


def test_top_k_breaks_ties_by_name(spark):
    df = make_df(
        spark, "name string, size double", [("d", 1), ("c", 2), ("b", 2), ("a", None)]
    )
    assert to_tuples(top_k(df, "size", "name", 3)) == [
        (1, "b", 2),
        (2, "c", 2),
        (3, "d", 1),
    ]


def test_sample_has_exact_size_and_ignores_partitioning(spark):
    sample = to_tuples(sample_n(spark.range(10_000, numPartitions=1), "id", 500))
    assert len(set(sample)) == 500
    assert sorted(
        Counter(row_id // 2500 for (row_id,) in sample).values()
    ) == pytest.approx([125] * 4, abs=40)
    assert to_tuples(sample_n(spark.range(10_000).repartition(9), "id", 500)) == sample
    assert to_tuples(sample_n(spark.range(10_000), "id", 500, seed=1)) != sample
    assert sample_n(spark.range(7), "id", 500).count() == 7


def test_with_previous_row_handles_skewed_key_with_tied_timestamps(spark):
    events_df = spark.range(5000).selectExpr(
        "if(id % 2 = 0, 50, id % 101) AS who", "if(who = 50, 0, hash(id)) AS t", "id"
    )
    user_window = Window.partitionBy("who").orderBy("t", "id")
    expected_df = events_df.select(
        "*", row_number().over(user_window), lag("id").over(user_window)
    )
    result_df = histories.with_previous_row(
        events_df, "who", ["t", "id"], ["id"], "number"
    )
    assert_same_rows(
        result_df.selectExpr("who", "t", "id", "number", "previous.id AS before"),
        expected_df,
    )


def test_roc_auc_and_f1_match_worked_example(spark):
    df = make_df(
        spark, "score double, label int", [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    )
    assert_same_rows(metrics.roc_auc(df, "score", "label"), [(2, 2, 0.875)])
    assert_same_rows(
        metrics.f1_score(df, col("score") > 0.5, "label"),
        [(1, 0, 1, 2, 1.0, 0.5, 2 / 3)],
    )
    assert_same_rows(
        metrics.f1_score(df.where("label = 0"), lit(False), "label"),
        [(0, 0, 0, 2, 0.0, 0.0, 0.0)],
    )


def test_roc_auc_matches_pairwise_reference(spark):
    rng = random.Random(5)
    scores = [0.0, 1.0, 0.5, 0.5 + 1e-15, *(rng.random() for _ in range(40))]
    rows = [
        (rng.choice("ab"), rng.choice(scores), rng.random() < 0.3) for _ in range(300)
    ] + [("c", 0.2, True)]
    groups = {
        name: [row for row in rows if name in (row[0], "all")]
        for name in ("a", "b", "c", "all")
    }
    expected = [
        (name, compute_pairwise_auc([r[1] for r in group], [r[2] for r in group]))
        for name, group in groups.items()
    ]
    auc_df = metrics.roc_auc(
        make_df(spark, "g string, s double, y boolean", rows),
        "s",
        "y",
        ["g"],
        overall="all",
    )
    assert_same_rows(auc_df.select("g", "auc"), expected)


def test_approximate_roc_auc_scores_each_row_once_even_with_clustered_scores(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda score: call_count.add(1) or score, "double")
    df = make_df(
        spark,
        "g int, s double, y boolean",
        [(1, 0.5 + n * 1e-8, n >= 5) for n in range(10)],
    )
    assert_same_rows(
        metrics.approximate_roc_auc(
            df.withColumn("s", counting_udf("s")), "s", "y", ["g"]
        ),
        [(1, 5, 5, 1.0)],
    )
    assert call_count.value == 10


@pytest.mark.parametrize(
    ("labels", "weights"),
    [([0, 0, 0, 1], [2 / 3, 2 / 3, 2 / 3, 2.0]), ([1, None], [1.0, None])],
)
def test_balanced_weights(spark, labels, weights):
    df = make_df(spark, "label int", [(label,) for label in labels])
    assert_same_rows(
        df.select(balanced_weight("label", class_sizes(df, "label"))),
        [(weight,) for weight in weights],
    )


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    spark,
):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"x": np.sort(rng.normal(size=25_000))})
    pdf["far"] = (1e7 + pdf.x + rng.normal(size=len(pdf))).where(
        rng.random(len(pdf)) < 0.7
    )
    pdf["rare"] = pdf.x.where(pdf.x > 1) ** 2
    pdf["flat_where_rare"] = pdf.x.clip(upper=0.1)
    expected = [
        (
            a,
            b,
            len(pair_pdf),
            (
                None
                if pair_pdf.nunique().min() < 2
                else float(pair_pdf[a].corr(pair_pdf[b]))
            ),
        )
        for position, a in enumerate(pdf)
        for b in pdf.columns[position + 1 :]
        for pair_pdf in [pdf[[a, b]].dropna()]
    ]
    df = make_df(
        spark, ", ".join(f"{name} double" for name in pdf), pdf.itertuples(index=False)
    )
    assert_same_rows(pairwise_correlations(df.coalesce(2), list(pdf)), expected)


def test_score_items_applies_custom_scoring_key_to_available_items(spark):
    answers_df = make_df(
        spark,
        "id int, q1 string, q2 int",
        [(1, "5", 2), (2, "junk", 2), (3, "1", None)],
    )
    assert to_tuples(
        score_items(answers_df, {"calm": Factor(["q1", "absent"], ["q2"])})
    ) == [(1, 4.5)]
    assert (
        to_tuples(score_items(answers_df, {"calm": Factor(["q1", "q2"], ["absent"])}))
        == []
    )


def test_answers_are_parsed_only_once(spark):
    answers_df = spark.range(3).selectExpr("STRING(id) AS q1", "STRING(id) AS q2")
    assert (
        get_executed_plan(
            score_items(answers_df, {"calm": Factor(["q1"], ["q2"])})
        ).count("RLIKE")
        == 1
    )


def test_reliability_is_null_where_undefined(spark):
    answers_df = make_df(
        spark,
        "q1 string, q2 string, q3 string, q4 string",
        [("1", "1", "9", "1"), ("5", "5", "2", None)],
    )
    scoring_key = {
        "steady": Factor(["q1"], ["q2"]),
        "unanswered": Factor(["q3"], ["q4"]),
    }
    zero_variance_rows = [(item, "steady", 2, 3.0, -1.0, None) for item in ("q1", "q2")]
    assert_same_rows(
        compute_reliability(answers_df, scoring_key),
        zero_variance_rows
        + [(q, "unanswered", 0, None, None, None) for q in ("q3", "q4")],
    )

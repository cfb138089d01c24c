"""Likert questionnaire scoring and reliability analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, forall, transform, try_divide

from tallygrove.functions.names import as_column, quoted
from tallygrove.functions.numeric import likert_score, to_numeric
from tallygrove.operators.shaping import filter_without_pushdown
from tallygrove.sources.schemas import INT, STRING, build_schema
from tallygrove.sources.tables import create_local_table

LOWEST_ANSWER, HIGHEST_ANSWER = 1, 5
REVERSE_SCORING_PIVOT = LOWEST_ANSWER + HIGHEST_ANSWER


class Factor(NamedTuple):
    """A factor's positively keyed and reverse-scored items."""

    positive: Sequence[str]
    negative: Sequence[str]

    @property
    def items(self) -> list[str]:
        return [*self.positive, *self.negative]


FactorKey = Mapping[str, Factor]

# The scoring key of the 50-item five-factor questionnaire.
FIVE_FACTOR_KEY = {
    "extraversion": Factor(
        ("e1", "e3", "e5", "e7", "e9"), ("e2", "e4", "e6", "e8", "e10")
    ),
    "agreeableness": Factor(
        ("a2", "a4", "a6", "a8", "a10"), ("a1", "a3", "a5", "a7", "a9")
    ),
    "conscientiousness": Factor(
        ("c1", "c3", "c5", "c7", "c9"), ("c2", "c4", "c6", "c8", "c10")
    ),
    "neuroticism": Factor(
        ("n1", "n3", "n5", "n7", "n9"), ("n2", "n4", "n6", "n8", "n10")
    ),
    "openness": Factor(("o1", "o3", "o5", "o7", "o9"), ("o2", "o4", "o6", "o8", "o10")),
}


def parse_answers(df: DataFrame, items: Sequence[str]) -> DataFrame:
    """Convert the item columns to numbers. Unparseable values become null.

    Values are parsed as a single array to keep the query plan and generated code small.
    """
    raw_answers = expr(
        f"array({', '.join(f'CAST({quoted(item)} AS STRING)' for item in items)})"
    )
    other_cols = [quoted(name) for name in df.columns if name not in items]
    item_exprs = [
        f"_answers[{index}] AS {quoted(item)}" for index, item in enumerate(items)
    ]
    return df.withColumn("_answers", transform(raw_answers, to_numeric)).selectExpr(
        *other_cols, *item_exprs
    )


def all_items_in_range(items: Sequence[str]) -> Column:
    """Return a predicate that checks that every item is within the answer scale."""
    return forall(
        array(*map(as_column, items)),
        lambda answer: answer.between(LOWEST_ANSWER, HIGHEST_ANSWER),
    )


def has_all_factors(scoring_key: FactorKey = FIVE_FACTOR_KEY) -> Column:
    return expr(" AND ".join(f"{quoted(factor)} IS NOT NULL" for factor in scoring_key))


def with_factor_scores(
    df: DataFrame, scoring_key: FactorKey = FIVE_FACTOR_KEY
) -> DataFrame:
    """Replace the item columns with one score per factor, using whichever item columns exist."""
    expected_items = {item for factor in scoring_key.values() for item in factor.items}
    items = [name for name in df.columns if name in expected_items]
    scores = {
        name: likert_score(
            *([item for item in item_group if item in items] for item_group in factor),
            pivot=REVERSE_SCORING_PIVOT,
        )
        for name, factor in scoring_key.items()
    }
    return (parse_answers(df, items) if items else df).withColumns(scores).drop(*items)


def score_items(df: DataFrame, scoring_key: FactorKey = FIVE_FACTOR_KEY) -> DataFrame:
    """Apply `with_factor_scores` and keep only respondents with a score for every factor."""
    return filter_without_pushdown(
        with_factor_scores(df, scoring_key), has_all_factors(scoring_key)
    )


def compute_reliability(
    df: DataFrame, scoring_key: FactorKey = FIVE_FACTOR_KEY
) -> DataFrame:
    """Compute the mean and item-rest correlation per item, and Cronbach's alpha per factor.

    Each factor uses only respondents with in-range answers to all of its items.
    """
    item_factors = [
        (item, name) for name, factor in scoring_key.items() for item in factor.items
    ]
    answers = parse_answers(df, list(dict.fromkeys(item for item, _ in item_factors)))

    factor_structs, item_offset = [], 0
    for factor in scoring_key.values():
        item_exprs = [
            *map(quoted, factor.positive),
            *(f"{REVERSE_SCORING_PIVOT} - {quoted(item)}" for item in factor.negative),
        ]
        factor_structs.append(
            f"struct({item_offset} AS first, array({', '.join(item_exprs)}) AS keyed, {' + '.join(item_exprs)} AS total)"
        )
        item_offset += len(item_exprs)
    factors = answers.selectExpr(f"inline(array({', '.join(factor_structs)}))").filter(
        f"total IS NOT NULL AND array_min(keyed) >= {LOWEST_ANSWER} AND array_max(keyed) <= {HIGHEST_ANSWER}"
    )
    moments = (
        factors.selectExpr("first", "total", "posexplode(keyed) AS (pos, value)")
        .groupBy(expr("first + pos AS item_no"))
        .agg(
            expr("count(*) AS respondents"),
            expr("avg(value) AS item_mean"),
            expr("var_pop(value) AS item_variance"),
            expr("var_pop(total - value) AS rest_variance"),
            expr("var_pop(total) AS total_variance"),
            expr("covar_pop(value, total - value) AS covariance"),
        )
    )

    item_rows = [(index, *entry) for index, entry in enumerate(item_factors)]
    items_df = create_local_table(
        df.sparkSession,
        item_rows,
        build_schema(item_no=INT, item=STRING, factor=STRING),
    )
    factor = Window.partitionBy("factor")
    item_count = count("*").over(factor)
    shared_variance_ratio = 1 - try_divide(
        F.sum("item_variance").over(factor), F.max("total_variance").over(factor)
    )
    return items_df.join(moments, "item_no", "left").select(
        "item",
        "factor",
        expr("coalesce(respondents, 0) AS respondents"),
        "item_mean",
        expr(
            "try_divide(covariance, sqrt(item_variance * rest_variance)) AS item_rest_correlation"
        ),
        (try_divide(item_count, item_count - 1) * shared_variance_ratio).alias(
            "factor_alpha"
        ),
    )

"""Tests for per-task buffering during scoring and explanation."""

import random

import numpy as np
import pytest

from tallygrove.model import scoring
from tallygrove.model.shapley import GridExplainer
from tests.odd_tables import make_random_tree
from tests.support import get_executed_plan, to_tuples
from tests.test_model import build_model


@pytest.fixture
def model():
    rng = random.Random(4)
    nodes = [
        node
        for i in range(20)
        for node in make_random_tree(rng, i, 6, range(5), [0.2, 0.4, 0.5, 0.7])
    ]
    return build_model(nodes, dict.fromkeys("abcde", 0.0))


@pytest.mark.parametrize(("shard_bytes", "held"), [(4 << 20, 1), (1, 3)])
def test_buffers_records_only_when_tables_are_too_large_to_cache(
    model, shard_bytes, held
):
    explainer = GridExplainer(model.leaves, shard_bytes)
    batches = list(np.random.default_rng(4).random((7, 5, 10)))
    batch_iter = iter(batches)
    next(explainer.explain_each(batch_iter, 25))
    assert len(list(batch_iter)) == len(batches) - held
    assert np.array_equal(
        list(explainer.explain_each(batches, 25)), explainer.explain_all(batches)
    )


def test_computes_scores_and_contributions_in_one_udf_pass(spark, model):
    df = spark.range(200, numPartitions=1).selectExpr(
        *(f"hash(id, '{name}') % 9 / 8 AS {name}" for name in "abcde")
    )
    scored_df = scoring.score_with_top_contributions(model, df, 3)
    plan = get_executed_plan(scored_df)
    assert (plan.count("ArrowEvalPython"), plan.count("apply_model")) == (1, 1)
    assert to_tuples(scored_df) == to_tuples(
        scoring.with_top_contributions(model, scoring.score(model, df), 3)
    )

import math

import numpy as np
from pyspark.sql.functions import lit

from tallygrove.llm import embeddings, jobs
from tallygrove.llm.embeddings import ProductCode, embedding_components
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows, make_df, read_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_neighbours(rng, vectors, cosine):
    """Generate a random neighbour for each unit vector, with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (
        (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (i, int(n), component[i], component[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1), strict=True)
    ]


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    code = ProductCode(64, count=10, filters=24, min_cosine=0.98, seed=1)
    vectors = l2_normalise(np.random.default_rng(1).normal(size=(50, 64)))
    rows, filter_ids = code.decode(vectors)
    for row, scores in enumerate(code.scores(vectors)):
        dot_products = sum(np.ix_(*scores)).ravel()
        expected = np.flatnonzero(
            dot_products >= min(code.threshold, dot_products.max() - code.slack)
        )
        assert sorted(filter_ids[rows == row]) == list(expected)


def test_recall_at_threshold_across_code_sizes():
    rng = np.random.default_rng(2)
    for dim, count in ((3, 100), (64, 10**4), (64, 10**10), (300, 10**7)):
        code = ProductCode(dim, count, filters=24, min_cosine=0.98, seed=0)
        vectors = l2_normalise(rng.normal(size=(1000, dim)))
        sides = (vectors, make_neighbours(rng, vectors, 0.98))
        left_filters, right_filters = (
            set(zip(*code.decode(side), strict=True)) for side in sides
        )
        assert len({row for row, _ in left_filters & right_filters}) >= 990
        assert len(left_filters) < 200 * len(vectors)


def test_components_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_SIDES", (40, 40))
    rng = np.random.default_rng(3)
    base = l2_normalise(rng.normal(size=(200, 64)))
    cluster = make_neighbours(rng, base[[0] * 150], 0.989)
    chain = [base[1]]
    for _ in range(30):
        chain.append(make_neighbours(rng, chain[-1], 0.985))
    above_cutoff = make_neighbours(rng, base[10:40], 0.98001)
    below_cutoff = make_neighbours(rng, base[40:70], 0.97999)
    vectors = np.vstack(
        [
            base,
            cluster,
            chain,
            above_cutoff,
            below_cutoff,
            base[[2] * 20],
            7 * base[3:5],
            cluster[:5],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = list(
        zip(
            (rng.permutation(len(vectors)) - 9).tolist(),
            vectors.tolist(),
            labels.tolist(),
            strict=True,
        )
    )
    assert_same_rows(
        embedding_components(make_df(spark, SCHEMA, rows)), brute_force_clusters(rows)
    )


def test_edge_case_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    singletons = (
        [(vector, 1) for vector in invalid]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], 1), ([1.0, 2.0], 2)]
    )
    duplicates = [
        (100, [1.0, 2.0], 1),
        (100, [1.0, 2.0], 1),
        (101, [1e300, 2e300], 1),
        (None, [1.0, 2.0], 1),
    ]
    df = make_df(
        spark,
        SCHEMA,
        [(vec_id, *row) for vec_id, row in enumerate(singletons)] + duplicates,
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [(100, 1, 100, True), (101, 1, 100, False)]
    assert_same_rows(
        embedding_components(df.withColumns({"id": lit(0), "kept": lit("x")})), expected
    )


def test_empty_table(spark):
    assert embedding_components(make_df(spark, SCHEMA, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    rows = [tuple(row.values()) for row in read_rows(small_dir, "embeddings")]
    assert_same_rows(
        jobs.near_duplicate_vectors(spark, small_dir), brute_force_clusters(rows)
    )

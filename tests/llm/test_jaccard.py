from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tallygrove.llm import jaccard, jobs, sql
from tallygrove.llm.grouping import connected_components
from tallygrove.llm.jaccard import drop_near_duplicates, jaccard_components
from tallygrove.llm.tables import scratch_tables
from tallygrove.session import unless_set
from tests.llm.corpus import RandomTextGenerator, documents, reference_components
from tests.support import assert_matches_sql, assert_same_rows, make_df


def brute_force_clusters(texts, shingle_size=5, threshold_percent=80):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    sets = list(map(get_shingles, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 100 * len(sets[a] & sets[b])
        >= threshold_percent * len(sets[a] | sets[b])
        > 0
    ]
    return [
        (doc_id, len(sets[doc_id]), component)
        for doc_id, component in reference_components(ids, edges).items()
    ]


def make_edge_case_texts():
    text_gen = RandomTextGenerator(1)
    texts = [None, None, "", " \t\n", "One", "one", "x " * 50, "x " * 9]
    texts += ["a b", "A\x0bB", "b a", "É x", "é x", "a b"]
    # One pair exactly at the similarity threshold, and one pair a single shingle below it.
    for prefix_length in (84, 83):
        words = text_gen.words(104)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    # A transitive chain with disjoint endpoints, edited variants whose source text is not in the corpus,
    # and a passage shared by many texts.
    chain_words = text_gen.words(400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    for length in (40, 90, 150):
        words = text_gen.words(length)
        edits = [
            text_gen.sample(range(length), text_gen.randint(1, 3)) for _ in range(50)
        ]
        texts += [
            " ".join(text_gen.substituted(words, positions)) for positions in edits
        ]
    passage = text_gen.text(60)
    texts += [f"{passage} {text_gen.text(text_gen.randint(1, 40))}" for _ in range(80)]
    large_doc_words = text_gen.words(120_000)
    texts += [
        " ".join(large_doc_words),
        " ".join(large_doc_words[5000:]),
        texts[20],
        texts[20].upper(),
    ]
    text_gen.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_edge_case_texts()
    docs = (
        documents(spark, texts)
        .withColumns({"size": lit("x"), "component_id": lit(-1)})
        .repartition(3)
    )
    assert_same_rows(jaccard_components(docs), brute_force_clusters(texts))


def test_components_are_independent_of_tuning_constants(spark, monkeypatch):
    for name, value in {
        "COMMON_IN_CORPUS": 10,
        "TILE_MEMBERS": 8,
        "PAIRS_PER_MEMBER": 2,
    }.items():
        monkeypatch.setattr(jaccard, name, value)
    texts = make_edge_case_texts()
    assert_same_rows(
        jaccard_components(documents(spark, texts), 3, 90),
        brute_force_clusters(texts, 3, 90),
    )


def test_large_near_duplicate_cluster_avoids_pairwise_expansion(spark, steps):
    text_gen = RandomTextGenerator(2)
    cluster_size = 1500
    words = text_gen.words(120)
    texts = [
        " ".join(text_gen.substituted(words, [text_gen.randrange(120)]))
        for _ in range(cluster_size)
    ]
    assert (
        jaccard_components(documents(spark, texts)).filter("component_id = 0").count()
        == cluster_size
    )
    assert max(row_count for _, row_count in steps) < 40 * cluster_size


def test_drops_null_ids_and_deduplicates_repeated_ids(spark):
    rows = [
        (None, "b"),
        (-5, "b"),
        (2**62, "a"),
        (2**62, "b"),
        (7, "c"),
        (7, "c"),
        (8, None),
    ]
    docs = documents(spark, rows).withColumn("count", lit(1))
    assert_same_rows(
        drop_near_duplicates(docs), [(-5, "b", 1), (7, "c", 1), (8, None, 1)]
    )


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), percent=0)


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.near_duplicate_texts(spark, medium_dir),
        medium_dir,
        sql.NEAR_DUPLICATE_TEXTS,
    )


@pytest.mark.parametrize("merge_tasks", ["true", "false"])
def test_connected_components_on_long_path_and_star_graphs(spark, merge_tasks):
    path = RandomTextGenerator(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(300, 400)),
        (5, 5),
        (500, 500),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    coalesce_conf = unless_set(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_tasks}
    )
    with coalesce_conf, scratch_tables(spark, "test") as materialize:
        actual = connected_components(
            make_df(spark, "x long, y long", edges), materialize
        )
        assert_same_rows(
            actual, [pair for pair in expected.items() if pair[0] != pair[1]]
        )

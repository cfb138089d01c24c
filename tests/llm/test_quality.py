import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallygrove.llm import jobs, kneser_ney, packets
from tallygrove.llm.arrays import argsort_rows
from tallygrove.llm.kneser_ney import compute_perplexities, train_trigram_model
from tallygrove.llm.quality import score_quality
from tallygrove.llm.tables import scratch_tables
from tests.llm.corpus import RandomTextGenerator, documents
from tests.support import make_df, read_rows

SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Dictionary-based reference trigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.words = {word for text in texts for word in text.split()}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(counts.values()), [0]
            if n[1] and n[2] and n[3] and n[4]:
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(word if word in self.words else "<unk>" for word in text.lower().split()),
            "</s>",
        ]
        return list(zip(words, words[1:], words[2:], strict=False))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 2)
        )
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        probabilities = [self.probability(ngram) for ngram in self.trigrams(text)]
        return math.exp(-np.mean(np.log(probabilities)))


def make_zipf_texts(seed, count):
    """Generate texts with Zipf-distributed word frequencies."""
    text_gen = RandomTextGenerator(seed)
    words = RandomTextGenerator(0).words(900)
    weights = [rank**-1.3 for rank in range(1, len(words) + 1)]
    return [
        " ".join(text_gen.choices(words, weights, k=text_gen.randint(1, 80)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("trusted", "short_codes", "waves"),
    [(150, 10_000, 3), (150, 40, 1), (150, 0, 1), (1, 10_000, 1)],
)
def test_perplexities_match_reference_model(
    spark, monkeypatch, trusted, short_codes, waves
):
    monkeypatch.setattr(kneser_ney, "LOAD_SAMPLE", 0.5)
    monkeypatch.setattr(kneser_ney, "LOOKUPS_PER_TASK", 40)
    training = make_zipf_texts(1, trusted)
    texts = [
        *make_zipf_texts(2, 40),
        training[0],
        training[0].upper(),
        "never seen before",
    ]
    reference = ReferenceKneserNeyModel(training)
    context = reference.trigrams(training[0])[1][1:]
    vocabulary = [*reference.words, "<unk>", "</s>"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    with scratch_tables(spark, "test") as materialize:
        model = train_trigram_model(
            documents(spark, [*training, None, " "]), materialize, short_codes
        )
        actual = (
            compute_perplexities(
                documents(spark, [*texts, None, ""]), model, materialize, waves
            )
            .orderBy("doc_id")
            .collect()
        )
    assert [row.n_words for row in actual] == [len(text.split()) for text in texts]
    assert [row.perplexity for row in actual] == pytest.approx(
        list(map(reference.perplexity, texts)), rel=1e-6
    )


def test_scoring_uses_only_trusted_texts_for_thresholds_and_handles_edge_cases(spark):
    texts = make_zipf_texts(3, 120)
    gibberish = [RandomTextGenerator(seed).text(seed) for seed in range(5, 15)]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts + gibberish)]
    rows += [(200 + i, text, None) for i, text in enumerate(gibberish)]
    rows += [
        rows[0],
        (None, "no id", "en"),
        (300, None, "en"),
        (301, " ", "fr"),
        (302, " ".join(texts * 60), "de"),
    ]
    docs = make_df(spark, SCHEMA, rows).withColumns(
        {"trusted": lit("x"), "perplexity": lit("x")}
    )
    trusted_ids = make_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [*range(120), 0, None, 999]]
    )
    scores = {
        row.doc_id: row
        for row in score_quality(
            docs, trusted_ids, quantile=0.9, hold_out_one_in=3
        ).collect()
    }

    held_out = {
        row.doc_id
        for row in docs.filter("doc_id < 120 AND pmod(xxhash64(text), 3) = 0").collect()
    }
    assert len(scores) == len(rows) - 2
    perplexities = [scores[held_out_id].perplexity for held_out_id in held_out]
    for doc_id in (0, 200, 302):
        assert scores[doc_id].threshold == np.quantile(
            perplexities, 0.9, method="inverted_cdf"
        )
    assert scores[120].perplexity == scores[200].perplexity and scores[302].kept
    assert not any(
        scores[doc_id].kept for doc_id in [*range(120, 130), *range(200, 210), 300, 301]
    )
    assert (scores[300].n_words, scores[300].perplexity) == (0, None)


def test_low_resource_language_threshold_shrinks_toward_pooled_and_rejects_gibberish(
    spark,
):
    rows = [
        (doc_id, text, "de" if doc_id < 20 else "en")
        for doc_id, text in enumerate(make_zipf_texts(3, 120))
    ]
    rows += [
        (200 + seed, RandomTextGenerator(seed).text(20), "de") for seed in range(5, 45)
    ]
    docs = make_df(spark, SCHEMA, rows)
    scores = score_quality(
        docs, docs.filter("doc_id < 120"), hold_out_one_in=3
    ).collect()

    held_out = {
        row.doc_id
        for row in docs.filter("doc_id < 120 AND pmod(xxhash64(text), 3) = 0").collect()
    }
    pooled = np.quantile(
        [row.perplexity for row in scores if row.doc_id in held_out],
        0.98,
        method="inverted_cdf",
    )
    for lang, threshold in {(row.lang, row.threshold) for row in scores}:
        lang_perplexities = [
            row.perplexity
            for row in scores
            if row.doc_id in held_out and row.lang == lang
        ]
        log_thresholds = np.log(
            [np.quantile(lang_perplexities, 0.98, method="inverted_cdf"), pooled]
        )
        assert threshold == pytest.approx(
            np.exp(np.average(log_thresholds, weights=[len(lang_perplexities), 20]))
        )
    assert not any(row.kept for row in scores if row.doc_id >= 200)


def test_empty_trusted_set_and_empty_corpus(spark):
    trusted_ids = make_df(spark, "doc_id long", [])
    assert score_quality(make_df(spark, SCHEMA, []), trusted_ids).collect() == []
    scores = score_quality(
        make_df(spark, SCHEMA, [(1, "a b c", "en"), (2, "d", "en")]), trusted_ids
    )
    assert [row.kept for row in scores.collect()] == [True, True]


def test_argsort_rows_handles_combined_rank_overflow():
    columns = np.random.default_rng(0).integers(-(2**63), 2**63, (6, 5_000))
    columns[:3, ::2] = columns[:3, 1::2]
    assert np.array_equal(argsort_rows(*columns), np.lexsort(columns[::-1]))


def test_packets_round_trip_full_int64_range():
    columns = np.array([[2**63 - 1, -(2**63), 5, 5], [0, 0, 0, 0], [-1, 256, 2**40, 7]])
    packed = packets.build_packets(
        np.array([70_000, 70_000, 3, 70_000]), *columns
    ).to_pylist()
    assert [packet["part"] for packet in packed] == [3, 70_000]
    assert np.array_equal(
        np.hstack(list(map(packets.unpack, packed))), columns[:, [2, 0, 1, 3]]
    )
    assert packets.unpack(
        packets.build_packets(np.array([0]), np.array([0])).to_pylist()[0]
    ).tolist() == [[0]]


def score_full_shard():
    """Score a 900,000-entry shard and return per-document costs and token counts, plus peak memory in bytes."""
    rng = np.random.default_rng(0)
    shard = packets.sum_by_key(
        np.vstack([rng.integers(3, 2_000, (3, 900_000)), np.ones(900_000, np.int64)]), 3
    )
    shard[3] = np.float32(0.5).view(np.uint32)
    words = np.vstack([np.arange(2_000), np.tile([[9], [9], [30], [2], [1]], 2_000)])
    queries = np.vstack([np.arange(shard.shape[1]) // 500, shard[[2, 0, 1]]])
    tables = [(kneser_ney.TRIGRAMS, shard), (kneser_ney.WORDS, words)]
    tables += [
        (kneser_ney.QUESTIONS, table) for table in np.array_split(queries, 90, axis=1)
    ]
    packed = [
        packets.build_packets(np.zeros_like(table[0]), *table).to_pylist()[0]
        | {"kind": kind}
        for kind, table in tables
    ]
    discounts = np.array(kneser_ney.FALLBACK_DISCOUNTS)
    tracemalloc.start()
    scores = list(
        kneser_ney._score_queries(
            iter(packed), kneser_ney.LowerOrderStats(discounts, discounts, 10**6, 1e-7)
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return packets.sum_by_key(np.hstack(scores), 1), peak_bytes


def test_full_shard_scoring_uses_bounded_memory_and_matches_unsliced_result(
    monkeypatch,
):
    sliced_scores, peak_bytes = score_full_shard()
    assert peak_bytes < 100 << 20
    monkeypatch.setattr(kneser_ney, "ENTRIES_PER_SLICE", 10**9)
    assert np.array_equal(sliced_scores, score_full_shard()[0])


def test_short_code_packet_stays_compact_with_sparse_hashes():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 256, (2, 20_000))
    codes[0], codes[1, rng.choice(20_000, 2_000, replace=False)] = 0, rng.integers(
        -(2**63), 0, 2_000
    )
    (packet,) = packets.build_packets(codes[0], *codes).to_pylist()
    assert np.array_equal(packets.unpack(packet), codes)
    assert len(packet["data"]) < 1.25 * (18_000 + 8 * 2_000)


def test_storing_shards_in_slices_preserves_perplexities(spark, monkeypatch):
    texts = make_df(
        spark, "doc_id long, text string", list(enumerate(make_zipf_texts(3, 120)))
    )

    def train_and_score():
        with scratch_tables(spark, "slices") as materialize:
            model = kneser_ney.train_trigram_model(texts, materialize)
            scores = sorted(
                kneser_ney.compute_perplexities(
                    texts, model, materialize, waves=1
                ).collect()
            )
            return model.trigrams.count() / model.shard_count, scores

    _, unsliced_scores = train_and_score()
    monkeypatch.setattr(kneser_ney, "ENTRIES_PER_SLICE", 10)
    packets_per_shard, sliced_scores = train_and_score()
    assert packets_per_shard > 2 and sliced_scores == unsliced_scores


def test_job_keeps_unseen_high_quality_documents_and_rejects_most_low_quality(
    spark, medium_dir
):
    kept_by_id = dict(
        jobs.document_quality(spark, medium_dir).select("doc_id", "kept").collect()
    )
    labels = read_rows(medium_dir, "labels")
    assert len(kept_by_id) == len(read_rows(medium_dir, "documents"))
    assert (
        np.mean(
            [
                kept_by_id[label["doc_id"]]
                for label in labels
                if label["quality"] and label["toxic"]
            ]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in labels if not label["quality"]]
        )
        <= 0.5
    )

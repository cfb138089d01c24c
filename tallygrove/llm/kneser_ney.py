"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Words are identified by their hashes. All counts stay distributed, sharded by word pair, and no
word or n-gram is pruned. The shard for (v, w) holds

- every trigram (u, v, w), the number of which is also the bigram's continuation count,
- the backoff weight of the context (v, w), and
- the counts of the words v and w. The counts of w are also stored in the shard for (NO_WORD, w).

With P(w | u, v) = weight(u, v) * weight(v) * P(w) * (1 + gain(u, v, w)), where the gain is zero unless
(v, w) was seen, a text's probability factorizes into one term per word and one per trigram, each of
which needs only one shard. Scoring is then a join of the corpus's words and trigrams with the
shards, followed by a sum per document. Both sides of the join are shuffled as compressed arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from tallygrove.llm.arrays import (
    hash_partition,
    lookup_sorted,
    mix64,
    group_offsets,
    find_runs,
    reduce_sorted_groups,
    iter_word_hash_blocks,
)
from tallygrove.llm.packets import (
    PACKET_SCHEMA,
    add_up,
    build_packets,
    unpack_packets,
    iter_packets,
    sum_by_key,
    sum_packets_by_key,
    unpack,
)
from tallygrove.llm.tables import Materializer, scratch_tables

# A word is encoded as its hash with the sign bit set or, if frequent, as a small integer starting at FIRST_WORD.
START, END, NO_WORD, FIRST_WORD = 0, 1, 2, 3
SIGN_BIT = -(2**63)
# Packet kinds, in the order they are read within a shard.
TRIGRAMS, WORDS, QUESTIONS = 0, 1, 2
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Log probabilities are summed in fixed point at this resolution, so that sums are order-independent.
LOG_UNIT = 2.0**-24

TOKENS_PER_SHARD = 500_000
# Intermediate arrays take many times the memory of their entries, so shards are stored and processed in slices.
ENTRIES_PER_SLICE = 100_000
LOOKUPS_PER_TASK = 20_000_000
DOCUMENTS_PER_PART = 100_000
LOAD_SAMPLE = 0.01

SCORING_COUNTS = ("predecessors", "followers", "total", "n1", "n2")
WORD_COUNTS = (*SCORING_COUNTS, "n3", "n4")


@dataclass(frozen=True)
class LowerOrderStats:
    """Global lower-order statistics: the discounts, the number of bigrams, and the out-of-vocabulary probability."""

    bigram_discounts: np.ndarray
    unigram_discounts: np.ndarray
    bigrams: int
    unseen: float


@dataclass(frozen=True)
class TrigramModel:
    frequent_words: Broadcast
    lower_orders: LowerOrderStats
    trigrams: DataFrame
    words: DataFrame
    shard_count: int


def train_trigram_model(
    texts: DataFrame, keep: Materializer, short_codes: int = 1_000_000
) -> TrigramModel:
    """Train on all words and trigrams of `texts` (doc_id, text). Each text is one sequence with start and end tokens.

    Up to `short_codes` frequent words are encoded as small integers, which compress better than hashes.
    This only saves space: every word has its own counts, and scores are unaffected.
    """
    if short_codes < 0:
        raise ValueError("short_codes must not be negative")
    sc = texts.sparkSession.sparkContext
    words, token_count = _collect_frequent_words(texts, short_codes)
    frequent_words = sc.broadcast(words)
    shard_count = max(
        2 * sc.defaultParallelism, math.ceil(token_count / TOKENS_PER_SHARD)
    )
    merge_packets = partial(add_up, key_rows=3, cut=_slice_shard)

    def count_trigrams(batches):
        for _, u, v, w in _iter_trigrams(batches, frequent_words.value):
            u, v, w, counts = sum_by_key(
                np.array([u, v, w, np.ones_like(w)]).compress(w != START, axis=1), 3
            )
            yield build_packets(_assign_shards(u, v, shard_count), u, v, w, counts)

    def compute_counts_of_counts(batches):
        for *_, counts in map(unpack, iter_packets(batches)):
            yield pa.record_batch(
                {f"n{count}": [(counts == count).sum()] for count in (1, 2, 3, 4)}
            )

    def discount_trigrams(batches):
        for table in map(unpack, iter_packets(batches)):
            v, w, u, bits = _apply_discounts(table, discounts)
            yield build_packets(_assign_shards(v, w, shard_count), v, w, u, bits)

    with scratch_tables(
        texts.sparkSession, "discounted-trigrams"
    ) as persist_discounted:
        with scratch_tables(texts.sparkSession, "trigram-counts") as persist_counts:
            trigram_counts = persist_counts(
                reduce_sorted_groups(
                    texts.mapInArrow(count_trigrams, PACKET_SCHEMA),
                    ["part"],
                    merge_packets,
                    PACKET_SCHEMA,
                )
            )
            counts_of_counts = (
                trigram_counts.mapInArrow(
                    compute_counts_of_counts, "n1 long, n2 long, n3 long, n4 long"
                )
                .groupBy()
                .sum()
                .first()
            )
            discounts = _estimate_discounts([count or 0 for count in counts_of_counts])
            # Materialize here so that the raw counts' storage is freed before the next shuffle.
            discounted = persist_discounted(
                trigram_counts.mapInArrow(discount_trigrams, PACKET_SCHEMA)
            )
        trigrams = keep(
            reduce_sorted_groups(discounted, ["part"], merge_packets, PACKET_SCHEMA)
        )
    words, lower_orders = _compute_lower_orders(trigrams, shard_count, keep)
    return TrigramModel(frequent_words, lower_orders, trigrams, words, shard_count)


def compute_perplexities(
    texts: DataFrame, model: TrigramModel, keep: Materializer, waves: int = 4
) -> DataFrame:
    """Compute the `perplexity` of each text (doc_id, text) with at least one word, over its words and end token.

    Shards are queried in `waves` sequential passes of equal size, which bounds peak shuffle storage.
    Hot shards, such as those holding a common phrase, are replicated to mitigate skew.
    """
    frequent_words = model.frequent_words
    lower_orders = model.lower_orders
    shard_count = model.shard_count
    sc = texts.sparkSession.sparkContext
    replica_counts = _estimate_replica_counts(texts, model)
    partition_count = max(
        2 * sc.defaultParallelism, math.ceil(texts.count() / DOCUMENTS_PER_PART)
    )

    def build_queries(wave, batches):
        for doc_ids, u, v, w in _iter_ngram_queries(batches, frequent_words.value):
            shard_ids = _assign_shards(v, w, shard_count)
            in_wave = np.flatnonzero(shard_ids % waves == wave)
            doc_ids = doc_ids[in_wave]
            shard_ids = shard_ids[in_wave]
            yield build_packets(
                shard_ids
                + shard_count * hash_partition(doc_ids, replica_counts[shard_ids]),
                doc_ids,
                u[in_wave],
                v[in_wave],
                w[in_wave],
            )

    def replicate_shards(batches):
        for shard in iter_packets(batches):
            for replica in range(replica_counts[shard["part"]]):
                yield pa.RecordBatch.from_pylist(
                    [shard | {"part": shard["part"] + shard_count * replica}]
                )

    def score_shard(packets):
        for doc_ids, costs, token_counts in _score_queries(packets, lower_orders):
            yield build_packets(
                hash_partition(doc_ids, partition_count), doc_ids, costs, token_counts
            )

    def sum_by_document(packets):
        return [
            pa.record_batch(
                list(sum_packets_by_key(packets)), names=["doc_id", "cost", "tokens"]
            )
        ]

    wave_totals = []
    for wave in range(waves):
        combined = texts.mapInArrow(
            partial(build_queries, wave), PACKET_SCHEMA
        ).withColumn("kind", lit(QUESTIONS))
        for kind, table in ((TRIGRAMS, model.trigrams), (WORDS, model.words)):
            model_packets = table.where(col("part") % waves == wave).mapInArrow(
                replicate_shards, PACKET_SCHEMA
            )
            combined = combined.union(model_packets.withColumn("kind", lit(kind)))
        partial_scores = reduce_sorted_groups(
            combined, ["part"], score_shard, PACKET_SCHEMA, order=["kind"]
        )
        wave_totals.append(
            keep(
                reduce_sorted_groups(
                    partial_scores,
                    ["part"],
                    sum_by_document,
                    "doc_id long, cost long, tokens long",
                )
            )
        )
    perplexity = exp(F.sum("cost") * LOG_UNIT / F.sum("tokens"))
    by_document = reduce(DataFrame.union, wave_totals).groupBy("doc_id")
    return by_document.agg(
        (F.sum("tokens") - 1).alias("n_words"), perplexity.alias("perplexity")
    )


def _collect_frequent_words(texts: DataFrame, limit: int) -> tuple[pd.Index, int]:
    """Return the hashes of up to `limit` top words by descending frequency, and the total token count."""

    def count_words(batches):
        for _, _, words in iter_word_hash_blocks(batches):
            yield pa.record_batch(
                list(np.unique(words.view(np.int64), return_counts=True)),
                names=["word", "uses"],
            )

    counts = (
        texts.mapInArrow(count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    with scratch_tables(texts.sparkSession, "word-uses") as persist:
        counts = persist(counts)
        # Safe to collect: there are fewer than sqrt(2 * token count) distinct frequencies.
        histogram = (
            counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
        )
        frequencies = histogram["uses"].to_numpy()
        words_per_frequency = histogram["count"].to_numpy()
        top_words = counts.where(
            col("uses")
            > int(frequencies[words_per_frequency.cumsum() > limit].max(initial=0))
        ).toArrow()
    top_words = top_words.sort_by([("uses", "descending"), ("word", "ascending")])
    return pd.Index(top_words["word"].to_numpy()), int(
        frequencies @ words_per_frequency
    )


def _iter_trigrams(
    batches: Iterable[pa.RecordBatch], frequent_words: pd.Index
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the document id and three word codes of each trigram, one block at a time.

    A text's first trigram is all start tokens. It predicts nothing and represents the initial context.
    """
    for doc_ids, counts, words in iter_word_hash_blocks(batches):
        doc_ids = doc_ids[counts > 0]
        counts = counts[counts > 0]
        words = words.view(np.int64)
        offsets = group_offsets(counts + 2)
        w = np.full(offsets[-1], START, np.int64)
        positions = (
            np.arange(len(words)) + 2 * np.repeat(np.arange(len(doc_ids)), counts) + 1
        )
        ranks = frequent_words.get_indexer(words)
        w[positions] = np.where(ranks < 0, words | SIGN_BIT, ranks + FIRST_WORD)
        w[offsets[1:] - 1] = END
        v = np.where(w == START, START, np.roll(w, 1))
        u = np.where(v == START, START, np.roll(v, 1))
        yield np.repeat(doc_ids, counts + 2), u, v, w


def _iter_ngram_queries(
    batches: Iterable[pa.RecordBatch], frequent_words: pd.Index
) -> Iterator[Sequence[np.ndarray]]:
    """Yield each block's trigram queries (doc_id, u, v, w), then its unigram queries (doc_id, count, NO_WORD, w)."""
    for doc_ids, u, v, w in _iter_trigrams(batches, frequent_words):
        yield doc_ids, u, v, w
        word_ids, words = pd.factorize(w)
        doc_word_keys, counts = np.unique(
            (np.cumsum(w == START) - 1) * len(words) + word_ids, return_counts=True
        )
        doc_idx, word_idx = np.divmod(doc_word_keys, len(words))
        yield doc_ids[w == START][doc_idx], counts, np.full_like(
            counts, NO_WORD
        ), words[word_idx]


def _key(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of two word codes, or of an existing key and another code."""
    return mix64(~first).view(np.int64) + second


def _assign_shards(v: np.ndarray, w: np.ndarray, shard_count: int) -> np.ndarray:
    return hash_partition(_key(v, w), shard_count)


def _estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen 1, 2, 3 and 4 times."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            count
            - (count + 1)
            * scale
            * counts_of_counts[count]
            / counts_of_counts[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array(FALLBACK_DISCOUNTS)


def _apply_discounts(table: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Discount the trigram counts in `table`, which must hold every trigram of each of its contexts.

    Returns discounted counts divided by their context's discount mass, keyed by (v, w, u), and log
    backoff weights, keyed by (u, v, NO_WORD). Values are stored as float32 bit patterns.
    """
    u, v, w, counts = table
    starts, lengths = find_runs(u, v)
    trigram_discounts = discounts[np.minimum(counts, 3)]
    discount_mass = np.add.reduceat(trigram_discounts, starts)
    keys = np.hstack([[v, w, u], [u[starts], v[starts], np.full_like(starts, NO_WORD)]])
    values = np.concatenate(
        [
            (counts - trigram_discounts) / discount_mass.repeat(lengths),
            np.log(discount_mass / np.add.reduceat(counts, starts)),
        ]
    )
    return sum_by_key(np.vstack([keys, values.astype(np.float32).view(np.uint32)]), 3)


def _count_bigram_continuations(
    shard: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's bigrams (v, w) and their continuation counts (the number of distinct preceding words)."""
    v, w = shard[:2].compress(shard[2] != NO_WORD, axis=1)
    starts, lengths = find_runs(v, w)
    return v[starts], w[starts], lengths


def _compute_lower_orders(
    trigrams: DataFrame, shard_count: int, keep: Materializer
) -> tuple[DataFrame, LowerOrderStats]:
    """Return per-word counts, packed for the shards that need them, and the global lower-order statistics."""
    fields = ["part", "word", *WORD_COUNTS]

    def count_by_word(batches):
        for shard_id, slices in groupby(iter_packets(batches), itemgetter("part")):
            v, w, counts = map(
                np.concatenate,
                zip(
                    *map(_count_bigram_continuations, map(unpack, slices)), strict=True
                ),
            )
            word_ids, words = pd.factorize(np.concatenate([v, w]), sort=True)
            v, w = np.split(word_ids, 2)
            aggregations = [
                (w, None),
                (v, None),
                (v, counts),
                *((v, counts == count) for count in (1, 2, 3, 4)),
            ]
            sums = [
                np.bincount(word_idx, weights, len(words)).astype(np.int64)
                for word_idx, weights in aggregations
            ]
            yield pa.record_batch(
                [np.full_like(words, shard_id), words, *sums], names=fields
            )

    def pack_word_counts(batches):
        for batch in batches:
            shard_ids, words, *counts = (column.to_numpy() for column in batch.columns)
            unigram_shard_ids = _assign_shards(
                np.full_like(words, NO_WORD), words, shard_count
            )
            yield build_packets(
                np.where(shard_ids < 0, unigram_shard_ids, shard_ids), words, *counts
            )

    with scratch_tables(trigrams.sparkSession, "word-counts") as persist_counts:
        counts_by_shard = persist_counts(
            trigrams.mapInArrow(
                count_by_word, ", ".join(f"{name} long" for name in fields)
            )
        )
        word_counts = persist_counts(
            counts_by_shard.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in WORD_COUNTS)
            )
        )
        shard_words = (
            counts_by_shard.select("part", "word")
            .join(word_counts, "word")
            .unionByName(word_counts.withColumn("part", lit(-1)))
        )
        shard_words = shard_words.select(
            "part", "word", *SCORING_COUNTS
        ).sortWithinPartitions("part", "word")
        packets = keep(shard_words.mapInArrow(pack_word_counts, PACKET_SCHEMA))
        vocab_size, unigram_count, bigram_count, *counts_of_counts = (
            word_counts.selectExpr(
                f"count_if(word NOT IN ({START}, {END}))",
                "count_if(predecessors > 0)",
                "nvl(sum(predecessors), 0)",
                *(f"count_if(predecessors = {count})" for count in (1, 2, 3, 4)),
                *(f"nvl(sum(n{count}), 0)" for count in (1, 2, 3, 4)),
            ).first()
        )
    discounts = _estimate_discounts(counts_of_counts[:4])
    leftover_mass = (
        _discount_mass(discounts, unigram_count, *counts_of_counts[:2]) / bigram_count
        if bigram_count
        else 1
    )
    # Spread the leftover probability mass uniformly over the vocabulary, the end token and the unknown word.
    return packets, LowerOrderStats(
        _estimate_discounts(counts_of_counts[4:]),
        discounts,
        max(bigram_count, 1),
        leftover_mass / (vocab_size + 2),
    )


def _discount_mass(
    discounts: np.ndarray, distinct_count: np.ndarray, n1: np.ndarray, n2: np.ndarray
) -> np.ndarray:
    return (
        discounts[1] * n1
        + discounts[2] * n2
        + discounts[3] * (distinct_count - n1 - n2)
    )


def _estimate_replica_counts(texts: DataFrame, model: TrigramModel) -> np.ndarray:
    """Estimate each shard's replica count from its load in a sample. This only affects how work is distributed."""
    frequent_words = model.frequent_words
    shard_count = model.shard_count

    def count_lookups(batches):
        for _, _, v, w in _iter_ngram_queries(batches, frequent_words.value):
            loads = np.unique(_assign_shards(v, w, shard_count), return_counts=True)
            yield pa.record_batch(list(loads), names=["shard", "load"])

    sample = texts.sample(LOAD_SAMPLE, seed=0).mapInArrow(
        count_lookups, "shard long, load long"
    )
    shard_ids, loads = (
        column.to_numpy()
        for column in sample.groupBy("shard").sum("load").toArrow().columns
    )
    return 1 + (
        np.bincount(shard_ids, loads, shard_count) / LOAD_SAMPLE // LOOKUPS_PER_TASK
    ).astype(np.int64)


def _compute_log_factors(
    shard: list[dict], word_counts: np.ndarray, lower_orders: LowerOrderStats
) -> list[Sequence[np.ndarray]]:
    """Build a shard's unigram, bigram and trigram lookup tables of sorted keys and additive log-probability terms."""
    words, predecessors, followers, total, n1, n2 = word_counts
    unigram_probs = (
        predecessors - lower_orders.unigram_discounts[np.minimum(predecessors, 3)]
    ) / lower_orders.bigrams + lower_orders.unseen
    discount_mass = _discount_mass(lower_orders.bigram_discounts, followers, n1, n2)
    backoff_weights = np.divide(
        discount_mass, total, out=np.ones(len(words)), where=total > 0
    )

    vocab = pd.Index(words)
    tables = map(unpack, shard) if shard else [np.zeros((4, 0), np.int64)]
    bigram_tables, trigram_tables = [], []
    for v, w, u, bits in chain.from_iterable(map(_slice_shard, tables)):
        values = bits.astype(np.uint32).view(np.float32)
        is_trigram = u != NO_WORD
        starts, lengths = find_runs(v, w)
        context_idx, word_idx = map(vocab.get_indexer, (v[starts], w[starts]))
        continuation_counts = np.add.reduceat(is_trigram, starts, dtype=np.int64)
        # The initial context has a backoff weight but is not an observed bigram.
        is_observed = continuation_counts > 0
        backoff_probs = np.ones(len(continuation_counts))
        bigram_probs = np.ones(len(continuation_counts))
        context_idx = context_idx[is_observed]
        word_idx = word_idx[is_observed]
        continuation_counts = continuation_counts[is_observed]
        backoff_probs[is_observed] = (
            backoff_weights[context_idx] * unigram_probs[word_idx]
        )
        bigram_probs[is_observed] = (
            backoff_probs[is_observed]
            + (
                continuation_counts
                - lower_orders.bigram_discounts[np.minimum(continuation_counts, 3)]
            )
            / total[context_idx]
        )

        bigram_keys = _key(v, w)
        bigram_log_factors = np.log(bigram_probs / backoff_probs) + np.add.reduceat(
            values * ~is_trigram, starts
        )
        gains = values[is_trigram] / bigram_probs.repeat(lengths)[is_trigram]
        bigram_tables.append((bigram_keys[starts], bigram_log_factors))
        trigram_tables.append((_key(bigram_keys, u)[is_trigram], np.log1p(gains)))

    def concat_and_sort(chunks):
        keys, log_factors = map(np.concatenate, zip(*chunks, strict=True))
        chunks.clear()
        return keys[order := np.argsort(keys)], log_factors[order]

    return list(
        map(
            concat_and_sort,
            (
                [
                    (
                        words,
                        np.log(backoff_weights * unigram_probs / lower_orders.unseen),
                    )
                ],
                bigram_tables,
                trigram_tables,
            ),
        )
    )


def _slice_shard(shard: np.ndarray) -> list[np.ndarray]:
    """Split a shard into slices of about `ENTRIES_PER_SLICE` entries, keeping each word pair in one slice."""
    starts, _ = find_runs(*shard[:2])
    return np.split(
        shard, starts[find_runs(starts // ENTRIES_PER_SLICE)[0][1:]], axis=1
    )


def _score_queries(
    packets: Iterator[dict], lower_orders: LowerOrderStats
) -> Iterator[Sequence[np.ndarray]]:
    """Join a shard with its queries and yield document ids, costs and token counts.

    The shard's model packets, if any, must precede the query packets.
    """

    def to_fixed_point_cost(log_factors):
        return np.rint(-log_factors / LOG_UNIT).astype(np.int64)

    def lookup_costs(table, keys):
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return to_fixed_point_cost(lookup_sorted(*table, unique_keys))[inverse]

    shard = []
    word_counts = np.zeros((1 + len(SCORING_COUNTS), 0), np.int64)
    for kind, group in groupby(packets, itemgetter("kind")):
        if kind == TRIGRAMS:
            shard = list(group)
        elif kind == WORDS:
            # Deduplicate: a word appears twice if this is its unigram shard and it is also in one of the shard's bigrams.
            word_counts = np.hstack(list(map(unpack, group)))
            word_counts = word_counts.take(
                np.unique(word_counts[0], return_index=True)[1], axis=1
            )
        else:
            unigrams, bigrams, trigrams = _compute_log_factors(
                shard, word_counts, lower_orders
            )
            shard = word_counts = None
            for doc_ids, u, v, w in unpack_packets(group, ENTRIES_PER_SLICE):
                is_unigram = v == NO_WORD
                token_counts = np.where(is_unigram & (w != START), u, 0)
                costs = token_counts * to_fixed_point_cost(np.log(lower_orders.unseen))
                costs[is_unigram] += u[is_unigram] * lookup_costs(
                    unigrams, w[is_unigram]
                )
                bigram_keys = _key(v[~is_unigram], w[~is_unigram])
                costs[~is_unigram] += lookup_costs(bigrams, bigram_keys) + lookup_costs(
                    trigrams, _key(bigram_keys, u[~is_unigram])
                )
                starts, _ = find_runs(doc_ids)
                yield sum_by_key(
                    np.vstack(
                        [
                            doc_ids[starts],
                            np.add.reduceat([costs, token_counts], starts, axis=1),
                        ]
                    ),
                    1,
                )

from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from tallygrove.llm import jobs
from tallygrove.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.corpus import RandomTextGenerator, documents
from tests.support import assert_same_rows, make_df, read_rows


def items(spark, texts):
    return make_df(spark, "item_id long, text string", list(enumerate(texts)))


def tokens(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_overlaps(text, benchmark):
    """Return overlapping item IDs and covered token positions by checking every window at every offset."""
    words = tokens(text)
    matched_ids = set()
    covered = set()
    for item_id, item in enumerate(map(tokens, benchmark)):
        for offset in range(-len(item), len(words)) if len(item) >= 8 else ():
            aligned = enumerate(item, offset)
            matches = np.array(
                [
                    pos
                    for pos, word in aligned
                    if 0 <= pos < len(words) and words[pos] == word
                ]
            )
            for start in matches:
                window = matches[(start <= matches) & (matches < start + 13)]
                if len(window) >= min(11, len(item)):
                    matched_ids.add(item_id)
                    covered |= set(range(start, window[-1] + 1))
    return sorted(matched_ids), covered


def test_overlaps_match_brute_force(spark, only_dataframe_functions):
    gen = RandomTextGenerator(1)
    lengths = (13, 40, 12, 9, 7)
    window_item, long_item, *short_items = passages = list(map(gen.words, lengths))
    benchmark = [*map(" ".join, passages), None, ""]
    variants = [
        gen.substituted(window_item, positions)
        for positions in combinations(range(13), 2)
    ]
    variants += [
        gen.substituted(window_item, gen.sample(range(13), 3)) for _ in range(20)
    ]
    variants += [
        gen.substituted(long_item, gen.sample(range(40), gen.randrange(14)))
        for _ in range(60)
    ]
    variants += [
        long_item[5:16],
        long_item[5:15],
        long_item[:20] + ["inserted"] + long_item[20:],
        window_item + long_item,
    ]
    variants += [
        gen.substituted(words, positions)
        for words in short_items
        for positions in ([], [4], [1, 5])
    ]
    texts = [
        " ".join(gen.words(gen.randrange(3)) + words + gen.words(gen.randrange(3)))
        for words in variants
    ]
    texts += [
        " ".join(gen.words(prefix_length) + variants[40])
        for prefix_length in range(498, 514)
    ]
    texts += [", ".join(window_item).upper(), None, "", "?!"]

    rows = (
        mark_contamination(documents(spark, texts), items(spark, benchmark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.contaminated for row in rows[:98]] == [True] * 78 + [False] * 20
    for row, text in zip(rows, texts, strict=True):
        matched_ids, covered = brute_force_overlaps(text, benchmark)
        assert (row.contaminated, row.item_ids, row.overlap_tokens) == (
            bool(matched_ids),
            matched_ids,
            len(covered),
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(covered)


def test_edge_case_rows_are_filtered_independently(spark):
    gen = RandomTextGenerator(2)
    item, clean = gen.text(20), gen.text(20)
    long_text = f"{gen.text(200_000)} {item}"
    rows = [
        (None, item),
        (None, clean),
        (1, item),
        (1, clean),
        (1, clean),
        (2, None),
        (3, long_text),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("key", "contaminated", "row")}
    )
    expected = [
        (doc_id, text, "key", "contaminated", "row")
        for doc_id, text in rows
        if item not in (text or "")
    ]
    assert_same_rows(drop_contaminated(docs, items(spark, [item, item])), expected)


def test_empty_tables(spark):
    text = RandomTextGenerator(3).text(20)
    assert (
        mark_contamination(documents(spark, []), items(spark, [text])).collect() == []
    )
    docs = documents(spark, [text]).withColumn("spans", lit(1))
    assert_same_rows(
        mark_contamination(docs, items(spark, [])), [(0, text, [], False, [], 0)]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("1111111",))


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    passages = [
        " ".join(tokens(item["text"])) for item in read_rows(medium_dir, "benchmark")
    ]
    normalised = {
        doc["doc_id"]: " ".join(tokens(doc["text"]))
        for doc in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in normalised.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        jobs.benchmark_overlaps(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )

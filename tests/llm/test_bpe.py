import gc
import hashlib
import time
import tracemalloc

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallygrove.llm import bpe, jobs
from tallygrove.llm.bpe import SPLIT_PATTERN, ByteBPE, decode_tokens, encode_texts
from tests.llm.corpus import RandomTextGenerator, documents
from tests.support import assert_same_rows, make_df, get_executed_plan, read_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def build_tiktoken_encoder(codec):
    ranks = {token.encode("latin-1"): rank for token, rank in codec.ranks.items()}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_tiktoken_encoder(tokenizer)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    text=st.text(
        "aeinrst HTéß日本語のあ한국🙂'0１²_=.\n\r\t\x00\x1c\x85\xa0\u0301\u200b",
        max_size=60,
    )
)
def test_token_ids_match_tiktoken(tokenizer, expected_ids, text):
    assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    merged=st.lists(
        st.text("ab", min_size=2, max_size=5), min_size=4, max_size=25, unique=True
    ),
    texts=st.lists(st.text("ab", max_size=40), min_size=10, max_size=10),
)
def test_respects_arbitrary_merge_ranks_with_unreachable_tokens(merged, texts):
    codec = ByteBPE(
        {
            token: rank
            for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, merged)])
        }
    )
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(codec), texts)
    )


def test_pretokenization_matches_tiktoken_for_every_character():
    # These tokens merge a letter, digit, symbol or tab with the next byte, exposing pre-token boundaries.
    prefixes = "a1!\t"
    merged = [prefix.encode() + byte for prefix in prefixes for byte in SINGLE_BYTES]
    codec = ByteBPE({token: rank for rank, token in enumerate(SINGLE_BYTES + merged)})
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    texts = [prefix + f"\n{prefix}".join(characters) for prefix in prefixes]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        ids == expected
        for ids, expected in zip(actual, map(build_tiktoken_encoder(codec), texts))
    ] == [True] * 4


def test_invalid_utf8_is_encoded_as_replacement_characters(tokenizer, expected_ids):
    # Synthetic texts with deliberately invalid UTF-8.
    malformed = [b"ab\xff c\xe6\x97 d", b"\xf0 " + "\U000323b0's".encode()]
    expected = [expected_ids(text.decode(errors="replace")) for text in malformed]
    assert (
        tokenizer.encode(pa.array(malformed).view(pa.string())).to_pylist() == expected
    )


def test_long_pretoken_encodes_in_linear_time(tokenizer):
    texts = pa.array(["a" * 300_000, "ther" * 75_000, " " * 300_000, "=" * 100_000])
    start_time = time.process_time()
    assert tokenizer.decode(tokenizer.encode(texts)).cast(pa.string()) == texts
    assert time.process_time() - start_time < 30


def test_full_cache_does_not_change_token_ids(monkeypatch, expected_ids):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 10)
    text = RandomTextGenerator(1).text(300)
    assert jobs.load_tokenizer().encode(pa.array([text])).to_pylist() == [
        expected_ids(text)
    ]


def test_deleting_tokenizer_frees_caches_without_gc():
    codec = ByteBPE({token: rank for rank, token in enumerate(SINGLE_BYTES)})
    texts = pa.array([RandomTextGenerator(2).text(10_000)])
    codec.encode(pa.array(["warm"]))
    gc.disable()
    tracemalloc.start()
    try:
        codec.encode(texts)
        bytes_before, _ = tracemalloc.get_traced_memory()
        del codec
        bytes_after, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert bytes_after < bytes_before / 10


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, expected_ids):
    rows = [
        (None, None),
        (1, ""),
        (2, "<|endoftext|> it's"),
        (2, "<|endoftext|> it's"),
        (3, "très long\n" * 300_000),
    ]
    docs = documents(spark, rows).withColumn("token_ids", lit("stale"))
    result = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    assert_same_rows(
        result,
        [
            (doc_id, text, expected_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_executed_plan(result)
    assert bpe.encode_and_decode(docs.limit(0), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([-1],), ([64, 10**6],), ([None],), ([],), ([64],)],
    )
    assert [row.decoded for row in decode_tokens(df, tokenizer).collect()] == [
        None
    ] * 4 + [b"", b"a"]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        ByteBPE({b"a": 0})


def test_token_digests_job_matches_reference(spark, small_dir, expected_ids):
    def expected_row(doc):
        ids = expected_ids(doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    assert_same_rows(
        jobs.token_digests(spark, small_dir),
        list(map(expected_row, read_rows(small_dir, "documents"))),
    )

"""Byte-level byte-pair encoding (BPE) using longest match with backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that re-encoding the pair's bytes yields the same two tokens. The encoder therefore takes the longest
token at each position and backtracks to shorter ones when a pair is incompatible. The tokens up to
a position are always the encoding of that prefix, so dead-end positions are never revisited and
the running time is linear in the text length.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallygrove.llm.arrays import blocks, group_offsets
from tallygrove.session import share

# Pre-tokenisation pattern expected by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points that became letters or digits after Unicode 16. Standard encoders still split them as symbols.
RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
RECENT_CHARACTER = "[%s]" % regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), RECENT_CODE_POINTS
)
MAX_TOKENS = 2**20
MEMO_ENTRIES = 400_000
LONGEST_MEMOISED_KEY = 64


class ByteBPE:
    """Byte-level BPE tokenizer that uses merge ranks as token ids. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("The vocabulary must hold every single byte")
        if not all(0 <= rank < MAX_TOKENS for rank in ranks.values()):
            raise ValueError(
                f"Ranks must lie below {MAX_TOKENS}, because the vocabulary is broadcast"
            )
        self.ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self.pattern = pattern
        self._pieces = self._spellings = None

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBPE:
        """Load a vocabulary with one Base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def __getstate__(self) -> dict:
        return {
            "ranks": self.ranks,
            "pattern": self.pattern,
            "_pieces": None,
            "_spellings": None,
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, treating null as empty and invalid UTF-8 as replacement characters."""
        if self._pieces is None:
            self._pieces = _BoundedCache(_PieceEncoder(self.ranks).encode)
        buffers = [
            b"".join(map(self._pieces.__getitem__, pieces))
            for pieces in self._split(texts)
        ]
        ids = np.frombuffer(b"".join(buffers), np.int32)
        return pa.ListArray.from_arrays(
            group_offsets([len(buffer) // ids.itemsize for buffer in buffers]), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or contains an unknown id."""
        if self._spellings is None:
            tokens_by_id = {
                rank: token.encode("latin-1") for token, rank in self.ranks.items()
            }
            self._spellings = pa.array(
                map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
            )
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = group_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenise each text with the split pattern, using the Unicode 16 definitions of letters and digits."""
        pattern = regex.compile(self.pattern)
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"")
        recent_char_mask = pc.match_substring_regex(
            raw_texts.view(pa.large_string()), RECENT_CHARACTER
        )
        for data, has_recent_chars in zip(
            raw_texts.to_pylist(), recent_char_mask.to_pylist(), strict=True
        ):
            text = data.decode(errors="replace")
            if has_recent_chars:
                matches = pattern.finditer(regex.sub(RECENT_CHARACTER, "\uffff", text))
                yield [text[match.start() : match.end()] for match in matches]
            else:
                yield pattern.findall(text, concurrent=False)


class _PieceEncoder:
    """Aho-Corasick encoder with a token-pair cache. It has no reference cycles, so it is freed with its owner."""

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton()
        # Each entry is (token length, token, entry for its longest proper prefix in the vocabulary).
        entries = {}
        for token in sorted(ranks, key=len):
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            entries[token] = (
                len(token),
                token,
                next(filter(None, map(entries.get, prefixes)), None),
            )
            self._automaton.add_word(token, entries[token])
        self._automaton.make_automaton()
        self._stable = _BoundedCache(
            lambda tokens: _apply_merges(ranks, "".join(tokens)) == tokens
        )

    def encode(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, data: str) -> list[str]:
        # Track the longest untried token starting at each position.
        end = len(data)
        candidates = [True] * (len(data) + 1)
        for match_end, entry in self._automaton.iter(data):
            candidates[match_end + 1 - entry[0]] = entry
        tokens = []
        position = 0
        is_compatible = self._stable
        while position < end:
            if candidates[position] is None:
                position -= len(tokens.pop())
                continue
            length, token, candidates[position] = candidates[position]
            if (
                candidates[position + length]
                and is_compatible[(tokens[-1], token) if tokens else (token,)]
            ):
                tokens.append(token)
                position += length
        return tokens


def _apply_merges(vocabulary: Mapping[str, int], data: str) -> tuple[str, ...]:
    """Apply BPE merges, lowest rank first and leftmost on ties. Only called on the bytes of up to two tokens."""
    parts, get_rank = list(data), vocabulary.get
    ranks = [get_rank(left + right, MAX_TOKENS) for left, right in pairwise(data)]
    while ranks and (min_rank := min(ranks)) < MAX_TOKENS:
        index = ranks.index(min_rank)
        parts[index] += parts.pop(index + 1)
        del ranks[index]
        if index:
            ranks[index - 1] = get_rank(parts[index - 1] + parts[index], MAX_TOKENS)
        if index < len(ranks):
            ranks[index] = get_rank(parts[index] + parts[index + 1], MAX_TOKENS)
    return tuple(parts)


class _BoundedCache(dict):
    """Memoisation cache for short keys. Evicts the newer half when full, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_MEMOISED_KEY:
            if len(self) >= MEMO_ENTRIES:
                for _ in range(MEMO_ENTRIES // 2):
                    self.popitem()
            self[key] = value
        return value


def encode_texts(
    df: DataFrame, tokenizer: ByteBPE, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add or replace a column with the token ids of each full text, without a shuffle.

    All rows are kept, including duplicates. Null or empty text produces an empty array.
    """
    return df.withColumn(
        output, _apply_tokenizer_udf(df, tokenizer, ByteBPE.encode, text, "array<int>")
    )


def decode_tokens(
    df: DataFrame, tokenizer: ByteBPE, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add or replace a binary column with the decoded token ids. A null array or an unknown id produces null."""
    return df.withColumn(
        output, _apply_tokenizer_udf(df, tokenizer, ByteBPE.decode, ids, "binary")
    )


def encode_and_decode(
    df: DataFrame, tokenizer: ByteBPE, text: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode_texts` followed by `decode_tokens` in a single Python UDF."""

    def round_trip(bpe, texts):
        ids = bpe.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, bpe.decode(ids)], ["token_ids", "decoded"]
        )

    result_df = df.withColumn(
        "decoded",
        _apply_tokenizer_udf(
            df, tokenizer, round_trip, text, "token_ids array<int>, decoded binary"
        ),
    )
    return result_df.withColumns(
        {"token_ids": col("decoded.token_ids"), "decoded": col("decoded.decoded")}
    )


def _apply_tokenizer_udf(
    df: DataFrame, tokenizer: ByteBPE, convert: Callable, column: str, kind: str
) -> Column:
    """Apply `convert` as an Arrow UDF. Broadcasting lets workers reuse the automaton and caches across tasks."""
    broadcast_tokenizer = share(df.sparkSession, tokenizer)

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            yield from (
                convert(broadcast_tokenizer.value, batch[block])
                for block in blocks(sizes)
            )
            pa.default_memory_pool().release_unused()

    return arrow_udf(convert_batches, kind)(column)

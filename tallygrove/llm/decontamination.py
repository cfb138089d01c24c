"""Detect benchmark contamination in training text with spaced-seed hashing, using only DataFrame functions.

A mask such as 1110100111 hashes the tokens at its 1 positions and ignores those at its 0 positions,
so a substituted token does not always change the hash. A hash shared by a document and a benchmark
item is a candidate hit, which is verified by comparing the surrounding tokens one by one.

The full corpus is never shuffled at token level. Its seeds are prefiltered with a size-bounded,
broadcast Bloom filter of the benchmark seeds, and only those that pass are joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    least,
    lit,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tallygrove.llm.bloom import bloom_prefilter
from tallygrove.llm.tables import join_results, row_key, scratch_tables
from tallygrove.sources.storage import materialize

TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
CHUNK_TOKENS = 512


@dataclass(frozen=True)
class OverlapRule:
    """Matching criteria: two texts overlap where `window` aligned tokens have at most `substitutions` mismatches.

    Positions past the end of either text count as mismatches. Items too short for this rule must
    match in full, and items with fewer than `min_tokens` tokens are ignored. The masks are validated
    to detect every such overlap, regardless of where the substitutions occur.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if not all(
            mask[:1] == mask[-1:] == "1" and len(mask) <= self.window <= 31
            for mask in self.masks
        ):
            raise ValueError(
                "Masks must start and end with 1 and fit in a window of at most 31 tokens"
            )
        if self.min_tokens < min(map(len, self.masks)):
            raise ValueError("No mask fits an item of min_tokens tokens")
        placements = [
            {start + pos for pos in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks would miss an overlap with substitutions at {mismatches}"
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a hit within its window."""
        return self.window - min(map(len, self.masks))


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Annotate each row of `docs` (doc_id, text) with its overlaps against `benchmark` (item_id, text).

    Tokens are lower-cased runs of letters and digits. Adds or replaces these columns:
    `contaminated`; `item_ids`, listing only the lowest id when several items share a passage;
    `overlap_tokens`; and `spans`, the overlapping token ranges as [start, end).

    Every row is kept and evaluated on its own text, even if its id is null or duplicated. Null and
    empty texts on either side never match, and an empty benchmark flags no documents.
    """
    with scratch_tables(docs.sparkSession, "decontamination") as write_scratch:
        item_seeds = _with_context(
            _generate_seeds(
                benchmark.selectExpr("item_id AS key", "text"), rule, padding=1
            ),
            rule,
        )
        min_matches = least("length", lit(rule.window - rule.substitutions)).alias(
            "needed"
        )
        passages = write_scratch(
            item_seeds.filter(col("length") >= rule.min_tokens)
            .groupBy("seed", col("context").alias("item_context"), min_matches)
            .agg(F.min("key").alias("item_id"))
        )
        doc_seeds = _generate_seeds(
            docs.select(row_key().alias("key"), "text"), rule, padding=0
        )
        hits = _with_context(bloom_prefilter(doc_seeds, passages, "seed"), rule).join(
            passages, "seed"
        )
        overlaps = materialize(_merge_spans(_verify_hits(hits, rule)))
    return join_results(
        docs,
        overlaps,
        contaminated=overlaps["spans"].isNotNull(),
        item_ids=coalesce(overlaps["item_ids"], array()),
        overlap_tokens=coalesce(overlaps["overlap_tokens"], lit(0)),
        spans=coalesce(overlaps["spans"], array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows of `docs` that overlap a benchmark item, leaving the rest unchanged."""
    marked_df = mark_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, rule
    )
    return marked_df.filter("NOT contaminated").select("row.*")


def _generate_seeds(texts: DataFrame, rule: OverlapRule, padding: int) -> DataFrame:
    """Generate one `seed` per token position and mask. Each row references a short chunk rather than the full text.

    Documents and benchmark items use different padding values, so that out-of-range positions never match.
    """
    pad_size = rule.lead + rule.window
    words = array_remove(split(lower("text"), TOKEN_SEPARATOR_PATTERN), "")
    left_pad, right_pad = (
        array_repeat(lit(padding).cast("long"), count)
        for count in (rule.lead, rule.window)
    )
    word_hashes = transform(words, lambda word: xxhash64(word))
    padded_df = texts.select(
        "key", concat(left_pad, word_hashes, right_pad).alias("all")
    )
    chunks = padded_df.selectExpr(
        "key",
        f"size(all) - {pad_size} AS length",
        f"""inline(transform(
            sequence(0, size(all) - {pad_size}, {CHUNK_TOKENS}),
            first -> struct(first AS first, slice(all, first + 1, {CHUNK_TOKENS + pad_size - 1}) AS tokens)))""",
    )
    # Tokens are already hashed, so it is enough to shift each by its mask offset and XOR the results.
    seed_exprs = (
        " ^ ".join(
            [
                str(mask_id),
                *(
                    f"shiftleft(tokens[place + {rule.lead + pos}], {pos})"
                    for pos in offsets
                ),
            ]
        )
        for mask_id, offsets in enumerate(rule.places)
    )
    positions = chunks.selectExpr(
        "*", f"explode(sequence(0, size(tokens) - {pad_size})) AS place"
    )
    return positions.selectExpr("*", f"explode(array({', '.join(seed_exprs)})) AS seed")


def _with_context(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Slice each seed's chunk to the tokens its windows can cover, and record the slice's start offset."""
    context_expr = f"slice(tokens, place + 1, {rule.lead + rule.window}) AS context"
    return seeds.selectExpr(
        "key", "length", "seed", f"first + place - {rule.lead} AS origin", context_expr
    )


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep hits that satisfy `rule`, returning the `first` and `last` matching token positions of their windows."""
    width = rule.lead + rule.window
    match_mask = " | ".join(
        f"if(context[{pos}] = item_context[{pos}], {1 << pos}L, 0L)"
        for pos in range(width)
    )
    windows = [
        f"(agreeing & {(1 << rule.window) - 1 << start}L)"
        for start in range(rule.lead + 1)
    ]
    coverage_mask = " | ".join(
        f"if(bit_count({window}) >= needed, {window}, 0L)" for window in windows
    )
    # Use a generator so the match mask is evaluated once. A plain column would be inlined into the filter for
    # every window, making the stage's generated code too large to compile.
    compared_df = hits.selectExpr(
        "key",
        "origin",
        "needed",
        "item_id",
        f"explode(array({match_mask})) AS agreeing",
    )
    verified_df = compared_df.selectExpr("*", f"{coverage_mask} AS covered").filter(
        "covered <> 0"
    )
    alignments = verified_df.groupBy("key", "origin", "needed", "agreeing", "covered")
    return alignments.agg(F.min("item_id").alias("item_id")).selectExpr(
        "key",
        "item_id",
        "origin + bit_count((covered & -covered) - 1) AS first",
        "origin + length(bin(covered)) - 1 AS last",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one row per document. The collected arrays are bounded by the document's length."""
    aggregated_df = spans.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(
            array_distinct(flatten(collect_set(sequence("first", "last"))))
        ).alias("covered"),
    )
    next_positions = "transform(covered, place -> place + 1)"
    bounds = f"array_except(covered, {next_positions}), array_except({next_positions}, covered)"
    spans_expr = f"zip_with({bounds}, (a, b) -> struct(a AS start, b AS end)) AS spans"
    return aggregated_df.selectExpr(
        "key", "item_ids", "BIGINT(size(covered)) AS overlap_tokens", spans_expr
    )

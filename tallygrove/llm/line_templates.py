"""Boilerplate line removal by template mining, using only DataFrame functions.

Lines are grouped in a fixed-depth tree, as in log parsers: first by token count, then by leading
tokens. Within a leaf, a token that few lines have at that position is treated as a variable field
and replaced by a wildcard. Each level is a grouped count, so templates do not depend on line order
and no leaf is ever collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    xxhash64,
)

from tallygrove.llm.bloom import bloom_prefilter
from tallygrove.llm.tables import Materializer, join_results, row_key, scratch_tables
from tallygrove.sources.storage import materialize

WILDCARD = "<*>"
# Tokens that are always treated as variable: numbers, dates, ids, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"


@dataclass(frozen=True)
class TemplateRule:
    """Template mining settings. A template is recurring if it occurs in at least `min_documents` distinct texts.

    The tree branches on `depth` leading tokens. A template must retain at least a `similarity`
    fraction of a line's tokens, excluding those that match `VARIABLE_TOKEN_PATTERN`.

    A line of more than `long_line` tokens is unlikely to repeat by chance, so it counts as recurring
    as soon as two distinct texts contain it token for token.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.7
    long_line: int = 50

    def __post_init__(self):
        if self.min_documents < 2 or self.depth < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Need min_documents >= 2, depth >= 1 and 0 < similarity <= 1"
            )


def drop_template_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from each `text`, and add or replace `lines_dropped`.

    Exact duplicates of a text count as one document and are treated identically. With `keep_first`, the
    text with the smallest id retains a template's lines, so one copy of a widely copied document remains.
    A duplicate long line with no recurring template is always retained in the text with the smallest id.

    Every row is returned, even if its id is null or duplicated. A null text stays null. Blank lines,
    short lines of only variable tokens and the formatting of all retained lines are preserved.
    """
    with scratch_tables(docs.sparkSession, "line-templates") as persist:
        lines, templates = _mine_templates(docs, rule, persist)
        recurring = lines.join(templates, ["leaf", "template_id"])
        lines_to_drop = (
            recurring.filter("key.text_hash <> first.text_hash")
            if keep_first
            else recurring
        )
        lines_to_drop = lines_to_drop.select("key", "line_no").union(
            _find_duplicate_long_lines(docs, rule, persist)
        )
        dropped_by_doc = materialize(
            lines_to_drop.groupBy("key").agg(collect_set("line_no").alias("line_nos"))
        )

    annotated = join_results(
        docs, dropped_by_doc, lines_dropped=dropped_by_doc["line_nos"]
    )
    # A text with no lines to drop is not split, and passes through as a single-element array.
    split_docs = annotated.withColumn(
        "text", expr(r"if(lines_dropped IS NULL, array(text), split(text, '\n'))")
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(text) - 1), lines_dropped), line_no -> text[line_no])"
    return split_docs.withColumns(
        {
            "text": expr(
                rf"if(lines_dropped IS NULL, text[0], array_join({retained_lines_sql}, '\n'))"
            ),
            "lines_dropped": expr("BIGINT(nvl(array_size(lines_dropped), 0))"),
        }
    )


def find_recurring_templates(
    docs: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return each recurring `template`, with <*> for variable fields, and its count of distinct `documents`."""
    with scratch_tables(docs.sparkSession, "line-templates") as persist:
        _, templates = _mine_templates(docs, rule, persist)
        return materialize(templates.select("template", "documents"))


def _mine_templates(
    docs: DataFrame, rule: TemplateRule, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the line-to-template assignments and the recurring templates.

    A template cannot be more frequent than its leaf, so only lines in frequent leaves are
    tokenized. For all other lines, only hashes are counted.
    """
    doc_count = count_distinct("key.text_hash").alias("documents")
    is_recurring = col("documents") >= rule.min_documents
    lines = _lines_with_leaves(docs, rule.depth).drop("tokens")
    frequent_leaves = persist(
        lines.groupBy("leaf").agg(doc_count).filter(is_recurring).select("leaf")
    )
    masked = (
        bloom_prefilter(lines, frequent_leaves, "leaf")
        .join(frequent_leaves, "leaf")
        .withColumn("line", _mask_variable_tokens(col("line")))
    )
    masked = persist(masked.withColumn("line_id", xxhash64("line")))

    distinct_lines = persist(masked.groupBy("leaf", "line_id", "line").agg(doc_count))
    line_templates = persist(
        _infer_templates(distinct_lines, rule, persist).withColumn(
            "template_id", xxhash64("template")
        )
    )
    assignments = persist(
        masked.join(line_templates, ["leaf", "line_id"]).select(
            "key", "line_no", "leaf", "template_id"
        )
    )
    template_counts = (
        assignments.groupBy("leaf", "template_id")
        .agg(doc_count, F.min("key").alias("first"))
        .filter(is_recurring)
    )
    distinct_templates = line_templates.drop("line_id").distinct()
    return assignments, persist(
        template_counts.join(distinct_templates, ["leaf", "template_id"])
    )


def _find_duplicate_long_lines(
    docs: DataFrame, rule: TemplateRule, persist: Materializer
) -> DataFrame:
    """Return the `key` and `line_no` of each long line that first occurs in another text. Only hashes are shuffled."""
    lines = _lines_with_leaves(docs, rule.depth).filter(col("tokens") > rule.long_line)
    lines = persist(lines.select("key", "line_no", xxhash64("line").alias("line_id")))
    duplicate_ids = persist(
        lines.groupBy("line_id").count().filter("count > 1").select("line_id")
    )
    lines = persist(lines.join(duplicate_ids, "line_id"))
    first_occurrences = persist(
        lines.groupBy("line_id").agg(F.min("key").alias("first"))
    )
    return (
        lines.join(first_occurrences, "line_id")
        .filter("key.text_hash <> first.text_hash")
        .select("key", "line_no")
    )


def _lines_with_leaves(docs: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank `line` with normalized whitespace, its leaf and its token count.

    Tokens are counted from the spaces between them, which is much cheaper than splitting the line.
    """
    normalized_text = expr(r"replace(replace(text, '\t', ' '), '\r', ' ')")
    lines = docs.select(row_key().alias("key"), normalized_text.alias("text"))
    lines = lines.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    ).filter("trim(line) <> ''")
    lines = lines.withColumn(
        "line",
        expr("trim(if(contains(line, '  '), regexp_replace(line, ' +', ' '), line))"),
    )
    space_count = expr("octet_length(line) - octet_length(replace(line, ' ', ''))")
    leaf = xxhash64(
        space_count, _mask_variable_tokens(substring_index("line", " ", depth))
    )
    return lines.withColumns({"leaf": leaf, "tokens": space_count + 1})


def _mask_variable_tokens(line: Column) -> Column:
    return regexp_replace(line, VARIABLE_TOKEN_PATTERN, WILDCARD)


def _infer_templates(
    distinct_lines: DataFrame, rule: TemplateRule, persist: Materializer
) -> DataFrame:
    """Infer the `template` of each distinct line that is similar enough to others in its leaf.

    A token's support is the summed document count of the leaf's lines that have it at that position.
    A line's `level` is the minimum support among its best-supported `similarity` fraction of tokens.
    Tokens with at most half that support become wildcards, even if their values are also frequent.
    """
    fields = distinct_lines.select(
        "leaf", "line_id", "documents", posexplode(split("line", " "))
    )
    fields = fields.filter(col("col") != WILDCARD).withColumn(
        "field", xxhash64("leaf", "pos", "col")
    )
    support_counts = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    fields_with_support = fields.join(
        persist(support_counts.filter(col("support") >= rule.min_documents)),
        "field",
        "left",
    )
    sorted_fields_sql = (
        "sort_array(collect_list(struct(pos, nvl(support, 0) AS support))) AS fields"
    )
    lines = distinct_lines.join(
        fields_with_support.groupBy("leaf", "line_id").agg(expr(sorted_fields_sql)),
        ["leaf", "line_id"],
    )

    support_level_sql = f"sort_array(fields.support, false)[INT(ceil({rule.similarity}BD * size(fields))) - 1] AS level"
    candidates = lines.selectExpr(
        "leaf", "line_id", "split(line, ' ') AS tokens", "fields", support_level_sql
    )
    candidates = persist(candidates.filter("level > 0"))
    constant_positions_sql = "filter(fields, field -> 2 * field.support > level).pos"
    template_tokens_sql = f"""concat(
        transform({constant_positions_sql}, pos -> struct(pos AS pos, tokens[pos] AS token)),
        transform(array_except(sequence(0, size(tokens) - 1), {constant_positions_sql}),
            pos -> struct(pos AS pos, '{WILDCARD}' AS token)))"""
    return candidates.selectExpr(
        "leaf",
        "line_id",
        f"array_join(sort_array({template_tokens_sql}).token, ' ') AS template",
    )

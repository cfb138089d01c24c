"""Reconstruct reply threads from quoted messages using only DataFrame functions.

Quoted passages are hashed and joined to the message they first appeared in, producing a reply
tree. Depth-first order is computed by pointer doubling over an Euler tour of the tree, so a
conversation of any length needs a logarithmic number of joins and is never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    collect_list,
    expr,
    lit,
    lower,
    min_by,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
)

from tallygrove.llm.tables import Materializer, scratch_tables, sized_materializer
from tallygrove.operators.histories import with_previous_row
from tallygrove.sources.storage import materialize

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# Matches the end of a quote attribution line in English, German, French and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?i)(wrote|writes|said|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*$"
)
NULL_SENTINEL = -(2**63)
MESSAGE_KEY_COLUMNS = ["thread", "slot", "tie"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Link messages (conv_id, turn, role, text) to their parents and order each conversation by reply.

    A line's quote level is its number of leading `>` marks. Lines and paragraphs are normalized to
    lowercase letters and digits before matching, so a quote may be rewrapped or include only some
    of the lines. A message's parent is the earlier message in its conversation that originated the
    most text among its shallowest matched quotes, with ties going to the latest. A message with no
    matched quotes replies to the previous turn.

    Returns `conv_id`, `position` (1-based, depth-first, with replies in turn order), `turn`, `role`,
    `text` with quotes and attributions removed, `reply_to` (the parent's turn), `quote_level`
    (of the quote that identified the parent, otherwise null) and `depth`.

    Identical rows are deduplicated, and other ties on `turn` are broken by a hash. Null turns sort
    first, rows with a null `conv_id` form one conversation, null text becomes an empty string, and
    other columns are ignored.
    """
    with scratch_tables(messages.sparkSession, "replies") as materializer:
        typed = messages.selectExpr(
            "BIGINT(conv_id) conv_id", "BIGINT(turn) turn", "role", "text"
        )
        keyed = typed.selectExpr(
            "*",
            f"nvl(conv_id, {NULL_SENTINEL}) AS thread",
            f"nvl(turn, {NULL_SENTINEL}) AS slot",
            "xxhash64(role, role IS NULL, text, text IS NULL) AS tie",
        )
        # Strip quotes during the scan and materialize the text, so intermediate joins carry only numbers and hashes.
        parsed = materializer(_parse_messages(keyed))
        materializer = sized_materializer(
            materializer,
            parsed.selectExpr("nvl(sum(size(passages) + 2), 0)").first()[0],
        )
        distinct_keys = parsed.select(*MESSAGE_KEY_COLUMNS, "turn").distinct()
        numbered = materializer(
            with_previous_row(
                distinct_keys, "thread", ["slot", "tie"], ["turn"], "number"
            )
        )
        tree = materializer(
            numbered.join(
                _find_quote_sources(parsed, numbered, materializer),
                ["thread", "number"],
                "left",
            ).selectExpr(
                *MESSAGE_KEY_COLUMNS,
                "number",
                "nvl(source.number, number - 1) AS parent",
                "if(source IS NULL, previous.turn, source.turn) AS reply_to",
                "quote_level",
            )
        )
        positions = tree.join(
            _order_depth_first(tree, materializer), ["thread", "number"]
        )
        threaded = (
            parsed.drop("passages")
            .dropDuplicates(MESSAGE_KEY_COLUMNS)
            .join(positions, MESSAGE_KEY_COLUMNS)
        )
        return materialize(
            threaded.select(
                "conv_id",
                "position",
                "turn",
                "role",
                "text",
                "reply_to",
                "quote_level",
                "depth",
            )
        )


def format_chats(replies: DataFrame, part_size: int = 256) -> DataFrame:
    """Render the output of `link_replies` as ChatML, with one row per conversation and `part`.

    Conversations longer than `part_size` messages are split into multiple parts. The `turns` and
    `reply_to` arrays are in message order. A null role is rendered as `unknown`.
    """
    message = struct(
        "position", "turn", "reply_to", expr("nvl(role, 'unknown') AS role"), "text"
    )
    parts = replies.groupBy("conv_id", expr(f"(position - 1) DIV {part_size} AS part"))
    chatml_sql = r"transform(messages, m -> concat('<|im_start|>', m.role, '\n', m.text, '<|im_end|>\n'))"
    return parts.agg(sort_array(collect_list(message)).alias("messages")).selectExpr(
        "conv_id",
        "part",
        "BIGINT(size(messages)) AS n_messages",
        "messages.turn AS turns",
        "messages.reply_to AS reply_to",
        f"array_join({chatml_sql}, '') AS text",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Strip quotes from `text` and add `passages`, the hashed lines and paragraphs at every quote level."""
    parsed_lines = transform(
        split(nvl("text", lit("")), r"\r?\n"),
        lambda line: struct(
            line.alias("line"),
            regexp_count(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), lit(">")).alias(
                "level"
            ),
            regexp_replace(lower(line), r"[^\p{L}\p{N}]+", "").alias("letters"),
            (line.contains(":") & line.rlike(ATTRIBUTION_PATTERN)).alias("announces"),
        ),
    )
    precedes_quote = "get(lines, i + 1).level > l.level OR get(lines, i + 1).letters = '' AND get(lines, i + 2).level > l.level"
    content_lines = (
        f"filter(lines, (l, i) -> NOT (l.announces AND nvl({precedes_quote}, false)))"
    )
    same_paragraph = (
        "i > 0 AND lines[i - 1].level = l.level AND lines[i - 1].letters <> ''"
    )
    paragraphs = rf"array_join(transform(lines, (l, i) -> if({same_paragraph}, '', '\n' || l.level || ':') || l.letters), '')"
    tagged_passages = rf"array_union(transform(lines, l -> l.level || ':' || l.letters), split({paragraphs}, '\n'))"
    passages = f"""transform(
        filter(transform({tagged_passages}, passage -> split(passage, ':')), passage -> get(passage, 1) <> ''),
        passage -> struct(INT(passage[0]) AS level, xxhash64(passage[1]) AS passage, length(passage[1]) AS size))"""
    unquoted_text = expr(r"array_join(filter(lines, l -> l.level = 0).line, '\n')")
    return (
        messages.withColumn("lines", parsed_lines)
        .withColumn("lines", expr(content_lines))
        .withColumns(
            {"passages": expr(passages), "text": btrim(unquoted_text, lit("\n"))}
        )
        .drop("lines")
    )


def _find_quote_sources(
    parsed: DataFrame, numbered: DataFrame, materializer: Materializer
) -> DataFrame:
    """Find each quoting message's `source`. Quotes match only a passage's first occurrence, avoiding join fan-out."""
    hashed = (
        parsed.select(*MESSAGE_KEY_COLUMNS, "passages")
        .dropDuplicates(MESSAGE_KEY_COLUMNS)
        .join(numbered, MESSAGE_KEY_COLUMNS)
    )
    passages = hashed.selectExpr("thread", "number", "turn", "inline(passages)")
    unquoted = passages.filter("level = 0").groupBy("thread", "passage")
    originals = materializer(
        unquoted.agg(
            F.min("number").alias("writer"),
            min_by("turn", "number").alias("writer_turn"),
        )
    )
    matched_quotes = (
        passages.filter("level > 0")
        .join(originals, ["thread", "passage"])
        .filter("writer < number")
    )
    quote_sizes = matched_quotes.groupBy(
        "thread", "number", "level", "writer", "writer_turn"
    ).agg(F.sum("size").alias("size"))
    return quote_sizes.groupBy("thread", "number").agg(
        F.min("level").alias("quote_level"),
        expr(
            "max_by(struct(writer AS number, writer_turn AS turn), struct(-level, size, writer)) AS source"
        ),
    )


def _order_depth_first(tree: DataFrame, materializer: Materializer) -> DataFrame:
    """Compute each message's preorder `position` and `depth` in its reply tree.

    The Euler tour enters message n at step 2n and exits it at step 2n + 1. Each step stores a
    pointer to an earlier step (`before`) and the number of messages `entered` and `left` since
    that step. Each self-join doubles the distance the pointer spans.
    """
    edges = tree.select("thread", "parent", "number")
    siblings = with_previous_row(
        edges, "thread", ["parent", "number"], ["parent", "number"], "place"
    )
    entry_steps = siblings.selectExpr(
        "thread",
        "2 * number AS step",
        "CASE WHEN previous.parent = parent THEN 2 * previous.number + 1 WHEN parent > 0 THEN 2 * parent END AS before",
        "1L AS entered",
        "0L AS left",
    )
    last_replies = (
        edges.groupBy("thread", "parent")
        .agg(F.max("number"))
        .toDF("thread", "number", "last")
    )
    exit_steps = edges.join(last_replies, ["thread", "number"], "left").selectExpr(
        "thread", "2 * number + 1", "nvl(2 * last + 1, 2 * number)", "0L", "1L"
    )
    tour = materializer(entry_steps.union(exit_steps))
    while not tour.filter("before IS NOT NULL AND step % 2 = 0").isEmpty():
        predecessors = tour.toDF(
            "thread", "before", "earlier", "entered_earlier", "left_earlier"
        )
        doubled = tour.join(predecessors, ["thread", "before"]).selectExpr(
            "thread",
            "step",
            "earlier",
            "entered + entered_earlier",
            "left + left_earlier",
        )
        tour = materializer(tour.filter("before IS NULL").union(doubled))
    return tour.filter("step % 2 = 0").selectExpr(
        "thread",
        "step DIV 2 AS number",
        "entered AS position",
        "entered - left - 1 AS depth",
    )

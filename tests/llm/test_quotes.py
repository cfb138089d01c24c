"""Tests for reply linking and chat formatting. All messages are synthetic."""

import textwrap

from pyspark.sql.functions import lit

from tallygrove.llm import jobs
from tallygrove.llm.quotes import format_chats, link_replies
from tests.llm.corpus import RandomTextGenerator
from tests.support import assert_same_rows, make_df, read_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_replies_to_quoted_messages(spark, only_dataframe_functions):
    thread = [
        "Which oven heat suits rye bread?\nAnd for how long?",
        "On Monday, Sam wrote:\n> which OVEN heat\n> suits rye bread\n\nAbout 230 degrees.",
        "> And for how long?\r\nFifty minutes.",
        "> > Which oven heat suits rye bread?\n> About 230 degrees.\n\nToo hot.\n\nI said:\nlower it.",
        "> A message that was never archived.\n>> Fifty minutes.\nAgreed.",
        "> Written only later.\nThanks: 3 > 2.",
        "Written only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(thread)]
    rows.append((2, 9, "user", "> Fifty minutes.\nElsewhere."))
    assert_same_rows(
        link_replies(make_df(spark, SCHEMA, rows)).drop("role"),
        [
            (1, 1, 0, thread[0], None, None, 0),
            (1, 2, 1, "About 230 degrees.", 0, 1, 1),
            (1, 3, 3, "Too hot.\n\nI said:\nlower it.", 1, 1, 2),
            (1, 4, 2, "Fifty minutes.", 0, 1, 1),
            (1, 5, 4, "Agreed.", 2, 2, 2),
            (1, 6, 5, "Thanks: 3 > 2.", 4, None, 3),
            (1, 7, 6, "Written only later.", 5, None, 4),
            (2, 1, 9, "Elsewhere.", None, None, 0),
        ],
    )


def test_large_random_reply_tree_is_ordered_depth_first(spark):
    text_gen, count = RandomTextGenerator(1), 600
    bodies = [text_gen.text(12) for _ in range(count)]
    parents = [
        None,
        *(
            text_gen.choice([0, turn - 1, text_gen.randrange(turn)])
            for turn in range(1, count)
        ),
    ]
    quotes = [
        "",
        *(
            textwrap.indent(textwrap.fill(bodies[parent], 40), "> ") + "\n"
            for parent in parents[1:]
        ),
    ]

    def walk(turn, depth):
        yield turn, bodies[turn], parents[turn], depth
        for reply in (
            candidate for candidate in range(count) if parents[candidate] == turn
        ):
            yield from walk(reply, depth + 1)

    rows = [(7, turn, "user", quotes[turn] + bodies[turn]) for turn in range(count)]
    replies = link_replies(make_df(spark, SCHEMA, rows))
    expected = [(position, *message) for position, message in enumerate(walk(0, 0), 1)]
    assert_same_rows(
        replies.select("position", "turn", "text", "reply_to", "depth"), expected
    )
    parts = format_chats(replies).orderBy("part").collect()
    assert [part.n_messages for part in parts] == [256, 256, 88]
    assert [turn for part in parts for turn in part.turns] == [
        message[1] for message in expected
    ]


def test_edge_case_rows(spark):
    long_text = "\n".join(RandomTextGenerator(2).words(30_000))
    rows = [
        (None, 1, "user", "b"),
        (None, None, None, None),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "tie"),
        (3, 0, "user", long_text),
    ]
    rows += [(3, 1, "assistant", textwrap.indent(long_text, "> "))]
    messages = make_df(spark, SCHEMA, rows).withColumns(
        {"position": lit("x"), "thread": lit("x")}
    )
    chats = {
        chat.conv_id: chat for chat in format_chats(link_replies(messages)).collect()
    }
    assert {conv_id: chat.turns for conv_id, chat in chats.items()} == {
        None: [None, 1],
        1: [0],
        2: [0, 0],
        3: [0, 1],
    }
    assert (
        chats[None].text
        == "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\nb<|im_end|>\n"
    )
    assert (
        chats[3].text
        == f"<|im_start|>user\n{long_text}<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )


def test_empty_table(spark):
    assert format_chats(link_replies(make_df(spark, SCHEMA, []))).collect() == []


def test_job_keeps_conversations_without_quotes_in_turn_order(spark, small_dir):
    expected = {}
    for row in sorted(
        read_rows(small_dir, "conversations"), key=lambda row: row["turn"]
    ):
        message = f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        expected[row["conv_id"]] = expected.get(row["conv_id"], "") + message
    assert_same_rows(
        jobs.reply_ordered_chats(spark, small_dir).select("conv_id", "text"),
        list(expected.items()),
    )

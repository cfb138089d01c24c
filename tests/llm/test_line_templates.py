import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql.functions import lit

from tallygrove.llm import jobs
from tallygrove.llm.line_templates import (
    TemplateRule,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.corpus import RandomTextGenerator, documents
from tests.support import assert_same_rows, read_rows


def reference_remove_boilerplate(texts):
    """Remove recurring lines in plain Python using the default rule. Texts must be ordered by document ID."""

    def tokenize(line):
        return tuple(re.findall("[^ \t\r]+", line))

    def mask_variables(line):
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in tokenize(line)
        )

    def get_fields(line):
        return [
            (len(line), line[:2], position, token)
            for position, token in enumerate(line)
            if token != "<*>"
        ]

    texts_by_line = defaultdict(set)
    support = Counter()
    template_by_line = {}
    texts_by_template = defaultdict(set)
    first_seen_in = {}
    for text in texts:
        for line in text.split("\n"):
            first_seen_in.setdefault(tokenize(line), text)
            texts_by_line[mask_variables(line)].add(text)
    for line, line_texts in texts_by_line.items():
        support.update(dict.fromkeys(get_fields(line), len(line_texts)))
    for line, line_texts in texts_by_line.items():
        counts = {
            field: support[field] for field in get_fields(line) if support[field] >= 5
        }
        if (
            len(counts)
            >= (min_fields := math.ceil(Fraction(7, 10) * len(get_fields(line))))
            > 0
        ):
            baseline = sorted(counts.values())[-min_fields]
            template_by_line[line] = frozenset(
                field for field, count in counts.items() if 2 * count > baseline
            )
            texts_by_template[template_by_line[line]] |= line_texts
    recurring = {
        line
        for line, template in template_by_line.items()
        if len(texts_by_template[template]) >= 5
    }

    def should_keep(line, text):
        return mask_variables(line) not in recurring and (
            len(tokenize(line)) <= 50 or first_seen_in[tokenize(line)] == text
        )

    return [
        "\n".join(line for line in text.split("\n") if should_keep(line, text))
        for text in texts
    ]


def pages(text_gen):
    """Return page bodies and the same bodies wrapped in boilerplate with varying names, numbers and regions."""
    bodies = [
        f"{text_gen.text(12)}\n\n  the same {text_gen.text(6)}\r\n{number} 17"
        for number in range(30)
    ]
    return bodies, [
        f"Posted by {text_gen.text(1)} on 2024-01-{number} in the forum\n{body}\n"
        f"Page {number} of our\tshop for {('north', 'south', 'west')[number % 3]} customers"
        for number, body in enumerate(bodies)
    ]


def test_variable_fields_become_wildcards(spark):
    assert_same_rows(
        find_recurring_templates(documents(spark, pages(RandomTextGenerator(1))[1])),
        [
            ("Posted by <*> on <*> in the forum", 30),
            ("Page <*> of our shop for <*> customers", 30),
        ],
    )


def test_only_recurring_templates_are_dropped(spark, only_dataframe_functions):
    text_gen = RandomTextGenerator(1)
    bodies, texts = pages(text_gen)
    duplicate = text_gen.text(9)
    rare = text_gen.text(9)
    unchanged = (
        [duplicate] * 20
        + [f"{rare}\n{text_gen.text(3)}" for _ in range(4)]
        + ["again\n" * 50, None, "", "\n \n"]
    )
    expected = [(body, 2) for body in bodies] + [(text, 0) for text in unchanged]
    assert_same_rows(
        drop_template_lines(documents(spark, texts + unchanged)).drop("doc_id"),
        expected,
    )


def test_keep_first_retains_template_in_first_text_and_preserves_edge_case_rows(spark):
    long_text = "\n".join(RandomTextGenerator(2).words(60_000))
    rows = [
        (3, "menu\na"),
        (9, "menu\na"),
        (4, "menu\nb"),
        (4, "menu\nb"),
        (4, "c\nmenu"),
        (5, "menu"),
        (None, "d"),
    ]
    docs = documents(spark, [*rows, (6, f"menu\n{long_text}")]).withColumns(
        {"key": lit(0), "lines_dropped": lit("x")}
    )
    cleaned = [
        (3, "menu\na", 0),
        (9, "menu\na", 0),
        (4, "b", 1),
        (4, "b", 1),
        (4, "c", 1),
        (5, "", 1),
        (None, "d", 0),
    ]
    expected = [
        (doc_id, text, 0, lines_dropped)
        for doc_id, text, lines_dropped in [*cleaned, (6, long_text, 1)]
    ]
    assert_same_rows(
        drop_template_lines(docs, TemplateRule(min_documents=3), keep_first=True),
        expected,
    )


def test_deduplicates_long_lines_across_distinct_texts(spark):
    text_gen = RandomTextGenerator(4)
    long_line = text_gen.text(51)
    short_line = text_gen.text(50)
    original = f"{long_line}\n{short_line}\na"
    texts = [original, f"b\n{short_line}\n{long_line.replace(' ', '  ')}", original]
    expected = [(0, original, 0), (1, f"b\n{short_line}", 1), (2, original, 0)]
    assert_same_rows(drop_template_lines(documents(spark, texts)), expected)


def test_random_whitespace_and_tokens_match_reference(spark):
    text_gen = RandomTextGenerator(3)
    parts = [
        "a",
        "é",
        "日本",
        "🙂",
        "7",
        "@",
        "://",
        ":/",
        "<*>",
        "\xa0",
        "\x0b",
        " ",
        " ",
        "  ",
        "\t",
        "\r",
        "\n",
        "\n",
    ]
    texts = ["".join(text_gen.choices(parts, k=30)) for _ in range(400)]
    texts += [
        f"{'x' * 200_000}{suffix} end\n{text_gen.text(1)}"
        for suffix in ("", "1")
        for _ in range(5)
    ]
    expected = list(enumerate(reference_remove_boilerplate(texts)))
    assert sum(cleaned != texts[doc_id] for doc_id, cleaned in expected) > 100
    assert_same_rows(
        drop_template_lines(documents(spark, texts)).select("doc_id", "text"), expected
    )


def test_empty_table(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_job_matches_reference(spark, medium_dir):
    docs = sorted(read_rows(medium_dir, "documents"), key=lambda doc: doc["doc_id"])
    expected = list(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_remove_boilerplate([doc["text"] for doc in docs]),
            strict=True,
        )
    )
    assert_same_rows(
        jobs.without_boilerplate(spark, medium_dir).select("doc_id", "text"), expected
    )

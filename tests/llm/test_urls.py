"""Tests for URL classification. All URLs and labels are synthetic."""

from urllib.parse import urlsplit

from pyspark.sql.functions import lit

from tallygrove.llm import jobs
from tallygrove.llm.urls import UrlRule, classify_urls
from tests.llm.corpus import RandomTextGenerator
from tests.support import assert_same_rows, make_df, read_rows


def urls(spark, values):
    return make_df(spark, "url string", [(url,) for url in values])


def make_labelled_urls(spark, rows=()):
    return make_df(spark, "url string, bad boolean", rows)


def test_templates_are_generalised_merged_and_blocked_by_smoothed_purity(
    spark, only_dataframe_functions
):
    text_gen = RandomTextGenerator(1)

    def make_labels(pattern, count, bad_count):
        return [
            (f"http://{pattern.format(word=text_gen.text(1), number=n)}", n < bad_count)
            for n in range(count)
        ]

    labels = make_labels("a.org/news/{word}", 60, 3) + make_labels(
        "a.org/blog/{word}", 30, 2
    )
    labels += make_labels("a.org/casino/item-{number}.html", 20, 19) + make_labels(
        "a.org/{word}/buy", 20, 20
    )
    labels += make_labels("b.org/casino/item-{number}.html", 40, 0) + make_labels(
        "b.org/few/{number}", 5, 5
    )
    expected = {
        "a.org/news/unseen": ("/~news/*", "allow"),
        "a.org/blog/unseen": ("/~news/*", "allow"),
        "a.org/casino/item-777.html?x=1": ("/casino/item-*.html", "block"),
        "a.org/casino/item-5.html": ("/casino/item-*.html", "allow"),
        "a.org/unseen/buy": ("/*/buy", "block"),
        "a.org/3f2a9c1e-77aa-4b1c-9d0e-aa11bb22cc33/buy": ("/*/buy", "block"),
        "b.org/casino/item-777.html": ("/casino/item-*.html", "allow"),
        "b.org/few/9": ("/few/*", "allow"),
        "c.org/unseen/buy": ("/*/*", "allow"),
    }
    pages = urls(spark, [f"https://{url}" for url in expected])
    actual = classify_urls(
        pages,
        make_labelled_urls(spark, labels),
        [UrlRule("allow", "a.org", "/casino/item-5.")],
    ).collect()
    assert {
        row.url.removeprefix("https://"): (row.template, row.verdict) for row in actual
    } == expected
    host_rate = (5 + 4 * (49 + 1) / (175 + 2)) / (45 + 4)
    assert_same_rows(
        [(row.purity,) for row in actual if row.template == "/few/*"],
        [((5 + 4 * host_rate) / (5 + 4),)],
    )


def test_distinguishes_urls_by_deeply_nested_path_segments(
    spark, only_dataframe_functions
):
    prefix = "/x" * 300
    labels = [
        (f"http://a.org{prefix}/{kind}/{n}", kind == "casino")
        for kind in ("casino", "news")
        for n in range(20)
    ]
    expected = [
        (f"http://a.org{prefix}/casino/77", f"{prefix}/casino/*", "block"),
        (f"http://a.org{prefix}/news/77", f"{prefix}/news/*", "allow"),
        (f"http://a.org{prefix}/rare/y/z", f"{prefix}/*/*/*", "allow"),
        (f"http://a.org{prefix}", prefix, "allow"),
    ]
    actual = classify_urls(
        urls(spark, [row[0] for row in expected]), make_labelled_urls(spark, labels)
    )
    assert_same_rows(actual.select("url", "template", "verdict"), expected)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x/" * 100_000
    expected = [
        (
            "http://WWW.Example.NET/en/1?q=/de/#x",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/x", "example.net:80", "/x", None, "allow"),
        ("http://magnet/x", "magnet", "/x", None, "allow"),
        ("x?://É.org/fr/\n://net/", "É.org", "/fr/\n://net/", "org/fr/", "allow"),
        (
            "http://a.example.com/de/",
            "a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.net/x")),
    ]
    pages = urls(spark, [row[0] for row in expected]).withColumns(
        dict.fromkeys(["key", "host", "verdict"], lit(1))
    )
    invalid_labels = make_labelled_urls(
        spark, [(None, True)] * 50 + [("http://magnet/x", None)]
    )
    actual = classify_urls(pages, invalid_labels, jobs.URL_RULES)
    assert_same_rows(
        actual.filter("key = 1").select("url", "host", "path", "rule", "verdict"),
        expected,
    )


def test_empty_tables(spark):
    assert classify_urls(urls(spark, []), make_labelled_urls(spark)).collect() == []
    assert (
        classify_urls(urls(spark, ["http://a.org"]), make_labelled_urls(spark))
        .first()
        .verdict
        == "allow"
    )


def test_job_classifies_every_page(spark, small_dir):
    actual = {row.page_id: row for row in jobs.url_verdicts(spark, small_dir).collect()}
    pages = read_rows(small_dir, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        row, (_, host, path, _, _) = actual[page["page_id"]], urlsplit(page["url"])
        host_rules = [
            rule for rule in jobs.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        assert (row.host, row.path, row.rule) == (
            host,
            path,
            rule and rule.host + rule.path,
        )
        assert row.verdict == (rule.verdict if rule else "allow")

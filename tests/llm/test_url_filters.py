"""Tests that indexed URL filtering matches a brute-force scan of the rules. The URLs are synthetic."""

import random
import re

import duckdb

from review_lakehouse.llm import queries
from review_lakehouse.llm.url_filters import filter_urls, index_rules, site_rules
from tests.support import get_data_folder

PAGES = "page_id long, url string"
RULES = "rule string, action string, pattern string"


def matches_pattern(pattern, url):
    body = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(
        {"*": ".*", "^": r"([^\w.%-]|$)"}.get(char, re.escape(char)) for char in body
    )
    return re.search(
        r"^([^/?#]*\.)?" * pattern.startswith("||")
        + regex
        + "$" * pattern.endswith("|"),
        url,
    )


def test_filter_urls_matches_brute_force_on_random_patterns(spark, as_if_large):
    rng = random.Random(0)

    def generate_segments(separators, count):
        return "".join(
            rng.choice(["ad", "ads", "bad", "img", "x1"]) + rng.choice(separators)
            for _ in range(count)
        )

    urls = [
        generate_segments(".", 2)
        + "test/"
        + generate_segments(["/", "-", "?", "+", ""], 3)
        for _ in range(300)
    ]
    prefixes = ["", "", "/", "||", "||ad.test/", "||test^*"]
    patterns = {
        rng.choice(prefixes)
        + generate_segments([*"/.*^?+", ""], 2)
        + rng.choice(["", "", "|"])
        for _ in range(120)
    }
    rules = [
        (pattern, rng.choice(["allow", "block"]), pattern)
        for pattern in sorted(patterns)
    ]

    def find_best_match(url):
        matches = [
            (len(re.sub("[|*^]", "", name)), action, name)
            for name, action, _ in rules
            if matches_pattern(name, url)
        ]
        return max(matches, default=(0, "review", None))[1:]

    pages = spark.createDataFrame(
        [(page_id, f"https://{url}") for page_id, url in enumerate(urls)], PAGES
    )
    actual = sorted(
        filter_urls(
            pages, spark.createDataFrame(rules, RULES), default="review"
        ).collect()
    )
    assert [(row.verdict, row.rule) for row in actual] == [
        find_best_match(url) for url in urls
    ]
    assert len({row.rule for row in actual}) > 20


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = ["||rare.common/", "/common/rare*", "rare", None, ""]
    rules = spark.createDataFrame(
        [(pattern, "block", pattern) for pattern in patterns], RULES
    )
    tokens = spark.createDataFrame([("common",)] * 5 + [("rare",)], "token string")
    token_by_rule = dict(index_rules(rules, tokens).select("rule", "token").collect())
    assert token_by_rule == {
        "||rare.common/": "rare",
        "/common/rare*": "common",
        "rare": "",
    }


def test_filter_urls_handles_edge_cases(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/fr/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://exampleXcom/de/": ("examplexcom", "/de/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://Ä\n.NET/\n": ("Ä\n.net", "/\n", "net/", "block"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://a.org/b.net/?u=http://c.net/": ("a.org", "/b.net/", None, "allow"),
        "://org/fr/"
        + "a/" * 50_000: ("org", "/fr/" + "a/" * 50_000, "org/fr/", "allow"),
    }
    rows = list(zip([None, *range(len(expected) - 1)], expected))
    pages = spark.createDataFrame(rows * 2, PAGES).selectExpr(
        "*", "1 AS host", "2 AS token", "3 AS rule"
    )
    rules = site_rules(spark, queries.SITE_RULES)
    actual = filter_urls(pages, rules).orderBy("page_id").collect()
    assert [row[1:] for row in actual] == list(expected.values())
    assert filter_urls(pages.limit(0), rules).collect() == []
    assert {row.verdict for row in filter_urls(pages, rules.limit(0)).collect()} == {
        "allow"
    }


def test_url_verdicts_match_reference_sql(spark):
    conn = duckdb.connect()
    conn.read_parquet(f"{get_data_folder('sf0.01')}/pages.parquet").create_view("pages")
    actual = queries.url_verdicts(spark, get_data_folder("sf0.01")).collect()
    assert sorted(actual) == sorted(conn.sql(queries.URL_VERDICTS_SQL).fetchall())

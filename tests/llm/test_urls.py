"""Tests for URL classification. All URLs are synthetic."""

import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tripfunnel.llm.queries import URL_RULES
from tripfunnel.llm.urls import Rule, UrlVocabulary, classify_urls

PAGES_SCHEMA = "page_id long, url string"
RULE_CASES = {
    "http://A.B.NET/x?q#f": ("a.b.net", "/x", "net/", "block"),
    "http://casino.example.net/en/1": (
        "casino.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://example.com/de/a://b/": (
        "example.com",
        "/de/a://b/",
        "example.com/de/",
        "block",
    ),
    "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
    "http://Ä.net?/": ("Ä.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "example.net/casino": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
TERM_CASES = {
    "http://Casino7.example/casino": ({"casino": 2}, {}, "block"),
    "http://a.example/%63asino": ({"casino": 1}, {}, "block"),
    "http://a.example/" + "a/" * 200_000 + "xxx": ({"xxx": 1}, {}, "block"),
    "http://freebets.example/": ({}, {"bets": 1, "free": 1}, "block"),
    "http://cheap-pills.example/": ({}, {"cheap": 1, "pills": 1}, "block"),
    "http://essex.example/specialist/alphabets": ({}, {}, "allow"),
    "http://adult.example/adult-education": ({}, {"adult": 2}, "allow"),
    "http://farm.example/free-range": ({}, {"farm": 1, "free": 1}, "allow"),
}


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_host(spark):
    rows = [*enumerate(RULE_CASES), *((None, url) for url in RULE_CASES)]
    pages = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "path", "rule", "strict_terms"
    )
    actual = classify_urls(pages, URL_RULES).collect()
    assert len(actual) == len(rows)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == RULE_CASES[row.url]
        for row in actual
    )


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    actual = classify_urls(table(spark, enumerate(TERM_CASES), PAGES_SCHEMA)).collect()
    assert {
        row.url: (row.strict_terms, row.soft_terms, row.verdict) for row in actual
    } == TERM_CASES


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    pages = table(spark, [(1, "http://a.org/")], PAGES_SCHEMA)
    rules = [Rule("allow", "org"), Rule("block", "org")]
    assert classify_urls(pages, rules, UrlVocabulary([], {})).first().verdict == "block"
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages, [Rule("maybe", "org")])


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), URL_RULES).collect() == []

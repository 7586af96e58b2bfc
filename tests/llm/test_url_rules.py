"""URL rules against trying every rule on every URL."""

from __future__ import annotations

import itertools

import pytest

from tabmine.llm.url_rules import RuleIndex, Rule, SITE_RULES, allowed, judged, page_verdicts
from tabmine.sources.tables import read_table

# Made up for the tests.
URLS = ["http://Example.com/en/1", "https://www.example.com/en/1?x=/fr/", "https://example.com", "http://a.net/es/", "http://a.net/es",
        "http://anet/es/1", "ftp://x.org/com/", "no url", None, "", "http://m.example.com:80/en/", "x://y://com/", "http://b.net?/es/",
        "http://com/\nen/", "http://example.com/EN/1", "https://example.com/en/1", "http://é.com/ü#/en/"]


def by_hand(url: str | None, rules) -> tuple[str, str, str | None, str]:
    """Host, path, rule and verdict by plain string tests."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None, "allow"
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = "".join(itertools.takewhile(lambda c: c not in "?#", rest[end:]))
    fits = []
    for action, pattern in rules:
        own_host, own_path = pattern.split("/", 1)
        if ("." + host).endswith("." + own_host) and path.startswith("/" + own_path):
            fits.append((len(pattern), pattern, action))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_equals_trying_every_rule(spark):
    pages = spark.createDataFrame([(i % 5, u) for i, u in enumerate(URLS)], "page_id long, url string")
    got = judged(pages, SITE_RULES).collect()
    assert [tuple(r)[2:] for r in got] == [by_hand(r.url, SITE_RULES) for r in got] and len(got) == len(URLS)


def test_whole_table(spark, odd, sf001):
    for folder in (odd, sf001):
        pages = {r.page_id: r.url for r in read_table(spark, folder, "pages").collect()}
        got = page_verdicts(spark, folder).collect()
        assert all(tuple(r)[1:] == by_hand(pages[r.page_id], SITE_RULES) for r in got)


@pytest.mark.parametrize("pattern,address,fits", [
    ("ads*.com/", "ads12.com/x", True), ("ads*.com/", "m.ads.com/", True), ("ads*.com/", "ads.org/x.com/", False),
    ("*/login", "a.b/login.php", True), ("*/login", "a.b/x/login", False), ("a.com/*/cart", "a.com/x/cart9", True),
    ("a.com/*.php", "a.com/x/y.php", True), ("a+b.com/", "aab.com/", False), ("*", "anything", True), ("com/ar", "x.com/art", True),
])
def test_wildcards(pattern, address, fits):
    assert (RuleIndex([Rule("block", pattern)], {}).deciding(address) is not None) == fits


def test_only_rules_under_the_rarest_word_are_tried():
    rules = [Rule("block", f"site{i}.com/en/") for i in range(1000)]
    index = RuleIndex(rules, {"com": 10_000, "en": 5_000, "site7": 3})
    assert index.candidates("www.site7.com/en/1") == [rules[7]]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "url string, host int")
    assert judged(empty, SITE_RULES).count() == 0
    assert judged(spark.createDataFrame([("http://a.com/",)] * 3, "url string"), []).filter("verdict = 'allow'").count() == 3
    kept = allowed(spark.createDataFrame([("http://a.net/es/1", 1), ("http://a.com/", 2)], "url string, verdict int"), SITE_RULES)
    assert [tuple(r) for r in kept.collect()] == [("http://a.com/", 2)]

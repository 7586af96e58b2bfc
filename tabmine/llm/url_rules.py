"""Allows or blocks web pages by URL rules, which are found through their rarest word.

A rule is an action and a pattern ``host/path``. It fits a URL of that host or any of its
subdomains whose path starts with the rule's; ``*`` stands for any characters. Of the rules
that fit, the one with the longest pattern decides (then the one that blocks).

Running every rule's regular expression on every URL would cost URLs times rules. Instead
each rule is filed under one word that every URL it fits must hold: of the whole words in its
pattern, the one that the fewest URLs of the table hold. A URL looks up its own words, and only
the rules found there run their expressions. Rules without a whole word are tried on every URL.

The rules travel to every task, so their number is checked. URLs are judged where they lie:
nothing is shuffled but the word counts, and only the column ``url`` is read for them. A null URL
and one without ``://`` have an empty host and path, and an empty table gives an empty result.
Repeated rows are judged alike. Other columns stay; those named ``host``, ``path``, ``rule`` or
``verdict`` are replaced.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabmine.sources.tables import read_table

WORD = "[0-9A-Za-z]+"
#: A word that ends inside the pattern on both sides, so that a fitting URL holds it whole.
WHOLE_WORD = re.compile(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])")
#: Host, then path, after the first ``://``.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Rules that one table of pages may be judged by: about 300 bytes each in every task.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    action: str
    pattern: str


#: Pages of these sites in English only, and none in Spanish or French below ``net``.
SITE_RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
              Rule("block", "net/es/"), Rule("block", "net/fr/"))


def expression(pattern: str) -> str:
    """The regular expression of a pattern, for a URL's host and path in one string."""
    host, slash, path = pattern.partition("/")
    host = "[^/]*".join(re.escape(part) for part in host.split("*"))
    return rf"(?s)(?:[^/]*\.)?{host}{slash}" + ".*".join(re.escape(part) for part in path.split("*"))


class RuleIndex:
    """Rules filed under their rarest whole word, by the number of URLs that hold each word."""

    def __init__(self, rules: Iterable[Rule], url_counts: Mapping[str, int]):
        self.filed: dict[str, list[Rule]] = {}
        for rule in sorted(set(rules), key=lambda r: (-len(r.pattern), r.action != "block", r.pattern)):
            words = WHOLE_WORD.findall(rule.pattern)
            key = min(words, key=lambda w: (url_counts.get(w, 0), -len(w), w), default="")
            self.filed.setdefault(key, []).append(rule)
        self.compiled: dict[str, re.Pattern] = {}

    def candidates(self, address: str) -> list[Rule]:
        """The rules filed under a word of ``address`` (host and path), and those without a word."""
        words = {"", *re.findall(WORD, address)}
        return [rule for word in words if word in self.filed for rule in self.filed[word]]

    def deciding(self, address: str) -> Rule | None:
        """The longest rule that fits."""
        for rule in sorted(self.candidates(address), key=lambda r: (-len(r.pattern), r.action != "block", r.pattern)):
            if rule.pattern not in self.compiled:
                self.compiled[rule.pattern] = re.compile(expression(rule.pattern))
            if self.compiled[rule.pattern].match(address):
                return rule
        return None


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def word_counts(pages: DataFrame, words: set[str]) -> dict[str, int]:
    """For each of ``words``, the number of URLs that hold it."""
    wanted = pages.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    held = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(address, F.lit(WORD), 0))).alias("word"))
    # As many rows as the rules have words, on both sides of the count.
    return dict(held.join(F.broadcast(wanted), "word").groupBy("word").count().collect())


def judged(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    Where no rule fits, ``rule`` is null and the verdict is ``default``.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than each task can hold ({MAX_RULES})")
    index = RuleIndex(rules, word_counts(pages, {w for r in rules for w in WHOLE_WORD.findall(r.pattern)}))

    @F.pandas_udf("action string, pattern string")
    def deciding(addresses: pd.Series) -> pd.DataFrame:
        found = [index.deciding(address) or (None, None) for address in addresses]
        return pd.DataFrame(found, columns=["action", "pattern"], dtype=object)

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = deciding(F.concat(host, path))
    return pages.withColumns({"host": host, "path": path, "rule": found["pattern"].cast(StringType()),
                              "verdict": F.coalesce(found["action"], F.lit(default))})


def allowed(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """The rows of ``pages`` that no rule blocks, with their own columns only."""
    rows = pages.select(F.struct("*").alias("row"), "url")
    return judged(rows, rules, default).filter("verdict = 'allow'").select("row.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judged(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")

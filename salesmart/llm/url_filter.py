"""Allow and block lists for web addresses.

A rule is a host and a path: it fits the host, its subdomains, and every path that begins
with its own; the longest fitting rule decides.  Where none fits, patterns for the names of
unwanted hosts do.  Rules and patterns are indexed alike, by the rarest of their literal
tokens, counted over all addresses.  An address looks its own tokens up, and only what it
finds there runs its regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^./\-]+")
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER = {x: x + 32 for x in range(65, 91)}
#: Words and phrases in the names of unwanted hosts, by category.
JUNK_HOSTS = {
    "adult": "adult escort escorts hentai hookup live-*-cams nsfw porn porno sex sexcam sexcams webcam-girls xxx",
    "advertising": "ad-server ads adserver adservice adtech banner-*-exchange click-tracker popunder telemetry tracker trackers tracking",
    "gambling": "baccarat bet bets betting bingo blackjack casino casinos gambling jackpot lottery online-*-slots poker roulette slots sportsbook",
    "pharmacy": "buy-*-online cheap-*-pills cialis levitra pills steroids viagra xanax",
    "spam": "free-*-download get-rich-quick keygen malware phishing replica-*-watches spam torrents warez",
}


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def tokens(self) -> list[str]:
        """Tokens that every fitting address has; a path can break off inside its last one."""
        cut = re.match(r"(.*[./\-])?", self.path, re.DOTALL)[0]
        return TOKEN.findall(f"{self.host}/{cut}")


class HostPattern(NamedTuple):
    """Whole words of a host's name with the marks between them; ``*`` is any text, and needs a literal word beside it."""

    category: str
    words: str

    def tokens(self) -> list[str]:
        return [x for x in TOKEN.findall(self.words) if "*" not in x]


JUNK_PATTERNS = tuple(HostPattern(category, words) for category, all_words in JUNK_HOSTS.items() for words in all_words.split())


def expression(rule: Rule | HostPattern) -> re.Pattern:
    """Fits the start of host and path."""
    if isinstance(rule, Rule):
        return re.compile(rf"(?:[^/]*\.)?{re.escape(rule.host)}(?=/|\Z){re.escape(rule.path)}")
    return re.compile(rf"(?:[^/]*[.\-])?{'[^/]*'.join(map(re.escape, rule.words.split('*')))}(?=[./\-]|\Z)")


def parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of an address; both empty where there is no ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


def _count(wanted: set[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for url in batch.column("url").to_pylist():
            counts.update(wanted.intersection(TOKEN.findall("/".join(parts(url)))))
    yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], ["token", "n"])


def _judge(index: dict[str, list[tuple[re.Pattern, Rule | HostPattern]]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for url in batch.column("url").to_pylist():
            host, path = parts(url)
            address = host + path
            found = {*TOKEN.findall(f"{host}/{path}")} & index.keys()
            fitting = [rule for token in found for pattern, rule in index[token] if pattern.match(address)]
            rule = max((x for x in fitting if isinstance(x, Rule)), key=lambda x: len(x.text), default=None)
            category = min((x.category for x in fitting if isinstance(x, HostPattern)), default=None)
            rows.append((host, path, rule and rule.text, rule.verdict if rule else "block" if category else "allow", category))
        columns = [pa.array(x, pa.string()) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.string())] * 5
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), *columns], ["page_id", "host", "path", "rule", "verdict", "category"])


def judge_addresses(pages: DataFrame, rules: Sequence[Rule], patterns: Sequence[HostPattern] = JUNK_PATTERNS) -> DataFrame:
    """Host, path, deciding rule, verdict (allow or block) and category of unwanted host for each page's url.

    Where no rule fits, ``rule`` is null and hosts that fit one of ``patterns`` are blocked.
    A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    rules = [*rules, *patterns]
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url")
    wanted = {token for rule in rules for token in rule.tokens()}
    counted = pages.select("url").mapInArrow(partial(_count, wanted), "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    often = dict(map(tuple, counted.collect()))  # a row for each of the rules' tokens at most
    index = defaultdict(list)
    for rule in rules:
        rarest = min(rule.tokens(), key=lambda x: (often.get(x, 0), x))
        index[rarest].append((expression(rule), rule))
    return pages.mapInArrow(partial(_judge, dict(index)), "page_id long, host string, path string, rule string, verdict string, category string")

"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a host with an optional path, or a regular expression. Each rule is filed under one word that
every matching URL must hold as a whole token: of its literal tokens, the one that the fewest URLs hold.
A URL's tokens fetch the rules filed under them, and only those rules' expressions run on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on host + path; ``tokens`` are whole tokens of every match; the largest ``weight`` wins."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.com/en/``: the host with all subdomains, and paths beginning with ``/en/``.

    Longer rules win. A last path segment that no slash closes may go on in the URL, so it is no token.
    """
    host, slash, path = site.partition("/")
    closed = host + slash + path.rpartition("/")[0]
    pattern = rf"^([^/]*\.)?{_quoted(host.lower())}" + (_quoted(slash + path) or r"(/|\z)")
    return Rule(site, verdict, pattern, tuple(t for t in re.split("[^a-z0-9]+", closed.lower()) if t), 1000 + len(site))


def word_rule(verdict: str, words: Sequence[str]) -> Rule:
    """A general rule without a name: these words stand next to each other in the host or path."""
    return Rule(None, verdict, r"(?i)(^|[^a-z0-9])" + "[^a-z0-9]+".join(map(_quoted, words)) + r"([^a-z0-9]|$)", tuple(w.lower() for w in words), 1)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


#: General rules for pages of no use as training text: drugs, gambling, adult sites, downloads.
UNWANTED = tuple(
    word_rule(BLOCK, words.split())
    for words in (
        "cheap pills", "online pharmacy", "buy viagra", "casino", "poker bonus", "free slots", "payday loans",
        "porn", "xxx", "sex videos", "escort", "adult chat", "warez", "torrent download", "replica watches",
    )
)


def host_of(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.concat(host, path)), "[^a-z0-9]+"))


def rule_index(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with the ``token`` it is filed under; a rule without tokens is filed under ``''``.

    ``urls`` has ``tokens``. Their frequencies are counted over all URLs, for the rules' tokens only.
    """
    spark = urls.sparkSession
    wanted = sorted({t for r in rules for t in r.tokens})
    rows = urls.select(F.explode(F.filter("tokens", lambda t: t.isin(wanted))).alias("token")).groupBy("token").count().collect()
    count = {r["token"]: r["count"] for r in rows}
    ordered = sorted(rules, key=lambda r: (r.weight, r.name or ""))
    filed = [(min(r.tokens, key=lambda t: (count.get(t, 0), t), default=""), i, r.name, r.verdict, r.pattern) for i, r in enumerate(ordered)]
    return spark.createDataFrame(filed, "token string, precedence int, rule string, verdict string, pattern string")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    The longest fitting site rule decides; without one, a general rule does, else ``default``. Null URLs
    and URLs without ``://`` have an empty host and path, and fit no site rule. Repeated rows stay, and
    other columns of ``pages`` are ignored. Every page is grouped by itself, so no host or URL is a hot key.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = parts.withColumn("tokens", _tokens(F.col("host"), F.col("path")))
    if not rules:
        return parts.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    # The list of rules is given by the caller and is on the driver already; its index has one row per rule.
    index = F.broadcast(rule_index(urls, rules))
    tokens = urls.withColumn("row", F.monotonically_increasing_id()).withColumn("token", F.explode(F.array_union("tokens", F.array(F.lit("")))))
    fits = F.when(F.expr("concat(host, path) rlike pattern"), F.col("precedence"))
    best = tokens.join(index, "token", "left").groupBy("row", "page_id", "host", "path").agg(F.max(fits).alias("precedence"))
    judged = best.join(index.select("precedence", "rule", "verdict"), "precedence", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))

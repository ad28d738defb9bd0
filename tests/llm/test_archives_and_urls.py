from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import url_rules
from quarry.llm.queries import SITE_RULES
from quarry.llm.warc import archive_pages, merge_runs, url_key

LONG = "<p>" + "same text " * 20
#: Invented pages; some hold lines that look like the archive's own.
PAGES = [
    (5, "http://b.example.com/x", LONG), (3, "http://a.example.com/", LONG), (9, None, LONG), (1, "http://a.example.com/", "short"), (2, "x\r\ny", "short"),
    (4, "http://a.example.com/", None), (6, "", "WARC/1.1\r\nWARC-Type: revisit\r\n\r\nbody\r\n\r\n\r\n\r\n"), (None, "http://c/", LONG), (7, "http://é.fr/ß", "日本\r\n\r\n"), (3, "http://a.example.com/", LONG),
]


def test_archived_pages_come_back(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload_digest string")
    rows = archive_pages(pages).orderBy("index_part", "index_place").collect()
    facts = lambda i, h: (str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest())
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in rows) == sorted(facts(i, h) for i, _, h in PAGES)
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(5, 3), (9, 3), (None, 3)}
    assert all(r.refers_to is None for r in rows if r.record_type == "response")
    keys = [(r.url_key, r.captured_at, r.page_id if r.page_id is not None else -1) for r in rows]
    assert keys == sorted(keys)
    assert archive_pages(pages.filter("false")).count() == 0


def test_url_keys_sort_by_domain(spark):
    urls = spark.createDataFrame([("http://www.Example.com/a?B",), ("no scheme",), (None,)], "url string")
    assert [r[0] for r in urls.select(url_key("url")).collect()] == ["com,example,www)/a?b", "no scheme", ""]


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5, 8, 13])
def test_loser_tree_merges_sorted_runs(k):
    pick = random.Random(k)
    runs = [sorted(pick.randrange(30) for _ in range(pick.randrange(12))) for _ in range(k)]
    assert list(merge_runs(runs)) == sorted(x for r in runs for x in r)


def plain_verdict(url):
    """The longest site rule that fits, by plain string tests."""
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
    fits = []
    for rule in SITE_RULES:
        site, _, start = rule.name.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(rule.name), rule.name, rule.verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_urls_are_judged_as_by_plain_string_tests(spark):
    hosts = ["example.com", "www.Example.com", "notexample.com", "a.www.example.com", "x.net", "com", "net", "net.org", "example.com:80"]
    paths = ["", "/", "/en/", "/en", "/en/1?x=/es/", "/es/2#t", "/fr/", "/EN/", "?q=/en/", "//en/", "/a/en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "://", "http://", "a://b://c.com/en/", "http://x.com/\nen"]
    pages = spark.createDataFrame([(i, u, "w") for i, u in enumerate(urls)] + [(0, urls[0], "w")], "page_id long, url string, rule string")
    found = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in url_rules.judge_urls(pages, SITE_RULES).collect())
    plain = [(i, *plain_verdict(u)) for i, u in enumerate(urls)] + [(0, *plain_verdict(urls[0]))]
    assert found == sorted((i, h, p, r or "", v) for i, h, p, r, v in plain)


def test_general_rules_and_default(spark):
    pages = spark.createDataFrame([(1, "http://cheap-pills.example.org/"), (2, "http://cheapills.org/"), (3, "http://a.com/cheap/pills")], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, SITE_RULES + url_rules.UNWANTED).collect()}
    assert found == {1: (None, "block"), 2: (None, "allow"), 3: ("com/", "allow")}
    assert url_rules.judge_urls(pages, [], "block").filter("verdict = 'block'").count() == 3
    assert url_rules.judge_urls(pages.filter("false"), SITE_RULES).count() == 0

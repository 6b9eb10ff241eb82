"""Address rules and alias groups, on made-up addresses."""

from __future__ import annotations

import re

from wearframe.llm import url_filters

PAGES = "page_id long, url string, html string, rule string"


def plain_rule(url):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in url_filters.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_equal_a_plain_version(spark):
    urls = [f"{s}{h}{p}" for s in ("http://", "HTTPS://", "x://", "", "//") for h in (
        "example.org", "a.Example.ORG", "badexample.org", "org", "x.com", "com", "É.com", "y.net:80", "")
        for p in ("", "/", "/es/1", "/en/12?q=/es/", "/en/2", "/fr/#a", "/de/x://y", "?a", "#/de/", "/de")] + [None, "", "a\nb://x.com/de/\n1"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], PAGES)
    rows = url_filters.judge_pages(pages, spark.createDataFrame([], "source string, target string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict or "allow"), urls[r.page_id]


def test_block_decisions_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<head><LINK href="{}" data-x=1 rel=canonical></head>'
    pages = spark.createDataFrame([
        (1, "http://a.net/1", canonical.format("http://b.com/de/9#x"), ""),   # to a blocked address
        (2, "http://a.net/2#frag", None, ""),                                # redirected to page 1
        (3, "http://a.net/3", "<meta http-equiv='refresh' content='0; url=/2'>", ""),
        (4, "http://c.net/", canonical.format("//d.com/de/1"), ""),          # blocked and allowed aliases
        (5, "http://d.com/fr/1", canonical.format("http://c.net"), ""),
        (6, "http://d.com/de/1", None, ""),
        (7, "http://e.net/", canonical.format("http://e.net/"), ""),         # leads to itself
        (8, "http://f.net/x/y", canonical.format("z"), ""),                  # from its own folder
        (9, "http://f.net/x/z", None, ""),
        (9, "http://f.net/x/z", None, ""),
        (10, None, canonical.format("http://b.com/de/9"), ""),
    ], PAGES)
    redirects = spark.createDataFrame([("http://A.net/2", "http://a.net/1"), ("http://f.net/x/z", "http://b.com/de/0"),
                                       (None, "http://b.com/de/0"), ("nowhere", "http://e.net/"),
                                       ("other", "http://b.com/de/0")], "source string, target string")
    rows = url_filters.judge_pages(pages, redirects).collect()
    assert len(rows) == 11
    assert {r.page_id: r.verdict for r in rows} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "block", 9: "block", 10: "allow"}


def test_no_pages(spark):
    none = spark.createDataFrame([], PAGES)
    assert url_filters.judge_pages(none, spark.createDataFrame([], "source string, target string")).count() == 0

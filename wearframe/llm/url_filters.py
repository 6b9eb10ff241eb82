"""Judge page addresses by allow and block rules, and their aliases with them.

A rule names a host and the start of a path, and holds for all subdomains; the
longest rule that fits an address decides. Addresses that lead to each other are
aliases: redirects, canonical links and refresh tags join them into groups, found
as connected components. An address without a rule is blocked when an alias is
blocked, unless an alias is explicitly allowed.

Everything runs as column expressions and joins. Only addresses with links take
part in the search for groups.

Defined results for odd input: a null address, or one without ``://``, has an
empty host and path, no rule and no aliases, and is allowed. Repeated pages are
judged one by one, with equal results. Links to addresses that are not among the
pages still join those that are. Null html has no links. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearframe.llm.components import connected_components


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


#: ``allow`` or ``block``, a host with all its subdomains, and the start of the path.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_PARTS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*(?:\"\s*([^\"]*?)\s*\"|'\s*([^']*?)\s*'|([^\s\"'>]+))"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)"


def host_of(url: Column) -> Column:
    """The host, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 2), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _same_resource(url: Column) -> Column:
    """An address without its fragment, and with its host in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(F.lower(F.regexp_extract(url, _PARTS, 1)), F.lit("://"), host_of(url),
                    F.when(rest == "", "/").otherwise(rest))


def resolved(link: Column, page: Column) -> Column:
    """A link as a whole address, as seen from the page that holds it."""
    scheme = F.regexp_extract(page, _PARTS, 1)
    site = F.concat(scheme, F.lit("://"), host_of(page))
    folder = F.regexp_extract(path_of(page), r"(?s)^(.*/)", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .when((link != "") & ~link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#)"),
                  F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def links_in_pages(pages: DataFrame) -> DataFrame:
    """(source, target) of every canonical link and refresh tag in ``html``."""
    tag = F.regexp_extract("html", _CANONICAL, 0)
    canonical = F.concat(*[F.regexp_extract(tag, _HREF, i) for i in (1, 2, 3)])
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _REFRESH_URL, 1)
    links = pages.select("url", F.explode(F.array(canonical, refresh)).alias("link")).where("link <> ''")
    return links.select(F.col("url").alias("source"), resolved(F.col("link"), F.col("url")).alias("target"))


def judge_pages(pages: DataFrame, redirects: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page (page_id, url, html).
    ``redirects`` holds further links (source, target), such as those a crawler
    followed."""
    links = links_in_pages(pages).unionByName(redirects.select("source", "target"))
    links = links.select(*[_same_resource(F.col(c)).alias(c) for c in ("source", "target")])
    aliases = connected_components(links.where("source NOT LIKE '://%' AND target NOT LIKE '://%'"))
    own = matching_rule(host_of(F.col("id")), path_of(F.col("id")), rules).getField("verdict")
    blocked = aliases.groupBy("component_id").agg(
        F.count_if(own == "block").alias("block"), F.count_if(own == "allow").alias("allow")
    ).where("block > 0 AND allow = 0").select("component_id")
    blocked = aliases.join(blocked, "component_id", "left_semi").select(F.col("id").alias("resource"), F.lit(True).alias("blocked"))

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), _same_resource(url).alias("resource"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(blocked, "resource", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))

"""Filter pages by url rules, carrying blocks over to other addresses of a page.

A block list names some of a page's addresses; redirects and canonical links lead to
the same page under others. Addresses that such links connect form one class, found
as connected components. A block of any member holds for the whole class, except
where a rule allows a url itself. Addresses that merely look alike, such as those with
and without `www.` or a trailing slash, are different pages unless a link says otherwise.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellshare.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"

_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> Rule:
        """From text such as `block example.com/en/`."""
        verdict, target = text.split()
        host, slash, path = target.partition("/")
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"unknown verdict in rule: {text}")
        return cls(verdict, host, slash + path)

    @property
    def target(self) -> str:
        return self.host + self.path


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a url; empty for null or without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `host`, `path`, `rule` (the longest rule that fits, on equal length an
    allowing one; else null) and `ruling` (its verdict). `url` may be null.

    Rules become one expression of the scan, so they suit lists up to hundreds."""
    out = urls.withColumns({"host": lower_ascii(url_part(F.col("url"), 1)), "path": url_part(F.col("url"), 2)})
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.target), r.verdict == ALLOW)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, ruling = F.when(fits, r.target).otherwise(rule), F.when(fits, r.verdict).otherwise(ruling)
    return out.withColumns({"rule": rule, "ruling": ruling})


def address(url: Column) -> Column:
    """The url as servers see it: without fragment, scheme and host in lower case, `/`
    for an empty path. Null for a url without host."""
    scheme = lower_ascii(F.regexp_extract(url, r"(?s)^(.*?://)", 1))
    host, path = lower_ascii(url_part(url, 1)), url_part(url, 2)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(scheme, host, F.when(path == "", "/").otherwise(path), query))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, its steps `.` and `..` taken."""

    def step(taken: Column, x: Column) -> Column:
        up = F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(x == ".", taken).when(x == "..", up).otherwise(F.concat(taken, F.array(x)))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links that pages declare: `url` and `target`.

    Relative targets are resolved against the page's host, or its folder if they
    don't start with a slash."""
    html = F.col("html")
    found = F.array(
        F.when(html.contains("anonical") | html.contains("ANONICAL"), F.regexp_extract(html, _CANONICAL, 1)),
        F.when(html.contains("efresh") | html.contains("EFRESH"), F.regexp_extract(html, _REFRESH, 1)),
    )
    links = pages.select("url", F.explode(F.filter(found, lambda x: x != "")).alias("target"))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    own_path = url_part(F.col("url"), 2)
    folder = F.when(own_path == "", "/").otherwise(F.regexp_extract(own_path, r"(?s)^(.*/)", 1))
    path, rest = (F.regexp_extract("target", r"(?s)^([^?#]*)(.*)$", i) for i in (1, 2))
    target = (
        F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(F.col("target").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target"))
        .when(F.col("target").startswith("#"), F.col("url"))
        .when(F.col("target").startswith("?"), F.concat(site, own_path, "target"))
        .when(F.col("target").startswith("/"), F.concat(site, _without_dots(path), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )
    return links.select("url", target.alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every page with `host`, `path`, `rule`, and `verdict`.

    pages: `page_id`, `url`; links: `url`, `target`. The verdict is the url's own
    rule if one fits. Otherwise it is `block` if a rule blocks any address of its
    class, including link targets that are no pages, else `allow`. Null or
    malformed urls belong to no class and are allowed; repeated pages stay."""
    own = with_rule(pages.select("page_id", "url"), rules).withColumn("address", address(F.col("url")))
    ends = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    classes = connected_components(ends)
    targets = with_rule(links.select(F.col("target").alias("url")), rules).withColumn("address", address(F.col("url")))
    named = (
        own.select("address", "ruling")
        .union(targets.select("address", "ruling"))
        .where((F.col("ruling") == BLOCK) & F.col("address").isNotNull())
        .select("address")
        .distinct()
    )
    reached = (
        named.join(classes, named["address"] == classes["node"])
        .select("component")
        .distinct()
        .join(classes, "component")
        .select(F.col("node").alias("address"))
    )
    blocked = named.union(reached).distinct().withColumn("blocked", F.lit(True))
    verdict = F.coalesce("ruling", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW))
    return own.join(blocked, "address", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "url")

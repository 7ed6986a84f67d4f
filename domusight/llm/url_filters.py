"""Allow and block rules for web addresses, carried along redirects.

Addresses that no rule names take the decision of their aliases: a page that redirects
to a blocked address, or names it as its canonical one, is blocked too.  Aliases are the
connected components of the redirect and canonical links.  An explicit allow wins over
a block that reaches the same component.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domusight.operators.components import connected_components
from domusight.session import materialize
from domusight.sources.tables import read_table


class Rule(NamedTuple):
    """A decision for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Corpus policy: the longest rule that fits an address decides.
RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

#: Tags that state links, with quoted values kept whole, and the attributes of a tag.
_TAG = r"""(?i)<(?:link|meta|base)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
_ATTRIBUTE = r"""[^\s"'>/=]+\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A blocking rule comes after an allowing one of the same host and path.
    """
    best = None
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        best = F.when(fits, found) if best is None else best.when(fits, found)
    return best


def canonical_url(url: Column) -> Column:
    """The address that copies of a page share: no scheme, mobile or www host, fragment or closing slash.

    The query stays, since it often names the page.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.concat(F.lit("https://"), host, F.regexp_replace(url_path(url), r"(\.html?|/)$", ""), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's first attribute ``name``, trimmed; null without one."""
    given = F.filter(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(0)), lambda a: a.rlike(rf"(?i)^{name}\s*="))
    value = F.regexp_replace(F.get(given, F.lit(0)), r"(?s)^[^=]*=\s*", "")
    return F.replace(F.trim(F.regexp_replace(value, r"""(?s)^"(.*)"$|^'(.*)'$""", "$1$2")), F.lit("&amp;"), F.lit("&"))


def resolve_url(target: Column, base: Column) -> Column:
    """``target`` as a full address, seen from the page ``base``; null if it is empty or only a fragment."""
    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.when(path.startswith("/"), "").otherwise(F.concat(F.lit("/"), F.regexp_replace(url_path(base), r"(?s)^/|[^/]*$", "")))
    # A last step to a folder ends in a slash.
    parts = F.split(F.regexp_replace(F.concat(folder, path), r"(?s)/(\.\.?)$", "/$1/"), "/")
    full = F.array_join(F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step), "/")
    rest = F.regexp_extract(target, r"(?s)[?#].*$", 0)
    return (
        F.when((target == "") | target.startswith("#"), None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(site, url_path(base), target))
        .otherwise(F.concat(site, full, rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links ``source, target`` that the pages state or that their addresses imply.

    Attributes may stand in any order and quotes; relative targets are resolved against the
    page's base address.
    """
    def stated(tag: Column) -> Column:
        after = F.regexp_replace(_attribute(tag, "content"), r"(?i)^[\s\d.]*[;,]?\s*(url\s*=\s*)?", "")
        moved = F.trim(F.regexp_replace(after, r"""(?s)^"([^"]*).*|^'([^']*).*""", "$1$2"))
        canonical = tag.rlike("(?i)^<link") & _attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
        refresh = tag.rlike("(?i)^<meta") & (F.lower(_attribute(tag, "http-equiv")) == "refresh")
        return F.when(canonical, _attribute(tag, "href")).when(refresh, moved)

    tags = F.regexp_extract_all("html", F.lit(_TAG), F.lit(0))
    bases = F.filter(F.transform(F.filter("tags", lambda t: t.rlike("(?i)^<base")), lambda t: _attribute(t, "href")), lambda h: h.isNotNull())
    found = (
        pages.where(F.col("url").contains("://")).select("url", tags.alias("tags"))
        .select("url", F.coalesce(resolve_url(F.get(bases, F.lit(0)), F.col("url")), "url").alias("base"),
                F.filter(F.transform("tags", stated), lambda t: t.isNotNull()).alias("stated"))
    )
    targets = F.concat(F.array(canonical_url(F.col("url"))), F.coalesce(F.transform("stated", lambda t: resolve_url(t, F.col("base"))), F.array()))
    links = found.select(F.col("url").alias("source"), F.explode(targets).alias("target"))
    return links.where(F.col("target").contains("://") & (F.col("source") != F.col("target")))


def filter_urls(urls: DataFrame, links: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Judge each row's ``url``: adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    An address that no rule fits is blocked if an alias is blocked and none is explicitly
    allowed.  Null addresses and those without ``://`` have no aliases and are allowed.
    """
    links = materialize(links.select("source", "target").where("source is not null and target is not null").distinct())
    number = {c: F.xxhash64(c) for c in ("source", "target")}
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    nodes = ends.select(F.xxhash64("url").alias("node"), matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("verdict"))
    groups = connected_components(nodes, links.select(number["source"].alias("a"), number["target"].alias("b")))
    reached = nodes.join(groups, "node").groupBy("component").agg(
        (F.max(F.col("verdict") == "block") & ~F.coalesce(F.max(F.col("verdict") == "allow"), F.lit(False))).alias("blocked"))
    blocked = groups.join(reached.where("blocked"), "component").select("node", "blocked")
    columns = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    judged = urls.select(*columns, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.xxhash64("url").alias("node"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("rule.verdict"), F.when(F.col("blocked"), "block"), F.lit("allow"))
    return judged.join(blocked, "node", "left").select(*columns, "host", "path", F.col("rule.rule").alias("rule"), verdict.alias("verdict"))


def url_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the addresses of all pages."""
    pages = read_table(spark, tables_dir, "pages")
    return filter_urls(pages.select("page_id", "url"), page_links(pages)).drop("url")

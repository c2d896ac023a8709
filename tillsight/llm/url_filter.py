"""Blocking and allowing web pages by address, also through their aliases.

A rule such as ``example.net/en/`` holds for its host, all subdomains, and paths
that begin with its path.  Pages that no rule names take the decision of their
aliases: addresses joined by redirects and canonical links, in any number of
steps.  An explicit allow among the aliases outweighs a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _node(url: Column) -> Column:
    """What tells addresses apart: host, path and query; null without a host.  Scheme and fragment don't matter."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), path_of(url), query))


def _longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; of equal ones, allow comes first."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1] == "allow")):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """Takes the steps ``.`` and ``..`` of a path that begins with a slash."""
    parts = F.split(path, "/")
    steps = F.slice(parts, 2, F.size(parts) - 1)
    # A step at the end names a folder, so a slash stays behind it.
    steps = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    step = lambda done, s: F.when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(s == ".", done).otherwise(F.concat(done, F.array(s)))
    return F.concat(F.lit("/"), F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/"))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Canonical links and refresh redirects in pages: columns ``source`` and ``target``.

    Targets without a host are taken from the page's own host, and from the
    folder of its path if they don't begin with a slash.  Those of schemes
    without a host, such as ``mailto:``, are left out.
    """
    low = F.lower(html)
    pages = pages.filter(low.contains("canonical") | low.contains("http-equiv"))
    target = F.explode(F.array(F.regexp_extract(html, _CANONICAL, 1), F.regexp_extract(html, _REFRESH, 1)))
    links = pages.select(F.col(url).alias("source"), target.alias("target"))
    source, target = F.col("source"), F.col("target")
    own = path_of(source)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(own, r"(?s)^/(.*/)?", 1))
    resolved = F.when(path == "", own).when(path.startswith("/"), _without_dots(path)).otherwise(_without_dots(F.concat(folder, path)))
    whole = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when((target != "") & ~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(F.lit("http://"), host_of(source), resolved))
    )
    return links.select("source", whole.alias("target")).filter("source IS NOT NULL AND target IS NOT NULL")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to pages.

    ``rules`` are (host/path, "allow" or "block"), some hundreds at most.
    ``links`` (source, target) joins addresses; their schemes and fragments don't
    matter.  Pages that neither a rule nor an alias decides are allowed, as are
    those without a host, which have no aliases.  New columns replace columns of
    the same names.
    """

    def judged(df: DataFrame, column: str) -> DataFrame:
        df = df.withColumn("host", host_of(F.col(column))).withColumn("path", path_of(F.col(column)))
        return df.withColumn("__fit", _longest_rule(F.col("host"), F.col("path"), rules)).withColumn("__node", _node(F.col(column)))

    ends = judged(links.select(F.explode(F.array("source", "target")).alias("end")), "end").select("__node", "__fit.verdict").distinct()
    aliases = components(links.select(_node(F.col("source")).alias("a"), _node(F.col("target")).alias("b"))).withColumnRenamed("node", "__node")
    decided = aliases.join(ends, "__node").groupBy("component").agg(F.min("verdict").alias("__alias"))
    aliases = aliases.join(decided.filter("__alias IS NOT NULL"), "component").select("__node", "__alias")
    out = judged(pages.drop("host", "path", "rule", "verdict"), url).join(aliases, "__node", "left")
    verdict = F.coalesce("__fit.verdict", "__alias", F.lit("allow"))
    return out.withColumns({"rule": F.col("__fit.rule"), "verdict": verdict}).drop("__fit", "__node", "__alias")

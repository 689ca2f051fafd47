"""URL filters: host and path rules, carried over to the other addresses of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzone.llm.common import stored
from tripzone.llm.components import connected_components

Rule = tuple[str, str, str]      # verdict, host, path
RULES: list[Rule] = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_LINK = r"(?i)<link\s[^>]*?rel=[\"']?canonical[\"']?[^>]*>"
_REFRESH = r"(?i)<meta\s[^>]*?http-equiv=[\"']?refresh[\"']?[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits the host or a parent domain and starts the path, as ``verdict, rule``."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0], r[1]))
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return F.coalesce(*[
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"))) for v, h, p in ordered], none)


def _address(host: Column, path: Column) -> Column:
    return F.md5(F.concat(host, F.lit(" "), path))


def _canonical(host: Column, path: Column) -> Column:
    """The address that a site's mobile, ``www`` and ``.html`` forms redirect to."""
    return _address(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/|/index\.html?|\.html?)$", ""))


def alias_edges(pages: DataFrame, address_forms: bool = False) -> DataFrame:
    """Edges ``a, b`` between addresses (host and path) that lead to one page.

    They come from canonical links and refresh redirects in the page.  With
    ``address_forms``, a site's ``www``, mobile and ``.html`` forms of one address
    are taken to redirect to each other, too.
    """
    at = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                      F.regexp_extract(F.regexp_extract("html", _LINK, 0), r"(?i)href=[\"']?([^\"'\s>]+)", 1).alias("link"),
                      F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?i)url=[\"']?([^\"'\s>]+)", 1).alias("moved"))
    at = at.where("host <> ''")
    here = _address(F.col("host"), F.col("path"))

    def target(link: Column) -> Column:
        return (F.when(link.contains("://"), _address(host_of(link), path_of(link)))
                .when(link.startswith("//"), _address(host_of(F.concat(F.lit(":"), link)), path_of(F.concat(F.lit(":"), link))))
                .when(link.startswith("/"), _address(F.col("host"), F.regexp_extract(link, r"^[^?#]*", 0)))
                .when(link.rlike("^[^?#:]+"), _address(F.col("host"), F.concat(folder, F.regexp_extract(link, r"^(?:\./)?([^?#]*)", 1)))))

    folder = F.coalesce(F.nullif(F.regexp_extract("path", "^.*/", 0), F.lit("")), F.lit("/"))
    forms = [_canonical(F.col("host"), F.col("path"))] if address_forms else []
    ends = F.array(*forms, target(F.col("link")), target(F.col("moved")))
    return at.select(here.alias("a"), F.explode(ends).alias("b")).where("b is not null and a <> b").distinct()


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, address_forms: bool = False) -> DataFrame:
    """``page_id, host, path, rule, verdict, inherited`` of every page.

    The longest rule that fits a page decides.  A page without a rule takes the
    verdict of its aliases, the addresses connected to it by redirects and
    canonical links: it is blocked if one of them is blocked and none is
    explicitly allowed, and allowed otherwise.  A null url, or one without
    ``://``, has an empty host and path, no aliases, and is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("own", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("address", F.when(F.col("host") != "", _address(F.col("host"), F.col("path")))))
    # Only the components that hold a blocked address can change a verdict.
    members = stored(connected_components(alias_edges(pages, address_forms)), "url-aliases")
    known = judged.where("own is not null").select("address", F.col("own.verdict").alias("v")).distinct()
    blocked = (members.join(known, F.col("node") == F.col("address")).groupBy("root")
               .agg(F.max(F.col("v") == "allow").alias("allowed")).where("not allowed"))
    aliases = members.join(blocked, "root", "left_semi").select("node")
    return (judged.join(aliases.withColumn("inherits", F.lit(True)), F.col("address") == F.col("node"), "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", F.when(F.col("inherits"), "block"), F.lit("allow")).alias("verdict"),
                    (F.col("own").isNull() & F.coalesce("inherits", F.lit(False))).alias("inherited")))

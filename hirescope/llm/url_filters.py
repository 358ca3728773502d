"""URL filters whose block decisions reach all aliases of an address.

Rules name a host, with its subdomains, and a path prefix; the longest rule
that fits an address decides.  Addresses without a rule are judged by their
aliases: redirects, canonical links and spellings that differ only in scheme,
mobile or www prefix, fragment or tracking parameters connect addresses, and
components of that graph share decisions.  A component is blocked if a rule
blocks one of its addresses and no rule allows another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope import workspace
from hirescope.llm import rows
from hirescope.operators.graph import connected_components

# Host, path prefix and verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Comments and scripts are consumed whole, so that tags in them do not count.
DECLARED = (r"(?is)<!--.*?-->|<script\b.*?</script>|"
            r"<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)|"
            r"<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)|"
            r"<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)")


def host(url: str | Column) -> Column:
    """The lower-case host: what follows the first ``://`` up to a slash, question mark or hash."""
    found = F.regexp_extract(rows.filled(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str | Column) -> Column:
    return F.regexp_extract(rows.filled(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def spelling(url: str | Column) -> Column:
    """The address without scheme, www or mobile prefix, fragment, tracking parameters and last slash."""
    query = F.regexp_extract(rows.filled(url), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(r"^(utm_\w+|ref|gclid|fbclid)(=|$)"))
    return F.concat(F.lit("//"), F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def without_dots(path: Column) -> Column:
    """A path that starts with a slash, its segments "." and ".." applied."""
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"), lambda done, x: (
        F.when(x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(x == ".", done).otherwise(F.concat(done, F.array(x)))))
    return F.concat(F.lit("/"), F.array_join(walked, "/"))


def resolved(base: Column, target: Column) -> Column:
    """The absolute address of a link ``target`` on a page at ``base``."""
    site = F.regexp_extract(base, r"(?s)^([^:/?#]*://[^/?#]*)", 1)
    of_target, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.regexp_replace(path(base), r"[^/]*$", "")
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, "^([^:]*:)", 1), target))
            .when(F.startswith(target, F.lit("/")), F.concat(site, without_dots(of_target), rest))
            .when(F.startswith(target, F.lit("?")), F.concat(site, path(base), target))
            .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_extract(base, r"(?s)^([^#]*)", 1), target))
            .otherwise(F.concat(site, without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), of_target)), rest)))


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """url, alias: redirect and canonical-link targets that the pages declare, as absolute addresses.

    Relative targets start from the page's address, or from its base tag.
    """
    canonical, refresh, base = (F.filter(F.regexp_extract_all(rows.filled(html_col), F.lit(DECLARED), F.lit(i)), lambda x: x != "")
                                for i in (1, 2, 3))
    return (pages.select(F.col(url_col).alias("url"), F.get(base, F.lit(0)).alias("base"),
                         F.explode(F.concat(canonical, refresh)).alias("target"))
            .withColumn("base", F.when(F.col("base").isNull(), F.col("url")).otherwise(resolved(F.col("url"), F.col("base"))))
            .select("url", resolved(F.col("base"), F.col("target")).alias("alias"))
            .filter(F.col("url").rlike("^[^:/?#]*://") & F.col("alias").rlike("^[^:/?#]+://")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """url, rule and verdict of the longest of ``rules`` (host, prefix, verdict) that fits each url.

    Every host is looked up under each of its parent domains, so rules of any
    number are found with an equi-join on distinct hosts.
    """
    parts = urls.select("url", host("url").alias("of"), path("url").alias("path"))
    labels = F.split("of", r"\.")
    parents = (parts.select("of").distinct().select("of", labels.alias("labels"))
               .select("of", F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(
                   F.slice("labels", i, F.size("labels")), "."))).alias("host")))
    fitting = parents.join(rules, "host").select(
        "of", F.concat("host", "prefix").alias("rule"), "prefix", "verdict")
    return (parts.join(fitting, "of").filter(F.startswith("path", "prefix"))
            .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def judge(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """url, rule and verdict (allow or block) for each distinct ``url`` of ``urls``.

    ``links`` (url, alias) connect addresses in either direction; their
    addresses take part with their own rules even if ``urls`` lacks them.  A
    NULL url is not returned, repeated ones once.  Addresses without a rule
    and without a blocked alias are allowed.
    """
    own = urls.select("url").filter("url IS NOT NULL").distinct()
    known = own.unionByName(links.select(F.explode(F.array("url", "alias")).alias("url"))).distinct()
    matched = workspace.checkpoint(known.join(match_rules(known, rules), "url", "left"))
    spelled = matched.select("url", spelling("url").alias("alias")).filter(host("url") != "")
    components = connected_components(links.select("url", "alias").unionByName(spelled), "url", "alias")
    placed = matched.join(components.withColumnRenamed("node", "url"), "url", "left").withColumn(
        "component", F.coalesce("component", "url"))
    blocked = (placed.groupBy("component").agg(F.bool_or(F.col("verdict") == "block").alias("block"),
                                               F.bool_or(F.col("verdict") == "allow").alias("allow"))
               .filter(F.col("block") & ~F.coalesce("allow", F.lit(False))).select("component", "block"))
    return placed.join(blocked, "component", "left").join(own, "url", "left_semi").select(
        "url", "rule", F.coalesce("verdict", F.when(F.col("block"), "block"), F.lit("allow")).alias("verdict"))


def verdict_report(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page; pages without a url are allowed."""
    table = pages.sparkSession.createDataFrame(rules, "host string, prefix string, verdict string")
    judged = judge(pages, declared_links(pages), table).withColumnRenamed("url", "_url")
    return pages.select("page_id", "url").join(judged, F.col("url") == F.col("_url"), "left").select(
        "page_id", host("url").alias("host"), path("url").alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))

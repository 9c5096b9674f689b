"""URL block and allow rules that follow redirects and canonical links.

A rule names a host and the start of a path.  It fits that host and its
subdomains, and the longest fitting rule decides.  URLs that no rule fits get
the decision of their aliases: redirects and canonical links connect addresses,
connected addresses are one page under several names, and a block on one name
holds for all of them unless another name is explicitly allowed.

Everything is DataFrame code.  Rules are matched by joining on the host's
suffixes, so long rule lists work as short ones do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapwright.operators.graph import component_stars
from mapwright.session import stage

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Query parameters that say how a reader came to a page, not which page it is.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def split_url(url):
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def plain_address(url):
    """The address a URL stands for: no scheme, fragment or tracking parameters."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^#]*)", 1)
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    tail = F.regexp_replace(F.regexp_replace(rest, r"^[^/?]*", ""), TRACKING, "")
    address = F.concat(host, F.regexp_replace(tail, r"/?[?&]*$", ""))
    return F.when(host != "", address)


def absolute_url(target, base):
    """``target`` as a link on the page ``base`` means it.

    Takes whole URLs, ``//host/path``, ``/path``, ``?query`` and ``path`` with leading
    ``./`` or ``../`` parts.  Other schemes (``mailto:``), empty targets and relative
    ones on a page without a host give NULL.
    """
    root = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]+", 0)
    path = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]+([^?#]*)", 1)
    folder = F.regexp_replace(path, r"[^/]*$", "")
    up = F.length(F.regexp_extract(target, r"^(?:\./)*((?:\.\./)*)", 1)) / 3
    parts = F.filter(F.split(folder, "/"), lambda part: part != "")
    kept = F.slice(parts, 1, F.greatest(F.size(parts) - up.cast("int"), F.lit(0)))
    rest = F.regexp_replace(target, r"^(?:\.{1,2}/)+", "")
    relative = F.concat(root, F.lit("/"), F.array_join(F.transform(kept, lambda part: F.concat(part, F.lit("/"))), ""), rest)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when((target == "") | (root == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(root, r"^[^:]+:", 0), target))
            .when(target.startswith("/"), F.concat(root, target))
            .when(target.startswith("?"), F.concat(root, path, target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"^[^#]*", 0), target))
            .otherwise(relative))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Addresses that name the same page: ``src``, ``dst``.

    Edges come from canonical links and refresh redirects in the page's HTML.
    Relative targets are read from the page's own URL.  Pages without a URL give
    no edge.
    """
    found = F.array(*[F.regexp_extract(F.coalesce(html, F.lit("")), p, 1)
                      for p in (CANONICAL, REFRESH)])
    return (pages.select(F.col(url).alias("src"), F.explode(found).alias("dst"))
            .select("src", absolute_url(F.col("dst"), F.col("src")).alias("dst"))
            .where("src IS NOT NULL AND dst IS NOT NULL"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule per ``url``: url, rule, verdict."""
    host, path = split_url(F.col("url"))
    labels = F.split("host", r"\.")
    suffixes = urls.select("url", host.alias("host"), path.alias("path")).select(
        "url", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
            F.slice(labels, i, F.size(labels)), "."))).alias("host"))
    rules = rules.select("host", F.col("path").alias("start"), "verdict")
    text = F.concat("host", "start")
    return (suffixes.join(rules, "host").where(F.col("path").startswith(F.col("start")))
            .groupBy("url").agg(F.max(F.struct(F.length(text).alias("n"), (F.col("verdict") == "allow"),
                                               text.alias("rule"), "verdict")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None,
                url: str = "url") -> DataFrame:
    """Judge every URL of ``pages``; keeps its columns and adds five.

    ``rules`` has host, path and verdict (``allow`` or ``block``); ``links`` has
    further pairs of URLs (``src``, ``dst``) that name the same page, such as a
    crawler's redirect log.  URLs that differ only in scheme, fragment, a final
    slash or tracking parameters are aliases too.

    Adds ``host``, ``path``, ``rule`` (the rule that decided, NULL if none fits),
    ``alias_of`` (the smallest address of its aliases) and ``verdict``.  Of two
    equally long rules an allow wins.  A URL without a rule is blocked if an alias
    is blocked by a rule and none is allowed by one; aliases count even if they are
    only named in ``links`` and no page of their own.  A NULL or malformed URL has
    an empty host and path, no aliases, and is allowed.  Repeated rows get the same
    verdict.  Existing columns with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "alias_of", "verdict")
    spark = pages.sparkSession
    urls = pages.select(F.col(url).alias("url"))
    if links is not None:
        links = stage(spark, links.select("src", "dst"), "url-links")
        urls = urls.union(links.select("src")).union(links.select("dst"))
    urls = urls.where(F.col("url").isNotNull()).distinct()
    ruled = stage(spark, urls.join(match_rules(urls, rules), "url", "left")
                  .withColumn("address", plain_address(F.col("url"))), "url-rules")
    if links is not None:
        edges = links.select(plain_address(F.col("src")).alias("src"), plain_address(F.col("dst")).alias("dst"))
        named = component_stars(edges)
        ruled = (ruled.join(named.withColumnRenamed("v", "address"), "address", "left")
                 .withColumn("address", F.coalesce("label", "address")).drop("label"))
    decided = ruled.where("address IS NOT NULL AND verdict IS NOT NULL").groupBy("address").agg(
        F.min("verdict").alias("inherited"))  # allow sorts before block
    judged = (ruled.join(decided, "address", "left").select(
        F.col("url").alias("__url"), "rule", F.col("address").alias("alias_of"),
        F.coalesce("verdict", "inherited").alias("verdict")))
    host, path = split_url(F.col(url))
    return (pages.withColumns({"host": host, "path": path})
            .join(judged, F.col(url) == F.col("__url"), "left").drop("__url")
            .withColumn("verdict", F.coalesce("verdict", F.lit("allow"))))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every URL of the ``pages`` table by ``RULES`` and the pages' links."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(pages.select("page_id", "url"), rules, page_links(pages)).select(
        "page_id", "host", "path", "rule", "verdict", "alias_of")

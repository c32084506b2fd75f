"""Allow and block rules for URLs.

A rule names a host and the beginning of a path and covers the host's
subdomains. Each URL is expanded into the host suffixes and path prefixes that
a rule could name. These meet the rules by a short hash prefix, which keeps
the join key small; the full digest then confirms a match, and the longest
fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that make the join key.
KEY_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to (id, url) rows.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's. The longest host and path together win, then the longer host, then
    block. Without a fitting rule the verdict is ``default``. A null URL, or
    one without ``://``, has an empty host and path. Rules with a null field
    are ignored, every input row gives one row.
    """
    first, second = urls.columns
    host, path = host_and_path(F.col(second).cast("string"))
    pages = urls.select(F.col(first), host.alias("host"), path.alias("path"))
    known = rules.select("action", "host", "path").dropna().select(
        "action", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
        _folder(F.col("path")).alias("folder")).withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), "folder"), 256))
    known = known.withColumn("key", F.left("digest", F.lit(KEY_DIGITS)))
    # Longer suffixes and deeper folders than any rule has need not be tried.
    most = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("folder", "/")))).first()
    labels, depth = most[0] or 0, most[1] or 0

    # Each host and path is judged once, however many pages share it.
    places = pages.select("host", "path").distinct().withColumn("folder", _folder(F.col("path")))
    hosts = F.expr(f"transform(sequence(1, {max(labels, 1)}), n -> substring_index(host, '.', -n))")
    folders = F.expr(f"transform(sequence(1, {max(depth, 1)}), n -> substring_index(folder, '/', n))")
    folders = F.transform(folders, lambda f: F.when(f == F.col("folder"), f).otherwise(F.concat(f, F.lit("/"))))
    tried = (places.withColumn("suffix", F.explode(F.array_distinct(hosts)))
             .withColumn("prefix", F.explode(F.array_distinct(F.array_union(folders, F.array(F.lit(""))))))
             .withColumn("full", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
             .withColumn("key", F.left("full", F.lit(KEY_DIGITS))))
    fitting = tried.drop("folder").join(known, "key").where((F.col("full") == F.col("digest")) & F.expr("startswith(path, rule_path)"))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("action") == "block")
    best = fitting.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "action"), rank).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        first, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))

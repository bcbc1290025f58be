"""Block and allow lists for web addresses, matched by hashed expressions.

A rule is a host and a path that ends in "/".  It covers the host, all its
subdomains, and every path that starts with its path.  An address is expanded
into all host-suffix and path-prefix expressions that a rule could equal, such as
`example.com/en/` for `www.example.com/en/a.html`.  Expressions meet the rules in
an equi-join on a short hash prefix; the full digest then confirms the match, and
the longest matching rule decides.

Only DataFrame functions are used, so the whole job stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8
# Most rules that are shipped whole to every task.
BROADCAST_RULES = 1_000_000

_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The text between the first :// and the next /, ? or #, with A-Z in lower case; '' without one."""
    host = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The text after the host up to ? or #; '' for an address without ://."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _expressions(host: Column, path: Column, most_labels: int, longest_path: int) -> Column:
    """Every host suffix followed by every path prefix that ends in a slash.

    Suffixes and prefixes longer than any rule's are left out, which also keeps
    the work on a very long address small.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    parts = F.split(F.substring(path, 1, longest_path), "/")
    prefixes = F.when(
        F.size(parts) > 1,
        F.transform(
            F.sequence(F.lit(1), F.size(parts) - 1),
            lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages` (page_id, url).

    `rules` has host, path and action ('allow' or 'block').  The longest
    matching rule gives the verdict; of equally long ones 'block' wins, then the
    later in text order.  `rule` is the winning host and path as one text, or
    null when no rule matches and the verdict is `default`.  A null address, or
    one without "://", has an empty host and path and matches nothing.
    Repeated page rows are judged one by one.
    """
    digest = lambda text: F.sha2(text, 256)
    rule = F.concat("host", "path")
    known = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(rule.alias("rule"))
        .agg(F.max("action").alias("action"), F.max(F.size(F.split("host", r"\."))).alias("labels"),
             F.max(F.length("path")).alias("length"))
    )
    bounds = known.agg(F.max("labels"), F.max("length"), F.count(F.lit(1))).first()
    listed = known.select("rule", "action", digest(F.col("rule")).alias("full")).withColumn(
        "short", F.substring("full", 1, PREFIX_DIGITS)
    )
    if bounds[2] <= BROADCAST_RULES:
        listed = F.broadcast(listed)
    addresses = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id",
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
    )
    expressions = _expressions(F.col("host"), F.col("path"), bounds[0] or 1, bounds[1] or 1)
    expanded = addresses.select("*", F.explode_outer(expressions).alias("expression")).select(
        "row", "page_id", "host", "path", digest(F.col("expression")).alias("own")
    )
    matches = expanded.join(
        listed, (F.substring("own", 1, PREFIX_DIGITS) == F.col("short")) & (F.col("own") == F.col("full")), "left"
    )
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "action", "rule")))
    return (
        matches.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
        .select("page_id", "host", "path", "best.rule", F.coalesce("best.action", F.lit(default)).alias("verdict"))
    )

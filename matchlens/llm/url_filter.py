"""Judge URLs by allow and block rules on hosts and paths.

A rule names a host and a path.  It fits the host and all of its subdomains when
the URL's path starts with the rule's path.  Every URL is expanded into the
host-suffix and path-prefix expressions a rule could have, the expressions meet
the rules on the first bytes of their SHA-256 digests, and a match counts only
when the full digests agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
OUTPUT = ["host", "path", "rule", "verdict"]
#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _prepared(rules: DataFrame) -> DataFrame:
    host = F.translate(F.col("host"), UPPER, LOWER)
    rule = F.concat(host, F.coalesce(F.col("path"), F.lit("")))
    return (rules.where(F.col("host").isNotNull() & F.col("action").isin("allow", "block"))
            .select(rule.alias("rule"), host.alias("rule_host"), F.col("action"),
                    F.sha2(rule, 256).alias("rule_digest"))
            .withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)))


def _expressions(labels: list[int], lengths: list[int]) -> Column:
    """Host suffixes of as many labels, joined to path prefixes of as many characters, as some rule has."""
    def numbers(values):
        return F.array(*[F.lit(v) for v in values]).cast("array<int>")

    parts = F.size(F.split("host", r"\."))
    suffixes = F.transform(F.filter(numbers(labels), lambda n: n <= parts),
                           lambda n: F.array_join(F.slice(F.split("host", r"\."), parts - n + 1, n), "."))
    prefixes = F.transform(F.filter(numbers(lengths), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the fitting ``rule`` (or null) and the ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``); rules without a
    host or with another action are ignored, a null path fits any path.  The longest fitting
    rule wins; of equally long ones the one with the longer host, then ``block``.  A URL that
    no rule fits gets ``default``.  A null URL or one without ``://`` has an empty host and
    path.  Repeated rows stay, and input columns named like a result column are replaced.

    Only the distinct label counts and path lengths of the rules come to the driver.  The
    rules themselves are joined as a table, so their number is not bounded by the driver.
    """
    prepared = _prepared(rules)
    shape = prepared.agg(
        F.sort_array(F.collect_set(F.size(F.split("rule_host", r"\.")))).alias("labels"),
        F.sort_array(F.collect_set(F.length("rule") - F.length("rule_host"))).alias("lengths")).first()
    parsed = pages.select(*[pages[c] for c in pages.columns if c not in OUTPUT],
                          url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    fits = (parsed.select("host", "path").distinct()
            .select("host", "path", F.explode(_expressions(shape["labels"], shape["lengths"])).alias("expression"))
            .withColumn("digest", F.sha2("expression", 256))
            .join(prepared, F.substring("digest", 1, PREFIX_DIGITS) == F.col("rule_prefix"))
            .where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("long"), F.length("rule_host").alias("host_long"), "action",
                                "rule")).alias("best")))
    return (parsed.join(fits, ["host", "path"], "left")
            .select(*[parsed[c] for c in parsed.columns], fits["best"]["rule"].alias("rule"),
                    F.coalesce(fits["best"]["action"], F.lit(default)).alias("verdict")))

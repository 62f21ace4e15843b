"""URL rules: block or allow whole sites and parts of them, by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.support import small

#: Hexadecimal digits of a digest that the join compares; the full digest is compared afterwards.
PREFIX_DIGITS = 8


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that decides (null: none) and its ``verdict``, else ``default``.

    ``rules``: ``host``, ``path``, ``verdict``. A rule fits its host and all subdomains if the URL's
    path starts with the rule's. Of several, the longest (host and path together) wins, then the
    longer host, then ``block``. Rule hosts are compared in lower case.

    Each distinct host and path is expanded into its host suffixes, combined with its path's beginnings
    of the lengths that rules have. Their SHA-256 digests meet those of the rules by a short prefix and
    are then compared whole. Null URLs and those without ``://`` have an empty host and path, which no
    rule fits. Input columns with the names of added ones are replaced.
    """
    expression = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    rules = (
        rules.where("host <> '' and path is not null")
        .select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .withColumn("rule_digest", expression(F.col("rule_host"), F.col("rule_path")))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]
    pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.lit(lengths).cast("array<int>"), lambda n: n <= F.length("path"))
    longest = F.struct(
        F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block"
    )
    found = (
        pages.select("host", "path")
        .where("host <> ''")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(starts).alias("n"))
        .withColumn("digest", expression(F.col("suffix"), F.substring("path", F.lit(1), F.col("n"))))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
        .join(small(rules), "prefix")
        .where("digest = rule_digest")
        .groupBy(F.col("host").alias("_host"), F.col("path").alias("_path"))
        .agg(F.max_by(F.struct("rule_host", "rule_path", "rule_verdict"), longest).alias("_best"))
    )
    return (
        pages.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
        .withColumns(
            {
                "rule": F.concat("_best.rule_host", "_best.rule_path"),
                "verdict": F.coalesce("_best.rule_verdict", F.lit(default)),
            }
        )
        .drop("_host", "_path", "_best")
    )

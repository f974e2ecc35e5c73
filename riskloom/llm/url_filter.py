"""URL filter: block and allow rules on hosts and paths, looked up by hash prefix.

Each URL is expanded into expressions: every suffix of its host's labels with every
prefix of its path that ends in a slash.  A rule files under its host and the
directory part of its path.  URLs and rules meet on the first `PREFIX_DIGITS` digits of the
expressions' SHA-256, a small key that keeps a list of any length easy to join; the
full digest and the rule's whole path then confirm the match.  Of several fitting
rules the longest wins; of two equally long ones, the one that blocks.

Expansion stops at the most labels and directories that any rule has, since longer
expressions cannot match.  A URL that no rule fits gets the default verdict.  A null URL,
or one without `://`, has an empty host and path and fits no rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
DEFAULT = "allow"

#: (verdict, host, path) of the standing rules.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first `://` and the path, ASCII letters lower-cased, and the path up to `?` or `#`."""
    form = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, form, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, "(?s)^(.*/)?", 1)


def expressions(host: Column, path: Column, labels: int, directories: int) -> Column:
    """Host suffixes of at most `labels` labels, each with every path prefix of at most `directories` slashes."""
    names, parts = F.split(host, r"\."), F.split(_directory(path), "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    ends = F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(directories)))
    paths = F.transform(ends, lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, F.lit("\n"), p))))


def verdicts(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """page_id, host, path, the winning rule (host and path as one string) and verdict of every row of `pages`.

    `rules` has verdict, host and path.  Rules with a null in any of them are ignored.
    """
    filed = rules.dropna(subset=["verdict", "host", "path"]).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"), "path", F.col("verdict").alias("rule_verdict")
    )
    most = filed.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("directories")
    ).first()
    digest = F.sha2(F.concat("host", F.lit("\n"), _directory(F.col("path"))).cast("binary"), 256)
    filed = filed.select(
        F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "rule_verdict", digest.alias("rule_digest"),
        F.left(digest, F.lit(PREFIX_DIGITS)).alias("prefix"),
    )
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("row"))
    found = rows.select("*", F.explode(expressions(F.col("host"), F.col("path"), most["labels"] or 1, most["directories"] or 0)).alias("e"))
    found = found.withColumn("digest", F.sha2(F.col("e").cast("binary"), 256)).withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS)))
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    rank = F.when(fits, F.struct(F.length("rule").alias("n"), (F.col("rule_verdict") == "block").alias("blocks"), "rule", "rule_verdict"))
    best = found.join(filed, "prefix", "left").groupBy("row", "page_id", "host", "path").agg(F.max(rank).alias("best"))
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standing rules' verdict on every page of a folder of tables."""
    return verdicts(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(RULES, "verdict string, host string, path string"))

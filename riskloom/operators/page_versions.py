"""How each feed page's response changed from attempt to attempt.

Two responses have equal content when outcome, `has_more` and the event fields of all
items agree, whatever their JSON looks like.  Bodies are reduced to one digest per item
where they are read; only digests are shuffled, by page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources import feed


def page_versions(recordings: DataFrame) -> DataFrame:
    """One row per run of equal responses of a page, with what it changed against the run before.

    Of repeated rows of an attempt, the one with the lowest fetch_id counts.
    """
    none = F.array().cast("array<string>")
    digests = F.when(F.col("outcome") == feed.OK, F.coalesce(feed.item_digests(F.col("body")), none)).otherwise(none)
    responses = feed.attempt_outcomes(recordings, keep=("body",)).select(
        "feed", "page", "attempt", "fetch_id", F.struct("outcome", "has_more", digests.alias("digests")).alias("response")
    )
    attempts = responses.groupBy("feed", "page", "attempt").agg(F.min_by("response", "fetch_id").alias("response"))

    by_attempt = Window.partitionBy("feed", "page").orderBy("attempt")
    content = F.md5(F.to_json("response").cast("binary"))
    changed = ~F.col("content").eqNullSafe(F.lag("content").over(by_attempt))
    numbered = attempts.withColumn("content", content).withColumn("changed", changed.cast("int"))
    versions = numbered.withColumn("version", F.sum("changed").over(by_attempt).cast("int")).groupBy("feed", "page", "version").agg(
        F.min("attempt").alias("first_attempt"), F.max("attempt").alias("last_attempt"),
        F.any_value("content").alias("content"), F.any_value("response").alias("response"),
    )

    # Equal items of a page are told apart by a number, so set differences count each of them.
    versions = versions.withColumn("sorted", F.sort_array("response.digests")).withColumn(
        "found", F.transform("sorted", lambda d, i: F.struct(d.alias("digest"), (i - F.array_position("sorted", d)).alias("n")))
    )
    by_version = Window.partitionBy("feed", "page").orderBy("version")
    earlier = by_version.rowsBetween(Window.unboundedPreceding, -1)
    accepted = F.when(F.col("response.outcome") == feed.OK, F.col("content"))
    compared = versions.withColumns({
        "before": F.coalesce(F.lag("found").over(by_version), F.slice("found", 1, 0)),
        "next": F.lead("version").over(by_version),
        "least": F.min(accepted).over(earlier),
        "greatest": F.max(accepted).over(earlier),
    })
    other = (F.col("least") != F.col("content")) | (F.col("greatest") != F.col("content"))
    return compared.select(
        "feed", F.col("page").cast("int").alias("page"), "version",
        F.col("first_attempt").cast("int").alias("first_attempt"), F.col("last_attempt").cast("int").alias("last_attempt"),
        "response.outcome", "response.has_more", F.size("found").cast("bigint").alias("items"),
        F.size(F.array_except("found", "before")).cast("bigint").alias("items_added"),
        F.size(F.array_except("before", "found")).cast("bigint").alias("items_removed"),
        F.col("next").isNull().alias("is_final"), F.coalesce(other, F.lit(False)).alias("contradicts"),
    )

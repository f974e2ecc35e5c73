"""Companies whose names are nearly the same.

Two names within MAX_DISTANCE single-character edits become equal when at most that many characters
are deleted from each.  So names are indexed by all texts that such deletions leave, the index is
joined with itself by equality, and the true distance of every match is checked.  No two names are
compared unless they share such a text, however common their words are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.plans.storage import RunTables

MAX_DISTANCE = 2


def _shortened(name: Column) -> Column:
    """All texts left by deleting one character."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def deletions(name: Column, most: int = MAX_DISTANCE) -> Column:
    """Hashes of all texts left by deleting up to `most` characters."""
    found, last = F.array(name), F.array(name)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, _shortened)))
        found = F.concat(found, last)
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def similar_company_names(unique: DataFrame) -> DataFrame:
    """Pairs of different names at most MAX_DISTANCE edits apart, with each name's events."""
    tables = RunTables(unique.sparkSession, "company_names")
    names = tables.keep(unique.groupBy("company_name").agg(F.count(F.lit(1)).alias("events")))
    index = tables.keep(names.select("company_name", "events", F.explode(deletions(F.col("company_name"))).alias("left")))
    a, b = (index.select("left", F.col("company_name").alias(f"name_{x}"), F.col("events").alias(f"events_{x}")) for x in "ab")
    pairs = a.join(b, "left").where(F.col("name_a") < F.col("name_b")).drop("left").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name_a", "name_b").cast("int")).where(F.col("distance") <= MAX_DISTANCE)
    return near.select("name_a", "name_b", "distance", "events_a", "events_b")

"""Spells in which a company's incidents pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.timestamps import iso_to_instant
from riskloom.operators.temporal import merge_touching

GAP_HOURS = 24
MIN_EVENTS = 3
#: Gaps in a stretch of time that is searched apart; a company has at most so many spells in one.
GAPS_PER_STRETCH = 32


def incident_bursts(unique: DataFrame, gap_hours: float = GAP_HOURS, min_events: int = MIN_EVENTS) -> DataFrame:
    """Runs of a company's events, each published at most `gap_hours` after the one before, with at least `min_events`.

    Every event covers the time up to `gap_hours` after it, and a burst is what touches.
    """
    gap = int(gap_hours * 3_600_000_000)
    at = F.unix_micros(iso_to_instant("published_at"))
    moments = unique.groupBy("company_name", "published_at").agg(
        F.count(F.lit(1)).alias("n"), F.max("severity").alias("severity"), F.collect_set("category").alias("named")
    )
    spans = moments.withColumn("start", at).withColumn("end", F.col("start") + gap)
    found = merge_touching(spans, ["company_name"], max(gap, 1) * GAPS_PER_STRETCH, {
        "started_at": (F.min("published_at"), F.min("started_at")), "ended_at": (F.max("published_at"), F.max("ended_at")),
        "events": (F.sum("n"), F.sum("events")), "max_severity": (F.max("severity"), F.max("max_severity")),
        "categories": (F.array_distinct(F.flatten(F.collect_set("named"))), F.array_sort(F.array_distinct(F.flatten(F.collect_set("categories"))))),
    })
    return found.where(F.col("events") >= min_events).select("company_name", "started_at", "ended_at", "events", "max_severity", "categories")

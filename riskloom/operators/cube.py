"""Event totals and company numbers for any mix of country, category and week, from stored summaries.

A summary holds the number of events and a mergeable sketch of the company names, so totals of any
grouping come from the summaries alone.  Sketches of few names are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.timestamps import iso_to_date, week_start

DIMENSIONS = ("country", "category", "week")
#: Logarithm of a sketch's size; the usual error is about 0.6 %.
SKETCH_SIZE = 15


def summaries(unique: DataFrame) -> DataFrame:
    """One row per country, category and week."""
    week = week_start(iso_to_date("published_at")).alias("week")
    return unique.groupBy("country", "category", week).agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("company_name", SKETCH_SIZE).alias("companies"))


def totals(stored: DataFrame) -> DataFrame:
    """Totals for all eight choices of dimensions, from none to all three."""
    companies = F.hll_sketch_estimate(F.hll_union_agg("companies"))
    split = [(F.grouping(d) == 0).alias(f"by_{d}") for d in DIMENSIONS]
    found = stored.cube(*DIMENSIONS).agg(*split, F.sum("events").alias("events"), companies.alias("est_companies"))
    return found.where(F.col("events") > 0).select(*[f"by_{d}" for d in DIMENSIONS], *DIMENSIONS, "events", "est_companies")

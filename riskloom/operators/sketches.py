"""Estimates from mergeable sketches: distinct counts, quantiles, heavy hitters.

HyperLogLog++ (`approx_count_distinct`) and the Greenwald-Khanna quantile
summary (`percentile_approx`) are built per task and merged, so their memory
per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.timestamps import iso_to_date

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries: error about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_companies_per_country(valid: DataFrame) -> DataFrame:
    return valid.groupBy("country").agg(
        F.approx_count_distinct("company_name", DISTINCT_RSD).cast("bigint").alias("est_companies")
    )


def approx_event_score_quantiles(scores: DataFrame) -> DataFrame:
    q = F.percentile_approx("event_risk_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return scores.groupBy("category").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "category", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_unique_events_per_day(keyed: DataFrame) -> DataFrame:
    key = F.concat_ws("\u0000", "key_company", "key_category", "key_description")
    agg = keyed.groupBy(iso_to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("valid_events"), F.approx_count_distinct(key, DISTINCT_RSD).alias("_est")
    )
    return agg.select("day", "valid_events", F.least("_est", "valid_events").cast("bigint").alias("est_keys"))


def heavy_hitter_companies(valid: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Companies with at least `threshold` of all valid events.

    Counts are exact: a grouped count is combined map-side, so it costs no
    more than a sketch and leaves nothing to estimate.
    """
    counts = valid.groupBy("company_name").agg(F.count(F.lit(1)).alias("est_events"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_events") >= F.lit(threshold) * total).select(
        "company_name", "est_events", (F.col("est_events") / total).alias("share")
    )

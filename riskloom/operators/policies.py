"""How company scores would move under other scoring policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import dedup, scoring
from riskloom.settings import LOW_CONFIDENCE


def _worst_severity(valid: DataFrame) -> DataFrame:
    """Unique events with the highest severity reported for their duplicate key."""
    first = F.min(F.struct(*dedup.VALID_COLS)).alias("first")
    found = dedup.with_keys(valid).groupBy(*dedup.KEY_COLS).agg(first, F.max("severity").alias("worst"))
    return found.select("first.*", "worst").drop("severity").withColumnRenamed("worst", "severity")


def compare_policies(valid: DataFrame, as_of) -> DataFrame:
    """One row per policy and company that it or the current rules score; a side without the company is null."""
    unique = dedup.unique_events(valid)
    events = {
        "suffix_folded": dedup.unique_events(dedup.fold_legal_suffix(valid)),
        "no_weak_reports": unique.where(F.col("confidence") >= float(LOW_CONFIDENCE)),
        "worst_severity": _worst_severity(valid),
    }

    def scored(of: DataFrame, side: str) -> DataFrame:
        found = scoring.company_scores(scoring.event_scores(of, as_of))
        return found.select("company_name", F.col("company_risk_score").alias(f"{side}_score"), F.col("risk_level").alias(f"{side}_level"))

    current, out = scored(unique, "current"), None
    for policy, of in events.items():
        both = current.join(scored(of, "policy"), "company_name", "full").select(
            F.lit(policy).alias("policy"), "company_name", "current_score", "current_level", "policy_score", "policy_level"
        )
        out = both if out is None else out.unionByName(both)
    return out

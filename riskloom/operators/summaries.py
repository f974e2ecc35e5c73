"""Company, category and country summaries over unique events, scores and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.timestamps import iso_to_date, week_start
from riskloom.settings import CATEGORIES, DEFAULT_TOP_K, HIGH_FROM, LEVELS, LOW_CONFIDENCE


def _exact_mean(c: str, scale: int = 18) -> F.Column:
    """Mean summed on decimals and divided as a double: independent of row order."""
    return F.sum(F.col(c).cast(f"decimal(38,{scale})")).cast("double") / F.count(c)


def category_mix_per_company(unique: DataFrame) -> DataFrame:
    counts = unique.groupBy("company_name").pivot("category", list(CATEGORIES)).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CATEGORIES]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in CATEGORIES), F.lit(0)).cast("bigint")
    return counts.select("company_name", *cols, total.alias("total"))


def company_weekly_event_counts(unique: DataFrame) -> DataFrame:
    week = week_start(iso_to_date("published_at"))
    return unique.groupBy("company_name", week.alias("week"), "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("severity").cast("int").alias("max_severity"),
        _exact_mean("confidence").alias("mean_confidence"),
    )


def category_risk_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("company_name").alias("companies"),
        _exact_mean("event_risk_score", 2).alias("mean_event_score"),
        F.max("event_risk_score").alias("max_event_score"),
        F.count(F.when(F.col("event_risk_score") >= float(HIGH_FROM), 1)).alias("high_events"),
    )


def country_risk_summary(profiles: DataFrame) -> DataFrame:
    low, medium, high = LEVELS
    return profiles.groupBy("country").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(F.when(F.col("risk_level") == low, 1)).alias("low"),
        F.count(F.when(F.col("risk_level") == medium, 1)).alias("medium"),
        F.count(F.when(F.col("risk_level") == high, 1)).alias("high"),
        _exact_mean("company_risk_score", 2).alias("mean_score"),
    )


def top_companies_per_country(profiles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("country").orderBy(
        F.desc("company_risk_score"), F.lower("company_name"), F.col("company_name")
    )
    return (
        profiles.where(F.col("country").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int").alias("rank"), "company_name", "company_risk_score", "risk_level")
    )


def low_confidence_share(unique: DataFrame) -> DataFrame:
    agg = unique.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("confidence") < float(LOW_CONFIDENCE), 1)).alias("low_confidence_events"),
        _exact_mean("confidence").alias("mean_confidence"),
    )
    return agg.select(
        "company_name", "events", "low_confidence_events",
        (F.col("low_confidence_events") / F.col("events")).alias("share"), "mean_confidence",
    )

"""Event scores, each company's top events, company scores and levels.

Scores are computed on decimals and rounded half up, so they do not depend on
floating-point summation order.  The per-company top five is a ranking window
filtered by rank, which Spark turns into a partial group limit before the
shuffle: a company with millions of events sends at most five rows per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.timestamps import iso_to_date
from riskloom.settings import (
    HIGH_FROM,
    LEVELS,
    MEDIUM_FROM,
    MONTH_DAYS,
    RECENT_DAYS,
    SCORE_CAP,
    SEVERITY_POINTS,
    SRC_COLS,
    TOP_EVENTS,
    WEIGHT_MONTH,
    WEIGHT_OLD,
    WEIGHT_RECENT,
)

SCORE_TYPE = "decimal(5,2)"


def as_of_column(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(str(as_of)))


def recency_weight(days_old: Column) -> Column:
    return (
        F.when(days_old <= RECENT_DAYS, F.lit(WEIGHT_RECENT))
        .when(days_old <= MONTH_DAYS, F.lit(WEIGHT_MONTH))
        .otherwise(F.lit(WEIGHT_OLD))
        .cast("decimal(2,1)")
    )


def event_score(severity: Column, confidence: Column, weight: Column) -> Column:
    """min(cap, severity * points * confidence * weight), exact, half-up to 2 places."""
    conf = confidence.cast("string").cast("decimal(20,18)")
    raw = severity.cast("decimal(2,0)") * F.lit(SEVERITY_POINTS).cast("decimal(3,0)") * weight * conf
    capped = F.least(F.lit(SCORE_CAP).cast("decimal(3,0)"), raw)
    return F.round(capped, 2).cast(SCORE_TYPE)


def event_scores(unique: DataFrame, as_of) -> DataFrame:
    d = as_of_column(as_of)
    days_old = F.datediff(d, iso_to_date("published_at"))
    weight = recency_weight(F.col("days_old"))
    return (
        unique.select(*SRC_COLS, "company_name", "category", "severity", "confidence", "published_at")
        .withColumn("days_old", days_old.cast("int"))
        .withColumn("_weight", weight)
        .withColumn("event_risk_score", event_score(F.col("severity"), F.col("confidence"), F.col("_weight")))
        .select(
            *SRC_COLS, "company_name", "category", "severity", "confidence", "published_at", "days_old",
            F.col("_weight").cast("double").alias("recency_weight"),
            F.col("event_risk_score").cast("double").alias("event_risk_score"),
        )
    )


def top_event_scores(scores: DataFrame, top: int = TOP_EVENTS) -> DataFrame:
    w = Window.partitionBy("company_name").orderBy(F.desc("event_risk_score"), *SRC_COLS)
    return (
        scores.select("company_name", "event_risk_score", *SRC_COLS)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("company_name", F.col("rank").cast("int").alias("rank"), "event_risk_score", *SRC_COLS)
    )


def risk_level(score: Column) -> Column:
    return (
        F.when(score < F.lit(MEDIUM_FROM).cast("decimal(5,2)"), F.lit(LEVELS[0]))
        .when(score < F.lit(HIGH_FROM).cast("decimal(5,2)"), F.lit(LEVELS[1]))
        .otherwise(F.lit(LEVELS[2]))
    )


def company_scores_from_top(top: DataFrame) -> DataFrame:
    mean = F.round(F.avg(F.col("event_risk_score").cast(SCORE_TYPE)), 2).cast(SCORE_TYPE)
    agg = top.groupBy("company_name").agg(mean.alias("_score"))
    return agg.select(
        "company_name",
        F.col("_score").cast("double").alias("company_risk_score"),
        risk_level(F.col("_score")).alias("risk_level"),
    )


def company_scores(scores: DataFrame, top: int = TOP_EVENTS) -> DataFrame:
    return company_scores_from_top(top_event_scores(scores, top))


def mean_score_by_level(spark: SparkSession, company: DataFrame) -> DataFrame:
    """Mean company score per level, all three levels always present."""
    level = F.upper("risk_level")
    known = company.where(level.isin(*LEVELS) & F.col("company_risk_score").isNotNull())
    agg = known.groupBy(level.alias("risk_level")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(F.col("company_risk_score").cast("decimal(20,2)")).alias("_sum"),
    )
    levels = spark.createDataFrame([(lv, i) for i, lv in enumerate(LEVELS)], "risk_level string, _ord int")
    return (
        levels.join(agg, "risk_level", "left")
        .select(
            "risk_level",
            F.coalesce(F.col("companies"), F.lit(0)).cast("bigint").alias("companies"),
            F.coalesce(F.col("_sum").cast("double") / F.col("companies"), F.lit(0.0)).alias("mean_score"),
            "_ord",
        )
        .orderBy("_ord")
        .drop("_ord")
    )

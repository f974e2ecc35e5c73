"""Per-company event counts, country, top categories and profiles.

Everything is grouped on the company name stripped of outer white space.  One
shuffle aggregates unique events per (company, category) map-side; the
remaining steps work on at most six rows per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions import text
from riskloom.settings import SRC_COLS, TOP_CATEGORIES

PROFILE_COLS = ("company_name", "company_risk_score", "risk_level", "country", "event_count", "top_categories")
CATEGORY_LIST_TYPE = "array<struct<category:string,count:bigint>>"


def category_stats(unique: DataFrame) -> DataFrame:
    """Per (stripped company, category): events, first event and first named country."""
    named = unique.select(
        text.strip("company_name").alias("company_name"),
        "category",
        F.struct(*SRC_COLS).alias("src"),
        "country",
    ).where(F.col("company_name") != "")
    return named.groupBy("company_name", "category").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("src").alias("first_src"),
        F.min(F.when(F.col("country").isNotNull(), F.struct("src", "country"))).alias("first_country"),
    )


def ranked_categories(stats: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    w = Window.partitionBy("company_name").orderBy(F.desc("count"), "first_src")
    return stats.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def company_event_counts(unique: DataFrame) -> DataFrame:
    stats = category_stats(unique)
    return stats.groupBy("company_name").agg(F.sum("count").cast("bigint").alias("event_count"))


def company_country(unique: DataFrame) -> DataFrame:
    stats = category_stats(unique)
    return stats.groupBy("company_name").agg(F.min("first_country").getField("country").alias("country"))


def company_top_categories(unique: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    return ranked_categories(category_stats(unique), top).select(
        "company_name", F.col("rank").cast("int").alias("rank"), "category", F.col("count").cast("bigint").alias("count")
    )


def company_stats(unique: DataFrame, top: int = TOP_CATEGORIES) -> DataFrame:
    """Per stripped name: event count, first named country, ranked top categories."""
    stats = category_stats(unique)
    w = Window.partitionBy("company_name").orderBy(F.desc("count"), "first_src")
    ranked = stats.withColumn("rank", F.row_number().over(w))
    top_list = F.sort_array(
        F.collect_list(F.when(F.col("rank") <= top, F.struct("rank", "category", F.col("count").cast("bigint").alias("count"))))
    )
    return ranked.groupBy("company_name").agg(
        F.sum("count").cast("bigint").alias("event_count"),
        F.min("first_country").getField("country").alias("country"),
        F.transform(top_list, lambda x: F.struct(x["category"].alias("category"), x["count"].alias("count"))).alias(
            "top_categories"
        ),
    )


def company_profiles(scores: DataFrame, unique: DataFrame, keep_scored_name: bool = False) -> DataFrame:
    """Scores joined with counts, country and top categories on the stripped name."""
    scored = scores.select(
        text.strip("company_name").alias("company_name"),
        F.col("company_name").alias("scored_name"),
        "company_risk_score",
        "risk_level",
    ).where(F.col("company_name") != "")
    stats = company_stats(unique)
    joined = scored.join(stats, "company_name", "left")
    cols = [
        "company_name",
        "company_risk_score",
        "risk_level",
        "country",
        F.coalesce(F.col("event_count"), F.lit(0).cast("bigint")).alias("event_count"),
        F.coalesce(F.col("top_categories"), F.array().cast(CATEGORY_LIST_TYPE)).alias("top_categories"),
    ]
    if keep_scored_name:
        cols.append("scored_name")
    return joined.select(*cols)

"""Looks back at past scores: answers overturned later, and whether HIGH companies did worse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.timestamps import iso_to_date, utc_date
from riskloom.operators.lookups import ROUTE_DETAIL
from riskloom.operators.temporal import as_of_join
from riskloom.plans.history import daily_scores, day_range, period_scores, pieces, scores_over_days
from riskloom.plans.storage import RunTables
from riskloom.plans.workload import Workload

BACKTEST_DAYS = ("2026-03-01", "2026-06-21")
RATING_STEP_DAYS = 7
HORIZON_DAYS = 30
SEVERE_FROM = 4
#: Days that the as-of join works on apart.
SPAN_DAYS = 14


def answers_in_force(periods: DataFrame) -> DataFrame:
    """What a lookup by name was told from which day on: (name, since, score, level), nulls once a company has gone.

    `periods` holds company scores with the periods for which they stood.  Names are in lower case; of companies
    that share one, the first by exact name answers.
    """
    answer = F.struct("start", "end", F.struct("company_name", F.col("company_risk_score").alias("score"), F.col("risk_level").alias("level")).alias("told"))
    names = periods.where(text.strip("company_name") != "").groupBy(F.lower(text.strip("company_name")).alias("name")).agg(F.collect_list(answer).alias("found"))
    parts = names.select("name", "found", F.explode(pieces(F.col("found"))["start"]).alias("day"))
    there = F.filter("found", lambda x: F.col("day").between(x["start"], x["end"]))
    told = parts.select("name", F.unix_date("day").alias("since"), F.array_min(F.transform(there, lambda x: x["told"])).alias("told"))
    return told.select("name", "since", "told.score", "told.level")


def audit_served_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past company lookups with the answer given then, from the day before's input, and the one that all input gives for that day."""
    w, tables = Workload(spark, tables_dir).keep_arrived(), RunTables(spark, "served_scores")
    asked = w.lookup_requests.where((F.col("route") == ROUTE_DETAIL) & (F.col("company_name") != ""))
    asked = tables.keep(asked.select("request_id", F.date_sub(utc_date("requested_at"), 1).alias("as_of"), F.lower("company_name").alias("name")))
    first, last = asked.agg(F.min("as_of"), F.max("as_of")).first()
    days = day_range(w, first or _dt.date(1970, 1, 1), last or _dt.date(1970, 1, 1))
    rows = asked.withColumn("day", F.unix_date("as_of"))
    for when, periods in (("served", period_scores(w, days)), ("corrected", scores_over_days(w.unique, days))):
        told = answers_in_force(periods).withColumnsRenamed({"score": f"{when}_score", "level": f"{when}_level"})
        rows = as_of_join(rows, told, ["name"], "day", "since", SPAN_DAYS)
    return rows.select("request_id", "as_of", "served_score", "served_level", "corrected_score", "corrected_level",
                       (~F.col("served_level").eqNullSafe(F.col("corrected_level"))).alias("overturned"))


def backtest_risk_levels(spark: SparkSession, tables_dir: str, first_day=BACKTEST_DAYS[0], last_day=BACKTEST_DAYS[1],
                         horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per rating day and level: how many companies had severe events in the days that followed."""
    w = Workload(spark, tables_dir).keep_arrived()
    days = day_range(w, first_day, last_day)[::RATING_STEP_DAYS]
    severe = w.unique.where(F.col("severity") >= SEVERE_FROM).groupBy("company_name", iso_to_date("published_at").alias("on")).agg(F.count(F.lit(1)).alias("n"))
    followed = F.filter(F.array(*map(F.lit, days)), lambda d: (d < F.col("on")) & (d >= F.date_sub("on", horizon_days)))
    followed = severe.select("company_name", "n", F.explode(followed).alias("day")).groupBy("day", "company_name").agg(F.sum("n").alias("n"))
    rated = daily_scores(w, days).join(followed, ["day", "company_name"], "left")
    found = rated.groupBy("day", "risk_level").agg(F.count(F.lit(1)).alias("companies"), F.count("n").alias("hit"), F.coalesce(F.sum("n"), F.lit(0)).alias("severe_events"))
    return found.select("day", "risk_level", "companies", "hit", (F.col("hit") / F.col("companies")).alias("hit_rate"), "severe_events")

"""Exports for downstream consumers: scores as CSV, profiles and their changes as JSON lines, events as a paged feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import dedup, profiles, scoring
from riskloom.operators.ranks import numbered
from riskloom.plans.history import available_events
from riskloom.plans.storage import RunTables, run_folder
from riskloom.plans.workload import Workload
from riskloom.settings import EVENT_FIELDS, SRC_COLS
from riskloom.sources.csv_folder import read_csv_folder, write_csv_folder

SCORES_SCHEMA = "company_name string, company_risk_score double, risk_level string"
PROFILES_SCHEMA = (
    "company_name string, company_risk_score double, risk_level string, country string, event_count bigint, "
    "top_categories array<struct<category:string,count:bigint>>"
)
EVENT_TYPE = (
    "event_id:string,company_name:string,category:string,severity:int,confidence:double,published_at:string,"
    "country:string,source:string,description:string"
)
PAGES_SCHEMA = f"page int, page_size int, total bigint, total_pages int, has_more boolean, results array<struct<{EVENT_TYPE}>>"
PAGE_SIZE, MAX_PAGE_SIZE = 50, 100
#: The days whose profiles `export_profile_changes` compares unless told otherwise.
CHANGE_DAYS = ("2026-07-24", "2026-07-25")


def export_scores_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=None) -> DataFrame:
    """Write company scores as a headed CSV folder, replacing earlier output; return them read back."""
    folder = output_dir or run_folder(spark, "scores_csv")
    scores = Workload(spark, tables_dir).company_scores(as_of)
    write_csv_folder(scores, folder)
    return read_csv_folder(spark, folder, SCORES_SCHEMA)


def export_profiles_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         as_of=None) -> DataFrame:
    """Write one JSON object per company profile, replacing earlier output; return them read back."""
    folder = output_dir or run_folder(spark, "profiles_json")
    prof = Workload(spark, tables_dir).profiles(as_of)
    return _json_lines(prof, folder, PROFILES_SCHEMA)


def _json_lines(df: DataFrame, folder: str, schema: str) -> DataFrame:
    """Replaces `folder` with one JSON object per row, nulls included; returns them read back."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(folder)
    return df.sparkSession.read.schema(schema).json(folder)


def publish_event_pages(spark: SparkSession, tables_dir: str, output_dir: str | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """Write the unique events, in input order, as the numbered pages of a feed; return the pages read back."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be from 1 to {MAX_PAGE_SIZE}")
    folder = output_dir or run_folder(spark, "event_pages")
    events = numbered(Workload(spark, tables_dir).unique, list(SRC_COLS), RunTables(spark, "event_pages"))
    total = events.count()
    last = max(1, -(-total // page_size))
    page = (F.floor(F.col("number") / page_size) + 1).cast("int")
    found = events.groupBy(page.alias("page")).agg(F.sort_array(F.collect_list(F.struct("number", F.struct(*EVENT_FIELDS).alias("event")))).alias("events"))
    pages = found.select("page", F.transform("events", lambda e: e.event).alias("results"))
    if not total:
        pages = spark.range(1).select(F.lit(1).alias("page"), F.array().cast(f"array<struct<{EVENT_TYPE}>>").alias("results"))
    return _json_lines(pages.select(
        "page", F.lit(page_size).alias("page_size"), F.lit(total).alias("total"), F.lit(last if total else 0).alias("total_pages"),
        (F.col("page") < last).alias("has_more"), "results",
    ), folder, PAGES_SCHEMA)


def export_profile_changes(spark: SparkSession, tables_dir: str, output_dir: str | None = None, first_day=CHANGE_DAYS[0],
                           last_day=CHANGE_DAYS[1]) -> DataFrame:
    """Write the profiles that came or went between two days, each as of its day and from the input arrived by then."""
    folder, kept = output_dir or run_folder(spark, "profile_changes"), RunTables(spark, "profile_changes")
    days = [_dt.date.fromisoformat(str(d)) for d in (first_day, last_day)]
    if days[0] >= days[1]:
        raise ValueError("the first day must be before the last")
    events = available_events(Workload(spark, tables_dir), days)

    def profiles_of(day: _dt.date) -> DataFrame:
        there = F.exists("stays", lambda stay: F.lit(day).between(stay["start"], stay["end"]))
        unique = kept.keep(dedup.unique_events(events.where(there)))
        return kept.keep(profiles.company_profiles(scoring.company_scores(scoring.event_scores(unique, day)), unique))

    old, new = map(profiles_of, days)
    changes = [a.exceptAll(b).select(F.lit(name).alias("change"), "*") for name, a, b in (("added", new, old), ("removed", old, new))]
    return _json_lines(changes[0].unionByName(changes[1]), folder, f"change string, {PROFILES_SCHEMA}")

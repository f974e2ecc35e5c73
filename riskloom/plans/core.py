"""Core jobs: sources, normalizers, validation, dedup, scores, profiles, lookups.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame; optional keyword arguments set the job's parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import dedup, lookups, policies, profiles, scoring, validation
from riskloom.plans.refresh import write_table
from riskloom.plans.storage import RunTables, run_folder
from riskloom.plans.workload import Workload
from riskloom.settings import DEFAULT_LIMIT


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines and accepted feed items as raw text events."""
    return Workload(spark, tables_dir).raw


def scan_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed page: attempts, final status, outcome, has_more, items, kept."""
    return Workload(spark, tables_dir).scanned_pages.drop("fetch_id", "fetched_at")


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events per source and in total."""
    raw = Workload(spark, tables_dir).raw
    return raw.agg(
        F.count(F.when(F.col("src_kind") == "csv", 1)).alias("csv_records"),
        F.count(F.when(F.col("src_kind") == "feed", 1)).alias("api_records"),
        F.count(F.lit(1)).alias("combined_records"),
    )


def _written(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Writes a table to `output_dir`, replacing an earlier one, or to a new folder; returns it read back."""
    return write_table(df, output_dir or run_folder(df.sparkSession, name))


def _field(spark, tables_dir, raw_field, normalized, raw_name, out_name) -> DataFrame:
    norm = Workload(spark, tables_dir).normalized
    return validation.field_view(norm, raw_field, normalized, raw_name, out_name)


def normalize_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _field(spark, tables_dir, "company_name", "n_company", "raw_company", "company_name")


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _field(spark, tables_dir, "category", "n_category", "raw_category", "category")


def normalize_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _field(spark, tables_dir, "country", "n_country", "raw_country", "country")


def normalize_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _field(spark, tables_dir, "severity", "n_severity", "raw_severity", "severity")


def normalize_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _field(spark, tables_dir, "confidence", "n_confidence", "raw_confidence", "confidence")


def normalize_published_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _field(spark, tables_dir, "published_at", "n_published_at", "raw_published_at", "published_at")


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).valid


def rejected_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the quarantine table: every raw event that fails validation, with the first reason."""
    return _written(Workload(spark, tables_dir).rejected, "rejected_events", output_dir)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.duplicate_keys(Workload(spark, tables_dir).valid)


def unique_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the first valid event, in input order, of every duplicate key."""
    return _written(Workload(spark, tables_dir).unique, "unique_events", output_dir)


def duplicate_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every later copy of an event with its key and survivor.  Valid events are worked out once."""
    return _written(Workload(spark, tables_dir).keep("valid").duplicates, "duplicate_events", output_dir)


def unique_events_suffix_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate after removing a trailing Ltd / Pvt Ltd from company names."""
    return dedup.unique_events(dedup.fold_legal_suffix(Workload(spark, tables_dir).valid))


def event_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Workload(spark, tables_dir).event_scores(as_of)


def top_event_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Workload(spark, tables_dir).top_event_scores(as_of)


def company_scores(spark: SparkSession, tables_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Write each company's score and level."""
    return _written(Workload(spark, tables_dir).company_scores(as_of), "company_scores", output_dir)


def mean_score_by_level(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return scoring.mean_score_by_level(spark, Workload(spark, tables_dir).company_scores(as_of))


def company_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.company_event_counts(Workload(spark, tables_dir).unique)


def company_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.company_country(Workload(spark, tables_dir).unique)


def company_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.company_top_categories(Workload(spark, tables_dir).unique)


def company_profiles(spark: SparkSession, tables_dir: str, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Write one profile per scored company."""
    return _written(Workload(spark, tables_dir).profiles(as_of), "company_profiles", output_dir)


def compare_scoring_policies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Company scores beside those under each policy that treats suffixes, weak or repeated reports otherwise."""
    w = Workload(spark, tables_dir).keep("valid")
    return policies.compare_policies(w.valid, w.resolve_as_of(as_of))


def search_companies(spark: SparkSession, tables_dir: str, as_of=None, risk_level=None, country=None,
                     minimum_score=None, n: int = DEFAULT_LIMIT) -> DataFrame:
    prof = Workload(spark, tables_dir).profiles(as_of)
    return lookups.search_companies(prof, risk_level, country, minimum_score, n)


def company_detail(spark: SparkSession, tables_dir: str, as_of=None, name: str | None = None) -> DataFrame:
    """One profile by case-insensitive name; without a name, the riskiest company's."""
    w = Workload(spark, tables_dir)
    prof = w.profiles(as_of, keep_scored_name=True)
    if name is None:
        top = prof.orderBy(*lookups.company_order()).select("company_name").first()
        name = top["company_name"] if top is not None else ""
    return lookups.company_detail(prof, name)


def search_events(spark: SparkSession, tables_dir: str, country=None, category=None,
                  n: int = DEFAULT_LIMIT) -> DataFrame:
    return lookups.search_events(Workload(spark, tables_dir).unique, country, category, n)


def _answers(w: Workload, as_of) -> DataFrame:
    """Answers to the whole request log, from profiles and unique events written once."""
    as_of = w.keep("valid").resolve_as_of(as_of)
    w.keep("unique")
    prof = RunTables(w.spark, "lookup_profiles").keep(w.profiles(as_of, keep_scored_name=True))
    return lookups.answer_requests(w.lookup_requests, prof, w.unique)


def answer_lookup_requests(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _answers(Workload(spark, tables_dir), as_of)


def lookup_traffic_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    w = Workload(spark, tables_dir)
    return lookups.traffic_summary(w.lookup_requests, _answers(w, as_of))

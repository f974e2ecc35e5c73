"""Report jobs: audits, summaries and sketch-based estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import audits, bursts, company_names, cube, page_versions, sketches, summaries
from riskloom.plans.refresh import write_table
from riskloom.plans.storage import run_folder
from riskloom.plans.workload import Workload
from riskloom.settings import DEFAULT_TOP_K
from riskloom.sources import feed, tables


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir).keep("normalized")
    return audits.reject_reason_counts(w.normalized, w.rejected)


def quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    # CSV events come before all feed items, so the feed decides nothing here.
    w = Workload(spark, tables_dir, feed_pages=w.feed_pages.where("false")).keep("normalized")
    return audits.quality_by_file(w.csv_rows, w.rejected, w.duplicates, w.unique)


def cross_source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir).keep("valid")
    return audits.cross_source_duplicates(w.duplicates, w.unique)


def event_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.event_id_reuse(Workload(spark, tables_dir).keyed)


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.company_name_variants(Workload(spark, tables_dir).normalized)


def source_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir).keep("normalized")
    return audits.source_reliability(w.normalized, w.rejected, w.duplicates, w.unique, w.valid)


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return audits.arrival_lag_stats(w.valid, w.csv_rows, w.scanned_pages)


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return audits.feed_health(w.feed_pages, w.scanned_pages)


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return audits.feed_schema_drift(feed.kept_bodies(w.feed_pages, w.scanned_pages))


def feed_page_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_versions.page_versions(tables.read_table(spark, tables_dir, tables.FEED_RECORDINGS))


def category_mix_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_mix_per_company(Workload(spark, tables_dir).unique)


def company_weekly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.company_weekly_event_counts(Workload(spark, tables_dir).unique)


def category_risk_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return summaries.category_risk_summary(Workload(spark, tables_dir).event_scores(as_of))


def country_risk_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return summaries.country_risk_summary(Workload(spark, tables_dir).profiles(as_of))


def top_companies_per_country(spark: SparkSession, tables_dir: str, as_of=None, k: int = DEFAULT_TOP_K) -> DataFrame:
    return summaries.top_companies_per_country(Workload(spark, tables_dir).profiles(as_of), k)


def low_confidence_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.low_confidence_share(Workload(spark, tables_dir).unique)


def approx_companies_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_companies_per_country(Workload(spark, tables_dir).valid)


def approx_event_score_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return sketches.approx_event_score_quantiles(Workload(spark, tables_dir).event_scores(as_of))


def approx_unique_events_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_unique_events_per_day(Workload(spark, tables_dir).keyed)


def heavy_hitter_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_companies(Workload(spark, tables_dir).valid)


def incident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.operators.clusters import incident_clusters as clusters

    return clusters(Workload(spark, tables_dir).keyed)


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.operators.similarity import near_duplicate_descriptions as near

    return near(Workload(spark, tables_dir).unique)


def category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    from riskloom.operators import dedup
    from riskloom.operators.classify import category_from_description as classify

    w = Workload(spark, tables_dir).keep("normalized")
    return classify(dedup.with_keys(w.unique), w.rejected)


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_names.similar_company_names(Workload(spark, tables_dir).unique)


def incident_bursts(spark: SparkSession, tables_dir: str, gap_hours: float = bursts.GAP_HOURS, min_events: int = bursts.MIN_EVENTS) -> DataFrame:
    return bursts.incident_bursts(Workload(spark, tables_dir).unique, gap_hours, min_events)


def risk_cube(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write summaries per country, category and week; return all totals drawn from them."""
    stored = write_table(cube.summaries(Workload(spark, tables_dir).unique), output_dir or run_folder(spark, "risk_cube"))
    return cube.totals(stored)

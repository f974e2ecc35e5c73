"""Access to the input tables of a workload folder (one Parquet per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_ROWS = "risk_csv_rows"
FEED_PAGES = "feed_pages"
FEED_RECORDINGS = "feed_recordings"
LOOKUP_REQUESTS = "lookup_requests"
CATEGORY_ALIASES = "category_aliases"
COUNTRY_ALIASES = "country_aliases"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

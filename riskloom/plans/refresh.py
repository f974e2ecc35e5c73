"""Full refresh: ingest, validate, deduplicate, score, profile and write.

The validated events are written once and read back, so the scan, the JSON
parsing and the normalization run a single time however many outputs derive
from them, and a lost executor never forces a recomputation from the sources.
Each output folder is replaced as a whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import dedup, profiles, scoring, validation
from riskloom.plans.storage import run_folder
from riskloom.plans.workload import Workload

OUTPUTS = ("valid_events", "rejected_events", "unique_events", "duplicate_events", "company_scores",
           "company_profiles")


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def refresh(workload: Workload, output_dir: str, as_of=None) -> dict[str, DataFrame]:
    """Write every output of a full refresh under `output_dir`; return them read back."""
    as_of = workload.resolve_as_of(as_of) if as_of is not None else _dt.datetime.now(_dt.timezone.utc).date()
    out = output_dir.rstrip("/")
    norm = write_table(workload.normalized, f"{out}/_normalized")
    valid = write_table(validation.valid_from_normalized(norm), f"{out}/valid_events")
    rejected = write_table(validation.rejected_from_normalized(norm), f"{out}/rejected_events")
    unique = write_table(dedup.unique_events(valid), f"{out}/unique_events")
    duplicates = write_table(dedup.duplicate_events(valid), f"{out}/duplicate_events")
    scores = write_table(scoring.company_scores(scoring.event_scores(unique, as_of)), f"{out}/company_scores")
    prof = write_table(profiles.company_profiles(scores, unique), f"{out}/company_profiles")
    return dict(valid_events=valid, rejected_events=rejected, unique_events=unique, duplicate_events=duplicates,
                company_scores=scores, company_profiles=prof)


def run_summary(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    """One row: status and the five run counts, read from the written tables."""
    def n(name: str):
        return outputs[name].agg(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        F.lit("completed").alias("status"),
        (n("valid_events") + n("rejected_events")).cast("bigint").alias("received_records"),
        n("valid_events").cast("bigint").alias("valid_records"),
        n("rejected_events").cast("bigint").alias("rejected_records"),
        n("duplicate_events").cast("bigint").alias("duplicate_records"),
        n("company_scores").cast("bigint").alias("companies_processed"),
    )


def ingest_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None, as_of=None) -> DataFrame:
    """Run a full refresh and return its summary row.

    Outputs go to `output_dir`, or to a new folder under the shared checkpoint
    folder; the as-of date defaults to today in UTC.
    """
    folder = output_dir or run_folder(spark, "refresh")
    outputs = refresh(Workload(spark, tables_dir), folder, as_of)
    return run_summary(spark, outputs)

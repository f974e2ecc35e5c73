"""Corrections to the outputs of a full refresh, without running it again.

A correction reads the tables of one output folder and writes corrected ones to another.
The first folder stays as it is, so a stopped run is simply repeated, and readers change
over when all tables are there.  Only duplicate keys and companies that the correction
touches are worked out anew; all other rows are carried over.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.timestamps import utc_date
from riskloom.operators import dedup, profiles, scoring, validation
from riskloom.plans.refresh import OUTPUTS, write_table
from riskloom.plans.storage import RunTables
from riskloom.settings import CSV_KIND, SRC_COLS

KEYS, SRC = list(dedup.KEY_COLS), list(SRC_COLS)


def _read(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in OUTPUTS}


def _filter(df: DataFrame, others: DataFrame, on: list[str], how: str) -> DataFrame:
    return df.join(others, on, how).select(*df.columns)


def _write_corrected(old: dict[str, DataFrame], folder: str, valid: DataFrame, rejected: DataFrame, changed: DataFrame,
                     as_of, tables: RunTables) -> dict[str, DataFrame]:
    """Writes all outputs, given the valid and rejected events of now and the valid events that came or went."""
    out = folder.rstrip("/")
    new = {"valid_events": write_table(valid, f"{out}/valid_events"), "rejected_events": write_table(rejected, f"{out}/rejected_events")}

    keys = tables.keep(dedup.with_keys(changed).select(*KEYS).distinct())
    touched = tables.keep(_filter(dedup.with_keys(new["valid_events"]), keys, KEYS, "left_semi").select(*dedup.VALID_COLS))
    firsts = tables.keep(dedup.unique_events(touched))
    stored = dedup.with_keys(old["unique_events"])
    unique = _filter(stored, keys, KEYS, "left_anti").select(*dedup.VALID_COLS).unionByName(firsts)
    new["unique_events"] = unique = write_table(unique, f"{out}/unique_events")
    others = _filter(old["duplicate_events"], keys, KEYS, "left_anti")
    new["duplicate_events"] = write_table(others.unionByName(dedup.duplicate_events(touched)), f"{out}/duplicate_events")

    name = text.strip("company_name").alias("company")
    companies = tables.keep(_filter(stored, keys, KEYS, "left_semi").select(name).union(firsts.select(name)).distinct())

    def of_companies(df: DataFrame, how: str) -> DataFrame:
        return _filter(df.withColumn("company", text.strip("company_name")), companies, ["company"], how).drop("company")

    events = tables.keep(of_companies(unique, "left_semi"))
    scores = tables.keep(scoring.company_scores(scoring.event_scores(events, as_of)))
    for table, rows in (("company_scores", scores), ("company_profiles", profiles.company_profiles(scores, events))):
        new[table] = write_table(of_companies(old[table], "left_anti").unionByName(rows), f"{out}/{table}")
    return new


def reprocess_quarantine(spark: SparkSession, outputs: str, corrected: str, category_aliases: DataFrame,
                         country_aliases: DataFrame, as_of) -> DataFrame:
    """Validates rejected events again, after new category spellings were accepted.

    Rescued events enter every table in `corrected`.  Returns, for each event that was rejected, its
    place in the input, old reason, outcome (unique, duplicate or rejected) and new reason.
    """
    old, tables = _read(spark, outputs), RunTables(spark, "reprocess_quarantine")
    quarantine = old["rejected_events"].withColumnRenamed("reason", "old_reason")
    again = tables.keep(validation.normalize(quarantine, category_aliases, country_aliases))
    rescued = validation.valid_from_normalized(again)
    new = _write_corrected(old, corrected, old["valid_events"].unionByName(rescued), validation.rejected_from_normalized(again),
                           rescued, as_of, tables)
    placed = again.join(new["unique_events"].select(*SRC, F.lit("unique").alias("place")), SRC, "left")
    outcome = F.when(F.col("reason").isNotNull(), "rejected").otherwise(F.coalesce("place", F.lit("duplicate")))
    return placed.select(*SRC, "old_reason", outcome.alias("outcome"), F.col("reason").alias("new_reason"))


def withdraw_landing_day(spark: SparkSession, outputs: str, corrected: str, csv_rows: DataFrame, as_of,
                         day: _dt.date | None = None) -> DataFrame:
    """Takes the CSV lines that landed on one UTC day (by default the first) out of every table.

    A line that also landed on another day stays.  Duplicates whose survivor goes move up.  Returns the
    place in the input of each event that moved, where it was and where it is now.
    """
    old, tables = _read(spark, outputs), RunTables(spark, "withdraw_landing_day")
    landed = utc_date("landed_at")
    day = day or csv_rows.agg(F.min(landed)).first()[0]
    lines = csv_rows.groupBy("file_name", "line_no").agg(F.bool_and(landed == F.lit(day)).alias("gone")).where("gone")
    gone = tables.keep(lines.select(
        F.lit(CSV_KIND).alias("src_kind"), F.col("file_name").alias("src_origin"),
        F.col("line_no").cast("bigint").alias("src_page"), F.lit(0).cast("bigint").alias("src_pos"),
    ))
    valid, rejected = old["valid_events"], old["rejected_events"]
    new = _write_corrected(old, corrected, _filter(valid, gone, SRC, "left_anti"), _filter(rejected, gone, SRC, "left_anti"),
                           _filter(valid, gone, SRC, "left_semi"), as_of, tables)
    withdrawn = [
        _filter(old[f"{was}_events"].select(*SRC), gone, SRC, "left_semi").select(*SRC, F.lit(was).alias("was"), F.lit("withdrawn").alias("now"))
        for was in ("unique", "duplicate", "rejected")
    ]
    moved = _filter(new["unique_events"].select(*SRC), old["unique_events"].select(*SRC), SRC, "left_anti")
    moved = moved.select(*SRC, F.lit("duplicate").alias("was"), F.lit("unique").alias("now"))
    return withdrawn[0].unionByName(withdrawn[1]).unionByName(withdrawn[2]).unionByName(moved)

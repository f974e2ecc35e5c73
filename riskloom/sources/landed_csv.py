"""Landed CSV lines as raw events.

A file that was loaded twice shows every line twice; copies share
(file_name, line_no) and are identical, so one of each is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.settings import CSV_KIND, EVENT_FIELDS


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).  Aggregates map-side before shuffling."""
    return rows.dropDuplicates(["file_name", "line_no"])


def csv_events(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw CSV events with their input-order columns; fields stay raw text."""
    lines = distinct_lines(rows)
    return lines.select(
        F.lit(CSV_KIND).alias("src_kind"),
        F.col("file_name").alias("src_origin"),
        F.col("line_no").cast("bigint").alias("src_page"),
        F.lit(0).cast("bigint").alias("src_pos"),
        *[F.col(f).cast("string").alias(f) for f in EVENT_FIELDS],
        *keep,
    )

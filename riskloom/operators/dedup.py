"""Duplicate keys and first-in-input-order deduplication.

The duplicate key is (company, category, description), each stripped and
lower-cased; ids, dates, severity and country play no part.  The survivor of a
key is its event first in input order.  It is found with a `min` over a struct
that starts with the src_ columns, which Spark pre-aggregates map-side, so a
key that holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.plans.storage import RunTables
from riskloom.settings import SRC_COLS

KEY_COLS = ("key_company", "key_category", "key_description")
VALID_COLS = (
    *SRC_COLS,
    "event_id",
    "company_name",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
)
FIRST_COLS = tuple(f"first_{c}" for c in SRC_COLS)

# One or more trailing `Ltd` / `Ltd.`, each optionally after `Pvt` / `Pvt.`, with
# the white space or comma before them, in any letter case.
LEGAL_SUFFIX = rf"(?i)((,{text.WS}*|{text.WS}+)(pvt\.?{text.WS}+)?ltd\.?)+$"


def with_keys(valid: DataFrame) -> DataFrame:
    return valid.withColumns(
        {
            "key_company": text.fold("company_name"),
            "key_category": text.fold("category"),
            "key_description": text.fold(F.coalesce(F.col("description"), F.lit(""))),
        }
    )


def duplicate_keys(valid: DataFrame) -> DataFrame:
    return with_keys(valid).select(*SRC_COLS, *KEY_COLS)


def survivors(keyed: DataFrame, cols: tuple[str, ...] = VALID_COLS) -> DataFrame:
    """Per key, the row first in input order, with the key columns."""
    first = F.min(F.struct(*cols)).alias("first")
    return keyed.groupBy(*KEY_COLS).agg(first).select(*KEY_COLS, *[F.col(f"first.{c}").alias(c) for c in cols])


def unique_events(valid: DataFrame) -> DataFrame:
    return survivors(with_keys(valid)).select(*VALID_COLS)


def duplicate_events(valid: DataFrame) -> DataFrame:
    """Every later occurrence of a key, with the key and its survivor's src_ columns.

    Survivors of repeated keys are written first: Spark then knows their size and can
    split a key that holds a large share of all events over several tasks.
    """
    keyed = with_keys(valid)
    firsts = keyed.groupBy(*KEY_COLS).agg(F.min(F.struct(*SRC_COLS)).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.where("n > 1").select(*KEY_COLS, *[F.col(f"first.{c}").alias(f"first_{c}") for c in SRC_COLS])
    joined = keyed.join(RunTables(valid.sparkSession, "duplicate_events").keep(firsts), list(KEY_COLS))
    same = F.struct(*SRC_COLS) == F.struct(*FIRST_COLS)
    return joined.where(~same).select(*VALID_COLS, *KEY_COLS, *FIRST_COLS)


def fold_legal_suffix(valid: DataFrame) -> DataFrame:
    """Company names with a trailing Ltd / Pvt Ltd suffix removed."""
    return valid.withColumn("company_name", F.regexp_replace("company_name", LEGAL_SUFFIX, ""))

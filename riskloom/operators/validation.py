"""Normalization and validation of raw events.

Every raw field arrives as text.  Each normalizer is a column expression; the
alias lookups are joins against the small alias tables.  A row is valid when
its company name is not empty and category, severity, confidence and
publication time all parse; the first failing check names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import numbers, text, timestamps
from riskloom.settings import (
    EVENT_FIELDS,
    REASON_CATEGORY,
    REASON_COMPANY,
    REASON_CONFIDENCE,
    REASON_DATE,
    REASON_SEVERITY,
    SRC_COLS,
)

NORMALIZED = ("n_company", "n_category", "n_severity", "n_confidence", "n_published_at", "n_country")


def company_name(c: Column | str) -> Column:
    """Null to empty, strip, collapse white space, drop trailing commas, title."""
    s = text.collapse_spaces(text.strip(F.coalesce(text.col(c), F.lit(""))))
    return text.title_case(F.regexp_replace(s, ",+$", ""))


def _lookup(df: DataFrame, raw: str, aliases: DataFrame, alias_value: str, out: str) -> DataFrame:
    table = aliases.select(F.col("alias").alias(f"_{out}_alias"), F.col(alias_value).alias(f"_{out}_value"))
    keyed = df.withColumn(f"_{out}_key", text.fold(raw))
    joined = keyed.join(table, keyed[f"_{out}_key"] == table[f"_{out}_alias"], "left")
    return joined.withColumnRenamed(f"_{out}_value", out).drop(f"_{out}_alias")


def normalize(raw: DataFrame, category_aliases: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Raw events plus their normalized fields (n_*) and the reject reason.

    The normalized fields are worked out as columns, where Spark evaluates what they
    share once, and then pass through a generator.  That keeps later filters on the
    reason from being pushed below the normalization, which would evaluate every
    parser twice per row.
    """
    df = _lookup(raw, "category", category_aliases, "category", "n_category")
    df = _lookup(df, "country", country_aliases, "country", "n_country_alias")
    df = timestamps.with_iso_published_at(df, "published_at", "_n_published_at")
    country_key = F.col("_n_country_alias_key")
    fields = {
        "n_company": company_name("company_name"),
        "n_category": F.col("n_category"),
        "n_severity": numbers.severity("severity"),
        "n_confidence": numbers.confidence("confidence"),
        "n_published_at": F.col("_n_published_at"),
        "n_country": F.when(country_key != "", F.coalesce(F.col("n_country_alias"), text.title_case(country_key))),
    }
    df = df.select(*raw.columns, *[value.alias(name) for name, value in fields.items()])
    df = df.select(*raw.columns, F.inline(F.array(F.struct(*fields))))
    reason = (
        F.when(F.col("n_company") == "", F.lit(REASON_COMPANY))
        .when(F.col("n_category").isNull(), F.lit(REASON_CATEGORY))
        .when(F.col("n_severity").isNull(), F.lit(REASON_SEVERITY))
        .when(F.col("n_confidence").isNull(), F.lit(REASON_CONFIDENCE))
        .when(F.col("n_published_at").isNull(), F.lit(REASON_DATE))
    )
    return df.withColumn("reason", reason)


def valid_from_normalized(norm: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return norm.where(F.col("reason").isNull()).select(
        *SRC_COLS,
        "event_id",
        F.col("n_company").alias("company_name"),
        F.col("n_category").alias("category"),
        F.col("n_severity").alias("severity"),
        F.col("n_confidence").alias("confidence"),
        F.col("n_published_at").alias("published_at"),
        F.col("n_country").alias("country"),
        "source",
        "description",
        *keep,
    )


def rejected_from_normalized(norm: DataFrame) -> DataFrame:
    return norm.where(F.col("reason").isNotNull()).select(*SRC_COLS, *EVENT_FIELDS, "reason")


def field_view(norm: DataFrame, raw_field: str, normalized: str, raw_name: str, out_name: str) -> DataFrame:
    """The src_ columns, one raw field and its normalized form."""
    return norm.select(*SRC_COLS, F.col(raw_field).alias(raw_name), F.col(normalized).alias(out_name))

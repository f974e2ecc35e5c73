"""Data-quality audits: rejects, files, duplicates, ids, spellings, feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.functions.quantiles import exact_percentiles
from riskloom.functions.timestamps import iso_to_instant
from riskloom.plans.storage import RunTables
from riskloom.settings import EVENT_FIELDS, LATE_HOURS, SRC_COLS
from riskloom.sources.feed import item_fields


def reject_reason_counts(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    totals = raw.groupBy("src_kind").agg(F.count(F.lit(1)).alias("_total"))
    counts = rejected.groupBy("src_kind", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(totals, "src_kind").select(
        "src_kind", "reason", "rejected", (F.col("rejected") / F.col("_total")).alias("share")
    )


def quality_by_file(csv_rows: DataFrame, rejected: DataFrame, duplicates: DataFrame, unique: DataFrame) -> DataFrame:
    """Per landed file: lines, repeated rows, rejects, duplicates and kept events."""
    files = csv_rows.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("line_no").alias("lines"),
    )

    def per_file(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("src_kind") == "csv")
            .groupBy(F.col("src_origin").alias("file_name"))
            .agg(F.count(F.lit(1)).alias(name))
        )
    out = files
    for df, name in ((rejected, "rejected"), (duplicates, "duplicates"), (unique, "unique_kept")):
        out = out.join(per_file(df, name), "file_name", "left")
    return out.select(
        "file_name", "landed_at", F.col("lines").cast("bigint").alias("lines"),
        (F.col("_rows") - F.col("lines")).cast("bigint").alias("repeated_rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rejected", "duplicates", "unique_kept")],
    )


def cross_source_duplicates(duplicates: DataFrame, unique: DataFrame) -> DataFrame:
    """Duplicates by survivor source and copy source, split by reused event id."""
    first_ids = unique.select(
        *[F.col(c).alias(f"first_{c}") for c in SRC_COLS], text.strip("event_id").alias("_first_id")
    )
    joined = duplicates.join(first_ids, [f"first_{c}" for c in SRC_COLS], "left")
    own = text.strip("event_id")
    same = (own != "") & (own == F.col("_first_id"))
    return joined.groupBy("first_src_kind", "src_kind").agg(
        F.count(F.lit(1)).alias("duplicates"),
        F.count(F.when(same, 1)).alias("same_event_id"),
        F.count(F.when(~F.coalesce(same, F.lit(False)), 1)).alias("new_event_id"),
    )


def event_id_reuse(keyed: DataFrame) -> DataFrame:
    ids = keyed.withColumn("_id", text.strip("event_id")).where(F.col("_id").isNotNull() & (F.col("_id") != ""))
    return (
        ids.groupBy(F.col("_id").alias("event_id"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("key_company", "key_category", "key_description").alias("distinct_keys"),
            F.count_distinct("company_name").alias("companies"),
            F.count_distinct("src_kind").alias("sources"),
        )
        .where(F.col("events") >= 2)
    )


def company_name_variants(normalized: DataFrame) -> DataFrame:
    names = normalized.where("reason IS NULL").select(F.col("n_company").alias("company_name"), F.col("company_name").alias("raw_company"))
    per_variant = names.groupBy("company_name", "raw_company").agg(F.count(F.lit(1)).alias("n"))
    # Most events first, then the smallest text; null spellings sort last.
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("raw_company").isNull().alias("isnull"), "raw_company", "n"))
    return per_variant.groupBy("company_name").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        best.alias("b"),
    ).select("company_name", "events", "variants", F.col("b.raw_company").alias("top_variant"),
             F.col("b.n").cast("bigint").alias("top_variant_events"))


def source_reliability(raw: DataFrame, rejected: DataFrame, duplicates: DataFrame, unique: DataFrame,
                       valid: DataFrame) -> DataFrame:
    outlet = text.blank_to_null("source")

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(outlet.alias("outlet")).agg(F.count(F.lit(1)).alias(name))
    conf = valid.groupBy(outlet.alias("outlet")).agg(
        F.sum(F.col("confidence").cast("decimal(38,18)")).alias("_csum"), F.count("confidence").alias("_cn")
    )
    out = counts(raw, "raw_events")
    for df, name in ((rejected, "rejected"), (duplicates, "duplicates"), (unique, "unique_count")):
        out = _null_safe_join(out, counts(df, name), "outlet")
    out = _null_safe_join(out, conf, "outlet")
    return out.select(
        "outlet", F.col("raw_events").cast("bigint").alias("raw_events"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rejected", "duplicates", "unique_count")],
        (F.col("_csum").cast("double") / F.col("_cn")).alias("mean_confidence"),
    )


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"]), "left").drop("_rk")


def arrival_lag_stats(valid: DataFrame, csv_rows: DataFrame, scanned_pages: DataFrame) -> DataFrame:
    """Hours from publication to arrival per source, with exact percentiles."""
    landed = csv_rows.groupBy(F.col("file_name").alias("src_origin")).agg(F.min("landed_at").alias("_arrival"))
    fetched = scanned_pages.select(
        F.col("feed").alias("src_origin"), F.col("page").cast("bigint").alias("src_page"),
        F.col("fetched_at").alias("_arrival_feed"),
    )
    ev = valid.select("src_kind", "src_origin", "src_page", "published_at")
    ev = ev.join(landed, "src_origin", "left").join(fetched, ["src_origin", "src_page"], "left")
    arrival = F.when(F.col("src_kind") == "csv", F.col("_arrival")).otherwise(F.col("_arrival_feed"))
    lag = (F.unix_micros(arrival) - F.unix_micros(iso_to_instant("published_at"))) / F.lit(3_600_000_000.0)
    # Written once: counts and percentiles read them several times.
    lags = RunTables(valid.sparkSession, "arrival_lags").keep(ev.select("src_kind", lag.alias("lag")))
    stats = lags.groupBy("src_kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.count(F.when(F.col("lag") > LATE_HOURS, 1)).alias("late_events"),
    )
    pct = exact_percentiles(lags, "src_kind", "lag", {"p50_lag": 0.5, "p95_lag": 0.95})
    return stats.join(pct, "src_kind", "left").select(
        "src_kind", "events", "min_lag", "p50_lag", "p95_lag", "max_lag", "late_events"
    )


def feed_health(feed_pages: DataFrame, scanned: DataFrame) -> DataFrame:
    attempts = feed_pages.groupBy("feed").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), 1)).alias("failed_attempts"),
    )
    pages = scanned.groupBy("feed").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("retried_pages"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_pages"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("items"))), F.lit(0)).cast("bigint").alias("kept_items"),
        F.max(F.when(F.col("kept"), F.col("page"))).alias("last_kept_page"),
        F.count(F.when(~F.col("kept"), 1)).alias("lost_pages"),
    )
    # The first present page after the last kept one (or the first page when none was kept).
    nxt = scanned.join(pages.select("feed", "last_kept_page"), "feed").where(
        F.col("page") > F.coalesce(F.col("last_kept_page"), F.lit(0))
    ).groupBy("feed").agg(F.min(F.struct("page", "outcome")).getField("outcome").alias("stop_outcome"))
    return pages.join(attempts, "feed").join(nxt, "feed", "left").select(
        "feed", F.col("pages").cast("bigint").alias("pages"), F.col("attempts").cast("bigint").alias("attempts"),
        F.col("failed_attempts").cast("bigint").alias("failed_attempts"),
        F.col("retried_pages").cast("bigint").alias("retried_pages"),
        F.col("kept_pages").cast("bigint").alias("kept_pages"), "kept_items",
        F.col("last_kept_page").cast("int").alias("last_kept_page"),
        F.col("lost_pages").cast("bigint").alias("lost_pages"), (F.col("lost_pages") > 0).alias("cut_off"),
        "stop_outcome",
    )


def feed_schema_drift(kept_bodies: DataFrame) -> DataFrame:
    """Per feed and field: items with an unexpected field or without an expected one."""
    keys = kept_bodies.select("feed", F.explode(item_fields(F.col("body"))).alias("keys"))
    expected = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    extra = keys.select("feed", F.explode(F.array_except("keys", expected)).alias("field"), F.lit("extra").alias("kind"))
    missing = keys.select("feed", F.explode(F.array_except(expected, "keys")).alias("field"), F.lit("missing").alias("kind"))
    return extra.unionByName(missing).groupBy("feed", "field", "kind").agg(F.count(F.lit(1)).alias("items"))

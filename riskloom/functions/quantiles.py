"""Exact discrete percentiles without gathering a group into one task.

p_q of N values is the smallest value v with at least q*N values <= v, i.e.
the value at rank ceil(q*N) in ascending order.  Values are first counted per
coarse bin (a partial aggregate), cumulative bin counts locate the bin that
holds each wanted rank, and only the values of those bins are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_percentiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                      bin_width: float = 1.0) -> DataFrame:
    """One row per group with one column per named quantile."""
    vals = df.select(group, value).where(F.col(value).isNotNull())
    binned = vals.withColumn("_bin", F.floor(F.col(value) / F.lit(bin_width)))
    counts = binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    cum_w = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_upto", F.sum("_n").over(cum_w))
    totals = counts.groupBy(group).agg(F.sum("_n").alias("_total"))
    targets = None
    for name, q in quantiles.items():
        t = totals.select(group, F.lit(name).alias("_q"),
                          F.greatest(F.lit(1), F.ceil(F.col("_total") * F.lit(q))).cast("long").alias("_rank"))
        targets = t if targets is None else targets.unionByName(t)
    # The bin holding each target rank, and the rank offset inside that bin.
    located = targets.join(cum, group).where(
        (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_n") < F.col("_rank"))
    ).select(group, "_q", "_bin", (F.col("_rank") - (F.col("_upto") - F.col("_n"))).alias("_inner"))
    in_bins = binned.join(located, [group, "_bin"])
    w = Window.partitionBy(group, "_q").orderBy(value)
    picked = in_bins.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == F.col("_inner"))
    return picked.groupBy(group).pivot("_q", list(quantiles)).agg(F.first(value))



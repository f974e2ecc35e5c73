"""Row numbers over a whole table without a one-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.plans.storage import RunTables


def numbered(rows: DataFrame, order: list[str], tables: RunTables, name: str = "number") -> DataFrame:
    """Adds each row's place in `order`, from 0.

    The rows are sorted into ranges and written; a row's place is its place in its range after the
    rows of all ranges before it.  Only the ranges' row counts meet in one task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = tables.keep(placed.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    ranges = placed.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = tables.keep(ranges.select("_part", (before - F.col("_first")).alias("_shift")))
    return placed.join(shifts, "_part").withColumn(name, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")

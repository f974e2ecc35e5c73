"""Headed CSV folders: read landed files as raw events, write results.

Reading parses each file whole (`multiLine`), so quoted fields may hold
commas, doubled quotes and line breaks, and the line number of a row is its
position in its own file however files are grouped into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.settings import EVENT_FIELDS

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _absolute_path(spark: SparkSession, folder: str) -> str:
    """The folder's path from the root of its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()


def read_event_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every CSV file under `folder`, in file order.

    Columns: file_name (path relative to the folder), line_no (1-based within
    its file) and the nine event fields as untrimmed text, empty as ''.
    """
    root = folder.rstrip("/")
    schema = ", ".join(f"{f} string" for f in EVENT_FIELDS)
    df = (
        spark.read.options(**_READ_OPTIONS)
        .option("recursiveFileLookup", "true")
        .schema(schema)
        .csv(root)
    )
    # The row id is taken on the scan itself: it increases through each file.
    scanned = df.select("*", F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_seq"))
    w = Window.partitionBy("_path").orderBy("_seq")
    # Spark gives the path as a URI: percent-escapes are undone, a plus sign stands for itself.
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    inside = _absolute_path(spark, root) + "/"
    return scanned.select(
        F.substring(path, F.instr(path, inside) + len(inside), F.length(path)).alias("file_name"),
        F.row_number().over(w).cast("bigint").alias("line_no"),
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in EVENT_FIELDS],
    )


def write_csv_folder(df: DataFrame, folder: str) -> None:
    """Replace `folder` with a headed UTF-8 CSV of `df`; parents are created."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(folder)


def read_csv_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(folder)

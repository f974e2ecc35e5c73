"""Where jobs keep what they write between steps.

Jobs that materialize intermediate tables or keep state write under the
shared folder the cluster names in `spark.checkpoint.dir`, so every executor
sees the same files and a lost executor costs nothing.  Each run takes a new
subfolder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder; a local session without one gets a temporary folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/riskloom/{job}/{uuid.uuid4().hex}"


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that the running job wrote."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class RunTables:
    """Tables that one run writes to the shared folder and reads back.

    A kept table cuts the lineage, has a known size (so Spark broadcasts it only
    when it is small) and lets adaptive execution split a hot key in later joins.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self._n = spark, run_folder(spark, job), 0
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        self._n += 1
        path = f"{self.folder}/{self._n}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that this run wrote and no longer reads."""
        delete_folder(self.spark, self._paths.pop(id(kept)))

    def drop_all(self) -> None:
        """Delete everything this run kept; nothing reads it any more."""
        delete_folder(self.spark, self.folder)
        self._paths.clear()

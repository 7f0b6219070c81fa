"""Session-level helpers: the shared working folder and unused column names."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Folder every executor can read and write, taken from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured.  In local mode, where every task runs on this
    machine, a private temporary folder is created and registered once when none is set.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="qualis-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the shared folder for one run's intermediate or demo output."""
    return os.path.join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder so later actions start from it.

    A reliable checkpoint survives the loss of executors, unlike cached blocks.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


class StoredTable:
    """A table of one job, written as Parquet to a new path in the shared folder.

    Unlike a checkpoint it is read by column, and it can be removed when the job ends.  Columns are
    stored by position, so names that differ in case only do not clash.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self.spark, self.names, self.path = df.sparkSession, df.columns, scratch_path(df.sparkSession, purpose)
        stored = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
        self.schema = stored.schema
        stored.write.option("compression", "zstd").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).toDF(*self.names)

    def remove(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(columns, stem: str) -> str:
    """A column name not present in ``columns``, built from ``stem``."""
    taken = {c.lower() for c in columns}
    name, i = f"__{stem}", 0
    while name.lower() in taken:
        i += 1
        name = f"__{stem}_{i}"
    return name

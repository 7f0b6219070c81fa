"""Streaming reads of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: its Parquet files as they land.

    ``<name>.parquet`` may be a folder of part files (each new file is new data) or single
    files named ``<name>*.parquet`` landing side by side.  The schema is taken from the files
    already present, as a file stream needs one up front.  Without ``files_per_batch`` a batch takes
    all files that have landed.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if _is_dir(spark, path):
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
    else:
        path = folder
        pattern = f"{name}*.parquet"
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)

"""Reading named tables and entity files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SUPPORTED_FORMATS = ("csv", "json", "parquet", "orc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def file_format(path: str | None) -> str | None:
    """Lower-cased text after the last dot of ``path``; None when blank or without a dot."""
    if path is None or path.strip() == "" or "." not in path:
        return None
    return path.rsplit(".", 1)[1].lower()


def read_entity_file(spark: SparkSession, path: str, fmt: str | None = None,
                     delimiter: str | None = None, schema=None, **options) -> DataFrame:
    """Read one entity's file; the format defaults to its lower-cased extension.

    Text formats are read with a header line and inferred types unless a schema is given; a
    configured delimiter is applied to CSV.  Unsupported formats raise ``ValueError`` and read
    errors propagate.
    """
    fmt = fmt or file_format(path)
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported file format {fmt!r} for {path}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if delimiter:
            reader = reader.option("sep", delimiter)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt in ("csv", "json"):
        reader = reader.option("inferSchema", "true")
    return reader.options(**options).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system of that path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))

"""Whole rows that repeat, found without shuffling those that do not.

A first pass groups a hash of every row.  Only rows whose hash repeats are then shuffled and compared
in full, so rows that merely share a hash are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.functions.text import col
from qualis.operators.joins import frequent_keys
from qualis.session import StoredTable, unused_name

# Up to so many repeated hashes, 8 bytes each, are sent to all executors.
MOST_HASHES = 1 << 22


def row_hash(df: DataFrame) -> Column:
    """A hash that equal rows share; NULLs, NaNs and the two zeros compare as grouping compares them."""
    return F.xxhash64(*[col(name) for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind])


def repeated_hashes(df: DataFrame) -> StoredTable:
    """The hashes (``hash``) that several rows of ``df`` have."""
    return StoredTable(df.select(row_hash(df).alias("hash")).groupBy("hash").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "row-hashes")


def counted_rows(df: DataFrame, hashes: StoredTable, n: str, repeated_only: bool = False) -> DataFrame:
    """Each distinct row of ``df`` with its number of copies ``n``; with ``repeated_only`` those of several.

    Where more than ``MOST_HASHES`` hashes repeat, all rows are shuffled and grouped instead.
    """
    columns = [col(name) for name in df.columns]
    grouped = lambda rows: rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(n))
    found = hashes.read()
    if found.count() > MOST_HASHES:
        return grouped(df).where(F.col(n) > 1) if repeated_only else grouped(df)
    mark = unused_name(df.columns, "hash")
    candidates = F.broadcast(found.withColumnRenamed("hash", mark))
    several = grouped(df.join(candidates, row_hash(df) == F.col(mark), "left_semi"))
    if repeated_only:
        return several.where(F.col(n) > 1)
    once = df.join(candidates, row_hash(df) == F.col(mark), "left_anti").select(*columns, F.lit(1).cast("long").alias(n))
    return once.union(several)


def grouped_by_hash(df: DataFrame, mark: str, n: str) -> DataFrame:
    """The rows of ``df`` with their hash ``mark`` and copies ``n``, to be shuffled by that hash.

    Rows with very many copies are counted beforehand, so no task receives them all; others may still
    stand in several rows of one copy each.
    """
    hashed = df.withColumn(mark, row_hash(df))
    often = F.broadcast(frequent_keys(hashed, mark).select("__frequent"))
    same, columns = F.col(mark) == F.col("__frequent"), [*[col(name) for name in df.columns], F.col(mark)]
    return hashed.join(often, same, "left_anti").select(*columns, F.lit(1).cast("long").alias(n)).union(
        hashed.join(often, same, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias(n)))

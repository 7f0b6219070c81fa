"""Running totals over long histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], period: str, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to and including each row.

    ``period`` names a column that ascends with the order, such as the day.  Sums are taken within
    the periods and then over them, so no task holds all rows of a group.
    """
    groups = [*keys, period]
    within = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*groups).agg(F.sum(value).alias("__sum")).select(
        *[F.col(k).alias(f"__of_{k}") for k in groups],
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in groups])
    return rows.withColumn(name, F.sum(value).over(within)).join(before, same).withColumn(
        name, F.col(name) + F.col("__before")).drop(*before.columns)

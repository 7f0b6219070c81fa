"""Keeping one copy of each row of a stream, however late or out of order a copy arrives.

What was seen is the sink itself: a micro-batch is compared with the rows already stored for the days
that it holds, so no row is lost to a watermark, nothing grows in memory, and a restart remembers all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.text import col
from qualis.sources.sinks import overwrite_own_partitions
from qualis.sources.tables import path_exists

DAY, BATCH = "__day", "__batch"


def start_dedup(stream: DataFrame, path: str, checkpoint: str, day: Column | None = None,
                trigger: dict | None = None):
    """Store each distinct row once; ``day`` (by default that of ``loaded_at``) must be equal in
    equal rows.

    A batch has partitions of its own, which a replay of that batch replaces.
    """
    day = F.to_date("loaded_at") if day is None else day
    columns, schema = stream.columns, stream.schema

    def store(batch: DataFrame, number: int) -> None:
        fresh = batch.distinct().withColumns(
            {DAY: F.coalesce(day.cast("string"), F.lit("none")), BATCH: F.lit(number)})
        if path_exists(batch.sparkSession, path):
            days = [r[0] for r in fresh.select(DAY).distinct().collect()]
            seen = _stored(batch.sparkSession, path, schema).where(
                F.col(DAY).isin(days) & (F.col(BATCH) < number)).select(
                *[col(c).alias(f"__seen{i}") for i, c in enumerate(columns)],
                F.xxhash64(*map(col, columns)).alias("__hash"))
            # The hash gives the join a key without NULLs; the columns decide.
            same = reduce(lambda a, b: a & b, [col(c).eqNullSafe(F.col(f"__seen{i}"))
                                               for i, c in enumerate(columns)])
            fresh = fresh.join(seen, (F.xxhash64(*map(col, columns)) == F.col("__hash")) & same, "left_anti")
        overwrite_own_partitions(fresh, path, [DAY, BATCH])

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField(DAY, T.StringType()),
                           T.StructField(BATCH, T.LongType())])
    return spark.read.schema(stored).parquet(path)


def distinct_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows stored by ``start_dedup``; none before its first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _stored(spark, path, schema).drop(DAY, BATCH)

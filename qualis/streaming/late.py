"""Event-time windows on ship date with late rows diverted instead of silently dropped.

Spark's watermark drops late rows inside stateful operators without telling anyone.  Here a
row's watermark is the largest event time among rows loaded before it (in earlier batches, as
committed by them, or in earlier load hours of its own batch) minus the allowed delay.  The
within-batch part is a running maximum over one small aggregate per load hour, so no task sees
more than its share of rows.  Rows behind their watermark are diverted to a late sink; on-time
rows are added to daily window counts.  Every output of a batch, including its progress row, is written into the
batch's own partition with dynamic overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from qualis.sources.sinks import overwrite_own_partitions
from qualis.sources.tables import path_exists


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing a replayed one."""
    overwrite_own_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def start_late_split(stream: DataFrame, root: str, checkpoint: str, delay: timedelta,
                     event_col: str = "ship_date", pattern: str = "yyyy-MM-dd",
                     load_col: str = "loaded_at", trigger: dict | None = None):
    """Daily windows of ``event_col``; rows behind the watermark go to ``root/late``.

    Rows whose event time does not parse go to ``root/unparsed``.
    """
    progress, windows = f"{root}/progress", f"{root}/windows"
    late_path, unparsed = f"{root}/late", f"{root}/unparsed"
    seconds = int(delay.total_seconds())

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark = None
        if path_exists(spark, progress):
            mark = (spark.read.parquet(progress).where(F.col("batch_id") < batch_id)
                    .agg(F.max("max_event").alias("m")).first().m)
        ev = (batch.withColumn("__event", F.try_to_timestamp(F.col(event_col), F.lit(pattern)))
              .withColumn("__hour", F.date_trunc("hour", F.col(load_col))))
        ev = ev.persist()
        try:
            hours = ev.groupBy("__hour").agg(F.max("__event").alias("__hmax"))
            before = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
            hours = hours.withColumn("__seen", F.max("__hmax").over(before)).drop("__hmax")
            seen = F.greatest(F.col("__seen"), F.lit(mark).cast("timestamp"))
            tagged = (ev.join(F.broadcast(hours), "__hour", "left")
                      .withColumn("watermark", seen - F.expr(f"INTERVAL {seconds} SECONDS"))
                      .drop("__hour", "__seen"))
            late = F.col("__event") < F.col("watermark")
            _write(tagged.where(F.col("__event").isNull()).drop("__event", "watermark"),
                   unparsed, batch_id)
            _write(tagged.where(late).withColumnRenamed("__event", "event_time"), late_path,
                   batch_id)
            on_time = tagged.where(F.col("__event").isNotNull() & ~F.coalesce(late, F.lit(False)))
            _write(on_time.groupBy(F.window("__event", "1 day").start.alias("window_start"))
                   .agg(F.count(F.lit(1)).cast("long").alias("rows")), windows, batch_id)
            _write(ev.agg(F.max("__event").alias("max_event")), progress, batch_id)
        finally:
            ev.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def late_rows(spark, root: str, stream_schema) -> DataFrame:
    """Diverted rows: the stream's columns plus ``event_time`` and the ``watermark`` missed."""
    path = f"{root}/late"
    if path_exists(spark, path):
        return spark.read.parquet(path).drop("batch_id")
    from pyspark.sql import types as T
    fields = list(stream_schema.fields) + [T.StructField("event_time", T.TimestampType()),
                                           T.StructField("watermark", T.TimestampType())]
    return spark.createDataFrame([], T.StructType(fields))


def window_counts(spark, root: str) -> DataFrame:
    """Final per-day counts of on-time rows, summed over batches."""
    return (spark.read.parquet(f"{root}/windows").groupBy("window_start")
            .agg(F.sum("rows").cast("long").alias("rows")))

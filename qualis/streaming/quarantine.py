"""Streaming checks of a landed feed: the quarantine split and hourly rule counts.

Only row-local rules can be decided on a stream (a row's verdict may not depend on rows that
have not arrived), so the gated rules (expected value, minimum, maximum) let NULL values pass
here; everything else is decided exactly as in batch.

The split writes both sinks from one read of each micro-batch.  Every batch is written into its
own ``batch_id`` partition with dynamic partition overwrite, so when a batch is replayed after a
failure it replaces its own output: each input row lands in exactly one sink exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.functions import rules as R
from qualis.functions.text import col
from qualis.sources.sinks import overwrite_own_partitions
from qualis.sources.tables import path_exists

ROW_LOCAL_RULES = R.ROW_RULES + R.GATED_RULES


def row_local_checks(checks: list[R.Check]) -> list[R.Check]:
    return [c for c in checks if c.ok and c.binding.rule_name in ROW_LOCAL_RULES]


def with_labels(stream: DataFrame, checks: list[R.Check]) -> DataFrame:
    """Each row with the sorted distinct labels of the row-local checks it fails."""
    labels = [F.when(c.fails, F.lit(c.binding.label)) for c in checks]
    info = (F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
            if labels else F.array().cast("array<string>"))
    return stream.select("*", info.alias("failed_rules_info"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing a replayed one."""
    overwrite_own_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def start_quarantine_split(stream: DataFrame, checks: list[R.Check], invalid_path: str,
                           valid_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the split; returns the running ``StreamingQuery``."""
    local = row_local_checks(checks)
    columns = stream.columns

    def split(batch: DataFrame, batch_id: int) -> None:
        labelled = with_labels(batch, local).persist()
        try:
            bad = F.size("failed_rules_info") > 0
            _write_batch(labelled.where(bad), invalid_path, batch_id)
            _write_batch(labelled.where(~bad).select(*[col(c) for c in columns]), valid_path,
                         batch_id)
        finally:
            labelled.unpersist()

    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_sink(spark, path: str, schema=None) -> DataFrame:
    """Rows written by a batch-partitioned sink, without the batch column.

    With a ``schema``, a sink that has received no rows gives an empty frame.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return reader.parquet(path).drop("batch_id")


def hourly_counts(stream: DataFrame, checks: list[R.Check], time_col: str = "loaded_at") -> DataFrame:
    """Per UTC hour of ``time_col``: rows, and failing rows of each row-local check.

    Bindings are kept as columns of one aggregate (not one row per binding and input row), and
    turned into rows only when the small windowed result is written.
    """
    local = row_local_checks(checks)
    window = F.window(F.col(time_col), "1 hour")
    return stream.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(c.fails).alias(f"__f{i}") for i, c in enumerate(local)])


def unpivot_hourly(counts: DataFrame, checks: list[R.Check]) -> DataFrame:
    local = row_local_checks(checks)
    if not local:
        return counts.select(F.col("w.start").alias("window_start"),
                             F.lit(None).cast("int").alias("ep_id"), "rows",
                             F.lit(0).cast("long").alias("failing_rows")).limit(0)
    pairs = F.array(*[F.struct(F.lit(c.binding.ep_id).cast("int").alias("ep_id"),
                               F.col(f"__f{i}").cast("long").alias("failing_rows"))
                      for i, c in enumerate(local)])
    return counts.select(F.col("w.start").alias("window_start"), F.col("rows").cast("long"),
                         F.inline(pairs)).select("window_start", "ep_id", "rows", "failing_rows")


def start_hourly_counts(stream: DataFrame, checks: list[R.Check], path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Maintain the hourly counts; each batch rewrites the complete (small) result table.

    The window state lives in the checkpoint, so a restart neither loses nor double-counts
    rows; no row is dropped as late because no watermark is set.
    """
    counts = hourly_counts(stream, checks)

    def publish(batch: DataFrame, batch_id: int) -> None:
        unpivot_hourly(batch, checks).write.mode("overwrite").parquet(path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


__all__ = ["start_quarantine_split", "start_hourly_counts", "read_sink", "with_labels",
           "hourly_counts", "unpivot_hourly", "row_local_checks"]

"""Valid and invalid rows per landing file as a feed streams in, and when a file is complete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions import rules as R
from qualis.sources.sinks import overwrite_own_partitions
from qualis.streaming.quarantine import row_local_checks

COUNTS = "file_name string, declared_rows int, rows bigint, invalid_rows bigint, closed boolean"


def start_file_counts(stream: DataFrame, checks: list[R.Check], declared: DataFrame, path: str,
                      checkpoint: str, trigger: dict | None = None):
    """After each micro-batch, report the counts so far of the files that it had rows of.

    ``declared`` has ``file_name, declared_rows``; a file is closed from the batch on that brings the
    last declared row, and rows that come later still count.  The counts are the stream's state, so
    a restart goes on from them, and a replayed batch replaces its own report.
    """
    fails = reduce(lambda a, b: a | b, [c.fails for c in row_local_checks(checks)], F.lit(False))
    counts = stream.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fails).alias("invalid_rows"))

    def report(batch: DataFrame, number: int) -> None:
        closed = F.coalesce(F.col("rows") >= F.col("declared_rows"), F.lit(False))
        overwrite_own_partitions(batch.join(declared, "file_name", "left").select(
            "file_name", "declared_rows", "rows", "invalid_rows", closed.alias("closed"),
            F.lit(number).cast("long").alias("batch_id")), path, ["batch_id"])

    writer = counts.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """The last report of each file."""
    reports = spark.read.schema(f"{COUNTS}, batch_id bigint").parquet(path)
    names = [field.split(" ")[0] for field in COUNTS.split(", ")]
    return reports.groupBy("file_name").agg(F.max(F.struct("batch_id", *names[1:])).alias("last")).select(
        "file_name", *[f"last.{name}" for name in names[1:]])

"""Incremental checking of newly landed files, driven by a committed watermark.

The watermark log is an append-only Parquet folder of ``(watermark, committed_at, run_id)``
rows; the current watermark is its largest value.  Before an increment writes anything, its plan is
stored: where it starts and ends, its run id and its run time.  A stopped increment is repeated by
that plan, whatever has landed since, so it replaces its own partial outputs instead of storing rows
twice, and newer files wait for the next increment.  The new watermark is committed only after every
write has succeeded.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions import rules as R
from qualis.operators.suite import RunContext, Suite
from qualis.plans.preflight import resolve_entity
from qualis.session import cut_lineage
from qualis.sources import sinks
from qualis.sources.config import Config
from qualis.sources.tables import path_exists

log = logging.getLogger(__name__)

ROW_LEVEL_RULES = R.ROW_RULES + R.GATED_RULES


def committed_watermark(spark: SparkSession, state_root: str):
    """The last committed watermark, or None when nothing was committed yet."""
    if not path_exists(spark, state_root):
        return None
    row = spark.read.parquet(state_root).agg(F.max("watermark").alias("w")).first()
    return row.w


def commit_watermark(spark: SparkSession, state_root: str, watermark, run_id: str) -> None:
    spark.createDataFrame(
        [(watermark, datetime.now(timezone.utc), run_id)],
        "watermark timestamp, committed_at timestamp, run_id string",
    ).write.mode("append").parquet(state_root)


PLAN_SCHEMA = "starts timestamp, ends timestamp, run_id string, run_time timestamp"


def unfinished_increment(spark: SparkSession, state_root: str, start):
    """The plan of an increment from ``start`` that was begun but not committed, if there is one."""
    plans = f"{state_root}-planned"
    if not path_exists(spark, plans):
        return None
    planned = spark.read.schema(PLAN_SCHEMA).parquet(plans).where(
        F.col("starts").eqNullSafe(F.lit(start).cast("timestamp")))
    if path_exists(spark, state_root):
        planned = planned.join(spark.read.parquet(state_root).select("run_id"), "run_id", "left_anti")
    return planned.orderBy("run_time").first()


def plan_increment(spark: SparkSession, state_root: str, start, end, run_time: datetime | None):
    """Store and return the plan of a new increment."""
    tag = int(start.timestamp()) if start is not None else 0
    plan = spark.createDataFrame([(start, end, f"increment-{tag}-{uuid.uuid4().hex[:12]}",
                                   run_time or datetime.now(timezone.utc))], PLAN_SCHEMA)
    row = plan.first()
    plan.coalesce(1).write.mode("append").parquet(f"{state_root}-planned")
    return row


def row_level_suite(spark, config: Config, entity_id: int, data: DataFrame,
                    run: RunContext | None = None) -> Suite:
    """The entity's evaluated bindings of the row-level built-in rules, over ``data``."""
    checks = [c for c in resolve_entity(spark, config, entity_id, data)
              if c.binding.rule_name in ROW_LEVEL_RULES]
    return Suite(data, checks, run or RunContext(entity_id))


def landing_increment(spark: SparkSession, config: Config, manifest: DataFrame, feed: DataFrame,
                      entity_id: int, roots, state_root: str, watermark=None,
                      run_time: datetime | None = None) -> DataFrame:
    """Check the rows of files registered after the watermark; report per file.

    ``watermark`` None resumes from the committed watermark (or from the beginning).
    """
    start = watermark if watermark is not None else committed_watermark(spark, state_root)
    registered = manifest.where(F.col("entity_id") == entity_id)
    if start is not None:
        registered = registered.where(F.col("arrived_at") > F.lit(start))
    plan = unfinished_increment(spark, state_root, start)
    if plan is None:
        end = registered.agg(F.max("arrived_at").alias("m")).first().m
        if end is None:
            log.info("no new files after %s", start)
            return spark.createDataFrame([], "file_name string, rows bigint, invalid_rows bigint, "
                                             "arrived_at timestamp")
        plan = plan_increment(spark, state_root, start, end, run_time)
    files = cut_lineage(registered.where(F.col("arrived_at") <= F.lit(plan.ends)).groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at")))
    run_id = plan.run_id
    rows = feed.join(files.select(F.col("file_name").alias("__f")),
                     F.col("source_file") == F.col("__f"), "left_semi")
    run = RunContext(entity_id, plan.run_time.astimezone(timezone.utc), roots.invalid, run_id)
    suite = row_level_suite(spark, config, entity_id, rows, run)
    flagged = suite.flag_rows()
    report = cut_lineage(
        flagged.groupBy("source_file").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if("__failing").cast("long").alias("invalid_rows"))
        .join(files, F.col("source_file") == F.col("file_name"))
        .select("file_name", "rows", "invalid_rows", "arrived_at"))
    if suite.checks:
        suite.materialise()
        try:
            sinks.write_records(suite.invalid_records(), roots.invalid, run)
            sinks.write_records(suite.valid_records(), roots.valid, run)
            sinks.write_results(suite.results(), roots.results, run_id)
        finally:
            suite.release()
    commit_watermark(spark, state_root, plan.ends, run_id)
    return report

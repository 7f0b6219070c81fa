"""Reading an entity's file and reading back what a run stored."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.operators.suite import RESULT_SCHEMA
from qualis.plans import entity_run as E
from qualis.plans.preflight import entity_data
from qualis.session import scratch_path
from qualis.sources import sinks
from qualis.sources.config import Config

FEED_ENTITY = 101


def entity_file(spark, folder, entity_id: int = FEED_ENTITY):
    """The entity's file, read from its configured path in the format its extension names."""
    return entity_data(spark, Config.load(spark, folder), folder, entity_id)


def _run(spark, folder, entity_id, output_root):
    root = output_root or scratch_path(spark, "stored-run")
    run_id = uuid.uuid4().hex
    run_time = datetime.now(timezone.utc)
    E.entity_quality_run(spark, folder, entity_id, E.OutputRoots.under(root), run_time, run_id)
    return E.OutputRoots.under(root), E.RunContext(entity_id, run_time, "", run_id)


def stored_results(spark, folder, entity_id: int = FEED_ENTITY, output_root: str | None = None):
    """Result rows of one entity run, read back from the results table by its commit list."""
    roots, run = _run(spark, folder, entity_id, output_root)
    stored = sinks.read_committed(spark, roots.commits, entity_id, run.run_id, "results", RESULT_SCHEMA)
    return stored.withColumn("run_id", F.lit(run.run_id))


def stored_invalid_records(spark, folder, entity_id: int = FEED_ENTITY,
                           output_root: str | None = None):
    """Invalid records of one entity run, read back from their dated entity folder."""
    roots, run = _run(spark, folder, entity_id, output_root)
    data = entity_file(spark, folder, entity_id)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in data.columns] +
                          [T.StructField("failed_rules_info", T.ArrayType(T.StringType()))])
    return sinks.read_committed(spark, roots.commits, entity_id, run.run_id, "invalid", schema)


def stored_valid_records(spark, folder, entity_id: int = FEED_ENTITY,
                         output_root: str | None = None):
    """Valid records of one entity run, read back from their dated entity folder."""
    roots, run = _run(spark, folder, entity_id, output_root)
    schema = entity_file(spark, folder, entity_id).schema
    return sinks.read_committed(spark, roots.commits, entity_id, run.run_id, "valid", schema)


# Reference SQL (DuckDB): the feed's file as configured for entity 101.
ENTITY_FILE_SQL = "SELECT * FROM shipments_raw"

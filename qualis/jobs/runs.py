"""Entity and catalog runs with their writes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from qualis.jobs import start
from qualis.operators.suite import RESULT_SCHEMA
from qualis.plans import entity_run as E
from qualis.session import scratch_path
from qualis.sources import sinks
from qualis.sources.config import Config
from qualis.sources.tables import read_table

FEED_ENTITY, ACCOUNT_ENTITY, MANIFEST_ENTITY = 101, 102, 103


def _roots(spark, output_root):
    return E.OutputRoots.under(output_root or scratch_path(spark, "quality-runs"))


def entity_quality_run(spark, folder, entity_id: int = FEED_ENTITY, output_root: str | None = None,
                       run_time: datetime | None = None, run_id: str | None = None):
    """The whole job for one entity; returns its result rows (none if it could not run)."""
    outcome = E.entity_quality_run(spark, folder, entity_id, _roots(spark, output_root),
                                   run_time, run_id)
    return E.catalog_results(spark, [outcome])


def entity_job_start(spark, folder, entity_id: int = MANIFEST_ENTITY, output_root: str | None = None):
    """Start the whole job for one entity by its command line; returns the result rows that this adds."""
    root = output_root or scratch_path(spark, "started-runs")
    spark.conf.set(start.TABLES, folder)
    spark.conf.set(start.OUTPUT, root)
    run_id = start.main(["--entity_id", str(entity_id)])
    return sinks.read_committed(spark, E.OutputRoots.under(root).commits, entity_id, run_id, "results", RESULT_SCHEMA)


def catalog_table_run(spark, folder, database: str, entity_id: int = ACCOUNT_ENTITY,
                      output_root: str | None = None, run_time: datetime | None = None):
    """Run one entity as configured in catalog tables and append its results to ``run_results`` there.

    Files and contracts are read from ``folder``.  Returns the whole history; an entity that cannot
    run adds nothing.
    """
    outcome = E.run_entity(spark, Config.from_catalog(spark, database), read_table(spark, folder, "contract_docs"),
                           folder, entity_id, _roots(spark, output_root), run_time, write_results=False)
    history = f"{database}.run_results"
    if outcome.results is not None:
        sinks.append_results(outcome.results, history)
    return spark.table(history)


def entity_run_restart(spark, folder, entity_id: int = FEED_ENTITY, run_id: str = "restart",
                       output_root: str | None = None, run_time: datetime | None = None):
    """Run (or re-run) ``run_id`` of one entity so exactly one complete copy of it remains.

    Returns the run's result rows as read back from the results table.
    """
    roots = _roots(spark, output_root)
    E.entity_quality_run(spark, folder, entity_id, roots, run_time, run_id)
    stored = sinks.read_committed(spark, roots.commits, entity_id, run_id, "results", RESULT_SCHEMA)
    return stored.withColumn("run_id", F.lit(run_id))


def catalog_quality_run(spark, folder, output_root: str | None = None,
                        run_time: datetime | None = None, run_id: str | None = None):
    """Every entity with an active binding, in one job; unusable entities are skipped."""
    outcomes = E.catalog_run(spark, folder, _roots(spark, output_root), run_time, run_id)
    return E.catalog_results(spark, outcomes)


def catalog_summary(spark, folder, run_time: datetime | None = None):
    """Per entity with an active binding: outcome counts and verdict, or why it was skipped."""
    outcomes = E.catalog_run(spark, folder, None, run_time)
    return E.catalog_summary(spark, outcomes)

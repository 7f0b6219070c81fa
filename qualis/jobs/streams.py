"""Streaming jobs over the landed feed and the results history.

Each job runs its stream until every file present has been processed (``availableNow``) and
returns what the sink holds.  Checkpoints and sinks go under ``output_root`` (by default a
fresh folder inside the shared folder); running again with the same root resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import types as T

from qualis.operators.reconcile import registered_files
from qualis.plans.preflight import resolve_entity
from qualis.session import scratch_path
from qualis.sources.config import Config
from qualis.sources.tables import read_table
from qualis.streaming import dedup, file_counts, late, monitor, quarantine
from qualis.streaming.sources import table_stream

FEED, FEED_ENTITY, RESULTS = "shipments_raw", 101, "run_results"


def _root(spark, output_root, purpose):
    return output_root or scratch_path(spark, purpose)


def _feed_checks(spark, folder, stream):
    return resolve_entity(spark, Config.load(spark, folder), FEED_ENTITY, stream)


def quarantine_split(spark, folder, output_root: str | None = None):
    """Split the feed as a stream into valid and invalid sinks; returns the invalid sink."""
    root = _root(spark, output_root, "stream-split")
    stream = table_stream(spark, folder, FEED)
    q = quarantine.start_quarantine_split(
        stream, _feed_checks(spark, folder, stream), os.path.join(root, "invalid"),
        os.path.join(root, "valid"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return quarantine.read_sink(spark, os.path.join(root, "invalid"), T.StructType(
        [*stream.schema.fields, T.StructField("failed_rules_info", T.ArrayType(T.StringType()))]))


def rule_counts_hourly(spark, folder, output_root: str | None = None):
    """Rows and failing rows per hour of loading and per row-local binding."""
    root = _root(spark, output_root, "stream-hourly")
    stream = table_stream(spark, folder, FEED)
    q = quarantine.start_hourly_counts(stream, _feed_checks(spark, folder, stream),
                                       os.path.join(root, "counts"),
                                       os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(os.path.join(root, "counts"))


def quarantine_by_file(spark, folder, output_root: str | None = None):
    """Rows and invalid rows per landing file, closed once its declared rows have arrived."""
    root = _root(spark, output_root, "stream-files")
    stream = table_stream(spark, folder, FEED)
    declared = registered_files(read_table(spark, folder, "landing_manifest"), FEED_ENTITY).select(
        "file_name", "declared_rows")
    q = file_counts.start_file_counts(stream, _feed_checks(spark, folder, stream), declared,
                                      os.path.join(root, "files"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return file_counts.latest_file_counts(spark, os.path.join(root, "files"))


def dedup_shipments(spark, folder, output_root: str | None = None):
    """The feed with re-delivered exact copies dropped as it streams in."""
    root = _root(spark, output_root, "stream-dedup")
    stream = table_stream(spark, folder, FEED)
    q = dedup.start_dedup(stream, os.path.join(root, "rows"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return dedup.distinct_rows(spark, os.path.join(root, "rows"), stream.schema)


def late_rows(spark, folder, output_root: str | None = None, delay_days: int = 30):
    """Feed rows too late for daily ship-date windows, diverted with the watermark they missed."""
    root = _root(spark, output_root, "stream-late")
    stream = table_stream(spark, folder, FEED)
    q = late.start_late_split(stream, os.path.join(root, "out"),
                              os.path.join(root, "checkpoint"), timedelta(days=delay_days))
    q.awaitTermination()
    return late.late_rows(spark, os.path.join(root, "out"), stream.schema)


def results_monitor(spark, folder, output_root: str | None = None):
    """One alert per critical rule failure in the appended results."""
    root = _root(spark, output_root, "stream-monitor")
    stream = table_stream(spark, folder, RESULTS)
    q = monitor.start_monitor(stream, os.path.join(root, "alerts"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return monitor.alerts(spark, os.path.join(root, "alerts"), stream.schema)


# Reference SQL (DuckDB) for the final sinks.
DEDUP_SHIPMENTS_SQL = "SELECT DISTINCT * FROM shipments_raw"

RESULTS_MONITOR_SQL = """
SELECT er_id, ep_id, entity_id, column_name, failed_records_count, execution_timestamp
FROM (SELECT DISTINCT * FROM run_results WHERE er_status = 'Fail' AND is_critical = 'Y')
"""

# Row-level rules of the feed's evaluated bindings; NULL passes expected value, min and max.
_STREAM_LABELS = """
WITH l AS (SELECT s.*, list_sort(list_distinct(list_filter([
    CASE WHEN s.account_id IS NULL THEN '''account_id'':''null_check''' END,
    CASE WHEN s.shipment_id IS NULL THEN '''shipment_id'':''null_check''' END,
    CASE WHEN trim(s.status, ' ') = '' THEN '''status'':''empty_string_check''' END,
    CASE WHEN s.currency <> 'EUR' THEN '''currency'':''expected_value_check''' END,
    CASE WHEN s.ship_date IS NULL
           OR NOT regexp_full_match(s.ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR try_strptime(s.ship_date, '%Y-%m-%d') IS NULL
         THEN '''ship_date'':''date_format_check''' END,
    CASE WHEN s.weight_kg < 0 THEN '''weight_kg'':''min_value_constraint_check''' END,
    CASE WHEN s.weight_kg > 30000 THEN '''weight_kg'':''max_value_constraint_check''' END,
    CASE WHEN s.declared_value < 0.01
         THEN '''declared_value'':''min_value_constraint_check''' END,
    CASE WHEN length(s.origin_country) <> 2 THEN '''origin_country'':''column_length_check''' END,
    CASE WHEN length(s.tracking_no) <> 18 THEN '''tracking_no'':''column_length_check''' END,
    CASE WHEN s.declared_value > 250000
         THEN '''declared_value'':''max_value_constraint_check''' END,
    CASE WHEN s.weight_kg > 10500 THEN '''weight_kg'':''max_value_constraint_check''' END,
    CASE WHEN s.ship_date < '2026-01-01' THEN '''ship_date'':''min_value_constraint_check''' END
  ], lambda x: x IS NOT NULL))) AS failed_rules_info FROM shipments_raw s)
"""

QUARANTINE_SPLIT_SQL = _STREAM_LABELS + "SELECT * FROM l WHERE len(failed_rules_info) > 0"

QUARANTINE_BY_FILE_SQL = f"""
WITH bad AS (SELECT source_file, count(*) AS n FROM ({QUARANTINE_SPLIT_SQL}) GROUP BY source_file),
landed AS (SELECT source_file, count(*) AS n FROM shipments_raw GROUP BY source_file),
declared AS (SELECT file_name, arg_max(coalesce(declared_rows, -1), (arrived_at, file_id)) AS n
             FROM landing_manifest WHERE entity_id = 101 GROUP BY file_name)
SELECT landed.source_file AS file_name, CAST(nullif(declared.n, -1) AS INTEGER) AS declared_rows,
       landed.n AS rows, coalesce(bad.n, 0) AS invalid_rows,
       coalesce(landed.n >= nullif(declared.n, -1), false) AS closed
FROM landed LEFT JOIN bad USING (source_file) LEFT JOIN declared ON file_name = landed.source_file
"""

"""Alerts on critical rule failures as result rows are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.streaming.dedup import distinct_rows, start_dedup

ALERT_COLUMNS = ["er_id", "ep_id", "entity_id", "column_name", "failed_records_count",
                 "execution_timestamp"]


def start_monitor(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Store each distinct critical failure once, however late it or a copy is appended."""
    failures = stream.where((F.col("er_status") == "Fail") & (F.col("is_critical") == "Y"))
    return start_dedup(failures, path, checkpoint, F.substring("execution_timestamp", 1, 10), trigger)


def alerts(spark: SparkSession, path: str, schema) -> DataFrame:
    """One alert per stored failure."""
    return distinct_rows(spark, path, schema).select(*ALERT_COLUMNS)

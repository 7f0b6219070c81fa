"""Streams over a landing folder written by the test, stopped and resumed."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from qualis.functions import rules as R
from qualis.streaming import dedup, file_counts, late, monitor, quarantine
from qualis.streaming.sources import table_stream

SCHEMA = "id bigint, code string, weight double, loaded_at timestamp"
T0 = datetime(2026, 1, 1, 10, 0)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _checks(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    return [R.resolve(R.Binding(1, 1, 1, R.NULL_CHECK, "code"), schema, spark),
            R.resolve(R.Binding(2, 9, 1, R.MAX_VALUE_CHECK, "weight", "10"), schema, spark)]


def _stream(spark, landing):
    schema = spark.createDataFrame([], SCHEMA).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(landing, "*"))


def test_split_is_exactly_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # Made-up feed rows; the repeated row must land twice, once per copy.
    _land(spark, landing, "f1", [(1, "a", 1.0, T0), (2, None, 1.0, T0), (2, None, 1.0, T0)])
    _land(spark, landing, "f2", [(3, "b", 50.0, T0), (4, "c", None, T0)])
    inv, val, ck = (os.path.join(scratch, x) for x in ("inv", "val", "ck"))
    quarantine.start_quarantine_split(_stream(spark, landing), _checks(spark), inv, val,
                                      ck).awaitTermination()
    _land(spark, landing, "f3", [(5, None, 99.0, T0 + timedelta(hours=1))])
    quarantine.start_quarantine_split(_stream(spark, landing), _checks(spark), inv, val,
                                      ck).awaitTermination()
    bad = quarantine.read_sink(spark, inv).collect()
    good = quarantine.read_sink(spark, val).collect()
    assert sorted(r.id for r in bad) == [2, 2, 3, 5]
    assert sorted(r.id for r in good) == [1, 4]
    labels = {r.id: r.failed_rules_info for r in bad}
    assert labels[5] == ["'code':'null_check'", "'weight':'max_value_constraint_check'"]


def test_hourly_counts_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "f1", [(1, None, 1.0, T0), (2, "a", 1.0, T0 + timedelta(minutes=5))])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    quarantine.start_hourly_counts(_stream(spark, landing), _checks(spark), out,
                                   ck).awaitTermination()
    _land(spark, landing, "f2", [(3, None, 20.0, T0 + timedelta(minutes=30))])
    quarantine.start_hourly_counts(_stream(spark, landing), _checks(spark), out,
                                   ck).awaitTermination()
    rows = {r.ep_id: (r.rows, r.failing_rows) for r in spark.read.parquet(out).collect()}
    assert rows == {1: (3, 2), 2: (3, 1)}


def test_dedup_keeps_first_copies_across_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "f1", [(1, "a", float("nan"), T0), (1, "a", float("nan"), T0)])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    dedup.start_dedup(_stream(spark, landing), out, ck).awaitTermination()
    _land(spark, landing, "f2", [(1, "a", float("nan"), T0), (1, "b", 1.0, T0)])
    dedup.start_dedup(_stream(spark, landing), out, ck).awaitTermination()
    assert sorted(r.code for r in spark.read.parquet(out).collect()) == ["a", "b"]


def test_dedup_keeps_rows_that_land_out_of_order(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, days in enumerate((9, 0, 5)):
        row = (i, "x", None, T0 + timedelta(days=days))
        _land(spark, landing, f"f{i}", [row, row] if i else [row, (7, None, None, None)])
        stream = _stream(spark, landing)
        dedup.start_dedup(stream, out, os.path.join(scratch, "ck")).awaitTermination()
    _land(spark, landing, "again", [(0, "x", None, T0 + timedelta(days=9)), (7, None, None, None)])
    dedup.start_dedup(stream, out, os.path.join(scratch, "ck")).awaitTermination()
    stored = dedup.distinct_rows(spark, out, stream.schema)
    assert sorted(r.id for r in stored.collect()) == [0, 1, 2, 7]


def test_late_rows_are_diverted(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = [(1, "2026-01-10", 1.0, T0), (2, "2026-01-01", 1.0, T0 + timedelta(hours=2)),
            (3, "bad", 1.0, T0 + timedelta(hours=3))]
    schema = "id bigint, ship_date string, weight double, loaded_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, "f1"))
    stream = spark.readStream.schema(spark.createDataFrame([], schema).schema).parquet(
        os.path.join(landing, "*"))
    root = os.path.join(scratch, "late")
    late.start_late_split(stream, root, os.path.join(scratch, "ck"),
                          timedelta(days=3)).awaitTermination()
    diverted = late.late_rows(spark, root, stream.schema).collect()
    assert [r.id for r in diverted] == [2]
    assert late.window_counts(spark, root).agg({"rows": "sum"}).first()[0] == 1


def test_monitor_alerts_once_per_critical_failure(spark, scratch):
    landing = os.path.join(scratch, "landing")
    schema = ("er_id int, ep_id int, entity_id int, column_name string, is_critical string, "
              "failed_records_count int, er_status string, execution_timestamp string")
    rows = [(1, 1, 101, "a", "Y", 3, "Fail", "2026-01-01 00:00:00"),
            (1, 1, 101, "a", "Y", 3, "Fail", "2026-01-01 00:00:00"),
            (2, 2, 101, "b", "N", 3, "Fail", "2026-01-01 00:00:00"),
            (3, 3, 101, "c", "Y", 0, "Pass", "2026-01-01 00:00:00")]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, "run_results.parquet"))
    stream = table_stream(spark, landing, "run_results")
    out = os.path.join(scratch, "alerts")
    monitor.start_monitor(stream, out, os.path.join(scratch, "ck")).awaitTermination()
    assert [r.er_id for r in monitor.alerts(spark, out, stream.schema).collect()] == [1]


def test_files_close_when_their_declared_rows_have_arrived(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, x) for x in ("landing", "out", "checkpoint"))
    declared = spark.createDataFrame([("a", 3), ("b", None)], "file_name string, declared_rows int")
    reports = []
    # Made-up feed rows; "code" names the landing file.
    for i, rows in enumerate([[(1, "a", 1.0, T0), (2, "a", 50.0, T0), (3, "b", 1.0, T0)],
                              [(4, "a", 1.0, T0)], [(4, "a", 99.0, T0), (5, "c", None, T0)]]):
        _land(spark, landing, f"f{i}", rows)
        stream = _stream(spark, landing).withColumn("source_file", F.col("code"))
        file_counts.start_file_counts(stream, _checks(spark), declared, out, checkpoint).awaitTermination()
        reports.append({r.file_name: tuple(r)[1:] for r in file_counts.latest_file_counts(spark, out).collect()})
    assert [r["a"] for r in reports] == [(3, 2, 1, False), (3, 3, 1, True), (3, 4, 2, True)]
    assert reports[2]["b"] == (None, 1, 0, False) and reports[2]["c"] == (None, 1, 0, False)

"""Contract parsing and validation on a small parent/child pair built here."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from qualis.operators import contracts as V
from qualis.operators import profiling as P
from qualis.sources import contracts as SC

CHILD = {"child": {"columns": [
    {"name": "id", "type": "int", "nullable": False, "primary_key": True},
    {"name": "parent_id", "type": "int", "nullable": True, "foreign_key": True,
     "references": {"table": "parent", "column": "id"}},
    {"name": "name", "type": "string", "nullable": False},
]}}
PARENT = {"parent": {"columns": [{"name": "id", "type": "int", "nullable": False,
                                  "primary_key": True}]}}


def _docs(spark, extra=()):
    t = datetime(2026, 1, 1)
    rows = [(1, "parent", json.dumps(PARENT), t), (2, "child", json.dumps(CHILD), t)]
    rows += list(extra)
    return spark.createDataFrame(rows, "doc_id int, table_name string, contract_json string, "
                                       "received_at timestamp")


def _tables(spark, child_rows=((1, 1, "a"), (2, 2, "b")), parent=True):
    tables = {"child": spark.createDataFrame(list(child_rows),
                                             "id int, parent_id int, name string")}
    if parent:
        tables["parent"] = spark.createDataFrame([(1,), (2,)], "id int")
    return tables


def _contracts(spark, docs=None):
    return V.Contracts.from_documents(docs or _docs(spark))


def test_parsing_and_unusable_documents(spark):
    docs = _docs(spark, [(3, "broken", '{"broken": {"columns": [', datetime(2026, 1, 2)),
                         (4, "empty", '{"empty": {"columns": []}}', datetime(2026, 1, 2))])
    cols = SC.contract_columns(docs).where("table_name = 'child'").orderBy("ordinal").collect()
    assert [c.column_name for c in cols] == ["id", "parent_id", "name"]
    assert [c.primary_key for c in cols] == [True, False, False]
    assert cols[1].ref_table == "parent" and cols[1].ref_column == "id"
    bad = {r.doc_id: r.reason for r in SC.unusable_contracts(docs).collect()}
    assert bad == {3: "unparseable", 4: "no_columns"}
    c = _contracts(spark)
    assert c.key_column("child") == "id"
    assert [d.name for d in c.foreign_keys("child")] == ["parent_id"]
    assert c.foreign_keys("parent") == []
    assert c.columns("unknown") == []


def test_latest_version_wins_and_names_are_trimmed(spark):
    newer = {"child": {"columns": [{"name": "id", "type": "bigint"}]}}
    docs = _docs(spark, [(5, " child", json.dumps(newer), datetime(2026, 2, 1))])
    latest = {r.table_name: (r.doc_id, r.column_count) for r in SC.latest_versions(docs).collect()}
    assert latest["child"] == (5, 1)


def test_non_empty(spark):
    c = _contracts(spark)
    assert all(r.passed for r in V.non_empty(spark, c, _tables(spark)).collect())
    empty = _tables(spark, child_rows=())
    rows = {r.table_name: r.has_rows for r in V.non_empty(spark, c, empty).collect()}
    assert rows == {"child": False, "parent": True}


def test_column_types(spark):
    c = _contracts(spark)
    assert all(r.passed for r in V.column_types(spark, c, _tables(spark)).collect())
    wide = {"child": _tables(spark)["child"].withColumn("id", F.col("id").cast("bigint"))}
    bad = [r.column_name for r in V.column_types(spark, c, wide).collect() if not r.passed]
    assert bad == ["id"]
    dropped = {"child": _tables(spark)["child"].drop("name")}
    rows = {r.column_name: r for r in V.column_types(spark, c, dropped).collect()}
    assert rows["name"].actual_type is None and not rows["name"].passed


def test_not_null_counts_blanks(spark):
    c = _contracts(spark)
    assert all(r.passed for r in V.not_null(spark, c, _tables(spark)).collect())
    dirty = _tables(spark, child_rows=((1, 1, None), (2, 2, "  ")))
    rows = {r.column_name: r.null_or_blank for r in V.not_null(spark, c, dirty).collect()
            if r.table_name == "child"}
    assert rows == {"id": 0, "name": 2}


def test_primary_key(spark):
    c = _contracts(spark)
    assert V.primary_key(spark, c, _tables(spark)).count() == 0
    rows = V.primary_key(spark, c, _tables(spark, child_rows=((1, 1, "a"), (1, 2, "b")))).collect()
    assert [(r.key_value, r.occurrences) for r in rows] == [("1", 2)]


def test_foreign_key_counts_null_orphans(spark):
    c = _contracts(spark)
    assert all(r.passed for r in V.foreign_key(spark, c, _tables(spark)).collect())
    orphan = _tables(spark, child_rows=((1, 9, "a"), (2, None, "b"), (3, 1, "c")))
    r = V.foreign_key(spark, c, orphan).first()
    assert (r.orphan_rows, r.null_orphans, r.passed) == (2, 1, False)
    r = V.foreign_key(spark, c, _tables(spark, parent=False)).first()
    assert r.orphan_rows is None and not r.passed


def test_table_and_dataset_reports(spark):
    c = _contracts(spark)
    report = V.table_report(spark, c, _tables(spark)).collect()
    assert {(r.table_name, r.check) for r in report if r.table_name == "child"} == {
        ("child", "non_empty"), ("child", "column_types"), ("child", "not_null"),
        ("child", "primary_key")}
    assert all(r.passed for r in report)
    empty = V.table_report(spark, c, _tables(spark, child_rows=())).where("table_name = 'child'")
    assert [(r.check, r.passed) for r in empty.collect()] == [("non_empty", False)]
    broken = _tables(spark, child_rows=((1, 1, "a"), (1, 2, "b")))
    broken["child"] = broken["child"].withColumn("id", F.col("id").cast("bigint"))
    failed = {r.check for r in V.table_report(spark, c, broken).collect() if not r.passed}
    assert failed == {"column_types", "primary_key"}
    verdicts = {r.table_name: r.passed for r in V.dataset_report(spark, c, broken).collect()}
    assert verdicts == {"child": False, "parent": True}


def test_dependency_levels(spark):
    c = _contracts(spark)
    rows = {r.table_name: r for r in V.dependency_levels(spark, c, _tables(spark)).collect()}
    assert (rows["parent"].level, rows["child"].level) == (0, 1)
    assert not rows["child"].blocked
    bad_parent = _tables(spark)
    bad_parent["parent"] = spark.createDataFrame([(1,), (1,)], "id int")
    rows = {r.table_name: r for r in V.dependency_levels(spark, c, bad_parent).collect()}
    assert rows["parent"].self_failed and rows["child"].failing_ancestors == ["parent"]
    assert rows["child"].blocked


def test_profiles_of_a_small_table(spark):
    # Parcels made up for the test.
    df = spark.createDataFrame([(7, "red", 1.5), (7, "red", 1.5), (7, "red", 1.5), (8, None, 2.0),
                                (None, None, 0.5), (9, "blue", None)],
                               "parcel bigint, Label string, kg double")
    assert [r.null_count for r in P.null_counts(df).orderBy("ordinal").collect()] == [1, 2, 1]
    assert P.duplicate_rows(df, "t").first().surplus_rows == 2
    assert P.column_set(spark, df, ["kg", "parcel", "Label"]).first().passed
    assert not P.column_set(spark, df, ["kg", "parcel", "label"]).first().passed
    assert not P.column_type(spark, df, "t", "parcel", "int").first().passed
    assert P.column_type(spark, df, "t", "parcel", "bigint").first().passed

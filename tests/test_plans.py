"""Physical-plan properties of suites: shared scans, no Python, one whole-row grouping."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qualis.functions import rules as R
from qualis.operators.suite import Suite


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _frame(spark, tmp_path, rows=200):
    path = str(tmp_path / "t.parquet")
    spark.range(rows).select(
        F.col("id").alias("k"), (F.col("id") % 7).cast("string").alias("s"),
        (F.col("id") % 13).cast("double").alias("x")).write.parquet(path)
    return spark.read.parquet(path)


def _row_checks(spark, df, n):
    out = []
    for i in range(n):
        out.append(R.resolve(R.Binding(i, 8, 1, R.MIN_VALUE_CHECK, "x", str(i)), df.schema, spark))
        out.append(R.resolve(R.Binding(100 + i, 1, 1, R.NULL_CHECK, "s"), df.schema, spark))
    return out


def test_scans_do_not_grow_with_row_rules(spark, tmp_path):
    df = _frame(spark, tmp_path)
    few = _plan(Suite(df, _row_checks(spark, df, 1)).results())
    many = _plan(Suite(df, _row_checks(spark, df, 12)).results())
    assert len(re.findall("FileScan", few)) == len(re.findall("FileScan", many)) == 1
    assert "Exchange hashpartitioning" not in many


def test_built_in_rules_stay_in_the_jvm(spark, tmp_path):
    df = _frame(spark, tmp_path)
    checks = _row_checks(spark, df, 2) + [
        R.resolve(R.Binding(7, 3, 1, R.PRIMARY_KEY_CHECK, "k"), df.schema, spark),
        R.resolve(R.Binding(8, 4, 1, R.DUPLICATE_RECORDS_CHECK, None), df.schema, spark)]
    suite = Suite(df, checks)
    for out in (suite.results(), suite.invalid_records(), suite.valid_records()):
        plan = _plan(out)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_whole_rows_are_grouped_once(spark, tmp_path):
    df = _frame(spark, tmp_path)
    checks = _row_checks(spark, df, 3) + [
        R.resolve(R.Binding(7, 3, 1, R.PRIMARY_KEY_CHECK, "k"), df.schema, spark),
        R.resolve(R.Binding(8, 5, 1, R.DUPLICATE_VALUES_CHECK, "s"), df.schema, spark),
        R.resolve(R.Binding(9, 4, 1, R.DUPLICATE_RECORDS_CHECK, None), df.schema, spark)]
    for out in (Suite(df, checks).results(), Suite(df, checks).invalid_records()):
        plan = _plan(out)
        assert len(re.findall(r"Exchange hashpartitioning\(k#\d+L, s#\d+, x#\d+", plan)) == 1


def test_key_rules_shuffle_no_whole_rows_of_their_own(spark, tmp_path):
    df = _frame(spark, tmp_path)
    checks = [
        R.resolve(R.Binding(7, 3, 1, R.PRIMARY_KEY_CHECK, "k"), df.schema, spark),
        R.resolve(R.Binding(8, 5, 1, R.DUPLICATE_VALUES_CHECK, "s"), df.schema, spark),
        R.resolve(R.Binding(9, 4, 1, R.DUPLICATE_RECORDS_CHECK, None), df.schema, spark)]
    plan = Suite(df, checks).invalid_records()._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    whole = [columns for columns in shuffled if all(re.search(rf"\b{name}#", columns) for name in "ksx")]
    # One for all rows, and one for the rows with very many copies, which are counted first.
    assert len(whole) == 2


values = st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, "a", "", " "]),
                            st.sampled_from([None, -1.0, 0.0, 5.0, float("nan")])),
                  min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_split_returns_the_input_as_a_multiset(spark, rows):
    df = spark.createDataFrame(rows, "k long, s string, x double").repartition(3)
    checks = [R.resolve(b, df.schema, spark) for b in [
        R.Binding(1, 1, 1, R.NULL_CHECK, "k"),
        R.Binding(2, 2, 1, R.EMPTY_STRING_CHECK, "s"),
        R.Binding(3, 8, 1, R.MIN_VALUE_CHECK, "x", "0"),
        R.Binding(4, 3, 1, R.PRIMARY_KEY_CHECK, "k"),
        R.Binding(5, 4, 1, R.DUPLICATE_RECORDS_CHECK, None)]]
    suite = Suite(df, checks)
    invalid = suite.invalid_records(as_text=False).drop("failed_rules_info")
    valid = suite.valid_records()
    back = valid.unionByName(invalid)
    as_text = [F.col(c).cast("string") for c in df.columns]
    assert back.select(*as_text).exceptAll(df.select(*as_text)).count() == 0
    assert df.select(*as_text).exceptAll(back.select(*as_text)).count() == 0
    # Column order does not change any count.
    flipped = Suite(df.select("x", "s", "k"), checks).results().select(
        "ep_id", "failed_records_count")
    assert sorted(map(tuple, flipped.collect())) == sorted(
        map(tuple, suite.results().select("ep_id", "failed_records_count").collect()))


def test_hot_keys_match_brute_force_without_windows(spark, tmp_path):
    # A third of the rows share one key and another sixth have no key; the rest are unique.
    rows = [(7, f"r{i % 5}") for i in range(300)] + [(None, f"n{i % 3}") for i in range(150)]
    rows += [(1000 + i, "u") for i in range(450)]
    df = spark.createDataFrame(rows, "k long, s string").repartition(4)
    checks = [R.resolve(R.Binding(1, 3, 1, R.PRIMARY_KEY_CHECK, "k"), df.schema, spark),
              R.resolve(R.Binding(2, 5, 1, R.DUPLICATE_VALUES_CHECK, "k"), df.schema, spark),
              R.resolve(R.Binding(3, 4, 1, R.DUPLICATE_RECORDS_CHECK, None), df.schema, spark)]
    suite = Suite(df, checks)
    got = {r.ep_id: (r.failed_records_count, r.error_message)
           for r in suite.results().collect()}
    distinct = set(rows)
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    pk_rows = {r for r in distinct if r[0] is None or counts[r[0]] > 1}
    dup_rows = {r for r in distinct if r[0] is not None and counts[r[0]] > 1}
    groups = {r for r in distinct if rows.count(r) > 1}
    assert got[1][0] == len(pk_rows) and got[2][0] == len(dup_rows) and got[3][0] == len(groups)
    for out in (suite.results(), suite.invalid_records(), suite.valid_records()):
        assert "Window" not in _plan(out)


def test_row_rules_read_only_checked_columns(spark, tmp_path):
    df = _frame(spark, tmp_path)
    plan = _plan(Suite(df, [R.resolve(R.Binding(1, 1, 1, R.NULL_CHECK, "s"), df.schema, spark)])
                 .results())
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "s:string" for s in schemas)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_split_without_record_rule_groups_failing_rows_only(spark, rows):
    df = spark.createDataFrame(rows, "k long, s string, x double").repartition(3)
    checks = [R.resolve(b, df.schema, spark) for b in [
        R.Binding(1, 1, 1, R.NULL_CHECK, "s"),
        R.Binding(2, 6, 1, R.EXPECTED_VALUE_CHECK, "s", "a"),
        R.Binding(3, 9, 1, R.MAX_VALUE_CHECK, "x", "1"),
        R.Binding(4, 5, 1, R.DUPLICATE_VALUES_CHECK, "k")]]
    suite = Suite(df, checks)
    invalid = suite.invalid_records(as_text=False)
    assert invalid.count() == invalid.drop("failed_rules_info").distinct().count()
    back = suite.valid_records().unionByName(invalid.drop("failed_rules_info"))
    as_text = [F.col(c).cast("string") for c in df.columns]
    assert back.select(*as_text).exceptAll(df.select(*as_text)).count() == 0
    assert df.select(*as_text).exceptAll(back.select(*as_text)).count() == 0
    # Every distinct row carrying a label is exactly a failing row of some check (compared in
    # Spark, where NaN equals NaN).
    failing = None
    for c in suite.checks:
        rows_c = suite.failing_rows(c).select(*as_text)
        failing = rows_c if failing is None else failing.unionByName(rows_c)
    labelled = invalid.drop("failed_rules_info").select(*as_text)
    assert labelled.exceptAll(failing.distinct()).count() == 0
    assert failing.distinct().exceptAll(labelled).count() == 0

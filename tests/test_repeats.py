"""Distinct rows and their copies against a plain grouping of all rows."""

import pytest
from pyspark.sql import functions as F

from qualis.functions import rules as R
from qualis.operators import repeats
from qualis.operators.suite import Suite


def _rows(spark):
    """Made-up rows with NULLs, both zeros, NaN and equal values in other columns."""
    nan = float("nan")
    rows = [(1, None, 0.0), (1, None, -0.0), (None, 1, 0.0), (None, 1, nan), (None, 1, nan), (None, None, None),
            (None, None, None), (None, None, None)] + [(i, i, 1.0) for i in range(50)]
    return spark.createDataFrame(rows, "a long, b long, x double").repartition(3)


def _shuffled_rows(found):
    """Rows that the shuffles of ``found``, which has been collected, have written."""
    written, left = 0, [found._jdf.queryExecution().executedPlan().executedPlan().plan()]
    while left:
        step = left.pop()
        if step.nodeName() == "ShuffleQueryStage":
            written += step.shuffle().metrics().apply("shuffleRecordsWritten").value()
        left += [step.children().apply(i) for i in range(step.children().size())]
    return written


@pytest.mark.parametrize("most", [1 << 22, 1])
def test_copies_equal_a_plain_grouping(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_HASHES", most)
    rows = _rows(spark)
    plain = rows.groupBy("a", "b", "x").agg(F.count(F.lit(1)).alias("n"))
    hashes = repeats.repeated_hashes(rows)
    found = repeats.counted_rows(rows, hashes, "n")
    assert plain.exceptAll(found).isEmpty() and found.exceptAll(plain).isEmpty()
    several = repeats.counted_rows(rows, hashes, "n", repeated_only=True)
    assert sorted(r.n for r in several.collect()) == [2, 2, 3]
    hashes.remove()


def test_rows_that_share_only_a_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(repeats, "row_hash", lambda df: F.lit(5).cast("long"))
    rows = _rows(spark)
    found = repeats.counted_rows(rows, repeats.repeated_hashes(rows), "n")
    assert found.count() == rows.distinct().count()


def test_unique_rows_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(1000).selectExpr("id % 999 a", "'x' b").write.parquet(path)
    rows = spark.read.parquet(path)
    found = repeats.counted_rows(rows, repeats.repeated_hashes(rows), "n")
    assert found.count() == 999
    found.collect()
    assert 1 <= _shuffled_rows(found) <= 2


def test_rows_with_keys_of_their_own_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(1000).selectExpr("id % 999 a", "if(id = 5, 6, id % 999) b", "'x' c").write.parquet(path)
    rows = spark.read.parquet(path)
    suite = Suite(rows, [R.resolve(b, rows.schema, spark) for b in (
        R.Binding(1, 3, 1, R.PRIMARY_KEY_CHECK, "a"), R.Binding(2, 5, 1, R.DUPLICATE_VALUES_CHECK, "b"),
        R.Binding(3, 4, 1, R.DUPLICATE_RECORDS_CHECK, None))])
    found = suite.distinct_rows()
    assert sorted((r.a, r.b, r[suite.n]) for r in found.where("__o0 or __o1").collect()) == [
        (0, 0, 2), (5, 6, 1), (6, 6, 1)]
    assert found.count() == 999
    found.collect()
    assert 1 <= _shuffled_rows(found) <= 100
    suite.release()


def test_a_rule_is_evaluated_once_for_its_labels(spark):
    rows = spark.createDataFrame([("a",), ("bb",), (None,)], "code string").repartition(2)
    suite = Suite(rows, [R.resolve(R.Binding(1, 10, 1, R.COLUMN_LENGTH_CHECK, "code", "2"), rows.schema, spark)])
    flagged = suite.flagged_input()
    assert flagged._jdf.queryExecution().optimizedPlan().toString().count("length(") == 1
    assert {r.code: len(r.failed_rules_info) for r in flagged.collect() if r.code} == {"a": 1, "bb": 0}

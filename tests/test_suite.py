"""Suite-level properties: agreement with single rules, the split, ids and outcomes."""

import pytest
from pyspark.sql import functions as F
from qualis.functions.text import text_columns
from qualis.jobs.rules import check_rows
from qualis.operators.suite import Suite, replicate
from qualis.plans.preflight import entity_data, entity_suite
from qualis.sources.config import Config


@pytest.fixture(scope="module")
def feed_suite(spark, odd):
    config = Config.load(spark, odd)
    return entity_suite(spark, config, odd, 101)


def test_suite_counts_agree_with_rules_run_singly(spark, feed_suite):
    # A binding whose rule id appears twice in the rule master is evaluated once per rule row,
    # so results are compared as multisets of (binding, failed rows).
    results = sorted((r.ep_id, r.failed_records_count) for r in feed_suite.results().collect())
    singles = sorted((c.binding.ep_id, check_rows(spark, feed_suite.data, c.binding).count())
                     for c in feed_suite.checks)
    assert results == singles


def test_tagged_failures_are_the_union_of_failing_rows(spark, feed_suite):
    tagged = feed_suite.tagged_failures()
    expected = None
    failed = {r.ep_id for r in feed_suite.results().collect() if r.er_status == "Fail"}
    for check in feed_suite.checks:
        if check.binding.ep_id not in failed:
            continue
        rows = check_rows(spark, feed_suite.data, check.binding)
        labelled = rows.select(*text_columns(rows), F.lit(check.binding.label).alias("failed_rule"))
        expected = labelled if expected is None else expected.unionByName(labelled)
    assert tagged.exceptAll(expected.distinct()).count() == 0
    assert expected.distinct().exceptAll(tagged).count() == 0


def test_split_removes_one_copy_per_invalid_record(spark, feed_suite):
    data = feed_suite.data
    invalid = feed_suite.invalid_records()
    valid = feed_suite.valid_records()
    assert valid.count() == data.count() - invalid.count()
    assert invalid.count() == invalid.drop("failed_rules_info").distinct().count()
    # Valid plus one copy of each invalid record is the input, as a multiset.
    back = invalid.drop("failed_rules_info")
    typed = valid.select(*text_columns(valid)).unionByName(back)
    assert typed.exceptAll(data.select(*text_columns(data))).count() == 0
    assert data.select(*text_columns(data)).exceptAll(typed).count() == 0


def test_all_copies_mode_quarantines_every_copy(spark, feed_suite):
    every = Suite(feed_suite.data, feed_suite.checks + feed_suite.errors, copies="all")
    labelled = every.labelled_rows()
    bad = labelled.where(F.size("failed_rules_info") > 0).agg(F.sum(every.n)).first()[0]
    assert every.valid_records().count() == feed_suite.data.count() - bad


def test_replicate_spreads_heavy_rows(spark, monkeypatch):
    from qualis.operators import suite as suite_module
    monkeypatch.setattr(suite_module, "COPY_CHUNK", 3)
    frame = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 3)], "k string, n long")
    out = replicate(frame, "n", ["k"]).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"a": 10, "b": 1, "d": 3}


def test_no_binding_fails_the_verdict(spark, sf):
    config = Config.load(spark, sf)
    data = entity_data(spark, config, sf, 101)
    s = Suite(data, []).summary().first()
    assert (s.passed, s.errored, s.verdict, s.critical_passed) == (0, 0, False, True)

"""User rules: over rows or the whole table, and those that raise; NULL modes; failure impact."""

import pytest
from pyspark.sql import functions as F

from qualis.functions.rules import Binding, RuleRegistry, resolve
from qualis.jobs import profiles as profile_jobs
from qualis.jobs.rules import TRANSIT_BINDING, check_rows, feed_rules
from qualis.operators.suite import Suite
from qualis.plans.preflight import entity_suite
from qualis.sources.config import Config

rules = RuleRegistry()


@rules.register("above_average_check", whole_table=True)
def above_average(data, column_name, parameter):
    return data.crossJoin(data.agg(F.avg(column_name).alias("mean"))).where(
        F.col(column_name) > F.col("mean")).drop("mean")


@rules.register("whole_number_check")
def whole_number(column, parameter):
    return F.raise_error("no whole number").cast("boolean") | column.isNull()


@rules.register("broken_check", whole_table=True)
def broken(data, column_name, parameter):
    return data.where("no_such_column > 1")


def _binding(i, rule, column="x", **more):
    return Binding(i, i, 1, rule, column, is_critical="Y", **more)


def test_table_rules_take_part_in_results_labels_and_split(spark):
    data = spark.createDataFrame([(1, "a"), (1, None), (9, None), (9, None), (None, "b")], "x int, y string")
    names = ["above_average_check", "null_check", "whole_number_check", "broken_check"]
    suite = Suite(data, [resolve(_binding(i, n), data.schema, spark, rules) for i, n in enumerate(names)])
    found = {r.ep_id: r.failed_records_count for r in suite.results().collect()}
    assert found == {0: 2, 1: 1}
    assert {r.ep_id: r.outcome for r in suite.outcomes().collect()} == {0: 1, 1: 1, 2: 3, 3: 3}
    invalid = {(r.x, tuple(r.failed_rules_info)) for r in suite.invalid_records(as_text=False).collect()}
    assert invalid == {(9, ("'x':'above_average_check'",)), (None, ("'x':'null_check'",))}
    assert sorted(r.x for r in suite.valid_records().collect()) == [1, 1, 9]
    assert suite.failing_rows(suite.checks[0]).count() == 2


def test_transit_after_delivery_is_labelled_in_the_feed(spark, sf):
    suite = entity_suite(spark, Config.load(spark, sf), sf, 101, registry=feed_rules, extra=[TRANSIT_BINDING])
    rows = check_rows(spark, suite.data, TRANSIT_BINDING, feed_rules)
    labelled = suite.tagged_failures().where(F.col("failed_rule") == TRANSIT_BINDING.label)
    assert labelled.count() == rows.distinct().count() > 0


@pytest.mark.parametrize("mode,failed", [("on_failure", 0), ("fail", 2), ("ignore", 0)])
def test_null_modes_without_a_violation(spark, mode, failed):
    data = spark.createDataFrame([(5,), (None,), (None,)], "x int")
    binding = _binding(1, "min_value_constraint_check", parameter_value="1", nulls=mode)
    result = Suite(data, [resolve(binding, data.schema, spark)]).results().first()
    assert (result.failed_records_count, result.er_status) == (failed, "Fail" if failed else "Pass")


def test_distinct_estimates_are_near_the_exact_counts(spark, sf):
    exact = {r.column_name: r.distinct_count for r in profile_jobs.column_stats(spark, sf).collect()}
    for r in profile_jobs.approx_distinct(spark, sf).collect():
        n = exact.pop(r.column_name)
        assert r.approx_distinct == n if n <= 100 else abs(r.approx_distinct - n) <= 0.05 * n
    assert not exact


def test_sound_rules_are_tried_in_one_scan(spark, monkeypatch):
    rules = RuleRegistry()
    for i in range(8):
        rules.register(f"rule_{i}")(lambda column, parameter, i=i: column == F.lit(i))
    rules.register("faulty")(lambda column, parameter: F.raise_error(F.lit("made to fail")).cast("boolean"))
    data = spark.range(8).withColumnRenamed("id", "k")
    resolve_one = lambda i, name: resolve(Binding(i, i, 1, name, "k"), data.schema, spark, rules)
    sound = [resolve_one(i, f"rule_{i}") for i in range(8)]
    scans, agg = [], type(data).agg
    monkeypatch.setattr(type(data), "agg", lambda self, *columns: scans.append(len(columns)) or agg(self, *columns))
    assert len(Suite(data, sound).checks) == 8 and scans == [8]
    suite = Suite(data, [*sound, resolve_one(9, "faulty")])
    assert [c.binding.ep_id for c in suite.errors] == [9] and len(suite.checks) == 8

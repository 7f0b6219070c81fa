"""The forty single-column rule scenarios: violations and failing rows of each rule."""

import pytest
from pyspark.sql import types as T

from qualis.functions import rules as R
from qualis.operators.suite import Suite

S, I = T.StringType(), T.LongType()

# (rule, values, column type, parameter, violations, failing rows)
SCENARIOS = [
    (R.NULL_CHECK, ["a", ""], S, None, 0, 0),
    (R.NULL_CHECK, ["a", None], S, None, 1, 1),
    (R.NULL_CHECK, [None, None], S, None, 2, 2),
    (R.EMPTY_STRING_CHECK, ["a", " b "], S, None, 0, 0),
    (R.EMPTY_STRING_CHECK, ["a", "", "  ", None], S, None, 2, 2),
    (R.EMPTY_STRING_CHECK, ["", ""], S, None, 2, 2),
    (R.PRIMARY_KEY_CHECK, [1, 2, 3], I, None, 0, 0),
    (R.PRIMARY_KEY_CHECK, [1, 1, 2], I, None, 1, 1),
    (R.PRIMARY_KEY_CHECK, [1, None], I, None, 1, 1),
    (R.PRIMARY_KEY_CHECK, [1, 1, None, 2], I, None, 2, 2),
    (R.PRIMARY_KEY_CHECK, [None, None], I, None, 1, 1),
    (R.DUPLICATE_RECORDS_CHECK, [1, 2], I, None, 0, 0),
    (R.DUPLICATE_RECORDS_CHECK, [1, 1, 1, 2], I, None, 1, 1),
    (R.DUPLICATE_RECORDS_CHECK, [1], I, None, 0, 0),
    (R.DUPLICATE_RECORDS_CHECK, [1, None], I, None, 0, 0),
    (R.DUPLICATE_RECORDS_CHECK, [1, 1, None, None], I, None, 2, 2),
    (R.DUPLICATE_VALUES_CHECK, [1, 2], I, None, 0, 0),
    (R.DUPLICATE_VALUES_CHECK, [1, 1, 2], I, None, 1, 1),
    (R.DUPLICATE_VALUES_CHECK, [1], I, None, 0, 0),
    (R.DUPLICATE_VALUES_CHECK, [1, 2, None], I, None, 0, 0),
    (R.DUPLICATE_VALUES_CHECK, [1, 1, None, None], I, None, 2, 1),
    (R.EXPECTED_VALUE_CHECK, ["a", "a"], S, "a", 0, 0),
    (R.EXPECTED_VALUE_CHECK, ["a", "b", None], S, "a", 1, 2),
    (R.EXPECTED_VALUE_CHECK, ["b", "c"], S, "a", 2, 2),
    (R.EXPECTED_VALUE_CHECK, [None, None], S, "a", 0, 0),
    (R.DATE_FORMAT_CHECK, ["2024-01-05", "2024-02-29"], S, "yyyy-MM-dd", 0, 0),
    (R.DATE_FORMAT_CHECK, ["2024-01-05", "05/01/2024", "2024-1-5"], S, "yyyy-MM-dd", 2, 2),
    (R.DATE_FORMAT_CHECK, ["x", "2023-02-29"], S, "yyyy-MM-dd", 2, 2),
    (R.DATE_FORMAT_CHECK, [None, None], S, "yyyy-MM-dd", 2, 2),
    (R.MIN_VALUE_CHECK, [10, 11], I, "10", 0, 0),
    (R.MIN_VALUE_CHECK, [9, 10, None], I, "10", 1, 2),
    (R.MIN_VALUE_CHECK, [1, 2], I, "10", 2, 2),
    (R.MIN_VALUE_CHECK, [None, None], I, "10", 0, 0),
    (R.MAX_VALUE_CHECK, [9, 10], I, "10", 0, 0),
    (R.MAX_VALUE_CHECK, [10, 11, None], I, "10", 1, 2),
    (R.MAX_VALUE_CHECK, [11, 12], I, "10", 2, 2),
    (R.MAX_VALUE_CHECK, [None, None], I, "10", 0, 0),
    (R.COLUMN_LENGTH_CHECK, ["ab", "é "], S, "2", 0, 0),
    (R.COLUMN_LENGTH_CHECK, ["ab", "abc", None], S, "2", 1, 1),
    (R.COLUMN_LENGTH_CHECK, ["", "a"], S, "2", 2, 2),
]


def _suite(spark, rule, values, dtype, param):
    schema = T.StructType([T.StructField("c", dtype)])
    df = spark.createDataFrame([(v,) for v in values], schema)
    column = None if rule == R.DUPLICATE_RECORDS_CHECK else "c"
    binding = R.Binding(1, 1, 1, rule, column, param, "Y")
    check = R.resolve(binding, df.schema, spark)
    assert check.ok, check.status
    return Suite(df, [check]), check


@pytest.mark.parametrize("rule,values,dtype,param,violations,failing", SCENARIOS)
def test_rule_scenario(spark, rule, values, dtype, param, violations, failing):
    suite, check = _suite(spark, rule, values, dtype, param)
    m = suite.metrics().first()
    assert m["__v0"] == violations
    assert m["__f0"] == failing
    assert suite.failing_rows(check).count() == failing
    status = suite.results().first().er_status
    assert status == ("Fail" if violations > 0 else "Pass")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        suite, _ = _suite(spark, R.MIN_VALUE_CHECK, [9, 10, 11], I, "10.5")
        assert suite.metrics().first()["__v0"] == 2
        suite, _ = _suite(spark, R.DATE_FORMAT_CHECK, ["2024-13-01", "bad"], S, "yyyy-MM-dd")
        assert suite.metrics().first()["__v0"] == 2
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_resolution_statuses(spark):
    schema = T.StructType([T.StructField("d", S), T.StructField("w", T.DoubleType())])
    cases = [
        (R.Binding(1, 1, 1, "column_count_check", None, "3"), R.UNKNOWN_RULE),
        (R.Binding(1, 1, 1, None, "d"), R.UNKNOWN_RULE),
        (R.Binding(1, 1, 1, "Null_Check", "d"), R.UNKNOWN_RULE),
        (R.Binding(1, 1, 1, R.NULL_CHECK, "missing"), R.MISSING_COLUMN),
        (R.Binding(1, 1, 1, R.NULL_CHECK, ""), R.MISSING_COLUMN),
        (R.Binding(1, 1, 1, R.DUPLICATE_RECORDS_CHECK, None), R.OK),
        (R.Binding(1, 1, 1, R.EXPECTED_VALUE_CHECK, "d", ""), R.BAD_PARAMETER),
        (R.Binding(1, 1, 1, R.MAX_VALUE_CHECK, "w", "ten"), R.BAD_PARAMETER),
        (R.Binding(1, 1, 1, R.MAX_VALUE_CHECK, "w", "10.5e3"), R.OK),
        (R.Binding(1, 1, 1, R.COLUMN_LENGTH_CHECK, "d", "2.5"), R.BAD_PARAMETER),
        (R.Binding(1, 1, 1, R.DATE_FORMAT_CHECK, "d", "YYYY-MM-DD"), R.BAD_PATTERN),
        (R.Binding(1, 1, 1, R.DATE_FORMAT_CHECK, "d", "dd/MM/yyyy"), R.OK),
    ]
    for binding, status in cases:
        assert R.resolve(binding, schema, spark).status == status, binding


def test_nan_exceeds_every_maximum_and_passes_minimums(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "w double")
    high = R.resolve(R.Binding(1, 1, 1, R.MAX_VALUE_CHECK, "w", "10"), df.schema, spark)
    low = R.resolve(R.Binding(2, 1, 1, R.MIN_VALUE_CHECK, "w", "0"), df.schema, spark)
    m = Suite(df, [high, low]).metrics().first()
    assert (m["__v0"], m["__f0"], m["__v1"], m["__f1"]) == (1, 2, 0, 0)


def test_text_bounds_compare_as_text(spark):
    df = spark.createDataFrame([("2025-12-31",), ("",), (" 2026-01-05",), ("31/12/2025",),
                                ("2026-01-01",)], "d string")
    check = R.resolve(R.Binding(1, 1, 1, R.MIN_VALUE_CHECK, "d", "2026-01-01"), df.schema, spark)
    assert Suite(df, [check]).metrics().first()["__v0"] == 3


def test_key_rule_when_key_is_not_first_column(spark):
    df = spark.createDataFrame([("x", 1), ("y", 1), ("y", 1), ("z", 2)], "a string, k long")
    pk = R.resolve(R.Binding(1, 3, 1, R.PRIMARY_KEY_CHECK, "k"), df.schema, spark)
    suite = Suite(df, [pk])
    rows = suite.failing_rows(pk)
    assert rows.columns == ["a", "k"]
    assert sorted(tuple(r) for r in rows.collect()) == [("x", 1), ("y", 1)]


def test_a_four_letter_year_takes_four_digits_only(spark):
    texts = ["2026-01-05", "-2026-01-05", "+12026-01-05", "12026-01-05", "0001-01-01", "26-01-05", "2026-13-05", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    check = R.resolve(R.Binding(1, 7, 1, R.DATE_FORMAT_CHECK, "d", "yyyy-MM-dd"), df.schema, spark)
    assert {r.d for r in df.where(~check.fails).collect()} == {"2026-01-05", "0001-01-01"}


def test_names_with_percent_signs_are_reported(spark):
    df = spark.createDataFrame([(None,)], "`disc%d` string")
    check = R.resolve(R.Binding(1, 1, 1, R.NULL_CHECK, "disc%d"), df.schema, spark)
    assert "disc%d: 1 violations" in Suite(df, [check]).results().first().error_message

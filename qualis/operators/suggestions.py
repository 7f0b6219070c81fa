"""Rule bindings that a table's data already keeps to, as a start for its suite."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions import rules as R
from qualis.functions.text import col


def _column_suggestions(table: str, df: DataFrame, name: str) -> DataFrame:
    """Per rule: how many values of a column are checked and how many pass.

    Values are counted, then summed per length, then in all, so each step starts from fewer rows
    and a frequent value is reduced within each task.
    """
    text = isinstance(df.schema[name].dataType, T.StringType)
    value, n = F.col("value"), F.col("n")
    values = df.groupBy(col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    lengths = values.groupBy(F.length("value") if text else F.lit(None).cast("int")).agg(
        F.sum("n").alias("rows"), F.sum(F.when(value.isNotNull(), n)).alias("present"),
        F.count_if(value.isNotNull() & (n == 1)).alias("single"),
        *([F.sum(F.when(F.trim("value") != "", n)).alias("filled"),
           F.max(F.when(value.isNotNull(), F.struct("n", "value"))).alias("value")] if text else [])
    ).toDF("length", "rows", "present", "single", *(["filled", "value"] if text else []))
    total = lengths.agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum("present"), F.lit(0)).alias("present"),
        F.sum("single").alias("single"),
        *([F.coalesce(F.sum("filled"), F.lit(0)).alias("filled"), F.max("value").alias("value"),
           F.max(F.when(F.col("length").isNotNull(), F.struct("present", "length"))).alias("length")]
          if text else []))
    found = [(R.NULL_CHECK, None, "rows", "present"), (R.DUPLICATE_VALUES_CHECK, None, "present", "single")]
    if text:
        found += [(R.EMPTY_STRING_CHECK, None, "present", "filled"),
                  (R.COLUMN_LENGTH_CHECK, "length.length", "present", "length.present"),
                  (R.EXPECTED_VALUE_CHECK, "value.value", "present", "value.n")]
    rows = [F.struct(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(rule).alias("rule_name"),
        (F.col(parameter) if parameter else F.lit(None)).cast("string").alias("parameter_value"),
        F.col(checked).alias("checked"), F.col(passing).alias("passing"))
        for rule, parameter, checked, passing in found]
    return total.select(F.inline(F.array(*rows)))


def suggested_bindings(tables: dict[str, DataFrame], percent: int = 98) -> DataFrame:
    """Rules that at least ``percent`` of a column's checked values pass, for all columns.

    NULL values are checked by the NULL rule only.  The suggested length and expected value are the
    column's most frequent ones.
    """
    found = [_column_suggestions(table, df, name) for table, df in tables.items() for name in df.columns]
    return reduce(DataFrame.unionAll, found).where(
        (F.col("checked") > 0) & (F.col("passing") * 100 >= F.col("checked") * percent))

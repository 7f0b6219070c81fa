"""Whole-table profiles, each computed in as few passes as the statistic allows.

* NULL counts of every column: one aggregate.
* Surplus copies: one grouping on every column (partial aggregation collapses repeated rows
  before the shuffle), then a global sum.
* Exact column statistics: one aggregate for counts and lengths, one single-column grouping
  per column for distinct counts.
* Approximate distinct counts: one pass with a HyperLogLog sketch per column.
* Quantiles: one ``percentile_approx`` pass per column set, rank error 1/10000.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.text import col, short_type
from qualis.operators.repeats import counted_rows, repeated_hashes

# Distinct-value sketches hold 2 ** SKETCH_BITS registers: a standard error below 1 %.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, ordinal, null_count`` for every column, in one pass."""
    names = df.columns
    agg = df.agg(*[F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                              F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(names)])
    return agg.select(F.inline(rows)).select(
        "column_name", F.col("ordinal").cast("int"), F.col("null_count").cast("long"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null counts with the table name and row count, for catalog-wide profiles."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                              F.col(f"__n{i}").alias("null_count")) for i, c in enumerate(names)])
    return agg.select("__rows", F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("ordinal").cast("int"),
        F.col("__rows").cast("long").alias("rows"), F.col("null_count").cast("long"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, total_rows, distinct_rows, surplus_rows`` (NULL and NaN compare equal)."""
    surplus = counted_rows(df, repeated_hashes(df), "__copies", repeated_only=True).agg(
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).alias("surplus_rows"))
    return df.agg(F.count(F.lit(1)).alias("total_rows")).crossJoin(F.broadcast(surplus)).select(
        F.lit(table_name).alias("table_name"), "total_rows",
        (F.col("total_rows") - F.col("surplus_rows")).alias("distinct_rows"), "surplus_rows")


def column_set(spark: SparkSession, df: DataFrame, expected: list[str]) -> DataFrame:
    """Names missing from and unexpected in ``df`` compared with ``expected`` (case matters)."""
    actual = set(df.columns)
    wanted = set(expected)
    missing, unexpected = sorted(wanted - actual), sorted(actual - wanted)
    return spark.createDataFrame(
        [(missing, unexpected, not missing and not unexpected)],
        "missing array<string>, unexpected array<string>, passed boolean")


def column_type(spark: SparkSession, df: DataFrame, table_name: str, column: str,
                expected: str) -> DataFrame:
    """Whether ``column`` has exactly the Spark type named ``expected``."""
    actual = {f.name: short_type(f.dataType) for f in df.schema.fields}.get(column)
    return spark.createDataFrame(
        [(table_name, column, expected, actual, actual == expected)],
        "table_name string, column_name string, expected_type string, actual_type string, "
        "passed boolean")


def distinct_counts(df: DataFrame) -> DataFrame:
    """``column_name, distinct_count``: exact distinct non-NULL values of every column.

    Each column is counted by its own grouping over a one-column projection (Parquet reads only
    that column), so no row is copied once per column as multi-column distinct aggregates do;
    the branches run as one job.  NaN counts as one value.
    """
    frames = [df.select(col(c).alias("__v")).where(F.col("__v").isNotNull()).distinct()
              .agg(F.count(F.lit(1)).alias("distinct_count"))
              .select(F.lit(c).alias("column_name"), "distinct_count")
              for c in df.columns]
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_stats(df: DataFrame) -> DataFrame:
    """Exact per-column counts, blanks, distinct values and text lengths.

    Counts, blanks and lengths of every column come from one aggregate; distinct counts from
    :func:`distinct_counts`.
    """
    aggs, structs = [], []
    for i, f in enumerate(df.schema.fields):
        c = col(f.name)
        text = isinstance(f.dataType, T.StringType)
        aggs += [F.count(c).alias(f"__nn{i}"), F.count_if(c.isNull()).alias(f"__nu{i}")]
        if text:
            aggs += [F.count_if(F.trim(c) == "").alias(f"__b{i}"),
                     F.min(F.length(c)).alias(f"__lo{i}"), F.max(F.length(c)).alias(f"__hi{i}")]
        structs.append(F.struct(
            F.lit(i).alias("__i"),
            F.lit(f.name).alias("column_name"),
            F.col(f"__nn{i}").cast("long").alias("non_null_count"),
            F.col(f"__nu{i}").cast("long").alias("null_count"),
            (F.col(f"__b{i}") if text else F.lit(None)).cast("long").alias("blank_count"),
            (F.col(f"__lo{i}") if text else F.lit(None)).cast("int").alias("min_length"),
            (F.col(f"__hi{i}") if text else F.lit(None)).cast("int").alias("max_length")))
    counts = df.agg(*aggs).select(F.inline(F.array(*structs)))
    return counts.join(distinct_counts(df), "column_name").select(
        "column_name", "non_null_count", "null_count", "blank_count",
        F.col("distinct_count").cast("long"), "min_length", "max_length")


def approx_distinct(df: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL values per column, from one sketch per column in one pass."""
    estimates = []
    for name in df.columns:
        hashed = F.when(col(name).isNotNull(), F.xxhash64(col(name)))
        estimates.append(F.struct(F.lit(name).alias("column_name"), F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)), F.lit(0)).alias("approx_distinct")))
    return df.agg(F.array(*estimates).alias("__e")).select(F.inline("__e"))


def numeric_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> DataFrame:
    """``column_name, probability, value``: approximate quantiles, NULL and NaN excluded."""
    frames = []
    for name in columns:
        c = col(name).cast("double")
        kept = df.select(c.alias("__x")).where(F.col("__x").isNotNull() & ~F.isnan("__x"))
        q = kept.agg(F.percentile_approx("__x", probabilities, QUANTILE_ACCURACY).alias("__q"))
        frames.append(q.select(F.posexplode("__q").alias("__i", "value")).select(
            F.lit(name).alias("column_name"),
            F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]),
                         F.col("__i") + 1).alias("probability"),
            F.col("value").cast("double")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def heavy_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Non-NULL values of ``column`` holding at least ``share`` of all rows, with row counts.

    Counting is a partial aggregation on the value, so a value holding most rows is collapsed
    per task before the shuffle; the total is one more aggregate read through a broadcast of
    exactly one row.
    """
    counts = df.groupBy(col(column).alias(column)).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(col(column).isNotNull() & (F.col("approx_rows") >= F.col("__n") * F.lit(share)))
            .select(col(column), F.col("approx_rows").cast("long")))

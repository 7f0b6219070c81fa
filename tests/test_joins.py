"""Joins on keys that hold a large part of the rows."""

import pytest
from pyspark.sql import functions as F

from qualis.operators.joins import frequent_keys, salted_join, with_likely


def _rows(spark, n=24_000):
    """Half of the rows have one key, a sixth none; each of the two groups holds equal rows only."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 3 == 0, None).otherwise(F.col("id"))
    return spark.range(0, n, 1, 16).select(key.alias("k"), F.when(F.col("id") % 2 == 0, "same").otherwise("other").alias("__salt"))


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_no_task_gets_more_than_its_share(spark, how):
    before = {name: spark.conf.get(name) for name in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lookup = spark.range(24_000).where("id % 5 = 0 or id = 7").select(F.col("id").alias("__k"), F.lit(True).alias("hit"))
        joined = salted_join(_rows(spark), "k", lookup, "__k", how)
        if how == "left_anti":
            assert joined.where("k = 7").count() == 0
            assert joined.columns == ["k", "__salt"]
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_equals_a_plain_join(spark):
    rows = _rows(spark, 3_000)
    lookup = spark.range(3_000).where("id % 5 = 0 or id = 7").select(F.col("id").alias("__k"), F.col("id").alias("v"))
    for how in ("left", "left_anti"):
        plain, salted = rows.join(lookup, rows.k == lookup["__k"], how), salted_join(rows, "k", lookup, "__k", how)
        assert plain.exceptAll(salted).isEmpty() and salted.exceptAll(plain).isEmpty()


def test_frequent_keys_are_few(spark):
    found = frequent_keys(_rows(spark, 60_000), "k")
    assert [(r[0], r[1]) for r in found.collect()] == [(7, 5_001)]
    assert frequent_keys(_rows(spark, 0), "k").count() == 0


def test_no_key_of_a_lookup_is_missed_and_few_others_pass(spark):
    lookup = spark.range(0, 20_000, 2).withColumnRenamed("id", "found")
    rows = with_likely(spark.range(20_000), F.col("id"), lookup, "found", "likely").where("likely")
    ids = {r.id for r in rows.collect()}
    assert ids >= set(range(0, 20_000, 2)) and len(ids) < 12_500
    none = with_likely(spark.range(5), F.col("id"), lookup.where("found < 0"), "found", "likely")
    assert none.where("likely").isEmpty() and none.count() == 5

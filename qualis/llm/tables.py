"""Intermediate tables, bounded groups of rows and connected components.

Nothing here gathers a group of unbounded size in one task: groups are counted with partial
aggregation and processed in blocks of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.session import scratch_path

SALTS = 64


class Scratch:
    """Tables of one job in the folder that the cluster shares.

    They are written, so a lost executor costs no recomputation, and removed when the job
    ends; what the job returns must not read from them any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, scratch_path(spark, purpose)

    def __enter__(self) -> Scratch:
        return self

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str = "") -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __exit__(self, *error) -> None:
        self.drop()


def in_blocks(scratch: Scratch, rows: DataFrame, key: str, member: str, size: int,
              copies: str | None = None) -> DataFrame:
    """Deal the rows of every key with several rows into groups of about ``size`` to compare.

    A key with at most ``size`` rows is one group.  A larger one is cut into parts, and each pair
    of parts is a group, so any two rows of a key meet in at least one group.  Adds the column
    ``block``, the group's number.  The counts are a written table: both sides of the join are
    then shuffled for it, and adaptive execution can split a hot key.  With ``copies``, a row
    that stands for several counts as a key with several rows.
    """
    name = f"{key}-counts"
    total = F.sum(copies) if copies else F.count("*")
    counts = scratch.save(rows.groupBy(key).agg(F.count("*").alias("__n"), total.alias("__all"))
                          .where("__all > 1").drop("__all"), name)
    parts = F.ceil(F.col("__n") / size)
    own = F.pmod(F.xxhash64(F.col(member), F.lit(key)), parts)
    others = F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda x: x != F.col("__own")))
    return (rows.join(counts, key).withColumn("__own", own)
            .withColumn("__other", F.explode(others))
            .withColumn("block", F.xxhash64(key, F.least("__own", "__other"),
                                            F.greatest("__own", "__other")))
            .drop("__n", "__own", "__other"))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str = "block") -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that each group of equal keys arrives whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        if held and held[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def group_limits(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def with_least(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the least ``value`` of all rows with the same ``key``.

    A key's rows are dealt over salts and its least value goes back over the same salts, so no
    task holds all rows of a frequent key.  Rows with a NULL key are left out.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(value), F.lit(SALTS)))
    least = (salted.groupBy(key, "salt").agg(F.min(value).alias(name))
             .groupBy(key).agg(F.min(name).alias(name), F.collect_list("salt").alias("salts"))
             .select(key, name, F.explode("salts").alias("salt")))
    return salted.join(least, [key, "salt"]).drop("salt")


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the least of u and its neighbours."""
    return with_least(edges, "u", "v", "m").withColumn("m", F.least("u", "m"))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has one link at most, to a node that has none itself."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or up > 0 and down > 0").isEmpty()


def components(scratch: Scratch, edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of the edges (u, v): rows (node, component), the least node in each.

    Alternates two local steps until all links lead to a least node: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones.  The number of rounds grows with
    the logarithm of the longest path.  The edges stay distributed.
    """
    links = edges.where("u <> v").selectExpr("greatest(u, v) u", "least(u, v) v").distinct()
    links, step = scratch.save(links, f"{name}-0"), 0
    while not _is_settled(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_minimum(both).where("v > u").selectExpr("v u", "m v").distinct()
        small = _with_minimum(large)
        step += 1
        links = scratch.save(small.selectExpr("v u", "m v").union(small.selectExpr("u", "m v"))
                             .where("u <> v").distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return (links.selectExpr("u node", "v component")
            .union(links.selectExpr("v node", "v component").distinct()))

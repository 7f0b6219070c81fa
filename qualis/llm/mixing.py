"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualis.llm.tables import Scratch
from qualis.session import cut_lineage
from qualis.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 64
PARTS = 256


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add to (source, source_size) the ``target`` size of each source.

    Sources in code point order, NULL last, take the ``weights`` in turn and share the total size
    by them.  No target exceeds ``most`` times the source's size; what is left over is shared
    again by weight.  Filling the sources in order of how soon they are full gives the level at
    which the rest share.
    """
    ranked = sources.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod("rank", F.lit(len(weights))) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = (ranked.withColumn("weight", weight).withColumn("limit", limit)
               .withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("level", level))
    first_unfilled = F.min(F.when(F.col("level") <= F.col("full_at"),
                                  F.struct("full_at", "rank", "level"))).over(everything)
    return leveled.withColumn("share", first_unfilled["level"] * F.col("weight")).select(
        "source", "source_size",
        F.least("limit", F.coalesce("share", "limit")).alias("target"))


def _tilt(size: F.Column, target: F.Column) -> F.Column:
    """Dual variable of a source: the logarithm of its documents' rate, by Newton's method.

    Relative to taking every word once, the entropy is greatest when all documents of a source
    share one tilt, so the dual's slope and curvature follow from the source's total alone.
    """
    ratio = target / size
    step = lambda tilt, _: tilt - F.lit(1.0) + ratio * F.exp(-tilt)
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step)


def _quotas(sizes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies that the documents of each size of one source give together.

    The rows are a source's distinct sizes, so their number is bounded by its longest document.
    """
    sizes = sizes.sort_values("size", ascending=False)
    owed, quotas = 0.0, []
    for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"], strict=True):
        owed += size * n * rate
        wanted = round(owed / size) if size else 0
        quotas.append(int(min(max(wanted, n * math.floor(rate)), n * math.ceil(rate))))
        owed -= quotas[-1] * size
    return sizes.assign(quota=quotas)[["source", "size", "n", "quota", "source_size", "target"]]


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3,
                id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decide how often each document enters a mix whose sources have the given weights.

    Sizes are numbers of words; a NULL text has none, and a NULL source is a source.  Returns one
    row per input row: the id, ``size``, ``source_size``, ``target`` of its source, ``copies`` and
    ``taken``, the words of those copies.  No document is taken more than ``most`` times.  Reruns
    agree, as rounding depends only on the sizes and ids.

    Rates become whole copies size by size, from the longest documents to the shortest; each size
    makes up for what the longer ones took too much or too little, so a source ends within about
    one short document of its target.  Documents of one size are ranked in hashed parts, so neither
    a large source nor a frequent size is ordered in one task.
    """
    with Scratch(documents.sparkSession, "mixing") as scratch:
        sized = scratch.save(documents.select(
            F.col(id).alias("id"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(F.xxhash64(id), F.lit(PARTS)).alias("part")), "sized")
        parts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
        sizes = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
        sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
        rates = source_targets(sources, weights, most).withColumn("rate", F.when(
            F.col("source_size") > 0,
            F.least(F.exp(_tilt(F.col("source_size"), F.col("target"))), F.lit(float(most)))
        ).otherwise(0.0))
        quotas = sizes.join(rates.withColumnRenamed("source", "s"),
                            F.col("source").eqNullSafe(F.col("s"))).drop("s").groupBy("source").applyInPandas(
            _quotas, "source string, size long, n long, quota long, source_size long, target double")
        earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1))
        starts = parts.select("source", "size", "part", F.coalesce(earlier, F.lit(0)).alias("start")).join(
            quotas.withColumnsRenamed({"source": "s", "size": "z"}),
            F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).select(
            F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"),
            "start", "n", "quota", "source_size", "target")
        placed = sized.withColumn("row", F.row_number().over(
            Window.partitionBy("source", "size", "part").orderBy("id"))).join(
            starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
            & (F.col("part") == F.col("p")))
        upto = lambda position: F.floor(position * F.col("quota") / F.col("n"))
        position = F.col("start") + F.col("row")
        copies = upto(position) - upto(position - 1)
        return cut_lineage(placed.select(
            F.col("id").alias(id), "size", "source_size", "target", copies.alias("copies"),
            (copies * F.col("size")).alias("taken")))


def source_mix(spark, folder) -> DataFrame:
    """The mix of all ``documents`` with source weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))

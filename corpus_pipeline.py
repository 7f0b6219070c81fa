"""From raw documents to a training mix: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from qualis.session import scratch_path
from qualis.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a key that rows without an id have too, and that different texts of one id do not share."""
    return docs.withColumn("__key", F.xxhash64("doc_id", "text"))


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose key is not among those ``found``."""
    return keyed.join(found.select("__key").distinct(), "__key", "left_anti").drop("__key")


def drop_toxic(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic, learnt from ``labels``."""
    return toxicity.without_toxic(docs, toxicity.learnt_from_labels(spark, docs, sf_dir))


def drop_exact_copies(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates, by five-word shingles at
    80 % overlap."""
    keyed = _keyed(docs)
    similar = near_dedup.similar_documents(keyed, id="__key")
    groups = similar.where("not kept").select("component_id").distinct()
    members = similar.join(groups, "component_id").select("component_id", "__key").join(
        keyed.select("__key", "doc_id"), "__key")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__key")).alias("first")).select("first.__key")
    return _without(keyed, members.join(first, "__key", "left_anti"))


def drop_benchmark_leaks(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``, copied or edited."""
    keyed = _keyed(docs)
    return _without(keyed, decontamination.contaminated(keyed, read_table(spark, sf_dir, "benchmark"), id="__key"))


def mix(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many copies of each remaining document the mix takes, by the sources' target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is the last one's.

    The stages' tables stay in a new folder below the cluster's shared one, so a stopped run leaves
    what it had finished.
    """
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

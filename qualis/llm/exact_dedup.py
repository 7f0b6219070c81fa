"""Exact duplicates of texts that differ in white space only, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualis.llm.tables import SALTS
from qualis.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def exact_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find for each document the one that stays of all with the same text.

    Texts are equal when identical without ``WHITE_SPACE``; NULL counts as empty.  The document
    with the longest original text stays, then the one with the least id.  Returns one row per
    input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text
    without white space.  Rows that repeat the id that stays are all marked as kept.

    Copies meet first within each task, then within groups of digest and salt, and last across
    the salts; texts are compared in full each time.  The winner goes back over the same salts,
    so a text that fills a third of the table is never in one task.
    """
    described = documents.select(
        F.col(id).alias("id"), F.length(F.coalesce(text, F.lit(""))).alias("length"),
        F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").alias("content"),
        F.pmod(F.xxhash64(id), F.lit(SALTS)).alias("salt"),
    ).withColumn("digest", F.sha2("content", 256))
    # ~id falls as id rises, so the greatest pair is the longest text with the least id.
    salted = described.groupBy("digest", "salt", "content").agg(
        F.max(F.struct("length", F.bitwise_not("id").alias("rank"))).alias("best"),
        F.count("*").alias("size"))
    winners = salted.groupBy("digest", "content").agg(
        F.max("best").alias("best"), F.sum("size").alias("size"),
        F.collect_list("salt").alias("salts"))
    decided = winners.select("digest", F.bitwise_not("best.rank").alias("keep_id"),
                             F.col("size").alias("group_size"), F.explode("salts").alias("salt"))
    return described.select("id", "digest", "salt").join(decided, ["digest", "salt"]).select(
        F.col("id").alias(id), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row, with all its columns, of each group of ``exact_copies``; repeated rows count once."""
    content = F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)
    key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("none"))
    keep = exact_copies(documents, id, text).where("kept").select(
        key(id).alias("__id"), F.col("text_sha256").alias("__content")).distinct()
    return documents.withColumns({"__id": key(id), "__content": content}).join(
        keep, ["__id", "__content"], "left_semi").dropDuplicates(["__id", "__content"]).drop("__id", "__content")


def document_copies(spark, folder) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_copies(read_table(spark, folder, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
), w AS (
  SELECT doc_id, content,
         first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM w
"""

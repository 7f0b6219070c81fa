"""Schema contracts received as JSON documents.

A document is one JSON object ``{TABLE: {"columns": [{"name", "type", "nullable",
"primary_key", "foreign_key", "references": {"table", "column"}, "default_value"}, ...]}}``.
Documents are parsed with ``from_json`` on the executors, so any number of them is read as a
scan; a truncated text parses to NULL and is reported as unusable instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTRACT_SCHEMA = (
    "map<string, struct<columns: array<struct<name: string, type: string, nullable: boolean, "
    "primary_key: boolean, foreign_key: boolean, references: struct<table: string, column: string>, "
    "default_value: string>>>>"
)

COLUMN_FIELDS = ["doc_id", "table_name", "ordinal", "column_name", "data_type", "nullable",
                 "primary_key", "foreign_key", "ref_table", "ref_column", "default_value"]


def _entries(docs: DataFrame) -> DataFrame:
    """One row per document and top-level key: ``doc_id, doc_table, key, columns``."""
    parsed = docs.select("doc_id", F.trim(F.col("table_name")).alias("doc_table"),
                         "received_at",
                         F.from_json("contract_json", CONTRACT_SCHEMA).alias("__m"))
    return parsed.select("doc_id", "doc_table", "received_at",
                         F.explode("__m").alias("key", "__v")).select(
        "doc_id", "doc_table", "received_at", "key", F.col("__v.columns").alias("columns"))


def contract_columns(docs: DataFrame) -> DataFrame:
    """One row per usable document, top-level key and declared column."""
    entries = _entries(docs).where(F.size("columns") > 0)
    c = F.col("__c")
    return entries.select("doc_id", "key", F.posexplode("columns").alias("__p", "__c")).select(
        F.col("doc_id").cast("int"),
        F.col("key").alias("table_name"),
        (F.col("__p") + 1).cast("int").alias("ordinal"),
        c["name"].alias("column_name"),
        c["type"].alias("data_type"),
        c["nullable"].alias("nullable"),
        F.coalesce(c["primary_key"], F.lit(False)).alias("primary_key"),
        F.coalesce(c["foreign_key"], F.lit(False)).alias("foreign_key"),
        c["references"]["table"].alias("ref_table"),
        c["references"]["column"].alias("ref_column"),
        c["default_value"].alias("default_value"),
    )


def unusable_contracts(docs: DataFrame) -> DataFrame:
    """Documents that give no contract, with the reason: ``unparseable`` or ``no_columns``."""
    parsed = docs.select("doc_id", F.from_json("contract_json", CONTRACT_SCHEMA).alias("__m"))
    sizes = F.aggregate(F.map_values("__m"), F.lit(0),
                        lambda acc, v: acc + F.coalesce(F.size(v["columns"]), F.lit(0)))
    return parsed.select(
        F.col("doc_id").cast("int"),
        F.when(F.col("__m").isNull(), "unparseable")
        .when(F.coalesce(sizes, F.lit(0)) <= 0, "no_columns").alias("reason"),
    ).where(F.col("reason").isNotNull())


def _document_contract(entries: DataFrame) -> DataFrame:
    """Per usable document, the entry for its own table (or its only entry), with columns.

    The per-document window spans the top-level keys of one document, a handful of rows.
    """
    usable = entries.where(F.size("columns") > 0)
    per_doc = Window.partitionBy("doc_id")
    own = F.trim(F.col("key")) == F.col("doc_table")
    ranked = usable.select(
        "*", F.count(F.lit(1)).over(per_doc).alias("__keys"),
        F.max(F.when(own, F.col("key"))).over(per_doc).alias("__own"))
    return ranked.where(
        (F.col("key") == F.col("__own")) | (F.col("__own").isNull() & (F.col("__keys") == 1))
    ).select("doc_id", "doc_table", "received_at", "key", "columns")


def usable_contracts(docs: DataFrame) -> DataFrame:
    """Every received contract that declares columns, by trimmed table name; replaced ones too."""
    return _document_contract(_entries(docs)).select(
        F.col("doc_table").alias("table_name"), "doc_id", "received_at", "columns")


def _latest(docs: DataFrame) -> DataFrame:
    """Per trimmed table name, the newest usable document (ties: larger doc_id)."""
    own = _document_contract(_entries(docs))
    latest = own.groupBy(F.col("doc_table").alias("table_name")).agg(
        F.max(F.struct("received_at", "doc_id", "key", "columns")).alias("__l"))
    return latest.select("table_name", "__l.*")


def latest_versions(docs: DataFrame) -> DataFrame:
    """Current contract per table: the usable document received last (ties: larger doc_id)."""
    return _latest(docs).select("table_name", F.col("doc_id").cast("int"), "received_at",
                                F.size("columns").cast("int").alias("column_count"))


def current_columns(docs: DataFrame) -> DataFrame:
    """Declared columns of each table's current contract, named by the trimmed table name."""
    c = F.col("__c")
    return _latest(docs).select("table_name", "doc_id",
                                F.posexplode("columns").alias("__p", "__c")).select(
        "table_name", F.col("doc_id").cast("int"),
        (F.col("__p") + 1).cast("int").alias("ordinal"),
        c["name"].alias("column_name"), c["type"].alias("data_type"),
        c["nullable"].alias("nullable"),
        F.coalesce(c["primary_key"], F.lit(False)).alias("primary_key"),
        F.coalesce(c["foreign_key"], F.lit(False)).alias("foreign_key"),
        c["references"]["table"].alias("ref_table"),
        c["references"]["column"].alias("ref_column"),
        c["default_value"].alias("default_value"))


# Reference SQL (DuckDB): declared columns of usable documents.
CONTRACT_COLUMNS_SQL = """
WITH p AS (
  SELECT doc_id, CAST(contract_json AS JSON) AS j FROM contract_docs
  WHERE json_valid(contract_json)),
k AS (SELECT doc_id, unnest(json_keys(j)) AS key, j FROM p),
c AS (
  SELECT doc_id, key, unnest(CAST(json_extract(j, '$."' || key || '".columns') AS JSON[])) AS col,
         generate_subscripts(CAST(json_extract(j, '$."' || key || '".columns') AS JSON[]), 1)
           AS ordinal
  FROM k)
SELECT doc_id, key AS table_name, CAST(ordinal AS INTEGER) AS ordinal,
  json_extract_string(col, '$.name') AS column_name,
  json_extract_string(col, '$.type') AS data_type,
  CAST(json_extract(col, '$.nullable') AS BOOLEAN) AS nullable,
  coalesce(CAST(json_extract(col, '$.primary_key') AS BOOLEAN), false) AS primary_key,
  coalesce(CAST(json_extract(col, '$.foreign_key') AS BOOLEAN), false) AS foreign_key,
  json_extract_string(col, '$.references.table') AS ref_table,
  json_extract_string(col, '$.references.column') AS ref_column,
  json_extract_string(col, '$.default_value') AS default_value
FROM c
"""

# Reference SQL (DuckDB): current contract per trimmed table name.
LATEST_VERSIONS_SQL = """
WITH p AS (
  SELECT doc_id, trim(table_name, ' ') AS t, received_at, CAST(contract_json AS JSON) AS j
  FROM contract_docs WHERE json_valid(contract_json)),
k AS (SELECT doc_id, t, received_at, unnest(json_keys(j)) AS key, j FROM p),
s AS (SELECT doc_id, t, received_at, key,
             json_array_length(json_extract(j, '$."' || key || '".columns')) AS n FROM k),
u AS (SELECT * FROM s WHERE n > 0),
own AS (
  SELECT doc_id, any_value(t) AS t, any_value(received_at) AS received_at,
         coalesce(max(CASE WHEN trim(key, ' ') = t THEN key END),
                  CASE WHEN count(*) = 1 THEN any_value(key) END) AS key
  FROM u GROUP BY doc_id),
r AS (SELECT o.*, u.n, row_number() OVER (PARTITION BY o.t ORDER BY o.received_at DESC,
                                                 o.doc_id DESC) AS rn
      FROM own o JOIN u ON o.doc_id = u.doc_id AND o.key = u.key WHERE o.key IS NOT NULL)
SELECT t AS table_name, doc_id, received_at, CAST(n AS INTEGER) AS column_count FROM r
WHERE rn = 1
"""

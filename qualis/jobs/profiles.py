"""Profile jobs over the landed feed and the other entity tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from qualis.operators import profiling as P
from qualis.operators.contracts import Contracts
from qualis.operators.suggestions import suggested_bindings
from qualis.plans.preflight import entity_data
from qualis.sources.config import Config, for_entity
from qualis.sources.tables import read_table

FEED = "shipments_raw"
ENTITY_TABLES = ["shipments_raw", "account_registry", "landing_manifest", "run_results"]
QUANTILE_COLUMNS = ["weight_kg", "declared_value"]
QUANTILE_PROBABILITIES = [0.001, 0.01, 0.5, 0.99, 0.999]


def null_counts(spark, folder, table: str = FEED):
    """NULL count of every column of one table, in one pass."""
    return P.null_counts(read_table(spark, folder, table))


def duplicate_rows(spark, folder, tables: list[str] = ENTITY_TABLES):
    """Surplus copies of identical rows per table."""
    frames = [P.duplicate_rows(read_table(spark, folder, t), t) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_set(spark, folder, table: str = FEED):
    """The table's column names against those of its current contract."""
    contracts = Contracts.from_documents(read_table(spark, folder, "contract_docs"), only=[table])
    expected = [d.name for d in contracts.columns(table)]
    return P.column_set(spark, read_table(spark, folder, table), expected)


def column_type(spark, folder, table: str = "account_registry", column: str = "account_id",
                expected: str = "int"):
    """Whether one column has exactly the given Spark type."""
    return P.column_type(spark, read_table(spark, folder, table), table, column, expected)


def column_stats(spark, folder, table: str = FEED):
    """Exact nulls, blanks, distinct values and text lengths of every column."""
    return P.column_stats(read_table(spark, folder, table))


def catalog_null_profile(spark, folder, entity_ids=(101, 102, 103, 104)):
    """NULL counts of every column of each entity's table, in one job."""
    config = Config.load(spark, folder)
    names = {r.entity_id: r.entity_name for r in
             config.entities.where(F.col("entity_id").isin(list(entity_ids)))
             .select("entity_id", "entity_name").collect()}
    frames = [P.null_profile(entity_data(spark, config, folder, e), names[e])
              for e in entity_ids if e in names]
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_distinct(spark, folder, table: str = FEED):
    """Estimated distinct values of every column (exact for small counts)."""
    return P.approx_distinct(read_table(spark, folder, table))


def numeric_quantiles(spark, folder, table: str = FEED):
    """Tail and median quantiles of the feed's weight and declared value."""
    return P.numeric_quantiles(read_table(spark, folder, table), QUANTILE_COLUMNS,
                               QUANTILE_PROBABILITIES)


def heavy_accounts(spark, folder, table: str = FEED, share: float = 0.01):
    """Accounts sending at least ``share`` of the feed's rows."""
    return P.heavy_values(read_table(spark, folder, table), "account_id", share)


def binding_suggestions(spark, folder, tables=ENTITY_TABLES):
    """Rule bindings that nearly all values of the entities' tables already keep to."""
    return suggested_bindings({name: read_table(spark, folder, name) for name in tables})


# Reference SQL (DuckDB) for the jobs above with their default parameters.
NULL_COUNTS_SQL = """
WITH n AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shipments_raw)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT n.column_name, CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CAST(n.null_count AS BIGINT) AS null_count
FROM n JOIN information_schema.columns c
  ON c.table_name = 'shipments_raw' AND c.column_name = n.column_name
"""

DUPLICATE_ROWS_SQL = """
SELECT t AS table_name, CAST(total AS BIGINT) AS total_rows, CAST(d AS BIGINT) AS distinct_rows,
       CAST(total - d AS BIGINT) AS surplus_rows FROM (
  SELECT 'shipments_raw' AS t, (SELECT count(*) FROM shipments_raw) AS total,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments_raw)) AS d
  UNION ALL SELECT 'account_registry', (SELECT count(*) FROM account_registry),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM account_registry))
  UNION ALL SELECT 'landing_manifest', (SELECT count(*) FROM landing_manifest),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_manifest))
  UNION ALL SELECT 'run_results', (SELECT count(*) FROM run_results),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM run_results)))
"""

CATALOG_NULL_PROFILE_SQL = """
WITH n AS (
  SELECT 'shipments_raw' AS table_name, * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shipments_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'account_registry', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM account_registry)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'landing_manifest', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM landing_manifest)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'run_results', * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM run_results)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)),
r AS (SELECT 'shipments_raw' AS table_name, count(*) AS rows FROM shipments_raw
      UNION ALL SELECT 'account_registry', count(*) FROM account_registry
      UNION ALL SELECT 'landing_manifest', count(*) FROM landing_manifest
      UNION ALL SELECT 'run_results', count(*) FROM run_results)
SELECT n.table_name, n.column_name, CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CAST(r.rows AS BIGINT) AS rows, CAST(n.null_count AS BIGINT) AS null_count
FROM n JOIN r USING (table_name)
JOIN information_schema.columns c ON c.table_name = n.table_name AND c.column_name = n.column_name
"""

HEAVY_ACCOUNTS_SQL = """
SELECT account_id, count(*) AS approx_rows FROM shipments_raw
WHERE account_id IS NOT NULL GROUP BY account_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM shipments_raw)
"""

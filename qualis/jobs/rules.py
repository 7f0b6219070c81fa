"""One rule on its own: the failing rows of a single configured binding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import Binding, RuleRegistry, parsed_date, resolve
from qualis.operators.joins import salted_join
from qualis.operators.suite import RunContext, Suite
from qualis.plans.preflight import entity_data
from qualis.sources.config import Config, collect_bindings

FEED_ENTITY = 101

# A user rule for the carrier feed, registered by name like a built-in one.
feed_rules = RuleRegistry()


@feed_rules.register("delivery_before_ship_check")
def delivered_before_shipped(column: Column, parameter: str | None) -> Column:
    """Rows delivered (UTC calendar date) before their well-formed ``ship_date``."""
    shipped = parsed_date(F.col("ship_date"), parameter or "yyyy-MM-dd")
    delivered = F.to_date(F.to_utc_timestamp(column, F.current_timezone()))
    return column.isNotNull() & shipped.isNotNull() & (delivered < shipped)


@feed_rules.register("transit_after_delivery_check", whole_table=True)
def transit_after_delivery(data: DataFrame, column_name: str, parameter: str | None) -> DataFrame:
    """Shipments reported in transit after an earlier row had them delivered."""
    status = F.col(column_name)
    delivered = data.where((status == "DELIVERED") & F.col("shipment_id").isNotNull()).groupBy(
        F.col("shipment_id").alias("__shipment")).agg(F.min("loaded_at").alias("__delivered"))
    moving = data.where((status == "IN_TRANSIT") & F.col("shipment_id").isNotNull())
    return salted_join(moving, "shipment_id", delivered, "__shipment", "left").where(
        F.col("loaded_at") > F.col("__delivered")).select(*data.columns)


def binding_rows(spark: SparkSession, folder: str, ep_id: int,
                 registry: RuleRegistry | None = None) -> DataFrame:
    """Failing rows of binding ``ep_id`` on its entity's file, as the rule defines them."""
    config = Config.load(spark, folder)
    joined = (config.bindings.where(F.col("ep_id") == ep_id)
              .join(F.broadcast(config.rules.select("rule_id", "rule_name")), "rule_id"))
    bindings = collect_bindings(joined)
    if not bindings:
        raise ValueError(f"no binding {ep_id} with a known rule")
    binding = bindings[0]
    data = entity_data(spark, config, folder, binding.entity_id)
    return check_rows(spark, data, binding, registry)


def check_rows(spark: SparkSession, data: DataFrame, binding: Binding,
               registry: RuleRegistry | None = None) -> DataFrame:
    check = resolve(binding, data.schema, spark, registry)
    if not check.ok:
        raise ValueError(f"binding {binding.ep_id} cannot run: {check.status}")
    suite = Suite(data, [check], RunContext(binding.entity_id))
    if suite.errors:
        raise ValueError(f"rule {binding.rule_name} failed on the data")
    return suite.failing_rows(check)


def null_rows(spark, folder, ep_id: int = 1):
    """Rows whose checked column is NULL (binding 1: account_id of the feed)."""
    return binding_rows(spark, folder, ep_id)


def empty_string_rows(spark, folder, ep_id: int = 3):
    """Rows whose text is empty after trimming spaces (binding 3: status)."""
    return binding_rows(spark, folder, ep_id)


def expected_value_rows(spark, folder, ep_id: int = 4):
    """Rows differing from the expected value, plus NULL rows when any differs (binding 4)."""
    return binding_rows(spark, folder, ep_id)


def date_format_rows(spark, folder, ep_id: int = 5):
    """Rows whose text does not parse under the date pattern (binding 5: ship_date)."""
    return binding_rows(spark, folder, ep_id)


def min_value_rows(spark, folder, ep_id: int = 6):
    """Rows below the minimum, plus NULL rows when any is below (binding 6: weight_kg >= 0)."""
    return binding_rows(spark, folder, ep_id)


def max_value_rows(spark, folder, ep_id: int = 7):
    """Rows above the maximum, plus NULL rows when any is above (binding 7: weight_kg <= 30000)."""
    return binding_rows(spark, folder, ep_id)


def column_length_rows(spark, folder, ep_id: int = 10):
    """Rows whose text length differs from the given one (binding 10: tracking_no, 18)."""
    return binding_rows(spark, folder, ep_id)


def primary_key_rows(spark, folder, ep_id: int = 11):
    """Distinct rows whose key is NULL or repeated (binding 11: shipment_id)."""
    return binding_rows(spark, folder, ep_id)


def duplicate_record_rows(spark, folder, ep_id: int = 12):
    """One row per group of identical rows (binding 12)."""
    return binding_rows(spark, folder, ep_id)


def duplicate_value_rows(spark, folder, ep_id: int = 13):
    """Distinct rows holding a repeated non-NULL value (binding 13: tracking_no)."""
    return binding_rows(spark, folder, ep_id)


DELIVERY_BINDING = Binding(ep_id=None, rule_id=None, entity_id=FEED_ENTITY,
                           rule_name="delivery_before_ship_check", column_name="delivered_at",
                           parameter_value="yyyy-MM-dd", is_critical="N")


def delivered_before_shipped_rows(spark, folder):
    """Feed rows delivered before they shipped, through the registered user rule."""
    config = Config.load(spark, folder)
    data = entity_data(spark, config, folder, FEED_ENTITY)
    return check_rows(spark, data, DELIVERY_BINDING, feed_rules)


TRANSIT_BINDING = Binding(ep_id=None, rule_id=None, entity_id=FEED_ENTITY,
                          rule_name="transit_after_delivery_check", column_name="status",
                          is_critical="N")


def transit_after_delivery_rows(spark, folder):
    """Feed rows back in transit after delivery, through the registered rule on the whole table."""
    data = entity_data(spark, Config.load(spark, folder), folder, FEED_ENTITY)
    return check_rows(spark, data, TRANSIT_BINDING, feed_rules)


# Reference SQL (DuckDB) stating what each job above returns with its default binding.
NULL_ROWS_SQL = "SELECT * FROM shipments_raw WHERE account_id IS NULL"

EMPTY_STRING_ROWS_SQL = "SELECT * FROM shipments_raw WHERE trim(status, ' ') = ''"

EXPECTED_VALUE_ROWS_SQL = """
SELECT s.* FROM shipments_raw s,
  (SELECT count(*) FILTER (WHERE currency <> 'EUR') AS v FROM shipments_raw) g
WHERE s.currency <> 'EUR' OR (s.currency IS NULL AND g.v > 0)
"""

DATE_FORMAT_ROWS_SQL = """
SELECT * FROM shipments_raw
WHERE ship_date IS NULL OR NOT regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(ship_date, '%Y-%m-%d') IS NULL
"""

MIN_VALUE_ROWS_SQL = """
SELECT s.* FROM shipments_raw s,
  (SELECT count(*) FILTER (WHERE weight_kg < 0) AS v FROM shipments_raw) g
WHERE s.weight_kg < 0 OR (s.weight_kg IS NULL AND g.v > 0)
"""

MAX_VALUE_ROWS_SQL = """
SELECT s.* FROM shipments_raw s,
  (SELECT count(*) FILTER (WHERE weight_kg > 30000) AS v FROM shipments_raw) g
WHERE s.weight_kg > 30000 OR (s.weight_kg IS NULL AND g.v > 0)
"""

COLUMN_LENGTH_ROWS_SQL = "SELECT * FROM shipments_raw WHERE length(tracking_no) <> 18"

PRIMARY_KEY_ROWS_SQL = """
SELECT DISTINCT s.* FROM shipments_raw s
LEFT JOIN (SELECT shipment_id, count(*) AS n FROM shipments_raw GROUP BY shipment_id) k
  ON s.shipment_id = k.shipment_id
WHERE s.shipment_id IS NULL OR k.n > 1
"""

DUPLICATE_RECORD_ROWS_SQL = """
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) AS n FROM shipments_raw GROUP BY ALL) WHERE n > 1
"""

DUPLICATE_VALUE_ROWS_SQL = """
SELECT DISTINCT * FROM shipments_raw
WHERE tracking_no IN (SELECT tracking_no FROM shipments_raw WHERE tracking_no IS NOT NULL
                      GROUP BY tracking_no HAVING count(*) > 1)
"""

DELIVERED_BEFORE_SHIPPED_ROWS_SQL = """
SELECT * FROM shipments_raw
WHERE delivered_at IS NOT NULL
  AND regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(ship_date, '%Y-%m-%d') IS NOT NULL
  AND CAST(delivered_at AS DATE) < CAST(try_strptime(ship_date, '%Y-%m-%d') AS DATE)
"""

TRANSIT_AFTER_DELIVERY_ROWS_SQL = """
SELECT * FROM shipments_raw s
WHERE status = 'IN_TRANSIT' AND EXISTS (
  SELECT 1 FROM shipments_raw d
  WHERE d.shipment_id = s.shipment_id AND d.status = 'DELIVERED' AND d.loaded_at < s.loaded_at)
"""

"""Validation of the configuration tables against their current contracts.

``config_validation`` checks the three tables as wholes.  ``catalog_preflight`` checks each
entity's *slice* (its entity rows, its bindings and the rules they use) with the same checks,
computed for all entities at once by grouping on the entity id, so the cost does not grow with
a per-entity loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.text import col
from qualis.operators.contracts import Contracts, foreign_key, table_report
from qualis.sources.config import BINDINGS, ENTITIES, RULES, Config

CONFIG_TABLES = [ENTITIES, RULES, BINDINGS]


def config_validation(spark: SparkSession, config: Config, docs: DataFrame) -> DataFrame:
    """Per configuration table and check: ``table_name, check, violations, passed``."""
    contracts = Contracts.from_documents(docs, only=CONFIG_TABLES)
    tables = config.tables()
    report = table_report(spark, contracts, tables)
    present = [t for t in contracts.tables() if t in tables]
    fk = foreign_key(spark, contracts, tables).groupBy("table_name").agg(
        F.sum("orphan_rows").cast("long").alias("__s"),
        F.count_if(F.col("orphan_rows").isNull()).alias("__missing"))
    names = spark.createDataFrame([(t,) for t in present], "table_name string")
    fk_rows = names.join(fk, "table_name", "left").select(
        "table_name", F.lit("foreign_key").alias("check"),
        F.when(F.coalesce(F.col("__missing"), F.lit(0)) > 0, F.lit(None))
        .otherwise(F.coalesce(F.col("__s"), F.lit(0))).cast("long").alias("violations"))
    nonempty = report.where(F.col("check") == "non_empty").select(
        "table_name", (F.col("violations") == 0).alias("__rows"))
    fk_rows = fk_rows.join(nonempty, "table_name").where("__rows").drop("__rows")
    fk_rows = fk_rows.select("table_name", "check", "violations",
                             F.coalesce(F.col("violations") == 0, F.lit(False)).alias("passed"))
    return report.unionByName(fk_rows)


def verdict(report: DataFrame) -> bool:
    """True when every check of a report passed (one small aggregate)."""
    row = report.agg(F.coalesce(F.bool_and("passed"), F.lit(False)).alias("ok")).first()
    return bool(row.ok)


def _bad_rows(frame: DataFrame, contracts: Contracts, table: str) -> DataFrame:
    """Rows with a NULL or blank value in a column the contract declares non-nullable."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    conds = []
    for d in contracts.columns(table):
        if d.nullable is False and d.name in types:
            c = col(d.name)
            conds.append(c.isNull() | (F.trim(c) == "") if isinstance(types[d.name], T.StringType)
                         else c.isNull())
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def catalog_preflight(spark: SparkSession, config: Config, docs: DataFrame) -> DataFrame:
    """Per entity named in the configuration: ``entity_id, config_valid, failed_checks``."""
    contracts = Contracts.from_documents(docs, only=CONFIG_TABLES)
    tables = config.tables()
    type_failures = {
        t for t in CONFIG_TABLES
        if not contracts.columns(t) or any(
            d.data_type is None or d.data_type != dict(
                (f.name, f.dataType.simpleString()) for f in tables[t].schema.fields).get(d.name)
            for d in contracts.columns(t))}
    # Slices: every configuration row tagged with the entity it belongs to.
    parts = {
        ENTITIES: config.entities.withColumn("__e", F.col("entity_id")),
        BINDINGS: config.bindings.withColumn("__e", F.col("entity_id")),
        RULES: config.bindings.select(F.col("entity_id").alias("__e"), F.col("rule_id").alias("__r"))
        .distinct().join(config.rules, F.col("__r") == F.col("rule_id")).drop("__r"),
    }
    entities = (config.entities.select(F.col("entity_id").alias("__e"))
                .union(config.bindings.select(F.col("entity_id").alias("__e"))).distinct())
    labels = []
    frame = entities
    for t in CONFIG_TABLES:
        part = parts[t]
        key = contracts.key_column(t)
        stats = part.groupBy("__e").agg(
            F.count(F.lit(1)).alias(f"__rows_{t}"),
            F.count_if(_bad_rows(part, contracts, t)).alias(f"__null_{t}"))
        frame = frame.join(stats, "__e", "left")
        has_rows = F.coalesce(F.col(f"__rows_{t}"), F.lit(0)) > 0
        labels.append(F.when(~has_rows, F.lit(f"{t}:non_empty")))
        if t in type_failures:
            labels.append(F.when(has_rows, F.lit(f"{t}:column_types")))
        labels.append(F.when(has_rows & (F.col(f"__null_{t}") > 0), F.lit(f"{t}:not_null")))
        if key is not None and key in part.columns:
            repeats = (part.groupBy("__e", col(key)).count().where(F.col("count") > 1)
                       .select("__e").distinct().withColumn(f"__pk_{t}", F.lit(True)))
            frame = frame.join(repeats, "__e", "left")
            labels.append(F.when(has_rows & F.coalesce(F.col(f"__pk_{t}"), F.lit(False)),
                                 F.lit(f"{t}:primary_key")))
        elif key is None:
            labels.append(F.when(has_rows, F.lit(f"{t}:primary_key")))
        fk_cols = [d for d in contracts.foreign_keys(t) if d.ref_table in parts]
        if fk_cols:
            orphan_flags = []
            for i, d in enumerate(fk_cols):
                parent = (parts[d.ref_table]
                          .select(F.col("__e").alias("__pe"), col(d.ref_column).alias("__p"))
                          .distinct())
                orphan = (part.select("__e", col(d.name).alias("__c"))
                          .join(parent, (F.col("__e") == F.col("__pe")) &
                                (F.col("__c") == F.col("__p")), "left_anti")
                          .select("__e").distinct().withColumn(f"__fk_{t}_{i}", F.lit(True)))
                frame = frame.join(orphan, "__e", "left")
                orphan_flags.append(F.coalesce(F.col(f"__fk_{t}_{i}"), F.lit(False)))
            labels.append(F.when(has_rows & reduce(lambda a, b: a | b, orphan_flags),
                                 F.lit(f"{t}:foreign_key")))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
    return frame.select(F.col("__e").cast("int").alias("entity_id"),
                        (F.size(failed) == 0).alias("config_valid"),
                        failed.alias("failed_checks"))

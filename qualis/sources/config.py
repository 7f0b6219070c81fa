"""The three configuration tables: entity master, rule master and bindings.

These tables are small (one row per dataset, rule or binding), so a binding list is collected
to the driver to shape the query; the data itself never is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import Binding
from qualis.sources.tables import read_table

ENTITIES, RULES, BINDINGS = "dq_entities", "dq_rules", "dq_bindings"


@dataclass
class Config:
    entities: DataFrame
    rules: DataFrame
    bindings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Config":
        return cls(read_table(spark, folder, ENTITIES), read_table(spark, folder, RULES),
                   read_table(spark, folder, BINDINGS))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Config":
        """The tables of the same names in a database of the session's catalog."""
        return cls(*[spark.table(f"{database}.{name}") for name in (ENTITIES, RULES, BINDINGS)])

    def tables(self) -> dict[str, DataFrame]:
        return {ENTITIES: self.entities, RULES: self.rules, BINDINGS: self.bindings}


def for_entity(table: DataFrame, entity_id: int) -> DataFrame:
    """Rows of a configuration table that belong to ``entity_id``, all columns unchanged."""
    return table.where(F.col("entity_id") == F.lit(entity_id))


def rules_in_use(rules: DataFrame, bindings: DataFrame, entity_id: int) -> DataFrame:
    """Rule-master rows used by the entity's bindings, active or not."""
    used = for_entity(bindings, entity_id).select("rule_id")
    return rules.join(used, "rule_id", "left_semi").select(*rules.columns)


def bindings_with_rules(bindings: DataFrame, rules: DataFrame) -> DataFrame:
    """Bindings with ``rule_name`` added and ``last_update_date`` dropped.

    The rule master is configuration-sized, so it is broadcast; a binding whose rule id is
    unknown drops out.
    """
    cols = [c for c in bindings.columns if c != "last_update_date"]
    return (bindings.select(*cols)
            .join(F.broadcast(rules.select("rule_id", "rule_name")), "rule_id", "inner")
            .select(*cols, "rule_name"))


def active(bindings: DataFrame) -> DataFrame:
    """Bindings whose ``is_active`` is exactly ``Y``; NULL and ``y`` are inactive."""
    return bindings.where(F.col("is_active") == F.lit("Y"))


def active_bindings(config: Config, entity_id: int) -> DataFrame:
    return active(bindings_with_rules(for_entity(config.bindings, entity_id), config.rules))


def entity_paths(entities: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per entity named by a binding: one configured ``file_path`` and its format."""
    ids = bindings.select("entity_id").distinct()
    paths = entities.groupBy("entity_id").agg(F.min("file_path").alias("file_path"))
    p = F.col("file_path")
    ext = F.lower(F.regexp_extract(p, r"\.([^.]*)$", 1))
    fmt = F.when(p.isNull() | (F.trim(p) == "") | ~p.contains("."), F.lit(None)).otherwise(ext)
    return (ids.join(paths, "entity_id", "left")
            .select(F.col("entity_id").cast("int"), p, fmt.alias("file_format")))


def collect_bindings(frame: DataFrame) -> list[Binding]:
    """Bindings (with rule names) as driver-side values, ordered by ``ep_id``."""
    rows = frame.select("ep_id", "rule_id", "entity_id", "rule_name", "column_name",
                        "parameter_value", "is_critical", "is_active").collect()
    out = [Binding(r.ep_id, r.rule_id, r.entity_id, r.rule_name, r.column_name,
                   r.parameter_value, r.is_critical, r.is_active) for r in rows]
    return sorted(out, key=lambda b: (b.ep_id is None, b.ep_id, b.rule_id or 0))

"""Resolve an entity's bindings against its data before anything is evaluated."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis.functions.rules import Binding, Check, RuleRegistry, resolve
from qualis.operators.suite import RunContext, Suite
from qualis.sources.config import (Config, active, collect_bindings, for_entity)
from qualis.sources.tables import read_entity_file


def entity_file_path(config: Config, folder: str, entity_id: int) -> str | None:
    """Absolute path of the entity's file (``file_path`` is relative to ``folder``)."""
    rows = (for_entity(config.entities, entity_id).select("file_path")
            .where(F.col("file_path").isNotNull()).limit(1).collect())
    if not rows or rows[0].file_path.strip() == "":
        return None
    path = rows[0].file_path
    return path if "://" in path or os.path.isabs(path) else os.path.join(folder, path)


def entity_data(spark: SparkSession, config: Config, folder: str, entity_id: int) -> DataFrame:
    path = entity_file_path(config, folder, entity_id)
    if path is None:
        raise ValueError(f"entity {entity_id} has no file path")
    delimiter = (for_entity(config.entities, entity_id).select("delimiter").limit(1).collect()
                 or [None])[0]
    return read_entity_file(spark, path, delimiter=delimiter.delimiter if delimiter else None)


def entity_bindings(config: Config, entity_id: int, keep_unknown_rules: bool = False) -> list[Binding]:
    """Active bindings of the entity with rule names.

    With ``keep_unknown_rules`` a binding whose rule id is absent from the rule master is kept
    (with no rule name) so that it can be reported; otherwise it drops out.
    """
    how = "left" if keep_unknown_rules else "inner"
    b = active(for_entity(config.bindings, entity_id))
    joined = b.join(F.broadcast(config.rules.select("rule_id", "rule_name")), "rule_id", how)
    return collect_bindings(joined)


def resolve_entity(spark: SparkSession, config: Config, entity_id: int, data: DataFrame,
                   registry: RuleRegistry | None = None,
                   keep_unknown_rules: bool = False) -> list[Check]:
    return [resolve(b, data.schema, spark, registry)
            for b in entity_bindings(config, entity_id, keep_unknown_rules)]


def entity_suite(spark: SparkSession, config: Config, folder: str, entity_id: int,
                 run: RunContext | None = None, registry: RuleRegistry | None = None,
                 extra: list[Binding] = (), data: DataFrame | None = None) -> Suite:
    """The suite of the entity's active bindings over its own file."""
    data = data if data is not None else entity_data(spark, config, folder, entity_id)
    checks = resolve_entity(spark, config, entity_id, data, registry)
    checks += [resolve(b, data.schema, spark, registry) for b in extra]
    return Suite(data, checks, run or RunContext(entity_id))


def binding_preflight(spark: SparkSession, config: Config, folder: str, entity_ids,
                      registry: RuleRegistry | None = None) -> DataFrame:
    """Per active binding of the given entities: ``ep_id, entity_id, status``."""
    rows = []
    for entity_id in entity_ids:
        data = entity_data(spark, config, folder, entity_id)
        for check in resolve_entity(spark, config, entity_id, data, registry, True):
            rows.append((check.binding.ep_id, entity_id, check.status))
    return spark.createDataFrame(rows, "ep_id int, entity_id int, status string")

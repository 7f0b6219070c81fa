"""How the columns of landed files depart from their contracts over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualis.operators.sequences import running_total


def _type_at(columns: str, place: Column) -> Column:
    return F.get(F.col(f"{columns}.type"), (place - 1).cast("int"))


def _with_contract(files: DataFrame, entities: DataFrame, contracts: DataFrame) -> DataFrame:
    """Files with the columns of the contract that their entity had when they landed.

    Contracts are metadata, a few per entity, so each file looks through those of its entity.
    """
    known = entities.select("entity_id", F.col("entity_name").alias("table_name")).distinct().join(
        contracts, "table_name").groupBy("entity_id").agg(
        F.collect_list(F.struct("received_at", "doc_id", F.transform(
            "columns", lambda c: F.struct(c["name"].alias("name"), c["type"].alias("type"))).alias("columns")))
        .alias("__known"))
    then = F.array_max(F.filter("__known", lambda c: c["received_at"] <= F.col("landed_at")))
    return files.join(known, "entity_id").withColumn("__then", then).where(
        F.col("__then").isNotNull()).withColumn("declared", F.col("__then.columns")).drop("__known", "__then")


def schema_drift(files: DataFrame, entities: DataFrame, contracts: DataFrame) -> DataFrame:
    """Columns that files added, dropped or retyped against the contract of the time.

    One row per entity, column and unbroken run of files with the same change and types.  ``files``
    has ``snapshot_id, entity_id, landed_at, columns``; ``contracts`` has one row per usable document.
    Of columns that share a name the first counts, and those without a name are ignored.  A file
    that landed before its entity's first contract is left out.
    """
    empty = F.array().cast("array<struct<name: string, type: string>>")
    judged = _with_contract(files.withColumn("columns", F.coalesce("columns", empty)), entities, contracts)
    numbered = running_total(judged.withColumn("day", F.to_date("landed_at")), ["entity_id"], "day",
                             ["landed_at", "snapshot_id"], F.lit(1), "number")
    names = F.array_compact(F.array_union("declared.name", "columns.name"))
    name = F.col("column_name")
    # array_position gives the first match, counted from 1, and 0 without one.
    placed = numbered.withColumn("column_name", F.explode(names)).withColumn(
        "__declared", F.coalesce(F.array_position("declared.name", name), F.lit(0))).withColumn(
        "__found", F.coalesce(F.array_position("columns.name", name), F.lit(0)))
    typed = placed.select(
        "entity_id", "column_name", "day", "landed_at", "number",
        F.when(F.col("__declared") > 0, _type_at("declared", F.col("__declared"))).alias("contract_type"),
        F.when(F.col("__found") > 0, _type_at("columns", F.col("__found"))).alias("file_type"),
        F.when(F.col("__declared") == 0, "added").when(F.col("__found") == 0, "dropped").alias("change"))
    differs = ~F.col("contract_type").eqNullSafe(F.col("file_type"))
    changed = typed.withColumn("change", F.coalesce("change", F.when(differs, "retyped"))).where(
        F.col("change").isNotNull())
    # In an unbroken run the files' numbers and the changes' own numbers grow alike.
    same = ["entity_id", "column_name", "change", "contract_type", "file_type"]
    runs = running_total(changed, same, "day", ["number"], F.lit(1), "nth")
    return runs.groupBy(*same, (F.col("number") - F.col("nth")).alias("run")).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("files")).drop("run")

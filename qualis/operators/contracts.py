"""Contract validation: each check returns a report DataFrame instead of a boolean.

The contract metadata (one row per declared column) is small and is collected once to shape the
per-table queries.  Data checks are aggregates: not-null is one pass per table for all of its
columns, key repeats are a partial aggregation on the key, and a foreign key is checked by
first collapsing the child to its distinct values with their row counts and then anti-joining
the parent's distinct values, so a hot child value is one row by the time it is joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.text import as_text, col, short_type
from qualis.sources.contracts import current_columns

REPORT_SCHEMA = "table_name string, check string, violations bigint, passed boolean"


@dataclass(frozen=True)
class Declared:
    table: str
    ordinal: int
    name: str | None
    data_type: str | None
    nullable: bool | None
    primary_key: bool
    foreign_key: bool
    ref_table: str | None
    ref_column: str | None


class Contracts:
    """The current contract of every table, as driver-side metadata."""

    def __init__(self, declared: list[Declared]):
        self.declared = sorted(declared, key=lambda d: (d.table, d.ordinal))

    @classmethod
    def from_documents(cls, docs: DataFrame, only: list[str] | None = None) -> "Contracts":
        cur = current_columns(docs)
        if only is not None:
            cur = cur.where(F.col("table_name").isin(only))
        return cls([Declared(r.table_name, r.ordinal, r.column_name, r.data_type, r.nullable,
                             bool(r.primary_key), bool(r.foreign_key), r.ref_table, r.ref_column)
                    for r in cur.collect()])

    def tables(self) -> list[str]:
        return sorted({d.table for d in self.declared})

    def columns(self, table: str) -> list[Declared]:
        return [d for d in self.declared if d.table == table]

    def key_column(self, table: str) -> str | None:
        keys = [d for d in self.columns(table) if d.primary_key]
        return keys[0].name if keys else None

    def foreign_keys(self, table: str) -> list[Declared]:
        return [d for d in self.columns(table) if d.foreign_key]


def _union(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _present(contracts: Contracts, tables: dict[str, DataFrame]) -> list[str]:
    return [t for t in contracts.tables() if t in tables]


def non_empty(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """Per contracted table: whether it exists here and has a row (reads one row at most)."""
    frames = []
    for t in contracts.tables():
        if t in tables:
            probe = tables[t].limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))
            frames.append(probe.select(F.lit(t).alias("table_name"), "has_rows"))
        else:
            frames.append(spark.createDataFrame([(t, False)], "table_name string, has_rows boolean"))
    out = _union(frames, spark, "table_name string, has_rows boolean")
    return out.select("table_name", "has_rows", F.col("has_rows").alias("passed"))


def column_types(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """Declared against actual type per declared column; compares schemas only, no scan."""
    rows = []
    for t in _present(contracts, tables):
        actual = {f.name: short_type(f.dataType) for f in tables[t].schema.fields}
        for d in contracts.columns(t):
            a = actual.get(d.name)
            rows.append((t, d.name, d.data_type, a, d.data_type is not None and d.data_type == a))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, declared_type string, actual_type string, "
              "passed boolean")


def _blank_or_null(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return c.isNull() | (F.trim(c) == F.lit(""))
    return c.isNull()


def not_null(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """NULL-or-blank counts of every column declared non-nullable, one pass per table."""
    schema = "table_name string, column_name string, null_or_blank bigint, passed boolean"
    frames = []
    for t in _present(contracts, tables):
        df = tables[t]
        types = {f.name: f.dataType for f in df.schema.fields}
        required = [d.name for d in contracts.columns(t) if d.nullable is False]
        if not required:
            continue
        present = [c for c in dict.fromkeys(required) if c in types]
        structs = []
        for name in required:
            count = (F.col(f"__c{present.index(name)}") if name in present
                     else F.lit(None).cast("long"))
            structs.append(F.struct(F.lit(name).alias("column_name"),
                                    count.alias("null_or_blank")))
        aggs = [F.count_if(_blank_or_null(col(c), types[c])).alias(f"__c{i}")
                for i, c in enumerate(present)] or [F.lit(0).alias("__none")]
        agg = df.agg(*aggs) if present else spark.range(1)
        frames.append(agg.select(F.inline(F.array(*structs))).select(
            F.lit(t).alias("table_name"), "column_name", "null_or_blank",
            F.coalesce(F.col("null_or_blank") == 0, F.lit(False)).alias("passed")))
    return _union(frames, spark, schema)


def primary_key(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of each table's first declared key column, NULL counted as a value."""
    schema = "table_name string, key_column string, key_value string, occurrences bigint"
    frames = []
    for t in _present(contracts, tables):
        key = contracts.key_column(t)
        df = tables[t]
        types = {f.name: f.dataType for f in df.schema.fields}
        if key is None or key not in types:
            continue
        counts = df.groupBy(col(key).alias("__k")).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(counts.where(F.col("occurrences") >= 2).select(
            F.lit(t).alias("table_name"), F.lit(key).alias("key_column"),
            as_text(F.col("__k"), types[key]).alias("key_value"), "occurrences"))
    return _union(frames, spark, schema)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One row: ``orphan_rows`` (NULL or unmatched child values, repeats counted), ``null_orphans``.

    The child is first reduced to its distinct values with row counts (partial aggregation),
    then anti-joined with the parent's distinct values.
    """
    values = child.groupBy(col(child_col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(col(parent_col).alias("__p")).distinct()
    unmatched = values.join(parents, F.col("__v") == F.col("__p"), "left_anti")
    return unmatched.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("__v").isNull(), F.col("__n"))), F.lit(0)).cast("long")
        .alias("null_orphans"))


def foreign_key(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of every declared foreign key; a missing parent gives NULL and fails."""
    schema = ("table_name string, column_name string, ref_table string, ref_column string, "
              "orphan_rows bigint, null_orphans bigint, passed boolean")
    frames = []
    for t in _present(contracts, tables):
        for d in contracts.foreign_keys(t):
            head = [F.lit(t).alias("table_name"), F.lit(d.name).alias("column_name"),
                    F.lit(d.ref_table).cast("string").alias("ref_table"),
                    F.lit(d.ref_column).cast("string").alias("ref_column")]
            parent = tables.get(d.ref_table)
            runnable = (parent is not None and d.ref_column in parent.columns
                        and d.name in tables[t].columns)
            if runnable:
                counts = orphans(tables[t], d.name, parent, d.ref_column)
                frames.append(counts.select(*head, "orphan_rows", "null_orphans",
                                            (F.col("orphan_rows") == 0).alias("passed")))
            else:
                frames.append(spark.range(1).select(
                    *head, F.lit(None).cast("long").alias("orphan_rows"),
                    F.lit(None).cast("long").alias("null_orphans"), F.lit(False).alias("passed")))
    return _union(frames, spark, schema)


def _table_checks(spark: SparkSession, contracts: Contracts, t: str, df: DataFrame,
                  with_foreign_keys: bool, tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row for table ``t``: ``__rows``, the violations of each table check
    (``__types``, ``__nulls``, ``__keys``; NULL when the contract lacks what the check needs)
    and, optionally, ``__fk_failed`` (foreign keys that fail or cannot run).

    Row count and not-null counts come from one aggregate over the table; key repeats from one
    partial aggregation of the key column.
    """
    declared = contracts.columns(t)
    types = {f.name: f.dataType for f in df.schema.fields}
    actual = {n: short_type(d) for n, d in types.items()}
    typed = any(d.data_type is not None for d in declared)
    type_failures = sum(1 for d in declared if d.data_type is None or d.data_type != actual.get(d.name))
    has_nullable = any(d.nullable is not None for d in declared)
    required = [d.name for d in declared if d.nullable is False]
    present = [c for c in dict.fromkeys(required) if c in types]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_blank_or_null(col(c), types[c])).alias(f"__nb{i}")
             for i, c in enumerate(present)]
    wide = df.agg(*aggs)
    nulls = reduce(lambda a, b: a + b, [F.col(f"__nb{i}") for i in range(len(present))],
                   F.lit(0).cast("long"))
    key = contracts.key_column(t)
    if key is not None and key in types:
        repeats = (df.groupBy(col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__c"))
                   .where(F.col("__c") >= 2).agg(F.count(F.lit(1)).alias("__keys")))
        wide = wide.crossJoin(F.broadcast(repeats))
        keys = F.col("__keys")
    else:
        keys = F.lit(None).cast("long") if key is None else F.lit(0).cast("long")
    cols = [F.col("__rows"),
            (F.lit(type_failures) if typed else F.lit(None)).cast("long").alias("__types"),
            (nulls if has_nullable else F.lit(None)).cast("long").alias("__nulls"),
            keys.cast("long").alias("__keys")]
    if with_foreign_keys:
        failed = F.lit(0)
        for i, d in enumerate(contracts.foreign_keys(t)):
            parent = tables.get(d.ref_table)
            if parent is not None and d.ref_column in parent.columns and d.name in types:
                counts = orphans(df, d.name, parent, d.ref_column).select(
                    F.col("orphan_rows").alias(f"__o{i}"))
                wide = wide.crossJoin(F.broadcast(counts))
                failed = failed + F.when(F.col(f"__o{i}") == 0, 0).otherwise(1)
            else:
                failed = failed + F.lit(1)
        cols.append(failed.cast("long").alias("__fk_failed"))
    return wide.select(F.lit(t).alias("table_name"), *cols)


def table_report(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: non_empty first; when it has rows, also column_types, not_null, primary_key."""
    frames = []
    for t in _present(contracts, tables):
        wide = _table_checks(spark, contracts, t, tables[t], False, tables)
        rows = F.array(
            F.struct(F.lit("non_empty").alias("check"),
                     F.when(F.col("__rows") > 0, 0).otherwise(1).cast("long").alias("violations")),
            F.struct(F.lit("column_types").alias("check"), F.col("__types").alias("violations")),
            F.struct(F.lit("not_null").alias("check"), F.col("__nulls").alias("violations")),
            F.struct(F.lit("primary_key").alias("check"), F.col("__keys").alias("violations")))
        frames.append(wide.select("table_name", "__rows", F.inline(rows))
                      .where((F.col("__rows") > 0) | (F.col("check") == "non_empty"))
                      .drop("__rows"))
    out = _union(frames, spark, "table_name string, check string, violations bigint")
    return out.select("table_name", "check", "violations",
                      F.coalesce(F.col("violations") == 0, F.lit(False)).alias("passed"))


def dataset_report(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame]) -> DataFrame:
    """One verdict per contracted table: failing table checks plus failing foreign keys."""
    frames = []
    for t in _present(contracts, tables):
        w = _table_checks(spark, contracts, t, tables[t], True, tables)
        nonzero = [F.coalesce((F.col(c) != 0).cast("int"), F.lit(1)) for c in
                   ("__types", "__nulls", "__keys")]
        table_failed = F.when(F.col("__rows") == 0, 1).otherwise(reduce(lambda a, b: a + b, nonzero))
        frames.append(w.select("table_name", (table_failed + F.col("__fk_failed"))
                               .cast("long").alias("failed_checks")))
    out = _union(frames, spark, "table_name string, failed_checks bigint")
    return out.select("table_name", "failed_checks", (F.col("failed_checks") == 0).alias("passed"))


def dependency_levels(spark: SparkSession, contracts: Contracts, tables: dict[str, DataFrame],
                      report: DataFrame | None = None) -> DataFrame:
    """Foreign-key depth of each contracted table and whether a failing table lies upstream.

    The dependency graph is contract metadata (one node per table), so it is walked on the
    driver; the verdicts it combines come from :func:`dataset_report`.
    """
    present = _present(contracts, tables)
    parents = {t: sorted({d.ref_table for d in contracts.foreign_keys(t) if d.ref_table})
               for t in present}
    report = report if report is not None else dataset_report(spark, contracts, tables)
    failing = {r.table_name for r in report.where(~F.col("passed")).collect()}
    failing |= {p for ps in parents.values() for p in ps if p not in tables}

    level: dict[str, int | None] = {}
    for t in present:
        level[t] = 0 if not parents[t] else None
    for _ in range(len(present) + 1):
        changed = False
        for t in present:
            if not parents[t]:
                continue
            ls = [level.get(p, 0) if p in level else 0 for p in parents[t]]
            new = None if any(v is None for v in ls) else 1 + max(ls)
            if new != level[t]:
                level[t], changed = new, True
        if not changed:
            break

    def upstream(t):
        seen, stack = set(), list(parents.get(t, []))
        while stack:
            p = stack.pop()
            if p not in seen:
                seen.add(p)
                stack.extend(parents.get(p, []))
        return seen

    rows = []
    for t in present:
        anc = sorted(p for p in upstream(t) if p in failing)
        self_failed = t in failing
        rows.append((t, level[t], self_failed, anc, self_failed or bool(anc)))
    return spark.createDataFrame(
        rows, "table_name string, level int, self_failed boolean, failing_ancestors array<string>, "
              "blocked boolean")

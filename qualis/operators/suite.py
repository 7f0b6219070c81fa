"""Evaluate a suite of resolved checks on one DataFrame.

Measuring
    All row rules are counted in **one aggregate** over the input (a column-pruned scan).
    Repeated key values are counted by one partial aggregation of the key column alone.  When
    the suite holds the duplicate-records rule, the rows that may repeat are grouped on every
    column **once**, giving each distinct row and its number of copies ``n``; the failing
    distinct rows of the uniqueness rules are counted on that labelled frame.  Grouping is
    algebraic, so a key or a row that holds a third of the table is collapsed map-side before
    the shuffle and never lands whole in one task.

Labelling
    Each distinct row receives the sorted, distinct list of labels of the rules it breaks.  The
    gated rules read their table-wide violation count from the one-row aggregate (a broadcast of
    exactly one row); key rules join the set of offending keys back, NULL keys excluded from the
    join because they are decided on the row itself.

Splitting
    Invalid records are the labelled distinct rows.  Valid records are the input minus one copy
    of each invalid distinct row (``copies="one"``), or minus every copy (``copies="all"``);
    copies are regenerated from ``n`` in bounded chunks spread over tasks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions import rules as R
from qualis.functions.ids import result_id
from qualis.functions.text import col, text_columns
from qualis.operators.joins import salted_join, with_likely
from qualis.operators.repeats import counted_rows, grouped_by_hash, repeated_hashes, row_hash
from qualis.session import StoredTable, cut_lineage, unused_name

log = logging.getLogger(__name__)

# Column of the labelled rows with the positions of the checks that a row fails.
FAILED_CHECKS = "__failed"
# Copies of one distinct row regenerated by one task before the rest are spread out.
COPY_CHUNK = 100_000

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("er_id", T.LongType()),
        T.StructField("ep_id", T.IntegerType()),
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("entity_id", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("is_critical", T.StringType()),
        T.StructField("parameter_value", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("failed_records_count", T.LongType()),
        T.StructField("er_status", T.StringType()),
        T.StructField("error_records_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("execution_timestamp", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

PASS, CRITICAL_FAIL, NONCRITICAL_FAIL, ERROR = 2, 1, 0, 3


@dataclass(frozen=True)
class RunContext:
    """Identity of one run: entity, run time (UTC) and where its invalid records go."""

    entity_id: int
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    invalid_root: str = ""
    run_id: str | None = None

    @property
    def millis(self) -> int:
        t = self.run_time if self.run_time.tzinfo else self.run_time.replace(tzinfo=timezone.utc)
        return int(t.timestamp() * 1000)

    @property
    def utc(self) -> datetime:
        t = self.run_time
        return t.astimezone(timezone.utc) if t.tzinfo else t

    def partition_path(self, root: str | None = None) -> str:
        """``root/year=Y/month=M/day=D/entity_id=E`` with month and day unpadded."""
        t = self.utc
        return (f"{root if root is not None else self.invalid_root}/year={t.year}/month={t.month}"
                f"/day={t.day}/entity_id={self.entity_id}")


class Suite:
    """A suite of checks over ``data``; every method returns a lazy DataFrame."""

    # Columns of the metrics that results carry along, where there are several rows of metrics.
    carried: tuple[str, ...] = ()

    def __init__(self, data: DataFrame, checks: list[R.Check], run: RunContext | None = None,
                 copies: str = "one"):
        if copies not in ("one", "all"):
            raise ValueError("copies must be 'one' or 'all'")
        self.data = data
        self.columns = list(data.columns)
        self.schema = data.schema
        self.n = unused_name(self.columns, "n")
        self._table_failures = {}
        tried = self._tried(checks)
        self.checks = [c for c in tried if c.ok]
        self.errors = [c for c in tried if not c.ok]
        self.run = run or RunContext(entity_id=-1)
        self.copies = copies
        self._distinct = None
        self._metrics = None
        self._labelled = None
        self._stored = None
        self._repeated = None
        self._repeats = {}

    def _tried(self, checks: list[R.Check]) -> list[R.Check]:
        """``checks`` with an error in the place of each user rule that fails on this data.

        User rules run before the others, so that one that raises, even on a single value, leaves the
        rest of the suite alone.  What a table rule returns is kept for all later uses.
        """
        own = [c for c in checks if c.ok and c.binding.rule_name not in R.BUILTIN_RULES]
        faulty = self._faulty([c for c in own if c.kind != "table"])
        for check in own:
            if check.kind == "table":
                try:
                    columns = [col(c) for c in self.columns]
                    self._table_failures[id(check)] = cut_lineage(check.rows(self.data).groupBy(*columns).agg(
                        F.count(F.lit(1)).alias(self.n)))
                except Exception as error:
                    self._report(check, error)
                    faulty.append(check)
        ids = {id(c) for c in faulty}
        return [R.Check(c.binding, R.RULE_ERROR) if id(c) in ids else c for c in checks]

    def _faulty(self, rules: list[R.Check]) -> list[R.Check]:
        """Those of ``rules`` that raise: all are tried in one scan, and halved only if that fails."""
        if not rules:
            return []
        try:
            self.data.agg(*[F.count_if(c.fails) for c in rules]).collect()
            return []
        except Exception as error:
            if len(rules) == 1:
                self._report(rules[0], error)
                return rules
            half = len(rules) // 2
            return self._faulty(rules[:half]) + self._faulty(rules[half:])

    @staticmethod
    def _report(check: R.Check, error: Exception) -> None:
        log.error("rule %s of binding %s: %s", check.binding.rule_name, check.binding.ep_id, error)

    # ------------------------------------------------------------------ measuring
    def distinct_rows(self) -> DataFrame:
        """Each distinct row of the input with its number of copies in column ``self.n``.

        With key rules, ``__o<j>`` tells whether the row's value of key j repeats; one shuffle then
        serves both.  Rows that surely do not repeat are kept out of the shuffle.
        """
        if self._distinct is None and self._key_columns():
            self._distinct = self._distinct_with_keys()
        elif self._distinct is None:
            self._repeated = repeated_hashes(self.data)
            self._distinct = counted_rows(self.data, self._repeated, self.n)
        return self._distinct

    def _distinct_with_keys(self) -> DataFrame:
        """Distinct rows with their copies and, per key j, whether its value repeats (``__o<j>``).

        Equal rows have equal keys, so a row with a key that no other row has is distinct already and
        is not shuffled.  The other rows are stored, and meet the repeated values of their keys by a hash of the whole
        row, so one shuffle serves all keys and the grouping.
        """
        columns, keys, likely = [col(c) for c in self.columns], self._key_columns(), unused_name(self.columns, "likely")
        split = self._with_likely_repeats(likely)
        self._repeated = StoredTable(split.where(F.col(likely)).select(*columns), "repeated-rows")
        rows, flags = self._repeated.read(), [f"__o{j}" for j in range(len(keys))]
        once = split.where(~F.col(likely)).select(
            *columns, *[F.lit(False).alias(flag) for flag in flags], F.lit(1).cast("long").alias(self.n))
        marks = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            salted_join(rows.where(col(key).isNotNull()).select(row_hash(rows).alias("__hash"), self._key_value(key).alias(f"__r{j}")),
                        f"__r{j}", self._repeated_values(key).select("__value"), "__value", "inner",
                        counts=self._repeated_values(key)).drop("__value") for j, key in enumerate(keys)])
        values = marks.groupBy("__hash").agg(*[F.collect_set(f"__r{j}").alias(f"__r{j}") for j in range(len(keys))])
        repeats = [F.coalesce(F.array_contains(f"__r{j}", self._key_value(key)), F.lit(False)).alias(flag)
                   for j, (key, flag) in enumerate(zip(keys, flags))]
        several = grouped_by_hash(rows, "__row", self.n).join(
            values.hint("shuffle_hash"), F.col("__row") == F.col("__hash"), "left").select(
            "__row", *columns, self.n, *repeats).groupBy("__row", *columns, *flags).agg(F.sum(self.n).alias(self.n))
        return several.drop("__row").union(once)

    def _with_likely_repeats(self, flag: str) -> DataFrame:
        """The input with ``flag``, false only for rows with a key whose value no other row has.

        Some other rows are flagged too, and all those without any key.
        """
        frame, found = self.data, []
        for j, key in enumerate(self._key_columns()):
            found.append(unused_name(self.columns, f"likely_{j}"))
            frame = with_likely(frame, self._key_value(key), self._repeated_values(key), "__value", found[-1])
        keyless = reduce(lambda a, b: a & b, [col(key).isNull() for key in self._key_columns()])
        return frame.withColumn(flag, reduce(lambda a, b: a | b, map(F.col, found), keyless)).drop(*found)

    def _key_value(self, key: str) -> Column:
        return F.struct(*[col(name).alias(f"k{i}") for i, name in enumerate(self._scope(key))])

    def _repeated_values(self, key: str) -> DataFrame:
        """Each value of ``key`` that several input rows have (``__value``), NULL included, with their
        number ``__n``.  They are found once and stored, as several steps look them up."""
        if key not in self._repeats:
            self._repeats[key] = StoredTable(self.data.groupBy(self._key_value(key).alias("__value")).agg(
                F.count(F.lit(1)).alias("__n")).where("__n > 1"), "repeated-keys")
        return self._repeats[key].read()

    def _scope(self, key: str) -> list[str]:
        """The columns whose values must agree for two rows to share ``key``."""
        return [key]

    def materialise(self) -> DataFrame:
        """Store the labelled distinct rows once as a columnar table in the shared folder.

        Later outputs read from it, each the columns that it needs.  ``release`` removes it.
        """
        if self._labelled is None:
            self._stored = StoredTable(self.labelled_rows(), "labelled")
            self._labelled = self._stored.read()
            self._metrics = None
        return self._labelled

    def release(self) -> None:
        """Remove what the suite stored; its outputs are computed anew from then on."""
        for table in (self._stored, self._repeated, *self._repeats.values()):
            if table is not None:
                table.remove()
        self._stored = self._repeated = self._distinct = self._labelled = self._metrics = None
        self._repeats = {}

    def _key_columns(self) -> list[str]:
        keys = []
        for c in self.checks:
            if c.kind == "key" and c.key not in keys:
                keys.append(c.key)
        return keys

    def _v(self, i):
        return f"__v{i}"

    def _z(self, i):
        return f"__z{i}"

    def row_metrics(self) -> DataFrame:
        """One row over the input: ``__total``, and per row or gated check its violations
        ``__v<i>`` (and NULL rows ``__z<i>`` for gated checks).  One column-pruned scan."""
        aggs = [F.count(F.lit(1)).cast("long").alias("__total")]
        for i, c in enumerate(self.checks):
            if c.kind in ("row", "gated"):
                aggs.append(F.count_if(c.fails).alias(self._v(i)))
            if c.kind == "gated":
                aggs.append(F.count_if(_null_part(c)).alias(self._z(i)))
        return self.data.agg(*aggs)

    def _key_counts(self, key: str) -> DataFrame:
        """Rows per value of ``key`` (``__k``, ``__kn``): a partial aggregation of keys only."""
        return self.data.groupBy(col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__kn"))

    def metrics(self) -> DataFrame:
        """One row: ``__total`` and per check ``__v<i>`` (violations), ``__f<i>`` (failing rows).

        Row rules are counted on the input, repeated values on per-key counts of the input, and
        the failing distinct rows of the uniqueness rules on the labelled distinct rows, so the
        whole-row grouping is derived once.
        """
        if self._metrics is not None:
            return self._metrics
        frame = self.row_metrics()
        keys = self._key_columns()
        for j, key in enumerate(keys):
            several = (self._repeated_values(key) if self._needs_all_rows_grouped()
                       else self._key_counts(key).where("__kn > 1"))
            frame = frame.crossJoin(F.broadcast(several.agg(F.count(F.lit(1)).alias(f"__dv{j}"))))
        for i, c in enumerate(self.checks):
            if c.kind == "table":
                frame = frame.crossJoin(F.broadcast(self._table_failures[id(c)].agg(
                    F.coalesce(F.sum(self.n), F.lit(0)).alias(self._v(i)))))
        uniq = [(i, c) for i, c in enumerate(self.checks) if c.kind in ("key", "records")]
        if uniq:
            aggs = []
            for i, c in uniq:
                flag = F.col(f"__c{i}")
                aggs.append(F.count_if(flag).alias(f"__u{i}"))
                if c.binding.rule_name == R.PRIMARY_KEY_CHECK:
                    aggs.append(F.count_if(flag & col(c.key).isNotNull()).alias(f"__pd{i}"))
                    aggs.append(F.count_if(flag & col(c.key).isNull()).alias(f"__pn{i}"))
            frame = frame.crossJoin(F.broadcast(self.labelled_rows().agg(*aggs)))
        cols = [F.col("__total")]
        for i, c in enumerate(self.checks):
            if c.kind in ("row", "table"):
                v = F.col(self._v(i))
                cols += [v, v.alias(f"__f{i}")]
            elif c.kind == "gated":
                v = F.col(self._v(i))
                cols += [v, (v + F.when(v > 0, F.col(self._z(i))).otherwise(0)).alias(f"__f{i}")]
            elif c.kind == "records":
                u = F.col(f"__u{i}")
                cols += [u.alias(self._v(i)), u.alias(f"__f{i}")]
            elif c.binding.rule_name == R.PRIMARY_KEY_CHECK:
                u = F.col(f"__u{i}")
                cols += [u.alias(self._v(i)), u.alias(f"__f{i}"),
                         F.col(f"__pd{i}").alias(f"__d{i}"), F.col(f"__pn{i}").alias(f"__n{i}")]
            else:
                j = keys.index(c.key)
                cols += [F.col(f"__dv{j}").alias(self._v(i)), F.col(f"__u{i}").alias(f"__f{i}")]
        self._metrics = frame.select(*cols)
        return self._metrics

    # ------------------------------------------------------------------ results
    def measured(self) -> DataFrame:
        """One row per evaluated binding with its rule name, NULL mode, counts and message."""
        structs = []
        for i, c in enumerate(self.checks):
            b = c.binding
            v, f = F.col(self._v(i)), F.col(f"__f{i}")
            structs.append(F.struct(
                F.lit(b.ep_id).cast("int").alias("ep_id"),
                F.lit(b.rule_id).cast("int").alias("rule_id"),
                F.lit(b.entity_id).cast("int").alias("entity_id"),
                F.lit(b.column_name).cast("string").alias("column_name"),
                F.lit(b.is_critical).cast("string").alias("is_critical"),
                F.lit(b.parameter_value).cast("string").alias("parameter_value"),
                F.lit(b.rule_name).cast("string").alias("rule_name"),
                F.lit(b.nulls).alias("nulls"),
                F.col("__total").alias("total_records"),
                f.alias("failed_records_count"),
                v.alias("violation_count"),
                _message(c, v, F.col(f"__d{i}") if c.binding.rule_name == R.PRIMARY_KEY_CHECK
                         else None, F.col(f"__n{i}") if c.binding.rule_name == R.PRIMARY_KEY_CHECK
                         else None).alias("message"),
            ))
        return self.metrics().select(*self.carried, F.inline(F.array(*structs)))

    def results(self) -> DataFrame:
        """One result row per evaluated binding, in the results-table schema."""
        run = self.run
        t = run.utc
        if not self.checks:
            return self.data.sparkSession.createDataFrame([], RESULT_SCHEMA)
        rows = self.measured()
        failed = F.col("violation_count") > 0
        path = F.lit(run.partition_path())
        return rows.select(
            *self.carried,
            result_id(F.concat_ws("-", F.col("entity_id").cast("string"),
                                  F.col("ep_id").cast("string"), F.lit(str(run.millis)), *self.carried))
            .alias("er_id"),
            "ep_id", "rule_id", "entity_id", "column_name", "is_critical", "parameter_value",
            "total_records", "failed_records_count",
            F.when(failed, "Fail").otherwise("Pass").alias("er_status"),
            F.when(failed, path).otherwise(F.lit("")).alias("error_records_path"),
            F.when(failed, F.col("message")).otherwise(F.lit("")).alias("error_message"),
            F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).alias("execution_timestamp"),
            F.lit(f"{t.year:04d}").alias("year"),
            F.lit(f"{t.month:02d}").alias("month"),
            F.lit(f"{t.day:02d}").alias("day"),
        )

    def outcomes(self) -> DataFrame:
        """Per binding (errors included): ep_id, rule_name, outcome code 0-3."""
        spark = self.data.sparkSession
        schema = "ep_id int, rule_name string, outcome int"
        error_rows = spark.createDataFrame(
            [(c.binding.ep_id, c.binding.rule_name, ERROR) for c in self.errors], schema)
        if not self.checks:
            return error_rows
        return self.measured().select(
            "ep_id", "rule_name",
            F.when(F.col("violation_count") == 0, PASS)
            .when(F.col("is_critical") == "Y", CRITICAL_FAIL)
            .otherwise(NONCRITICAL_FAIL).cast("int").alias("outcome")).unionByName(error_rows)

    def summary(self) -> DataFrame:
        return summarise_outcomes(self.outcomes())

    # ------------------------------------------------------------------ labelling
    def _with_gates(self, frame: DataFrame, gates: list[int]) -> DataFrame:
        """``frame`` with ``__g<i>``, whether any row violates gated check i."""
        return frame.crossJoin(F.broadcast(self.row_metrics().select(
            *[(F.col(self._v(i)) > 0).alias(f"__g{i}") for i in gates])))

    def _with_repeated(self, frame: DataFrame, key: str, flag: str) -> DataFrame:
        """``frame`` with ``flag`` true where the value of ``key`` occurs in several input rows."""
        repeated = self._key_counts(key).where((F.col("__kn") > 1) & F.col("__k").isNotNull()).select(
            F.col("__k").alias("__repeated"), F.lit(True).alias(flag))
        return salted_join(frame, key, repeated, "__repeated", "left", self.data).drop("__repeated")

    def _flagged(self, frame: DataFrame, copies: Column) -> DataFrame:
        """``frame`` with copies ``self.n``, sorted distinct labels ``failed_rules_info`` and,
        for uniqueness checks, their failing flags ``__c<i>``."""
        gates = [i for i, c in enumerate(self.checks) if c.kind == "gated"]
        if gates:
            frame = self._with_gates(frame, gates)
        flags = {}
        for j, key in enumerate(self._key_columns()):
            if f"__o{j}" not in frame.columns:
                frame = self._with_repeated(frame, key, f"__o{j}")
            flags[key] = F.coalesce(F.col(f"__o{j}"), F.lit(False))
        for i, c in enumerate(self.checks):
            if c.kind == "table":
                failing = self._table_failures[id(c)].select(
                    *[col(name).alias(f"__t{i}_{j}") for j, name in enumerate(self.columns)],
                    F.lit(True).alias(f"__t{i}"))
                same = reduce(lambda a, b: a & b, [
                    col(name).eqNullSafe(F.col(f"__t{i}_{j}")) for j, name in enumerate(self.columns)])
                frame = frame.join(failing, same, "left")
        # Rules are evaluated in a step of their own: Spark compiles it, but not one that builds such arrays.
        found, labels, failed, kept = [], [], [], []
        for i, c in enumerate(self.checks):
            if c.kind == "row":
                fail = c.fails
            elif c.kind == "gated":
                fail = c.fails | (_null_part(c) & F.col(f"__g{i}"))
            elif c.kind == "table":
                fail = F.col(f"__t{i}").isNotNull()
            elif c.kind == "records":
                fail = F.col(self.n) > 1
            elif c.binding.rule_name == R.PRIMARY_KEY_CHECK:
                fail = col(c.key).isNull() | flags[c.key]
            else:
                fail = flags[c.key]
            found.append(fail.alias(f"__b{i}"))
            labels.append(F.when(F.col(f"__b{i}"), F.lit(c.binding.label)))
            failed.append(F.when(F.col(f"__b{i}"), F.lit(i)))
            if c.kind in ("key", "records"):
                kept.append(F.col(f"__b{i}").alias(f"__c{i}"))
        info = (F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
                if labels else F.array().cast("array<string>"))
        frame = frame.select(*[col(c) for c in self.columns], copies.alias(self.n), *found)
        return frame.select(*[col(c) for c in self.columns], self.n, info.alias("failed_rules_info"),
                            F.array_compact(F.array(*failed)).cast("array<int>").alias(FAILED_CHECKS), *kept)

    def _needs_all_rows_grouped(self) -> bool:
        return any(c.kind in ("records", "table") for c in self.checks)

    def flagged_input(self) -> DataFrame:
        """Every input row (repeats kept) with its labels, copies 1; no whole-row grouping."""
        return self._flagged(self.data, F.lit(1).cast("long"))

    def labelled_rows(self) -> DataFrame:
        """Distinct labelled rows with copies ``self.n``, labels and uniqueness flags.

        With the duplicate-records rule every distinct row is needed (its copy count decides
        that rule), and a table rule's failing rows are matched to distinct rows, so then the whole input is grouped on every column.  Otherwise a row's labels
        depend only on its values, so only the failing rows are grouped: the whole-row shuffle
        shrinks to the rows that fail, and passing rows are never shuffled.  In that case the
        frame holds failing rows only.
        """
        if self._labelled is not None:
            return self._labelled
        if self._needs_all_rows_grouped():
            return self._flagged(self.distinct_rows(), F.col(self.n))
        failing = self.flagged_input().where(F.size("failed_rules_info") > 0)
        extra = [c for c in failing.columns
                 if c not in self.columns and c != self.n]
        return failing.groupBy(*[col(c) for c in self.columns]).agg(
            F.count(F.lit(1)).alias(self.n), *[F.max(c).alias(c) for c in extra]).select(
            *[col(c) for c in self.columns], self.n, *extra)

    def invalid_records(self, as_text: bool = True) -> DataFrame:
        """One row per distinct failing record with its labels; columns as text by default."""
        bad = self.labelled_rows().where(F.size("failed_rules_info") > 0)
        cols = text_columns(bad.select(*[col(c) for c in self.columns])) if as_text else \
            [col(c) for c in self.columns]
        return bad.select(*cols, "failed_rules_info")

    def failing_keys(self, key: str) -> DataFrame:
        """Distinct ``(key, check)``: non-NULL values of column ``key`` in the failing rows of
        each check, which is given by its position in ``checks``."""
        return self.labelled_rows().where(col(key).isNotNull()).select(
            col(key).alias("key"), F.explode(FAILED_CHECKS).alias("check")).distinct()

    def tagged_failures(self) -> DataFrame:
        """Each failing distinct record as text, once per label, in column ``failed_rule``."""
        bad = self.labelled_rows().where(F.size("failed_rules_info") > 0)
        return bad.select(*text_columns(bad.select(*[col(c) for c in self.columns])),
                          F.explode("failed_rules_info").alias("failed_rule"))

    def valid_records(self) -> DataFrame:
        """The input minus one copy (or every copy) of each invalid distinct record."""
        if not self.checks:
            return self.data
        lab = self.labelled_rows()
        invalid = F.size("failed_rules_info") > 0
        keep = (F.col(self.n) - F.when(invalid, 1).otherwise(0) if self.copies == "one"
                else F.when(invalid, 0).otherwise(F.col(self.n)))
        copies = replicate(lab.select(*[col(c) for c in self.columns], keep.alias(self.n)),
                           self.n, self.columns)
        if self._needs_all_rows_grouped():
            return copies
        passing = (self.flagged_input().where(F.size("failed_rules_info") == 0)
                   .select(*[col(c) for c in self.columns]))
        return passing.unionByName(copies)

    def flag_rows(self, flag: str = "__failing") -> DataFrame:
        """Every input row (repeats kept) with ``flag`` true when it fails a row-level check.

        Only row and gated checks are used; a gated check fails NULL rows only when it has a
        violation somewhere in the input, read from the one-row aggregate.
        """
        local = [(i, c) for i, c in enumerate(self.checks) if c.kind in ("row", "gated")]
        if not local:
            return self.data.withColumn(flag, F.lit(False))
        gates = [i for i, c in local if c.kind == "gated"]
        frame = self.data
        if gates:
            counts = self.data.agg(*[F.count_if(self.checks[i].fails).alias(f"__g{i}")
                                     for i in gates])
            frame = frame.crossJoin(F.broadcast(counts))
        fails = []
        for i, c in local:
            if c.kind == "row":
                fails.append(c.fails)
            else:
                fails.append(c.fails | (_null_part(c) & (F.col(f"__g{i}") > 0)))
        failing = reduce(lambda a, b: a | b, fails)
        return frame.select(*[col(c) for c in self.columns], failing.alias(flag))

    def failing_rows(self, check: R.Check) -> DataFrame:
        """The failing rows of one check as its rule defines them (input columns only)."""
        cols = [col(c) for c in self.columns]
        i = self.checks.index(check)
        if check.kind == "row":
            return self.data.where(check.fails)
        if check.kind == "gated":
            gate = self.data.agg(F.count_if(check.fails).alias("__g"))
            return (self.data.crossJoin(F.broadcast(gate))
                    .where(check.fails | (_null_part(check) & (F.col("__g") > 0))).select(*cols))
        if check.kind == "table":
            return replicate(self._table_failures[id(check)], self.n, self.columns)
        return self.labelled_rows().where(F.col(f"__c{i}")).select(*cols)


def _null_part(check: R.Check) -> Column:
    return F.coalesce(check.nulls, F.lit(False))


def _message(check: R.Check, violations: Column, dups: Column | None, nulls: Column | None) -> Column:
    b = check.binding
    column = b.column_name if b.column_name is not None else "None"
    rule = F.lit(b.rule_name)
    if b.rule_name == R.PRIMARY_KEY_CHECK:
        return F.format_string("Rule %s failed on column %s: %d rows with a repeated key, "
                               "%d rows with a NULL key", rule, F.lit(column), dups, nulls)
    if b.rule_name == R.DUPLICATE_RECORDS_CHECK:
        return F.format_string("Rule %s failed: %d groups of identical rows", rule, violations)
    if b.parameter_value is not None and b.rule_name in R.PARAMETER_RULES:
        return F.format_string("Rule %s failed on column %s with parameter %s: %d violations",
                               rule, F.lit(column), F.lit(b.parameter_value), violations)
    return F.format_string("Rule %s failed on column %s: %d violations", rule, F.lit(column), violations)


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Counts of each outcome and the verdicts; no binding at all gives a failed verdict."""
    o = F.col("outcome")
    counted = outcomes.agg(
        F.count_if(o == PASS).alias("passed"),
        F.count_if(o == CRITICAL_FAIL).alias("critical_failed"),
        F.count_if(o == NONCRITICAL_FAIL).alias("noncritical_failed"),
        F.count_if(o == ERROR).alias("errored"),
        F.count(F.lit(1)).alias("__all"),
    )
    return counted.select(
        "passed", "critical_failed", "noncritical_failed", "errored",
        ((F.col("__all") > 0) & (F.col("passed") == F.col("__all"))).alias("verdict"),
        ((F.col("critical_failed") == 0) & (F.col("errored") == 0)).alias("critical_passed"),
    )


def replicate(frame: DataFrame, count_col: str, columns: list[str]) -> DataFrame:
    """Each row of ``frame`` repeated ``count_col`` times, without the count column.

    Rows with at most :data:`COPY_CHUNK` copies expand in place.  Heavier rows first expand
    into chunk rows, which are spread round-robin over tasks before the final expansion, so a
    row holding a large share of the table is regenerated by many tasks.
    """
    m = F.col(count_col)
    out = [col(c) for c in columns]
    light = (frame.where((m > 0) & (m <= COPY_CHUNK))
             .select(*out, F.explode(F.array_repeat(F.lit(0), m.cast("int"))).alias("__r"))
             .select(*out))
    chunk = F.lit(COPY_CHUNK)
    heavy = (frame.where(m > COPY_CHUNK)
             .select(*out, m.alias("__m"),
                     F.explode(F.sequence(F.lit(0).cast("long"),
                                          F.floor((m - 1) / chunk).cast("long"))).alias("__c")))
    heavy = (heavy.repartition(_parallelism(frame.sparkSession))
             .select(*out, F.least(chunk, F.col("__m") - F.col("__c") * chunk).alias("__s"))
             .select(*out, F.explode(F.array_repeat(F.lit(0), F.col("__s").cast("int"))).alias("__r"))
             .select(*out))
    return light.unionByName(heavy)


def _parallelism(spark) -> int:
    """Number of tasks to spread heavy rows over: the shuffle partitions, else the cores."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism

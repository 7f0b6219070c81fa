"""Analytics over the appended results history.

Re-appended rows are exact copies, so every report first keeps one copy of each row (a grouping
on all columns, collapsed map-side).  Per-binding statistics are aggregates rather than window
functions wherever possible: a binding that holds a third of all results is then reduced inside
each task before any shuffle.  Statistics of consecutive evaluations are taken per binding and
day, and then over the days, so no task ever holds all results of a binding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from qualis.operators.joins import salted_join
from qualis.operators.sequences import running_total

MIN_MAD = 0.0001


def _day() -> Column:
    return F.substring("execution_timestamp", 1, 10)


def distinct_results(results: DataFrame) -> DataFrame:
    """One copy of each result row."""
    return results.dropDuplicates()


def latest_per_binding(results: DataFrame) -> DataFrame:
    """Per binding: its latest outcome and how many distinct evaluations it has.

    ``max(struct(ts, is_fail, failed, ...))`` picks the latest time, preferring a failure at
    that time and then the largest failed count, in one aggregate.
    """
    rows = distinct_results(results)
    latest = F.max(F.struct(
        F.col("execution_timestamp"), (F.col("er_status") == "Fail").alias("is_fail"),
        F.col("failed_records_count"), F.col("entity_id"), F.col("rule_id")))
    agg = rows.groupBy("ep_id").agg(latest.alias("__l"), F.count(F.lit(1)).alias("evaluations"))
    return agg.select(
        "ep_id", F.col("__l.entity_id").alias("entity_id"), F.col("__l.rule_id").alias("rule_id"),
        F.col("__l.execution_timestamp").alias("last_execution_timestamp"),
        F.when(F.col("__l.is_fail"), "Fail").otherwise("Pass").alias("last_status"),
        F.col("__l.failed_records_count").cast("long").alias("last_failed_records"),
        F.col("evaluations").cast("long"))


def failure_trend(results: DataFrame) -> DataFrame:
    """Per entity and day: evaluations, failed evaluations, failed and total records."""
    rows = distinct_results(results)
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return rows.groupBy("entity_id", day.alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("evaluations"),
        F.count_if(F.col("er_status") == "Fail").cast("long").alias("failed_evaluations"),
        F.coalesce(F.sum("failed_records_count"), F.lit(0)).cast("long").alias("failed_records"),
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("long").alias("total_records"))


def flapping_bindings(results: DataFrame) -> DataFrame:
    """Per binding: evaluations, status flips between consecutive evaluations, failure share.

    Consecutive means ordered by time, then ``Fail`` before ``Pass``, then failed count, then
    result id.
    """
    order = ["execution_timestamp", "er_status", "failed_records_count", "er_id"]
    rows = distinct_results(results).withColumn("__day", _day())
    within = Window.partitionBy("ep_id", "__day").orderBy(*order)
    status, moment = F.col("er_status"), F.struct(*order)
    days = rows.withColumn("__flip", F.lag(status).over(within) != status).groupBy(
        "ep_id", "__day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("__flip").alias("flips"),
        F.count_if(status == "Fail").alias("fails"),
        F.min(moment)["er_status"].alias("first"), F.max(moment)["er_status"].alias("last"))
    across = Window.partitionBy("ep_id").orderBy("__day")
    agg = days.withColumn("__flip", F.lag("last").over(across) != F.col("first")).groupBy("ep_id").agg(
        F.sum("n").alias("evaluations"),
        (F.sum("flips") + F.count_if("__flip")).alias("status_changes"), F.sum("fails").alias("__fails"))
    return agg.select("ep_id", "evaluations", "status_changes",
                      (F.col("__fails") / F.col("evaluations")).cast("double").alias("fail_share"))


def critical_streaks(results: DataFrame) -> DataFrame:
    """Per binding: its evaluations and its longest unbroken run of critical failures.

    Rows of the same time are one evaluation, a critical failure when any of them is.  Failures
    of one streak have the same number of other evaluations before them.  Of equally long streaks
    the earliest counts.
    """
    failed = (F.col("er_status") == "Fail") & (F.col("is_critical") == "Y")
    evaluations = results.groupBy("ep_id", "execution_timestamp").agg(
        F.coalesce(F.bool_or(failed), F.lit(False)).alias("failed")).withColumn("__day", _day())
    time = F.when(F.col("failed"), F.col("execution_timestamp"))
    streaks = running_total(evaluations, ["ep_id"], "__day", ["execution_timestamp"],
                            F.when(F.col("failed"), 0).otherwise(1), "streak").groupBy("ep_id", "streak").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("length"),
        F.min(time).alias("start"), F.max(time).alias("end"))
    longest = F.min(F.struct((-F.col("length")).alias("rank"), "start", "end"))
    return streaks.groupBy("ep_id").agg(F.sum("n").alias("evaluations"), longest.alias("__s")).select(
        "ep_id", "evaluations", (-F.col("__s.rank")).alias("longest_streak"),
        F.col("__s.start").alias("streak_start"), F.col("__s.end").alias("streak_end"))


def er_id_collisions(results: DataFrame) -> DataFrame:
    """Result ids held by two or more distinct result rows."""
    rows = distinct_results(results)
    agg = rows.groupBy("er_id").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct("ep_id").cast("long").alias("distinct_bindings"),
        F.min("execution_timestamp").alias("first_execution_timestamp"),
        F.max("execution_timestamp").alias("last_execution_timestamp"))
    return agg.where(F.col("distinct_rows") >= 2)


def _segment(path, name):
    return F.regexp_extract(path, rf"(?:^|/){name}=([0-9]+)(?:/|$)", 1)


def path_inconsistencies(results: DataFrame) -> DataFrame:
    """Failed results whose records path does not name the row's own date and entity."""
    rows = distinct_results(results.where(F.col("er_status") == "Fail"))
    p = F.col("error_records_path")
    checks = [(_segment(p, "year"), "year"), (_segment(p, "month"), "month"),
              (_segment(p, "day"), "day"), (_segment(p, "entity_id"), "entity_id")]
    ok = F.lit(True)
    for seg, column in checks:
        ok = ok & (seg != "") & (seg.try_cast("long") == F.col(column).try_cast("long"))
    consistent = F.coalesce(ok, F.lit(False))
    return rows.where(~consistent).select(
        "er_id", "ep_id", "entity_id", "execution_timestamp", "error_records_path",
        "year", "month", "day")


def anomaly_flags(results: DataFrame, k: float = 5.0) -> DataFrame:
    """Results whose failure ratio exceeds the binding's median by more than ``k`` MADs.

    Medians are exact (``percentile`` with interpolation, so an even count averages the two
    middle values); both are per-binding aggregates with partial aggregation.
    """
    rows = distinct_results(results).withColumn(
        "ratio", F.when(F.col("total_records") == 0, F.lit(0.0))
        .otherwise(F.col("failed_records_count") / F.col("total_records")).cast("double"))
    med = rows.groupBy(F.col("ep_id").alias("__ep")).agg(F.percentile("ratio", 0.5).alias("median_ratio"))
    dev = (salted_join(rows, "ep_id", med, "__ep", "left", results).drop("__ep")
           .withColumn("__dev", F.abs(F.col("ratio") - F.col("median_ratio"))))
    mad = dev.groupBy(F.col("ep_id").alias("__ep")).agg(F.percentile("__dev", 0.5).alias("mad"))
    flagged = salted_join(dev, "ep_id", mad, "__ep", "left", results).where(
        F.col("ratio") > F.col("median_ratio") + F.lit(k) * F.greatest(F.col("mad"), F.lit(MIN_MAD)))
    return flagged.select("er_id", "ep_id", "execution_timestamp", "ratio",
                          F.col("median_ratio").cast("double"), F.col("mad").cast("double"))


MATCH_COLUMNS = ["ep_id", "rule_id", "entity_id", "column_name", "parameter_value", "is_critical"]


def config_drift(results: DataFrame, bindings: DataFrame) -> DataFrame:
    """Distinct result rows that match no binding on all six identifying fields."""
    rows = distinct_results(results)
    b = bindings.select(*[F.col(c).alias(f"__b_{c}") for c in MATCH_COLUMNS]).distinct()
    cond = None
    for c in MATCH_COLUMNS:
        e = F.col(c).eqNullSafe(F.col(f"__b_{c}"))
        cond = e if cond is None else cond & e
    unmatched = rows.join(b, cond, "left_anti")
    known = bindings.select(F.col("ep_id").alias("__known")).distinct()
    return (unmatched.join(known, F.col("ep_id") == F.col("__known"), "left")
            .select("er_id", "ep_id", "execution_timestamp", "parameter_value",
                    F.when(F.col("__known").isNull(), "no_binding").otherwise("changed")
                    .alias("drift")))

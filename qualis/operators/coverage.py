"""Bindings that a run should have evaluated but left without a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_evaluations(bindings: DataFrame, results: DataFrame) -> DataFrame:
    """Active bindings without a result on days when their entity ran, the trace of a rule in error.

    An entity ran on every day that has a result of any of its bindings, by the date columns of the
    results.  A binding is expected from its ``last_update_date`` on, or always if that is NULL.
    Returns one row per binding that misses a day: ``ep_id``, ``entity_id``, ``expected_days``,
    ``missing_days``, ``first_missing`` and ``last_missing``.  The results are first reduced to one
    row per binding and day, so neither repeated rows nor a frequent binding matter afterwards.
    """
    day = F.try_to_date(F.concat_ws("-", "year", "month", "day"), "y-M-d")
    evaluated = results.select("entity_id", "ep_id", day.alias("day")).where("day is not null").distinct()
    run_days = evaluated.select("entity_id", "day").distinct()
    active = bindings.where("is_active = 'Y'").select("ep_id", "entity_id", "last_update_date").distinct()
    expected = active.join(run_days, "entity_id").where(
        F.col("last_update_date").isNull() | (F.col("day") >= F.col("last_update_date"))).select(
        "ep_id", "entity_id", "day").distinct()
    judged = expected.join(evaluated.withColumn("found", F.lit(True)), ["ep_id", "entity_id", "day"], "left")
    missing = F.when(F.col("found").isNull(), F.col("day"))
    return judged.groupBy("ep_id", "entity_id").agg(
        F.count(F.lit(1)).alias("expected_days"), F.count(missing).alias("missing_days"),
        F.min(missing).alias("first_missing"), F.max(missing).alias("last_missing")).where("missing_days > 0")

"""Reports over the appended results history (the ``run_results`` table)."""

from __future__ import annotations

from qualis.operators import coverage
from qualis.operators import history as H
from qualis.sources.tables import read_table

RESULTS = "run_results"


def _results(spark, folder):
    return read_table(spark, folder, RESULTS)


def latest_per_binding(spark, folder):
    """Each binding's most recent recorded outcome."""
    return H.latest_per_binding(_results(spark, folder))


def failure_trend(spark, folder):
    """Daily evaluations, failures and failed records per entity."""
    return H.failure_trend(_results(spark, folder))


def flapping_bindings(spark, folder):
    """How often each binding's status flips between consecutive evaluations."""
    return H.flapping_bindings(_results(spark, folder))


def critical_streaks(spark, folder):
    """Each binding's longest run of consecutive critical failures."""
    return H.critical_streaks(_results(spark, folder))


def er_id_collisions(spark, folder):
    """Result ids shared by different result rows."""
    return H.er_id_collisions(_results(spark, folder))


def path_inconsistencies(spark, folder):
    """Failed results whose records path names another date or entity."""
    return H.path_inconsistencies(_results(spark, folder))


def anomaly_flags(spark, folder, k: float = 5.0):
    """Results with a failure ratio far above the binding's usual ratio."""
    return H.anomaly_flags(_results(spark, folder), k)


def config_drift(spark, folder):
    """Recorded results that no longer match the binding they claim to come from."""
    return H.config_drift(_results(spark, folder), read_table(spark, folder, "dq_bindings"))


def missing_evaluations(spark, folder):
    """Active bindings that have no result on days when their entity ran."""
    return coverage.missing_evaluations(read_table(spark, folder, "dq_bindings"), _results(spark, folder))


# Reference SQL (DuckDB) for the reports above.
LATEST_PER_BINDING_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results),
r AS (SELECT *, row_number() OVER (PARTITION BY ep_id ORDER BY execution_timestamp DESC,
                 (er_status = 'Fail') DESC, failed_records_count DESC, entity_id DESC,
                 rule_id DESC) AS rn,
             count(*) OVER (PARTITION BY ep_id) AS evaluations FROM d)
SELECT ep_id, entity_id, rule_id, execution_timestamp AS last_execution_timestamp,
       CASE WHEN er_status = 'Fail' THEN 'Fail' ELSE 'Pass' END AS last_status,
       CAST(failed_records_count AS BIGINT) AS last_failed_records,
       CAST(evaluations AS BIGINT) AS evaluations
FROM r WHERE rn = 1
"""

FAILURE_TREND_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results)
SELECT entity_id, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))
         AS day,
       CAST(count(*) AS BIGINT) AS evaluations,
       CAST(count(*) FILTER (WHERE er_status = 'Fail') AS BIGINT) AS failed_evaluations,
       CAST(coalesce(sum(failed_records_count), 0) AS BIGINT) AS failed_records,
       CAST(coalesce(sum(total_records), 0) AS BIGINT) AS total_records
FROM d GROUP BY ALL
"""

FLAPPING_BINDINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results),
o AS (SELECT ep_id, er_status,
             lag(er_status) OVER (PARTITION BY ep_id ORDER BY execution_timestamp, er_status,
                                  failed_records_count, er_id) AS prev FROM d)
SELECT ep_id, CAST(count(*) AS BIGINT) AS evaluations,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> er_status) AS BIGINT)
         AS status_changes,
       CAST(count(*) FILTER (WHERE er_status = 'Fail') AS DOUBLE) / count(*) AS fail_share
FROM o GROUP BY ep_id
"""

ER_ID_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results)
SELECT er_id, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT ep_id) AS BIGINT) AS distinct_bindings,
       min(execution_timestamp) AS first_execution_timestamp,
       max(execution_timestamp) AS last_execution_timestamp
FROM d GROUP BY er_id HAVING count(*) >= 2
"""

PATH_INCONSISTENCIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results WHERE er_status = 'Fail'),
s AS (SELECT *,
        regexp_extract(error_records_path, '(^|/)year=([0-9]+)(/|$)', 2) AS py,
        regexp_extract(error_records_path, '(^|/)month=([0-9]+)(/|$)', 2) AS pm,
        regexp_extract(error_records_path, '(^|/)day=([0-9]+)(/|$)', 2) AS pd,
        regexp_extract(error_records_path, '(^|/)entity_id=([0-9]+)(/|$)', 2) AS pe
      FROM d)
SELECT er_id, ep_id, entity_id, execution_timestamp, error_records_path, year, month, day
FROM s
WHERE NOT coalesce(py <> '' AND pm <> '' AND pd <> '' AND pe <> ''
    AND TRY_CAST(py AS BIGINT) = TRY_CAST(year AS BIGINT)
    AND TRY_CAST(pm AS BIGINT) = TRY_CAST(month AS BIGINT)
    AND TRY_CAST(pd AS BIGINT) = TRY_CAST(day AS BIGINT)
    AND TRY_CAST(pe AS BIGINT) = CAST(entity_id AS BIGINT), false)
"""

ANOMALY_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results),
r AS (SELECT *, CASE WHEN total_records = 0 THEN 0.0
                     ELSE CAST(failed_records_count AS DOUBLE) / total_records END AS ratio FROM d),
m AS (SELECT ep_id, quantile_cont(ratio, 0.5) AS median_ratio FROM r GROUP BY ep_id),
v AS (SELECT r.*, m.median_ratio, abs(r.ratio - m.median_ratio) AS dev FROM r JOIN m USING (ep_id)),
a AS (SELECT ep_id, quantile_cont(dev, 0.5) AS mad FROM v GROUP BY ep_id)
SELECT er_id, ep_id, execution_timestamp, ratio, median_ratio, mad
FROM v JOIN a USING (ep_id)
WHERE ratio > median_ratio + 5 * greatest(mad, 0.0001)
"""

CONFIG_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_results)
SELECT er_id, ep_id, execution_timestamp, parameter_value,
       CASE WHEN ep_id IN (SELECT ep_id FROM dq_bindings WHERE ep_id IS NOT NULL)
            THEN 'changed' ELSE 'no_binding' END AS drift
FROM d
WHERE NOT EXISTS (
  SELECT 1 FROM dq_bindings b
  WHERE b.ep_id IS NOT DISTINCT FROM d.ep_id AND b.rule_id IS NOT DISTINCT FROM d.rule_id
    AND b.entity_id IS NOT DISTINCT FROM d.entity_id
    AND b.column_name IS NOT DISTINCT FROM d.column_name
    AND b.parameter_value IS NOT DISTINCT FROM d.parameter_value
    AND b.is_critical IS NOT DISTINCT FROM d.is_critical)
"""

CRITICAL_STREAKS_SQL = """
WITH e AS (SELECT ep_id, execution_timestamp AS t,
             coalesce(bool_or(er_status = 'Fail' AND is_critical = 'Y'), false) AS bad
           FROM run_results GROUP BY ALL),
g AS (SELECT *, count(*) FILTER (WHERE NOT bad) OVER (PARTITION BY ep_id ORDER BY t) AS island FROM e),
s AS (SELECT ep_id, count(*) AS n, min(t) AS a, max(t) AS z FROM g WHERE bad GROUP BY ep_id, island),
best AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY ep_id ORDER BY n DESC, a) = 1)
SELECT e.ep_id, count(*) AS evaluations, coalesce(any_value(n), 0) AS longest_streak,
       any_value(a) AS streak_start, any_value(z) AS streak_end
FROM e LEFT JOIN best USING (ep_id) GROUP BY e.ep_id
"""

MISSING_EVALUATIONS_SQL = """
WITH done AS (SELECT DISTINCT entity_id, ep_id, make_date(year::INT, month::INT, day::INT) AS day FROM run_results),
runs AS (SELECT DISTINCT entity_id, day FROM done),
expected AS (
  SELECT DISTINCT b.ep_id, b.entity_id, r.day FROM dq_bindings b JOIN runs r ON r.entity_id = b.entity_id
  WHERE b.is_active = 'Y' AND (b.last_update_date IS NULL OR r.day >= b.last_update_date)),
judged AS (SELECT e.*, NOT EXISTS (SELECT 1 FROM done d WHERE d.ep_id = e.ep_id AND d.entity_id = e.entity_id
                                   AND d.day = e.day) AS missing FROM expected e)
SELECT ep_id, entity_id, count(*) AS expected_days, count(*) FILTER (WHERE missing) AS missing_days,
       min(day) FILTER (WHERE missing) AS first_missing, max(day) FILTER (WHERE missing) AS last_missing
FROM judged GROUP BY ep_id, entity_id HAVING count(*) FILTER (WHERE missing) > 0
"""

"""Results-history reports on made-up results, including one very hot binding."""

import random

from qualis.operators import history as H

SCHEMA = ("er_id int, ep_id int, rule_id int, entity_id int, column_name string, "
          "is_critical string, parameter_value string, total_records int, "
          "failed_records_count int, er_status string, error_records_path string, "
          "error_message string, execution_timestamp string, year string, month string, "
          "day string")


def _row(i, ep, status, ts, failed=0):
    return (i, ep, 1, 101, "c", "Y", None, 10, failed, status, "", "", ts, "2026", "01", "01")


def test_flips_are_counted_across_days(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        ep = 1 if i % 3 else rng.choice([2, 3, 4])
        ts = f"2026-01-{1 + i % 5:02d} {i // 3600 % 24:02d}:{i // 60 % 60:02d}:{i % 60:02d}"
        rows.append(_row(i, ep, rng.choice(["Pass", "Fail"]), ts, rng.randint(0, 5)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.ep_id: (r.evaluations, r.status_changes)
           for r in H.flapping_bindings(df).collect()}
    expected = {}
    for ep in {r[1] for r in rows}:
        seq = sorted((r[12], r[9], r[8], r[0]) for r in rows if r[1] == ep)
        flips = sum(1 for a, b in zip(seq, seq[1:]) if a[1] != b[1])
        expected[ep] = (len(seq), flips)
    assert got == expected


def test_latest_prefers_failure_at_the_same_time(spark):
    rows = [_row(1, 1, "Pass", "2026-01-02 00:00:00", 0),
            _row(2, 1, "Fail", "2026-01-02 00:00:00", 4),
            _row(3, 1, "Fail", "2026-01-01 00:00:00", 9),
            _row(2, 1, "Fail", "2026-01-02 00:00:00", 4)]
    r = H.latest_per_binding(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.last_status, r.last_failed_records, r.evaluations) == ("Fail", 4, 3)


def test_path_consistency(spark):
    good = list(_row(1, 1, "Fail", "2026-01-01 00:00:00", 1))
    good[10] = "s3://b/invalid/year=2026/month=1/day=1/entity_id=101"
    bad = list(good)
    bad[0], bad[10] = 2, "s3://b/invalid/year=2026/month=1/day=2/entity_id=101"
    empty = list(good)
    empty[0], empty[10] = 3, ""
    df = spark.createDataFrame([tuple(good), tuple(bad), tuple(empty)], SCHEMA)
    assert sorted(r.er_id for r in H.path_inconsistencies(df).collect()) == [2, 3]

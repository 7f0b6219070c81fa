"""Entity runs, catalog runs, restarts and increments against a scratch output folder."""

import os
from datetime import datetime, timezone

import pytest
from qualis.jobs import runs as run_jobs

T = datetime(2026, 3, 4, 5, 6, 7, tzinfo=timezone.utc)


def test_catalog_summary_states(spark, sf):
    rows = {r.entity_id: r for r in run_jobs.catalog_summary(spark, sf, run_time=T).collect()}
    assert {e for e, r in rows.items() if r.state == "run"} == {101, 102, 103, 104}
    assert rows[107].reason == "config_invalid" and rows[999].reason == "config_invalid"
    assert rows[105].reason == "file_absent" and rows[106].reason == "file_absent"
    assert all(not r.verdict for r in rows.values() if r.state == "skipped")


def test_skipped_entity_gives_empty_typed_outputs(spark, odd, scratch):
    # On the odd copy the feed's configuration slice fails validation, so nothing is run.
    assert run_jobs.catalog_summary(spark, odd, run_time=T).where(
        "entity_id = 101").first().reason == "config_invalid"
    out = run_jobs.entity_run_restart(spark, odd, run_id="Q", output_root=scratch, run_time=T)
    assert out.count() == 0 and out.columns[-1] == "run_id"

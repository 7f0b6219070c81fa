"""Configuration validation and preflight on the shipped configuration tables."""
from qualis.jobs import profiles as profile_jobs
from qualis.plans.validation import verdict


def test_feed_lacks_a_contracted_column(spark, sf):
    row = profile_jobs.column_set(spark, sf).first()
    assert row.missing == ["service_level"] and row.unexpected == [] and not row.passed

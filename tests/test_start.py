"""The job's command line."""

import os

import pytest

from qualis.jobs import start


def test_start_without_the_argument_writes_nothing(spark, sf, scratch):
    spark.conf.set(start.TABLES, sf)
    spark.conf.set(start.OUTPUT, scratch)
    with pytest.raises(SystemExit):
        start.main([])
    assert os.listdir(scratch) == []

"""Entity-file readers and configuration helpers on files written by the test."""

import os

import pytest

from qualis.sources.tables import file_format, read_entity_file

ROWS = [(1, "a|b", 2.5), (2, None, None), (3, "c", -1.0)]
SCHEMA = "id int, name string, score double"


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet"])
def test_entity_file_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, f"entity.{fmt.upper()}")
    writer = df.coalesce(1).write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("sep", ";")
    writer.save(path)
    back = read_entity_file(spark, path, delimiter=";" if fmt == "csv" else None)
    got = sorted((r.id, r.name, r.score) for r in back.collect())
    assert got == sorted(ROWS, key=lambda r: r[0])


def test_unsupported_format_raises(spark, scratch):
    with pytest.raises(ValueError):
        read_entity_file(spark, os.path.join(scratch, "rates.xlsx"))


def test_file_format_from_extension():
    assert file_format("customs/declarations.CSV") == "csv"
    assert file_format("route_plans.Parquet") == "parquet"
    assert file_format("  ") is None and file_format(None) is None
    assert file_format("no_extension") is None

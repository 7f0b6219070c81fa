"""Text files loaded by contract, on small made-up files."""

from datetime import date
from decimal import Decimal

import pytest

from qualis.plans.file_load import load_by_contract

COLUMNS = [("id", "bigint"), ("price", "decimal(5,2)"), ("day", "date"), ("note", "string"), ("level", "int")]


def _load(spark, scratch, **files):
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return load_by_contract(spark, f"{scratch}/*.csv", COLUMNS, f"{scratch}/out", {"day": "dd.MM.yyyy"})


def test_records_are_typed_or_set_aside(spark, scratch):
    loaded = _load(spark, scratch, a=(
        'note,id,day,extra,price\n' '"a ""b"", c\nd ",1,05.01.2026,x,1.50\n' '"",2,,x,\n' ',3,,x,\n'
        'bad,x,31.02.2026,x,1\n' 'long,4,,x,12345.6\n' 'short,5\n'), b="note,id,day,extra,price\n ok,6,,,0\n")
    rows = sorted(map(tuple, loaded.accepted(spark).collect()))
    assert rows == [(1, Decimal("1.50"), date(2026, 1, 5), 'a "b", c\nd ', None), (2, None, None, "", None),
                    (3, None, None, None, None), (6, Decimal("0.00"), None, " ok", None)]
    rejected = {r["values"]["note"]: r for r in loaded.rejected(spark).collect()}
    assert {note: r.reasons for note, r in rejected.items()} == {
        "bad": ["id", "day"], "long": ["price"], "short": ["fields"]}
    assert rejected["bad"]["values"]["day"] == "31.02.2026"
    assert sorted((r.file[-5:], r.accepted, r.rejected) for r in loaded.report(spark).collect()) == [
        ("a.csv", 3, 3), ("b.csv", 1, 0)]


def test_files_with_another_header_are_refused(spark, scratch):
    with pytest.raises(Exception, match="(?i)header"):
        _load(spark, scratch, a="id,note,day,price\n1,a,,\n", b="note,id,day,price\na,1,,\n")

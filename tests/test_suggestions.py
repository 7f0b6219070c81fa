"""Suggested bindings against counts of the collected values."""

import math
from collections import Counter

import pytest

from qualis.jobs import profiles as profile_jobs

TABLES = "shipments_raw", "account_registry", "landing_manifest", "run_results"


def _expected(table, name, values, text):
    present = [("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in values if v is not None]
    counts = Counter(present)
    found = [("null_check", None, len(values), len(present)),
             ("duplicate_values_check", None, len(present), sum(n == 1 for n in counts.values()))]
    if text and present:
        length, same = Counter(map(len, present)).most_common(1)[0]
        value, equal = counts.most_common(1)[0]
        found += [("empty_string_check", None, len(present), sum(v.strip(" ") != "" for v in present)),
                  ("column_length_check", str(length), len(present), same),
                  ("expected_value_check", value, len(present), equal)]
    return [(table, name, *f) for f in found if f[2] and f[3] * 100 >= f[2] * 98]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_suggestions_equal_counts_of_the_values(spark, data_root, size):
    folder, expected = f"{data_root}/{size}", []
    for table in TABLES:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        rows = df.collect()
        for i, (name, kind) in enumerate(df.dtypes):
            expected += _expected(table, name, [r[i] for r in rows], kind == "string")
    got = [tuple(r) for r in profile_jobs.binding_suggestions(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

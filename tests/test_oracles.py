"""Each job with reference SQL agrees with DuckDB over the same Parquet tables."""

import os

import pytest
from qualis.sources import contracts as contract_sources
from tests.compare import assert_same
PARSERS = [
    (contract_sources.contract_columns, contract_sources.CONTRACT_COLUMNS_SQL),
    (contract_sources.latest_versions, contract_sources.LATEST_VERSIONS_SQL),
]


@pytest.mark.parametrize("parse,sql", PARSERS, ids=lambda x: getattr(x, "__name__", ""))
def test_contract_parsing_matches_sql(spark, sf, parse, sql):
    docs = spark.read.parquet(os.path.join(sf, "contract_docs.parquet"))
    assert_same(parse(docs), sf, sql)

"""Each query with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from estatelens.jobs import JOBS
from estatelens.oracle import oracle_queries
from tests.compare import assert_same

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf_mid, name):
    assert name in JOBS, f"no job named {name}"
    assert_same(JOBS[name](spark, sf_mid), ORACLES[name], sf_mid)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), ORACLES[name], odd_dir)

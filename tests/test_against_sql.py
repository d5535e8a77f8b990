"""Each query against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from fleetlens import jobs
from fleetlens.plans import oracle
from tests.compare import assert_same, duck

SQL = oracle.all_sql()
CHECKED = sorted(name for name in SQL if hasattr(jobs, name))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql(spark, sf001, con, name):
    assert_same(getattr(jobs, name)(spark, sf001), con, SQL[name])


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_sql_on_odd_rows(spark, odd, odd_con, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same(getattr(jobs, name)(spark, odd), odd_con, SQL[name])

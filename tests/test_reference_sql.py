"""Each query against its DuckDB reference SQL, on sf0.01 and the odd set."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.operators.reference_sql import available, reference_sql

from compare import diff, duck

NAMES = available()


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, con001, name):
    got = getattr(jobs, name)(spark, sf001).collect()
    expected = con001.execute(reference_sql(name)).fetchall()
    assert diff(got, expected) == ""


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, con_odd, name):
    got = getattr(jobs, name)(spark, odd).collect()
    expected = con_odd.execute(reference_sql(name)).fetchall()
    assert diff(got, expected) == ""

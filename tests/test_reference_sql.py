"""Every operator that has a reference SQL text returns the same rows as
DuckDB running that text over the same tables."""

import inspect

import pytest

from tests.rowcompare import assert_same, duck
from woodshop import jobs
from woodshop.operators.sqltext import reference_sql, sql_names


def _defaults(fn):
    return {
        k: p.default
        for k, p in inspect.signature(fn).parameters.items()
        if p.default is not inspect.Parameter.empty
    }


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, sf001, con, name):
    fn = getattr(jobs, name)
    df = fn(spark, sf001)
    assert_same(df, con, reference_sql(name, **_defaults(fn)))


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn = getattr(jobs, name)
    assert_same(fn(spark, odd), duck(odd), reference_sql(name, **_defaults(fn)))

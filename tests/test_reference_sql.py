"""Every report that has a reference SQL statement returns exactly what the SQL returns."""

import pytest

from shelfwise.operators.reference_sql import available, reference_sql
from shelfwise.plans import reports
from tests.oracle import assert_same

NAMES = [n for n in available() if hasattr(reports, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_dir, name):
    assert_same(getattr(reports, name)(spark, sf_dir), sf_dir, reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(reports, name)(spark, odd_dir), odd_dir, reference_sql(name))

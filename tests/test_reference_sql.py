"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from tests.oracle import assert_same
from tillroll import jobs
from tillroll import sql as reference

AS_OF = "2026-01-01 00:00:00"


@pytest.mark.parametrize("name", reference.available())
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_query_matches_reference_sql(spark, data_root, as_of_2026, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(jobs, name)(spark, tables), tables,
                reference.reference_sql(name, as_of=AS_OF))


@pytest.mark.parametrize("name", reference.available())
def test_odd_tables_match_reference_sql(spark, data_root, as_of_2026, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(getattr(jobs, name)(spark, tables), tables,
                reference.reference_sql(name, as_of=AS_OF))


def test_approximate_trend_within_two_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {r.month: r.estimated_orders for r in jobs.approx_monthly_order_trend(spark, tables).collect()}
    exact = {r.month: r.orders_count for r in jobs.monthly_trend_by_line_time(spark, tables).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n, month

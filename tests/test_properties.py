"""Properties over generated rows: order independence, grain invariance, partitioning."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import kpis
from tillroll.operators.merge import merge_customer_master

FEED = ("file_name string, record_no int, arrived_at timestamp_ntz, customer_id string, "
        "customer_name string, mobile_number string, region string, email string")
MASTER = "customer_id string, customer_name string, mobile_number string, region string"
LINES = ("line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, "
         "sku_id string, sku_count int, total_amount decimal(18,2)")
BASE = dt.datetime(2025, 1, 1)

record = st.tuples(st.integers(0, 3), st.sampled_from(["C1", "C2", "c1", "C3"]),
                   st.sampled_from(["A", "B", None]), st.sampled_from(["1", "2", None]),
                   st.sampled_from(["North", "South", None]))
FAST = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _files(spark, recs):
    rows = [(f"f{f}.csv", i + 1, BASE + dt.timedelta(days=f), cid, name, phone, region, None)
            for i, (f, cid, name, phone, region) in enumerate(recs)]
    return spark.createDataFrame(rows, FEED)


@FAST
@given(st.lists(record, min_size=1, max_size=12), st.integers(0, 3))
def test_merging_in_any_grouping_gives_one_master(spark, recs, cut):
    feed = _files(spark, recs)
    master = spark.createDataFrame([("C1", "Old", "9", "West")], MASTER)
    cols = ["customer_id", "customer_name", "mobile_number", "region"]
    whole = sorted(map(tuple, merge_customer_master(master, feed).select(*cols).collect()), key=str)
    late = feed.where(f"file_name >= 'f{cut}.csv'")
    early = feed.where(f"file_name < 'f{cut}.csv'")
    stepwise = merge_customer_master(merge_customer_master(master, late), early)
    assert sorted(map(tuple, stepwise.select(*cols).collect()), key=str) == whole


order_line = st.tuples(st.sampled_from(["O1", "O2", "O3"]), st.sampled_from(["1", "2", "3", None]),
                       st.integers(0, 40), st.sampled_from([Decimal("10.00"), Decimal("7.50"), None]))


@FAST
@given(st.lists(order_line, min_size=1, max_size=10))
def test_extra_sku_line_does_not_change_revenue(spark, lines):
    customers = spark.createDataFrame([("C1", "a", "1", "North"), ("C2", "b", "2", "South"),
                                       ("C3", "c", "2", "South")], MASTER)
    rows = [(i, o, p, BASE + dt.timedelta(days=d), f"S{i}", 1, a) for i, (o, p, d, a) in enumerate(lines)]
    df = spark.createDataFrame(rows, LINES)
    # Every order's total is its greatest line amount; an added line repeating
    # one line's amount and phone under a new SKU must not change revenue.
    o, p, d, a = lines[0]
    extra = spark.createDataFrame([(999, o, p, BASE + dt.timedelta(days=d), "S-extra", 2, a)], LINES)
    before = kpis.regional_revenue_known_regions(df, customers).collect()
    after = kpis.regional_revenue_known_regions(df.unionByName(extra), customers).collect()
    assert before == after


@FAST
@given(st.lists(order_line, min_size=1, max_size=10), st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    customers = spark.createDataFrame([("C1", "a", "1", "North"), ("C2", "b", "2", "South")], MASTER)
    rows = [(i, o, p, BASE + dt.timedelta(days=d), f"S{i}", 1, a) for i, (o, p, d, a) in enumerate(lines)]
    df = spark.createDataFrame(rows, LINES)
    for fn in (kpis.repeat_customers_compact, kpis.regional_revenue_known_regions,
               kpis.unmatched_orders):
        assert fn(df, customers).collect() == fn(df.repartition(parts), customers.repartition(parts)).collect()

"""Customer history, orders at their time, phone repairs and the sales reports on small rows."""

import datetime as dt
import random

import pytest

from tillroll import jobs
from tillroll.operators.history import (
    customer_history, orders_by_customer_at_order_time, unmatched_phone_repairs,
)
from tillroll.operators.sales import also_bought_skus

MASTER = "customer_id string, customer_name string, mobile_number string, region string"
FEED = f"file_name string, record_no int, arrived_at timestamp_ntz, {MASTER}"
LINES = ("line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, "
         "sku_id string, sku_count int, total_amount int")


def day(n):
    return dt.datetime(2025, 1, n)


@pytest.fixture()
def history(spark):
    master = spark.createDataFrame([("A", "Ann", "1", "North"), ("B", None, "2", None)], MASTER)
    feed = spark.createDataFrame([
        ("f1", 1, day(3), "A", "Ann", "1", "North"),   # nothing new
        ("f2", 1, day(5), "A", "Ann", "9", "North"),   # replaced by the next, same arrival
        ("f2", 2, day(5), "A", "Ann", "1", "South"),
        ("f3", 1, day(8), "A", "Ann", "1", "North"),   # an earlier state returns
        ("f3", 2, day(8), "C", None, "2", "West"),
    ], FEED)
    return customer_history(master, feed)


def test_history_keeps_each_run_of_equal_states(history):
    got = sorted(((r.customer_id, r.mobile_number, r.region, r.valid_from, r.valid_to)
                  for r in history.collect()), key=repr)
    assert got == sorted([
        ("A", "1", "North", None, day(5)), ("A", "1", "South", day(5), day(8)),
        ("A", "1", "North", day(8), None), ("B", "2", None, None, None),
        ("C", "2", "West", day(8), None)], key=repr)


def test_orders_go_to_the_holder_of_their_time(spark, history):
    lines = spark.createDataFrame([
        (1, "o1", "1", day(6), None, None, None), (2, "o1", "1", day(5), "x", 1, None),
        (3, "o2", "2", day(7), "x", 1, 5), (4, "o3", "2", day(8), "x", 1, 7),
        (5, "o4", None, day(8), "x", 1, 7)], LINES)
    got = {r.order_id: (r.customer_then, r.region_then, r.customer_now, float(r.order_total))
           for r in orders_by_customer_at_order_time(lines, history).collect()}
    assert got == {"o1": ("A", "South", "A", 0.0), "o2": ("B", None, "C", 5.0),
                   "o3": ("C", "West", "C", 7.0), "o4": (None, None, None, 7.0)}


def test_orders_of_a_phone_with_many_holders_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    spans = []
    for n in range(60):
        cuts = sorted(rng.sample(range(1, 29), rng.randint(0, 5)))
        times = [None, *map(day, cuts), None]
        spans += [(f"C{n:02}", None, rng.choice("1123"), rng.choice(["N", None]), a, b) for a, b in zip(times, times[1:])
                  if rng.random() < 0.3]
    orders = [(n, f"o{n}", rng.choice(["1", "2", "3", "4", None]), day(rng.randint(1, 29)) + dt.timedelta(hours=rng.choice([0, 5])),
               "x", 1, n) for n in range(400)]
    report = orders_by_customer_at_order_time(
        spark.createDataFrame(orders, LINES),
        spark.createDataFrame(spans, f"{MASTER}, valid_from timestamp_ntz, valid_to timestamp_ntz"))
    want = set()
    for _, order, phone, time, _, _, total in orders:
        held = [s for s in spans if s[2] == phone]
        then = max(((s[0], s[3]) for s in held if (s[4] is None or s[4] <= time) and (s[5] is None or s[5] > time)),
                   key=lambda s: s[0], default=(None, None))
        want.add((order, time, *then, max((s[0] for s in held if s[5] is None), default=None), total))
    assert {tuple(r) for r in report.collect()} == want
    # a join on the phone alone would pair each order with all holders its phone has ever had
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "block" not in line]


def test_repairs_find_country_codes_and_trailing_zeros(spark):
    customers = spark.createDataFrame([("A", "", "9000000001", ""), ("B", "", "919000000001", ""),
                                       ("C", "", "9000000002", ""), ("D", "", None, "")], MASTER)
    lines = spark.createDataFrame([
        (1, "o1", "90000000010", day(1), "x", 1, 3), (2, "o1", "9000000002", day(1), "y", 1, 8),
        (3, "o2", "919000000002", day(1), "x", 1, None), (4, "o3", "777", day(1), "x", 1, 1),
        (5, "o4", None, day(1), "x", 1, 1)], LINES)
    got = {r.mobile_number: (r.core_number, r.customer_id, r.candidates, r.orders, float(r.order_value))
           for r in unmatched_phone_repairs(lines, customers).collect()}
    assert got == {"90000000010": ("9000000001", "B", 2, 1, 8.0),
                   "919000000002": ("9000000002", "C", 1, 1, 0.0)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_history_is_the_merged_master(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    current = jobs.customer_history(spark, folder).where("valid_to is null").drop("valid_from", "valid_to")
    merged = jobs.merge_customer_master(spark, folder)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_limit_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        also_bought_skus(spark.createDataFrame([], LINES), 0)


def test_bucket_health_counts_every_master_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.master_bucket_health(spark, folder).groupBy("table").sum("rows").collect()
    assert {r[0]: r[1] for r in rows} == {
        "customers": spark.read.parquet(f"{folder}/customer_master.parquet").count(),
        "order_lines": spark.read.parquet(f"{folder}/order_master.parquet")
        .select("order_id", "sku_id").distinct().count()}

"""Reports compared with plain Python versions; all rows built here are made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll import jobs
from tillroll.operators.forecast import forecast_sku_units
from tillroll.operators.identity import customer_identity_groups
from tillroll.operators.revisions import monthly_revenue_revisions
from tillroll.operators.typos import mistyped_order_phones
from tillroll.plans.activity import add_days, rolling_active_customers
from tillroll.sources.tables import read_table

LINES = ("line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, "
         "sku_id string, sku_count int, total_amount decimal(18,2)")


def union_find(ties):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for customer, phone in ties:
        a = root(("id", customer))
        if phone is not None:
            parent[root(("phone", phone))] = a
    groups = defaultdict(set)
    for customer, _ in ties:
        groups[root(("id", customer))].add(customer)
    return sorted((c, min(g), len(g)) for g in groups.values() for c in g)


def test_identity_groups_equal_union_find(spark):
    draw = random.Random(1)
    ties = [(f"C{i:03d}", f"p{i}") for i in range(60)] + [(f"C{i:03d}", f"p{i + 1}") for i in range(60)]  # one long chain
    ties += [(f"D{draw.randrange(150)}", draw.choice([None, f"q{draw.randrange(120)}"])) for _ in range(220)]
    draw.shuffle(ties)
    got = customer_identity_groups(spark.createDataFrame(ties + ties[:9], "customer_id string, mobile_number string"))
    assert sorted(map(tuple, got.collect())) == union_find(ties)


def test_identity_groups_of_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ties = [(r.customer_id, r.mobile_number) for df in (
        read_table(spark, folder, "customer_master"), read_table(spark, folder, "warehouse_customers"),
        jobs.clean_customer_feed(spark, folder)) for r in df.select("customer_id", "mobile_number").distinct().collect()]
    assert sorted(map(tuple, jobs.customer_identity_groups(spark, folder).collect())) == union_find(ties)


def test_forecast_beats_the_average_and_ignores_later_lines(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.1"), "order_master")
    got = {(r.sku_id, r.month): r.units for r in forecast_sku_units(lines, "2025-10").collect()}
    earlier = forecast_sku_units(lines.where("order_date_time < timestamp_ntz '2025-10-01'"), "2025-10").collect()
    assert got == pytest.approx({(r.sku_id, r.month): r.units for r in earlier})
    sold = lines.where("sku_id is not null").selectExpr(
        "sku_id", "date_format(order_date_time, 'yyyy-MM') m", "coalesce(sku_count, 0) n").groupBy("sku_id", "m").sum("n").collect()
    truth = {(r[0], r[1]): r[2] for r in sold}
    months = sorted({m for _, m in truth if m < "2025-10"})
    total = defaultdict(int)
    for (sku, month), n in truth.items():
        total[sku] += n * (month < "2025-10")
    error = sum((u - truth.get(key, 0)) ** 2 for key, u in got.items())
    plain = sum((total[sku] / len(months) - truth.get((sku, month), 0)) ** 2 for sku, month in got)
    assert error < 0.2 * plain
    assert forecast_sku_units(lines.limit(0), "2025-10").count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_mistyped_phones_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    phones = sorted({"".join(draw.choices("0123", k=draw.randint(1, 6))) for _ in range(400)})
    held, typed = phones[::5], [*phones, None]
    customers = spark.createDataFrame([(f"C{i}", p) for i, p in enumerate([*held, *held[:9], None])],
                                      "customer_id string, mobile_number string")
    lines = [(i, f"O{i % 170}", p, None, None, None, Decimal(i) if i % 7 else None) for i, p in enumerate(typed)]
    value = defaultdict(Decimal)
    for _, order, *_, amount in lines:
        value[order] = max(value[order], amount or 0)
    expected = []
    for i, phone in enumerate(phones):
        close = [h for h in held if near(phone, h)]
        if phone not in held and len(close) == 1:
            kind = {0: "wrong", 1: "extra", -1: "missing"}[len(phone) - len(close[0])]
            holder = max(f"C{j}" for j, p in enumerate([*held, *held[:9]]) if p == close[0])
            expected.append((phone, close[0], kind, holder, 1, value[f"O{i % 170}"]))
    got = mistyped_order_phones(spark.createDataFrame(lines, LINES), customers)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 20


def test_forms_of_phones_are_dealt_out_and_not_gathered_in_memory(spark):
    customers = spark.createDataFrame([("C1", "6001")], "customer_id string, mobile_number string")
    lines = spark.createDataFrame([(1, "O1", "6002", None, None, None, None)], LINES)
    plan = mistyped_order_phones(lines, customers)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate [" in line and "form#" in line]
    assert [line for line in plan if "Join" in line and "form#" in line and "strategy=merge" in line]


def test_revisions_equal_a_replay_of_every_closing(spark):
    draw = random.Random(3)
    day = lambda m: dt.datetime(2025, m, draw.randint(1, 28))
    master = [(i, f"O{i % 5}", "1", day(1), f"S{i}", 1, Decimal(i)) for i in range(8)]
    feed = [("f", i, day(draw.randint(2, 6)), f"O{draw.randrange(12)}", "1", day(draw.randint(1, 6)),
             draw.choice([None, "S1", "S2", "S3"]), 1, draw.choice([None, Decimal(draw.randint(-5, 90))])) for i in range(60)]
    cleaned = spark.createDataFrame(feed, "file_name string, record_no int, arrived_at timestamp_ntz, order_id string, "
                                          "mobile_number string, order_date_time timestamp_ntz, sku_id string, sku_count int, total_amount decimal(18,2)")
    closings = sorted({f"{r[2]:%Y-%m}" for r in feed})
    expected = []
    for closing in closings:
        lines = {(r[1], r[4]): (r[3], r[6]) for r in master}
        for r in sorted(feed, key=lambda r: (r[2], r[1])):
            if f"{r[2]:%Y-%m}" <= closing:
                lines[r[3], r[6]] = (r[5], r[8])
        orders = defaultdict(list)
        for (order, _), line in lines.items():
            orders[order].append(line)
        months = defaultdict(list)
        for held in orders.values():
            months[f"{max(t for t, _ in held):%Y-%m}"].append(max(a or Decimal(0) for _, a in held))
        expected += [(closing, month, len(totals), sum(totals)) for month, totals in months.items()]
    got = monthly_revenue_revisions(spark.createDataFrame(master, LINES), cleaned,
                                    spark.createDataFrame([(c,) for c in closings], "closing string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_last_closing_equals_the_trend_of_the_final_master(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.monthly_revenue_revisions(spark, folder).collect()
    last = max(r.closing for r in rows)
    from tillroll.operators.kpis import monthly_trend_by_order_time
    trend = monthly_trend_by_order_time(jobs.merge_order_master(spark, folder)).collect()
    assert {r.month: r.orders_count for r in rows if r.closing == last} == {r.month: r.orders_count for r in trend}

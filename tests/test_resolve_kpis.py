import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators import kpis
from tillroll.operators.resolve import enrich_lines, order_view, phone_to_customer

LINES = ("line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, "
         "sku_id string, sku_count int, total_amount decimal(18,2)")
CUST = "customer_id string, customer_name string, mobile_number string, region string"
WO = ("order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, "
      "sku_count int, total_amount float, customer_id string")
D = dt.datetime


@pytest.fixture()
def masters(spark):
    # Made-up lines: a shared phone (2), an unmatched phone (9), a null phone,
    # a multi-line order spanning two months, and a null amount.
    lines = spark.createDataFrame([
        (1, "O1", "1", D(2025, 1, 31), "S1", 1, Decimal("100")),
        (2, "O1", "1", D(2025, 2, 1), "S2", 1, Decimal("100")),
        (3, "O2", "2", D(2025, 2, 5), "S1", 1, Decimal("50")),
        (4, "O3", "9", D(2025, 2, 6), "S1", 1, Decimal("70")),
        (5, "O4", None, D(2025, 3, 1), "S1", 1, Decimal("30")),
        (6, "O5", "1", D(2025, 3, 2), None, None, None),
        (7, "O2", "9", D(2025, 2, 5), "S2", 1, Decimal("55")),
    ], LINES)
    customers = spark.createDataFrame([
        ("C1", "Ann", "1", "North"), ("C2", "Bob", "2", "South"), ("C3", "Cy", "2", None),
        ("C4", "Dee", None, "East")], CUST)
    return lines, customers


def test_phone_to_customer(spark, masters):
    lines, customers = masters
    got = sorted(tuple(r) for r in phone_to_customer(lines, customers).collect())
    assert got == [("1", "C1", 1), ("2", "C3", 2), ("9", None, 0)]


def test_enrich_fans_out_and_keeps_unmatched(spark, masters):
    lines, customers = masters
    got = sorted((r.line_no, r.customer_id) for r in enrich_lines(lines, customers).collect())
    assert got == [(1, "C1"), (2, "C1"), (3, "C2"), (3, "C3"), (4, None), (5, None), (6, "C1"),
                   (7, None)]


def test_order_view(spark, masters):
    lines, customers = masters
    got = {(r.order_id, r.customer_id): (r.order_date_time, r.order_total, r.region, r.line_count)
           for r in order_view(lines, customers).collect()}
    assert got[("O1", "C1")] == (D(2025, 2, 1), Decimal("100.00"), "North", 2)
    assert got[("O2", "C2")] == (D(2025, 2, 5), Decimal("50.00"), "South", 1)
    assert got[("O2", "C3")] == (D(2025, 2, 5), Decimal("50.00"), None, 1)
    assert got[("O2", None)] == (D(2025, 2, 5), Decimal("55.00"), None, 1)
    assert got[("O5", "C1")][1] == Decimal("0.00")
    assert len(got) == 7


def test_master_kpis(spark, masters):
    lines, customers = masters
    assert [tuple(r) for r in kpis.repeat_customers_compact(lines, customers).collect()] == [
        ("C1", 2)]
    assert [tuple(r) for r in kpis.monthly_trend_by_order_time(lines).collect()] == [
        ("2025-02", 3), ("2025-03", 2)]
    assert [tuple(r) for r in kpis.monthly_trend_by_line_time(lines).collect()] == [
        ("2025-01", 1), ("2025-02", 3), ("2025-03", 2)]
    assert [tuple(r) for r in kpis.regional_revenue_known_regions(lines, customers).collect()] == [
        ("North", Decimal("100.00")), ("South", Decimal("50.00"))]
    top = kpis.top_spenders_30d_compact(lines, customers, as_of="2025-03-03 00:00:00", limit=2)
    assert [tuple(r) for r in top.collect()] == [("C1", Decimal("100.00")), ("C2", Decimal("50.00"))]
    un = [tuple(r) for r in kpis.unmatched_orders(lines, customers).collect()]
    assert un == [("2025-02", 1, Decimal("70.00")), ("2025-03", 1, Decimal("30.00"))]


@pytest.fixture()
def warehouse(spark):
    orders = spark.createDataFrame([
        ("O1", "1", D(2025, 1, 31), "S2", 1, 100.0, "C1"),
        ("O2", "2", D(2025, 2, 5), "S1", 1, 50.0, "C2"),
        ("O3", "9", D(2025, 2, 6), "S1", 1, None, "C3"),
        ("O4", "1", D(2025, 3, 1), "S1", 1, 10.0, "C1"),
        ("O5", "5", D(2025, 3, 1), "S1", 1, 99.0, None),
        ("O6", "5", D(2025, 3, 2), "S1", 1, 20.0, "C9"),
    ], WO)
    customers = spark.createDataFrame([
        ("C1", "Ann", "1", "North"), ("C2", "Bob", "2", None), ("C3", "Cy", "3", None),
        ("C4", "Dee", "4", "Unknown")], CUST)
    return orders, customers


def test_warehouse_kpis(spark, warehouse):
    orders, customers = warehouse
    assert [(r.customer_id, r.order_count) for r in
            kpis.repeat_customers(orders, customers).collect()] == [("C1", 2)]
    assert [tuple(r) for r in kpis.monthly_order_trend(orders).collect()] == [
        ("2025-01", 1), ("2025-02", 2), ("2025-03", 3)]
    assert [tuple(r) for r in kpis.regional_revenue(orders, customers).collect()] == [
        ("North", 110.0), (None, 50.0)]
    assert [tuple(r) for r in kpis.regional_revenue_labeled(orders, customers).collect()] == [
        ("North", 110.0), ("Unknown", 50.0)]
    top = kpis.top_spenders_30d(orders, customers, as_of="2025-03-03 00:00:00", limit=1)
    assert [(r.customer_id, r.total_spend) for r in top.collect()] == [("C2", 50.0)]
    summary = {r.customer_id: (r.order_count, r.total_spend) for r in
               kpis.customer_spend_summary(orders, customers).collect()}
    assert summary == {"C1": (2, 110.0), "C2": (1, 50.0), "C3": (1, 0.0), "C4": (0, 0.0)}


def test_limit_must_be_positive(spark, warehouse):
    with pytest.raises(ValueError):
        kpis.top_spenders_30d(*warehouse, as_of="2025-03-03 00:00:00", limit=0)


def test_a_busy_phone_is_split_over_several_tasks(spark):
    from pyspark.sql import functions as F
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "20",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        # half of all lines are on one phone
        lines = spark.range(0, 60_000, 1, 16).select(
            F.col("id").alias("line_no"), F.sha2(F.col("id").cast("string"), 256).alias("order_id"),
            F.when(F.col("id") % 2 == 0, "0").otherwise(F.col("id").cast("string")).alias("mobile_number"))
        customers = spark.range(0, 60_000, 3).select(
            F.format_string("C%d", "id").alias("customer_id"), F.lit("North").alias("region"),
            F.col("id").cast("string").alias("mobile_number"))
        got = enrich_lines(lines, customers)
        assert got.where("customer_id is not null").count() == 30_000 + 10_000
        got.collect()
        assert "SortMergeJoin(skew=true)" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_lines_are_read_and_shuffled_once_for_a_join(spark, data_root):
    import os
    lines, customers = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
                        for name in ("order_master", "customer_master"))
    plan = enrich_lines(lines, customers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_master.parquet") == 1

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators.clean import clean_order_feed
from tillroll.operators.merge import (
    customer_master_changes, keep_last, merge_customer_master, merge_order_master,
)

T1 = dt.datetime(2025, 1, 2)
T2 = dt.datetime(2025, 1, 3)
CLEAN_CUST = ("file_name string, record_no int, arrived_at timestamp_ntz, customer_id string, "
              "customer_name string, mobile_number string, region string, email string")
MASTER_CUST = "customer_id string, customer_name string, mobile_number string, region string"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_record_wins_whole(spark):
    master = spark.createDataFrame([("C1", "Ann", "1", "North"), ("C9", "Old", "9", "West")],
                                   MASTER_CUST)
    feed = spark.createDataFrame([
        ("b.csv", 1, T2, "C1", "Ann B", "2", None, None),
        ("a.csv", 5, T1, "C1", "Ann A", "3", "East", None),
        ("a.csv", 1, T1, "C2", "Bob", "4", "South", None),
        ("a.csv", 2, T1, "c2", "bob", "4", "South", None),
    ], CLEAN_CUST)
    out = merge_customer_master(master, feed)
    assert _rows(out, ["customer_id", "customer_name", "mobile_number", "region"]) == [
        ("C1", "Ann B", "2", None), ("C2", "Bob", "4", "South"), ("C9", "Old", "9", "West"),
        ("c2", "bob", "4", "South")]


def test_merge_is_idempotent_and_order_independent(spark):
    master = spark.createDataFrame([("C1", "Ann", "1", "North")], MASTER_CUST)
    f1 = spark.createDataFrame([("a.csv", 1, T1, "C1", "A1", "1", "X", None)], CLEAN_CUST)
    f2 = spark.createDataFrame([("b.csv", 1, T2, "C1", "A2", "1", "Y", None)], CLEAN_CUST)
    cols = ["customer_id", "customer_name", "mobile_number", "region"]
    m = merge_customer_master
    one_run = m(master, f1.unionByName(f2))
    in_order = m(m(master, f1), f2)
    late_file_second = m(m(master, f2), f1)
    again = m(one_run, f1.unionByName(f2))
    expected = [("C1", "A2", "1", "Y")]
    for df in (one_run, in_order, late_file_second, again):
        assert _rows(df, cols) == expected


def test_versions_a_b_a_in_one_file_resolve_to_b(spark):
    feed = spark.createDataFrame([
        ("o.xml", 1, T1, "O1", "1", "2025-01-01", "S", "1", "10"),
        ("o.xml", 2, T1, "O1", "1", "2025-01-01", "S", "1", "20"),
        ("o.xml", 3, T1, "O1", "1", "2025-01-01", "S", "1", "10"),
    ], "file_name string, record_no int, arrived_at timestamp_ntz, order_id string, "
       "mobile_number string, order_date_time string, sku_id string, sku_count string, "
       "total_amount string")
    empty = spark.createDataFrame([], "line_no bigint, order_id string, mobile_number string, "
                                      "order_date_time timestamp_ntz, sku_id string, "
                                      "sku_count int, total_amount decimal(18,2)")
    out = merge_order_master(empty, clean_order_feed(feed)).collect()
    assert [r.total_amount for r in out] == [Decimal("20.00")]


def test_null_sku_is_a_key_value_and_old_lines_survive(spark):
    master = spark.createDataFrame([
        (1, "O1", "1", T1, "S1", 1, Decimal("100")), (2, "O1", "1", T1, "S2", 1, Decimal("100")),
        (3, "O2", "1", T1, None, None, Decimal("5"))],
        "line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, "
        "sku_id string, sku_count int, total_amount decimal(18,2)")
    feed = spark.createDataFrame([
        ("f", 1, T2, "O1", "1", T2, "S1", 2, Decimal("80")),
        ("f", 2, T2, "O2", "1", T2, None, None, Decimal("7"))],
        "file_name string, record_no int, arrived_at timestamp_ntz, order_id string, "
        "mobile_number string, order_date_time timestamp_ntz, sku_id string, sku_count int, "
        "total_amount decimal(18,2)")
    out = _rows(merge_order_master(master, feed), ["order_id", "sku_id", "total_amount"])
    assert out == [("O1", "S1", Decimal("80.00")), ("O1", "S2", Decimal("100.00")),
                   ("O2", None, Decimal("7.00"))]


def test_keep_last_does_not_depend_on_partitioning(spark):
    rows = [(k % 13, i, f"v{i}") for i, k in enumerate(range(400))]
    df = spark.createDataFrame(rows, "k int, _pos int, v string")
    a = keep_last(df.repartition(1), ["k"]).collect()
    b = keep_last(df.repartition(7, "v"), ["k"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 13


def test_customer_changes(spark):
    master = spark.createDataFrame([("C1", "Ann", "1", "North"), ("C2", "Bob", "2", "East")],
                                   MASTER_CUST)
    feed = spark.createDataFrame([
        ("a.csv", 1, T1, "C1", "Ann", "1", None, None),
        ("a.csv", 2, T1, "C2", "Bob", "2", "East", None),
        ("a.csv", 3, T1, "C3", "Cy", "3", "West", None)], CLEAN_CUST)
    got = sorted(tuple(r) for r in customer_master_changes(master, feed).collect())
    assert got == [("C1", "update", "region", "North", None),
                   ("C3", "insert", None, None, None)]
    assert F is not None

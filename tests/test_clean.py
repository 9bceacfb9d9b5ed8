import datetime as dt
from decimal import Decimal

import pytest

from tillroll.operators.clean import (
    clean_customer_feed, clean_order_feed, customer_file_counts, order_file_counts,
    rejected_customer_rows, rejected_order_lines,
)

CUST = ("file_name string, record_no int, arrived_at timestamp_ntz, customer_id string, "
        "customer_name string, mobile_number string, region string, email string")
ORD = ("file_name string, record_no int, arrived_at timestamp_ntz, order_id string, "
       "mobile_number string, order_date_time string, sku_id string, sku_count string, "
       "total_amount string")
T0 = dt.datetime(2025, 1, 2, 5, 0, 0)


def customers(spark, rows):
    return spark.createDataFrame([("f1.csv", i + 1, T0) + r for i, r in enumerate(rows)], CUST)


def test_customer_cleaning_rules(spark):
    # Made-up customer records, including odd ones: tokens, padding, null keys, copies.
    feed = customers(spark, [
        ("C1", "o'brien", "+91 12-3", " north ", None),
        ("C2", "mary-jane SMITH", "NA", "South", None),
        ("NA", "x", "123", "East", None),
        ("c1", "\tAnn ", "abc", "NULL", "a@b"),
        ("C1", "O'BRIEN", "91123", "North", None),
        (" C3 ", "", "007", "", "e"),
    ])
    out = {(r.customer_id, r.record_no): r for r in clean_customer_feed(feed).collect()}
    assert set(out) == {("C1", 1), ("c1", 4), (" C3 ", 6)}
    assert out[("C1", 1)].customer_name == "O'Brien" and out[("C1", 1)].region == "North"
    assert out[("C1", 1)].mobile_number == "91123"
    assert out[("c1", 4)].mobile_number is None and out[("c1", 4)].region is None
    assert out[("c1", 4)].customer_name == "Ann" and out[("c1", 4)].email == "a@b"
    assert out[(" C3 ", 6)].mobile_number == "007" and out[(" C3 ", 6)].customer_name is None


def test_customer_cleaning_is_idempotent(spark):
    feed = customers(spark, [("C1", "o'brien", "+91 12-3", " north ", None),
                             ("C2", "mary-jane SMITH", "600 111", "\tWEST", "e@x")])
    once = clean_customer_feed(feed)
    twice = clean_customer_feed(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_missing_required_column_raises(spark):
    feed = customers(spark, [("C1", "a", "1", "b", None)]).drop("mobile_number")
    with pytest.raises(ValueError, match="mobile_number"):
        clean_customer_feed(feed)


def test_copies_delivered_twice_count_once(spark):
    feed = customers(spark, [("C1", "a", "1", "b", None), ("C1", "a", "1", "b", None)])
    feed = feed.unionByName(feed.limit(1))
    out = clean_customer_feed(feed).collect()
    assert [(r.record_no, r.customer_id) for r in out] == [(1, "C1")]
    counts = customer_file_counts(feed).collect()[0]
    assert (counts.rows_read, counts.rows_dropped, counts.rows_duplicate, counts.rows_kept) == (3, 0, 2, 1)


def orders(spark, rows):
    return spark.createDataFrame([("o1.xml", i + 1, T0) + r for i, r in enumerate(rows)], ORD)


def test_order_cleaning_rules(spark):
    # Made-up order lines with bad times, amounts and quantities.
    feed = orders(spark, [
        ("A", "600-1", "2025-01-01T10:00:00", "S1", "2.0", "1e3"),
        ("A", "6001", "2025-01-01 10:00:00", "S1", "2", "1000.00"),
        ("B", "6002", "2025-02-30T00:00:00", "S1", "1", "5"),
        ("C", "6003", "junk", "S1", "1", "5"),
        ("D", "None", "2025-01-01", "S1", "1", "5"),
        ("E", "x", " 2025-01-03", None, "2.5", "1,200"),
        (None, "6004", "2025-01-01", "S1", "1", "5"),
        ("F", "6005", "NaN", "S1", "1", "5"),
    ])
    out = {(r.order_id, r.record_no): r for r in clean_order_feed(feed).collect()}
    assert set(out) == {("A", 1), ("E", 6)}
    a = out[("A", 1)]
    assert (a.mobile_number, a.sku_count, a.total_amount) == ("6001", 2, Decimal("1000.00"))
    e = out[("E", 6)]
    assert e.mobile_number is None and e.sku_count is None and e.total_amount is None
    assert e.order_date_time == dt.datetime(2025, 1, 3)
    reasons = {r.record_no: r.reason for r in rejected_order_lines(feed).collect()}
    assert reasons == {3: "bad_order_date_time", 4: "bad_order_date_time",
                       5: "null_mobile_number", 7: "null_order_id", 8: "null_order_date_time"}
    c = order_file_counts(feed).collect()[0]
    assert (c.rows_read, c.rows_dropped, c.rows_duplicate, c.rows_kept) == (8, 5, 1, 2)


def test_rejected_customers_keep_raw_values(spark):
    feed = customers(spark, [("NA", "a", "1", "b", None), ("C2", "a", "null", "b", None),
                             ("C3", "a", "abc", "b", None)])
    got = sorted((r.record_no, r.customer_id, r.mobile_number, r.reason)
                 for r in rejected_customer_rows(feed).collect())
    assert got == [(1, "NA", "1", "null_customer_id"), (2, "C2", "null", "null_mobile_number")]

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from tillroll.operators.ranking import with_global_position
from tillroll.plans.ingest import ingest_feeds
from tillroll.plans.load import load_warehouse
from tillroll.plans.report import kpi_json_records, kpi_report, run_sql
from tillroll.sources.exports import read_order_master_csv, write_master_csv

CUST_FEED = ("file_name string, record_no int, arrived_at timestamp_ntz, customer_id string, "
             "customer_name string, mobile_number string, region string, email string")
ORD_FEED = ("file_name string, record_no int, arrived_at timestamp_ntz, order_id string, "
            "mobile_number string, order_date_time string, sku_id string, sku_count string, "
            "total_amount string")
T = dt.datetime(2025, 1, 2)


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"tillroll-{prefix}-")


@pytest.fixture()
def feeds(spark):
    # Made-up feed rows for one small day.
    cf = spark.createDataFrame([
        ("c.csv", 1, T, "C1", "ann", "600-1", "north", None),
        ("c.csv", 2, T, "C2", "bob", "600 2", "south", None),
        ("c.csv", 3, T, None, "x", "600 3", "east", None)], CUST_FEED)
    of = spark.createDataFrame([
        ("o.xml", 1, T, "O1", "6001", "2025-01-01T10:00:00", "S1", "1", "100"),
        ("o.xml", 2, T, "O1", "6001", "2025-01-01T10:00:00", "S2", "2", "100"),
        ("o.xml", 3, T, "O2", "6002", "2025-01-01", "S1", "1", "40"),
        ("o.xml", 4, T, "O2", "6002", "2025-01-01", "S1", "1", "40"),
        ("o.xml", 5, T, "O3", "6002", "junk", "S1", "1", "40")], ORD_FEED)
    return cf, of


def test_json_records_keep_nulls_and_rank(spark):
    orders = spark.createDataFrame(
        [("O1", "1", T, "S", 1, 10.0, "C1"), ("O2", "1", T, "S", 1, 30.0, "C2"),
         ("O3", "1", T, "S", 1, 20.0, "C2")],
        "order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, "
        "sku_count int, total_amount float, customer_id string")
    customers = spark.createDataFrame([("C1", "Zoë", "1", None), ("C2", "Bo", "1", "North")],
                                      "customer_id string, customer_name string, mobile_number string, region string")
    out = kpi_json_records(spark, orders, customers, fresh("json"), as_of="2025-01-15 00:00:00")
    recs = {(r.kpi, r.rank): json.loads(r.record) for r in out.collect()}
    assert recs[("regional_revenue", 1)] == {"region": "North", "revenue": 50.0}
    assert recs[("regional_revenue", 2)] == {"region": None, "revenue": 10.0}
    assert recs[("top_spenders_30d", 2)]["customer_name"] == "Zoë"


def test_global_position_over_many_partitions(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS v").repartition(9)
    ranked = with_global_position(df, [df.v.desc()], "rank")
    got = sorted((r.rank, r.v) for r in ranked.collect())
    assert [g[0] for g in got] == list(range(1, 1001))
    assert [g[1] for g in got] == list(range(999, -1, -1))


def test_master_csv_round_trip(spark):
    df = spark.createDataFrame(
        [("O1", "1", T, "S1", 2, Decimal("10.50")), ("O2", None, T, None, None, None),
         ("O3", "", T, "S, 3", 1, Decimal("-5.00"))],
        "order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, "
        "sku_count int, total_amount decimal(18,2)")
    path = os.path.join(fresh("csv"), "export")
    write_master_csv(df, path)
    back = read_order_master_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_sql_runner_binds_arguments(spark):
    t = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    rows = run_sql(spark, "SELECT x FROM t WHERE x > :lo ORDER BY x", {"t": t}, {"lo": 1}).collect()
    assert [r.x for r in rows] == [2, 3]


def test_sql_runner_leaves_the_callers_views_alone(spark):
    spark.range(7).createOrReplaceTempView("orders")
    found = run_sql(spark, "SELECT count(*) AS n FROM orders, items", {"orders": spark.range(2), "items": spark.range(3)})
    assert found.first().n == 6 and spark.table("orders").count() == 7
    assert not spark.catalog.tableExists("items")
    spark.catalog.dropTempView("orders")


def test_parameterized_sql_lists_repeat_customers(spark, data_root):
    from tillroll import jobs
    tables = os.path.join(data_root, "sf0.01")
    assert jobs.parameterized_kpi_sql(spark, tables).collect() == jobs.repeat_customers(spark, tables).collect()


def test_reconciliation_reports_a_difference_of_one_in_thirty_thousand(spark):
    from pyspark.sql import functions as F

    from tillroll.plans.report import kpi_path_reconciliation
    customers = spark.createDataFrame([("C1", "Ann", "1", "North")],
                                      "customer_id string, customer_name string, mobile_number string, region string")

    def orders(n):
        return spark.range(n).select(
            F.col("id").alias("line_no"), F.col("id").cast("string").alias("order_id"),
            F.lit("1").alias("mobile_number"), F.lit("2025-01-02").cast("timestamp_ntz").alias("order_date_time"),
            F.lit("S").alias("sku_id"), F.lit(1).alias("sku_count"), F.lit("C1").alias("customer_id"),
            F.lit(1).cast("decimal(18,2)").alias("total_amount"))

    got = kpi_path_reconciliation(orders(30_000), customers, orders(30_001), customers).collect()
    assert {r["status"] for r in got} == {"differs"}


def test_csv_export_keeps_every_character(spark):
    import tempfile

    from tillroll.sources.exports import read_order_master_csv, write_master_csv
    ids = [" padded ", 'quo"ted', "back\\slash", "line\nbreak", "", "a,b"]
    rows = spark.createDataFrame([(i, "1", None, "S", 1, None) for i in ids],
                                 "order_id string, mobile_number string, order_date_time timestamp_ntz, "
                                 "sku_id string, sku_count int, total_amount decimal(18,2)")
    path = tempfile.mkdtemp(prefix="tillroll-csv-") + "/out"
    write_master_csv(rows, path)
    assert {r["order_id"] for r in read_order_master_csv(spark, path).collect()} == set(ids)

"""Masking inactive customers, on rows made up for the test."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tillroll.plans.ingest import CUSTOMERS, ORDER_LINES, store_masters
from tillroll.plans.load import WAREHOUSE_CUSTOMERS, WAREHOUSE_ORDERS
from tillroll.plans.masking import mask_inactive_customers, masked_table

AS_OF = dt.datetime(2026, 1, 1)
OLD, NEW = dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1)
CUSTOMER = "customer_id string, customer_name string, mobile_number string, region string"
LINE = ("line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, "
        "sku_count int, total_amount decimal(18,2)")
ORDER = ("order_id string, mobile_number string, order_date_time timestamp_ntz, sku_id string, sku_count int, "
         "total_amount float, customer_id string")


def test_recent_orders_are_not_shuffled(spark):
    lines = spark.createDataFrame([(1, "o1", "111", OLD, None, None, None), (2, "o2", "222", NEW, None, None, None),
                                   (3, "o3", "111", None, None, None, None)], LINE)
    inactive = spark.createDataFrame([("111", "gone")], "phone string, token string")
    out = masked_table(lines, inactive, F.lit(NEW), Observation(), ["order_id", "sku_id"], 4)
    recent = out._jdf.queryExecution().executedPlan().toString().split("\n   +- ")[-1]
    assert "order_date_time" in recent and "Exchange" not in recent
    assert {r["order_id"]: r["mobile_number"] for r in out.collect()} == {"o1": "gone", "o2": "222", "o3": "gone"}

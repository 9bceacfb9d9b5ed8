"""Removing the personal data of customers who have been inactive for long.

A phone links orders to customers, so it can't just be deleted: in both masters
and both warehouse tables every inactive phone is replaced by a token of its own,
and orders still count for the same customer. Names of such customers go.

Tokens are keyed hashes (HMAC-SHA-256) written in letters, so none is a phone and
nobody can try out all phones without the secret. They are made in Python, once per
phone, because a secret within a Spark expression would show in query plans and logs.
"""

from __future__ import annotations

import datetime as _dt
import hmac
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.config import CUSTOMER_KEY, ORDER_LINE_KEY
from tillroll.operators.common import key_bucket
from tillroll.plans.incremental import BUCKET, SLICE, cluster_by_bucket, master_buckets
from tillroll.plans.ingest import CUSTOMERS, ORDER_LINES
from tillroll.plans.load import WAREHOUSE_CUSTOMERS, WAREHOUSE_ORDERS
from tillroll.sources.store import TableStore

#: The tables as reports name them.
TITLES = {CUSTOMERS: "customer_master", ORDER_LINES: "order_master",
          WAREHOUSE_CUSTOMERS: "warehouse_customers", WAREHOUSE_ORDERS: "warehouse_orders"}
MASTER_KEYS = {CUSTOMERS: CUSTOMER_KEY, ORDER_LINES: ORDER_LINE_KEY}
MASK_SCHEMA = "table string, row_count bigint, masked bigint, names_removed bigint, phones bigint"
TOKEN = "^gone-[a-p]{32}$"
_LETTERS = str.maketrans("0123456789abcdef", "abcdefghijklmnop")


def phone_token(secret: bytes, phone: str) -> str:
    """The token that stands for a phone; equal for equal phones and secrets."""
    return "gone-" + hmac.digest(secret, phone.encode(), "sha256").hex()[:32].translate(_LETTERS)


def inactive_phones(tables: dict[str, DataFrame], customer_records: DataFrame, since: Column,
                    secret: bytes) -> DataFrame:
    """``phone`` and ``token`` of every phone in ``tables`` without an order or customer record from ``since`` on.

    ``customer_records`` are cleaned feed records. Phones replaced before are left out.
    """
    @F.pandas_udf("string")
    def token(phones: pd.Series) -> pd.Series:
        return phones.map(lambda phone: phone_token(secret, phone))

    seen = [df.select(F.col("mobile_number").alias("phone"), (
        F.coalesce(F.col("order_date_time") >= since, F.lit(False)) if "order_date_time" in df.columns
        else F.lit(False)).alias("active")) for df in tables.values()]
    seen.append(customer_records.where(F.col("arrived_at") >= since).select(
        F.col("mobile_number").alias("phone"), F.lit(True).alias("active")))
    phones = reduce(DataFrame.unionByName, seen).where(F.col("phone").isNotNull() & ~F.col("phone").rlike(TOKEN))
    return (phones.groupBy("phone").agg(F.max("active").alias("active")).where(~F.col("active"))
            .select("phone", token("phone").alias("token")))


def masked(rows: DataFrame, inactive: DataFrame, seen: Observation) -> DataFrame:
    """``rows`` with tokens for inactive phones, and without the names of customers who have no active phone.

    ``seen`` receives the numbers of phones replaced and names removed.
    """
    out = rows.join(inactive, F.col("mobile_number") == F.col("phone"), "left")
    gone = F.lit(False)
    if "customer_name" in rows.columns:
        gone = F.col("mobile_number").isNull() | F.col("token").isNotNull() | F.col("mobile_number").rlike(TOKEN)
        out = out.withColumn("_gone", gone & F.col("customer_name").isNotNull()).withColumn(
            "customer_name", F.when(~gone, F.col("customer_name")))
    else:
        out = out.withColumn("_gone", gone)
    return (out.observe(seen, F.count("token").alias("masked"), F.count_if("_gone").alias("names_removed"))
            .withColumn("mobile_number", F.coalesce("token", "mobile_number")).select(*rows.columns))


def masked_table(rows: DataFrame, inactive: DataFrame, since: Column, seen: Observation,
                 keys: Sequence[str] = (), buckets: int = 0) -> DataFrame:
    """A whole table after masking; with ``keys``, split into ``buckets`` by them.

    An order from ``since`` on makes its own phone active. Such orders need no look at
    the inactive phones, so they are written from where they are read, without a shuffle.
    """
    recent = rows.limit(0)
    if "order_date_time" in rows.columns:
        is_recent = F.coalesce(F.col("order_date_time") >= since, F.lit(False))
        rows, recent = rows.where(~is_recent), rows.where(is_recent)
    out = masked(rows, inactive, seen)
    if keys:
        out = cluster_by_bucket(out, keys, buckets).drop(SLICE)
        recent = recent.withColumn(BUCKET, key_bucket(keys, buckets))
    return out.unionByName(recent)


def mask_inactive_customers(store: TableStore, tables: dict[str, DataFrame], customer_records: DataFrame,
                            as_of: _dt.datetime, months: int, secret: bytes) -> DataFrame:
    """Mask both masters and both warehouse tables and publish them as one version.

    Versions that ``store`` (this object) has made before are removed, as they
    still hold what was replaced; those of other runs are not touched. Returns
    per table its rows, phones replaced, names removed and phones that remain.
    A second run with the same secret changes nothing.
    """
    spark = store.spark
    since = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(months))
    # kept by the executors only: no file should hold phones beside their tokens
    inactive = inactive_phones(tables, customer_records, since, secret).persist()
    tx, counts = store.begin(), {}
    for name, rows in tables.items():
        seen = Observation(f"masked_{name}")
        if name in MASTER_KEYS:
            buckets = master_buckets(spark)
            tx.write_buckets(name, masked_table(rows, inactive, since, seen, MASTER_KEYS[name], buckets), BUCKET, buckets,
                             keep_other_buckets=False)
        else:
            tx.write(name, masked_table(rows, inactive, since, seen))
        counts[name] = seen.get
    tx.commit()
    inactive.unpersist()
    store.retire(keep=1)
    rows = []
    for name, found in counts.items():
        size = store.read(name).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("mobile_number").alias("phones")).first()
        rows.append((TITLES[name], size["rows"], found["masked"], found["names_removed"], size["phones"]))
    return spark.createDataFrame(rows, MASK_SCHEMA)

"""Linking order lines to customers by phone.

Orders carry no customer id; a line belongs to the customer whose cleaned
phone equals the line's phone exactly (a null phone matches nothing). Two
readings exist:

* single: a phone resolves to at most one customer, the greatest id holding
  it (how an order-keyed warehouse stores ``customer_id``);
* fan-out: a line pairs with every customer holding its phone, so a shared
  phone credits each holder.

Every customer has exactly one phone, so an (order, customer) group is the
same set of lines as the (order, phone) group of that customer's phone. The
operators therefore aggregate lines per (order, phone) first, which
collapses even the busiest phone before any join, and only then attach
customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import AMOUNT_TYPE


def phone_lookup(customers: DataFrame) -> DataFrame:
    """One row per non-null phone: the greatest customer_id holding it and the holder count."""
    return (customers.where(F.col("mobile_number").isNotNull())
            .groupBy("mobile_number")
            .agg(F.max("customer_id").alias("customer_id"),
                 F.count(F.lit(1)).alias("candidates")))


def phone_to_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve each distinct order phone to at most one customer.

    Both sides are reduced to one row per phone before joining, so the join
    is balanced whatever the phone distribution.
    """
    phones = lines.where(F.col("mobile_number").isNotNull()).select("mobile_number").distinct()
    out = phones.join(phone_lookup(customers), "mobile_number", "left")
    return out.select("mobile_number", "customer_id",
                      F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"))


def enrich_lines(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach customer_id and region to every line; unmatched lines keep nulls.

    A line on a phone held by k customers appears k times. The lines are
    read and shuffled once; adaptive execution splits the busiest phones.
    """
    holders = customers.where(F.col("mobile_number").isNotNull()).select(
        "mobile_number", "customer_id", "region")
    return lines.join(holders, "mobile_number", "left")


def order_phone_summary(lines: DataFrame) -> DataFrame:
    """Per (order_id, mobile_number): latest time, greatest amount (null as 0), line count."""
    return lines.groupBy("order_id", "mobile_number").agg(
        F.max("order_date_time").alias("order_date_time"),
        F.max(F.coalesce(F.col("total_amount").cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE)))
        .alias("order_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def order_view(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (order_id, customer_id) of the fanned-out lines; unmatched orders kept.

    order_date_time is the latest line time, order_total the greatest amount
    (null as 0), region the customer's region and line_count the number of
    lines in the group. All unmatched lines of an order form one group with a
    null customer_id.
    """
    per_phone = order_phone_summary(lines)
    holders = customers.where(F.col("mobile_number").isNotNull()).select(
        "mobile_number", "customer_id", "region")
    attached = per_phone.join(holders, "mobile_number", "left")
    return attached.groupBy("order_id", "customer_id").agg(
        F.max("order_date_time").alias("order_date_time"),
        F.max("order_total").alias("order_total"),
        F.max("region").alias("region"),
        F.sum("line_count").cast("bigint").alias("line_count"),
    )


def shared_phone_customers(customers: DataFrame) -> DataFrame:
    """Phones held by more than one customer, their holders, and the id a lookup picks."""
    return (customers.where(F.col("mobile_number").isNotNull())
            .groupBy("mobile_number")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
                 F.max("customer_id").alias("resolved_customer_id"))
            .where(F.col("customer_count") > 1))

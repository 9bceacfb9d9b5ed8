"""The four KPIs and their variants.

Warehouse KPIs read the relational shape: ``orders`` keyed on order_id with a
resolved, nullable ``customer_id`` and a single-precision amount, and
``customers`` keyed on customer_id. Master KPIs read the two master tables
and link lines to customers by phone, crediting every holder of a shared
phone.

``total_amount`` is the whole order's total repeated on every line, so an
order counts once at its greatest amount (a null amount counting as 0).
Every KPI aggregates before it joins: per-order and per-customer (or
per-phone) partial aggregates collapse heavy customers and phones before a
shuffle, and the joins that follow see one row per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import (
    DEFAULT_LIMIT, DEFAULT_TZ, LOOKBACK_DAYS, SUM_TYPE, UNKNOWN_REGION,
)
from tillroll.functions import lookback_cutoff, month_label
from tillroll.operators.resolve import order_phone_summary


def check_limit(limit: int) -> int:
    """A top-k size must be a whole number of at least 1."""
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 1:
        raise ValueError(f"limit must be an integer of at least 1, got {limit!r}")
    return limit


# ------------------------------------------------------------- warehouse path

def _order_totals(orders: DataFrame) -> DataFrame:
    """Per (order_id, customer_id) of resolved rows: greatest amount (null as 0), latest time."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("order_id", "customer_id")
            .agg(F.max(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)))
                 .alias("order_total"),
                 F.max("order_date_time").alias("order_date_time")))


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers with more than one distinct order, with their details.

    Sorted by order_count descending, then customer_id.
    """
    counts = (orders.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.countDistinct("order_id").alias("order_count"))
              .where(F.col("order_count") > 1))
    out = counts.join(customers.select("customer_id", "customer_name", "mobile_number", "region"),
                      "customer_id", "inner")
    return (out.select("customer_id", "customer_name", "mobile_number", "region", "order_count")
            .orderBy(F.desc("order_count"), F.asc("customer_id")))


def monthly_order_trend(orders: DataFrame) -> DataFrame:
    """Distinct orders per calendar month of the stored order time, matched or not."""
    return (orders.where(F.col("order_date_time").isNotNull())
            .groupBy(month_label("order_date_time").alias("month"))
            .agg(F.countDistinct("order_id").alias("orders_count"))
            .orderBy("month"))


def _customer_spend(order_totals: DataFrame) -> DataFrame:
    return order_totals.groupBy("customer_id").agg(F.sum("order_total").alias("spend"))


def regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by the customer's current region; the null region is its own group.

    Sorted by revenue descending, then region.
    """
    spend = _customer_spend(_order_totals(orders))
    joined = spend.join(customers.select("customer_id", "region"), "customer_id", "inner")
    return (joined.groupBy("region").agg(F.sum("spend").cast("double").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("region")))


def regional_revenue_labeled(orders: DataFrame, customers: DataFrame,
                             label: str = UNKNOWN_REGION) -> DataFrame:
    """Regional revenue for display: the null region is labelled, missing revenue is 0."""
    base = regional_revenue(orders, customers)
    return (base.groupBy(F.coalesce("region", F.lit(label)).alias("region"))
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("region")))


def top_spenders_30d(orders: DataFrame, customers: DataFrame,
                     as_of: str | _dt.datetime | None = None, limit: int = DEFAULT_LIMIT,
                     days: int = LOOKBACK_DAYS, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``limit`` customers with the most spend on rows from the trailing window.

    Rows are filtered on their own time before orders are reduced (so the
    filter reaches the scan); the window has no upper bound. Ties at the cut
    are broken by customer_id.
    """
    check_limit(limit)
    recent = orders.where(F.col("order_date_time") >= lookback_cutoff(as_of, days, tz))
    spend = _customer_spend(_order_totals(recent))
    joined = spend.join(customers.select("customer_id", "customer_name", "mobile_number",
                                         "region"), "customer_id", "inner")
    return (joined.select("customer_id", "customer_name", "mobile_number", "region",
                          F.col("spend").cast("double").alias("total_spend"))
            .orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(limit))


def regional_monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by (customer region, calendar month of the order)."""
    totals = _order_totals(orders).withColumn("month", month_label("order_date_time"))
    spend = totals.groupBy("customer_id", "month").agg(F.sum("order_total").alias("spend"))
    joined = spend.join(customers.select("customer_id", "region"), "customer_id", "inner")
    return (joined.groupBy("region", "month")
            .agg(F.sum("spend").cast("double").alias("revenue"))
            .orderBy("region", "month"))


def customer_spend_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer's order count, total spend, and first and last order time."""
    totals = (orders.where(F.col("customer_id").isNotNull())
              .groupBy("order_id", "customer_id")
              .agg(F.max(F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)))
                   .alias("order_total"),
                   F.min("order_date_time").alias("first_time"),
                   F.max("order_date_time").alias("last_time")))
    per_customer = totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").alias("total_spend"),
        F.min("first_time").alias("first_order"),
        F.max("last_time").alias("last_order"))
    ids = customers.select("customer_id").distinct()
    out = ids.join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_spend", F.lit(0.0)).cast("double").alias("total_spend"),
        "first_order", "last_order")


# ---------------------------------------------------------------- master path

def _customer_phones(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("mobile_number").isNotNull())


def repeat_customers_compact(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose phone links them to more than one distinct order; id order.

    A customer's orders are the orders with a line on its phone, so orders
    are counted once per phone and the count is attached to every holder.
    """
    per_phone = (lines.where(F.col("mobile_number").isNotNull())
                 .groupBy("mobile_number").agg(F.countDistinct("order_id").alias("order_count")))
    out = _customer_phones(customers).select("customer_id", "mobile_number").join(
        per_phone.where(F.col("order_count") > 1), "mobile_number", "inner")
    return out.select("customer_id", "order_count").orderBy("customer_id")


def monthly_trend_by_order_time(lines: DataFrame) -> DataFrame:
    """Distinct orders per month, each order in the month of its latest line."""
    latest = lines.groupBy("order_id").agg(F.max("order_date_time").alias("t"))
    return (latest.groupBy(month_label("t").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders_count")).orderBy("month"))


def monthly_trend_by_line_time(lines: DataFrame) -> DataFrame:
    """Distinct orders per month of each line's own time; an order may count in several months."""
    return (lines.groupBy(month_label("order_date_time").alias("month"))
            .agg(F.countDistinct("order_id").alias("orders_count")).orderBy("month"))


def approx_monthly_order_trend(lines: DataFrame, log_size: int = 16) -> DataFrame:
    """Estimated distinct orders per month with a HyperLogLog sketch.

    Sketches are merged map-side, so no order ids are shuffled. A sketch of
    2^16 registers has a relative standard error of 0.4%, which keeps every
    month within 2% with a wide margin. The set of months is exact.
    """
    sketch = F.hll_sketch_agg("order_id", log_size)
    return (lines.groupBy(month_label("order_date_time").alias("month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_orders"))
            .orderBy("month"))


def phone_revenue(lines: DataFrame) -> DataFrame:
    """Per non-null phone: the sum over orders with a line on it of the order's
    greatest amount among those lines (null as 0), and the number of these orders."""
    return (order_phone_summary(lines.where(F.col("mobile_number").isNotNull()))
            .groupBy("mobile_number").agg(
                F.sum("order_total").alias("phone_revenue"), F.count(F.lit(1)).alias("orders")))


def region_holders(customers: DataFrame) -> DataFrame:
    """Per (phone, region): how many customers with a known region hold the phone."""
    return (_customer_phones(customers).where(F.col("region").isNotNull())
            .groupBy("mobile_number", "region").agg(F.count(F.lit(1)).alias("holders")))


def revenue_by_region(phone_revenues: DataFrame, holders: DataFrame) -> DataFrame:
    """Regional revenue from per-phone revenue and per-(phone, region) holder counts."""
    joined = holders.join(phone_revenues, "mobile_number", "inner")
    return (joined.groupBy("region")
            .agg(F.sum(F.col("phone_revenue") * F.col("holders")).cast(SUM_TYPE).alias("revenue"))
            .orderBy("region"))


def regional_revenue_known_regions(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Master revenue by customer region; unmatched orders and null regions dropped.

    Every holder of a shared phone is credited with the order. Revenue per
    phone is summed first and then multiplied by the number of holders of
    each region, so no line is ever fanned out.
    """
    return revenue_by_region(phone_revenue(lines), region_holders(customers))


def top_spenders_30d_compact(lines: DataFrame, customers: DataFrame,
                             as_of: str | _dt.datetime | None = None,
                             limit: int = DEFAULT_LIMIT, days: int = LOOKBACK_DAYS,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    """Top ``limit`` customers by spend on orders whose latest line is in the window.

    The window applies after lines are grouped per (order, customer), so an
    order counts when its latest line qualifies.
    """
    check_limit(limit)
    per_order = order_phone_summary(lines.where(F.col("mobile_number").isNotNull()))
    recent = per_order.where(F.col("order_date_time") >= lookback_cutoff(as_of, days, tz))
    per_phone = recent.groupBy("mobile_number").agg(F.sum("order_total").alias("spend"))
    joined = _customer_phones(customers).select("customer_id", "mobile_number").join(
        per_phone, "mobile_number", "inner")
    return (joined.select("customer_id", F.col("spend").cast(SUM_TYPE).alias("total_spend"))
            .orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(limit))


def unmatched_orders(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of the order's latest line: orders no customer phone links to, and their value."""
    phones = _customer_phones(customers).select("mobile_number").distinct().withColumn(
        "_matched", F.lit(True))
    flagged = order_phone_summary(lines).join(phones, "mobile_number", "left")
    per_order = flagged.groupBy("order_id").agg(
        F.max(F.coalesce("_matched", F.lit(False))).alias("matched"),
        F.max("order_date_time").alias("t"),
        F.max("order_total").alias("value"))
    return (per_order.where(~F.col("matched"))
            .groupBy(month_label("t").alias("month"))
            .agg(F.count(F.lit(1)).alias("unmatched_orders"),
                 F.sum("value").cast(SUM_TYPE).alias("unmatched_value"))
            .orderBy("month"))


"""Integrity audits the relational constraints would enforce, and data-quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import month_label
from tillroll.operators.resolve import phone_lookup


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row; parts joined by '|', null part as ''."""
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return counts.select(F.lit(table_name).alias("table_name"), key_value.alias("key_value"),
                         "occurrences")


def duplicate_key_audit(customer_master: DataFrame, order_master: DataFrame,
                        warehouse_customers: DataFrame, warehouse_orders: DataFrame) -> DataFrame:
    """Repeated keys in the two masters and the two warehouse tables."""
    return (duplicate_keys(customer_master, "customer_master", ["customer_id"])
            .unionByName(duplicate_keys(order_master, "order_master", ["order_id", "sku_id"]))
            .unionByName(duplicate_keys(warehouse_customers, "warehouse_customers",
                                        ["customer_id"]))
            .unionByName(duplicate_keys(warehouse_orders, "warehouse_orders", ["order_id"])))


def orphan_customer_audit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-null customer_id names no customer."""
    ids = customers.select("customer_id").distinct()
    resolved = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    orphans = resolved.join(ids, "customer_id", "left_anti")
    return orphans.select("order_id", "customer_id")


def phone_change_detachments(customer_master: DataFrame, warehouse_customers: DataFrame,
                             order_master: DataFrame) -> DataFrame:
    """Customers whose phone changed since the warehouse load, and orders left on the old phone."""
    new = customer_master.select("customer_id", F.col("mobile_number").alias("new_mobile"))
    old = warehouse_customers.select("customer_id", F.col("mobile_number").alias("old_mobile"))
    changed = new.join(old, "customer_id", "inner").where(
        ~F.col("old_mobile").eqNullSafe(F.col("new_mobile")))
    per_phone = (order_master.where(F.col("mobile_number").isNotNull())
                 .groupBy("mobile_number").agg(F.countDistinct("order_id").alias("n")))
    out = changed.join(per_phone, changed["old_mobile"] == per_phone["mobile_number"], "left")
    return out.select("customer_id", "old_mobile", "new_mobile",
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("orders_on_old_phone"))


def order_line_conflicts(order_master: DataFrame) -> DataFrame:
    """Orders whose lines disagree on total, time or phone.

    An order has a few hundred lines at most, so the distinct values of each
    column are gathered as sets in one shuffle by order.
    """
    def values(c):
        return F.size(F.collect_set(c)).cast("bigint")

    per_order = order_master.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        values("total_amount").alias("amount_values"),
        values("order_date_time").alias("time_values"),
        values("mobile_number").alias("phone_values"),
        values(month_label("order_date_time")).alias("months_spanned"),
    )
    return per_order.where((F.col("amount_values") > 1) | (F.col("time_values") > 1)
                           | (F.col("phone_values") > 1))


def stale_warehouse_links(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose stored customer differs from the customer their phone resolves to now.

    The stored customer_id was resolved at load time; phones change since.
    A reload would re-link exactly these orders (null on either side counts).
    """
    lookup = phone_lookup(customers).select(
        "mobile_number", F.col("customer_id").alias("resolved_customer_id"))
    joined = orders.select("order_id", "mobile_number", "customer_id").join(lookup, "mobile_number", "left")
    return (joined.where(~F.col("customer_id").eqNullSafe(F.col("resolved_customer_id")))
            .select("order_id", "mobile_number", F.col("customer_id").alias("stored_customer_id"),
                    "resolved_customer_id"))


def late_line_lag(cleaned_orders: DataFrame, late_days: int = 2) -> DataFrame:
    """Per arrival date: cleaned lines landed, lines landed ``late_days`` or more
    days after their order time, and the longest lag in days."""
    lag = F.datediff(F.to_date("arrived_at"), F.to_date("order_date_time"))
    return (cleaned_orders.groupBy(F.to_date("arrived_at").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(lag >= late_days, 1)).alias("late_lines"),
                 F.max(lag).cast("int").alias("max_lag_days"))
            .orderBy("arrival_date"))


def late_lines(cleaned: DataFrame, senders: DataFrame, max_days: int = 10) -> DataFrame:
    """Cleaned order lines that landed more than ``max_days`` calendar days after their
    order, with the store that sent their file (null where it is unknown)."""
    late = cleaned.withColumn("days_late", F.date_diff(F.to_date("arrived_at"), F.to_date("order_date_time")))
    return (late.where(F.col("days_late") > max_days)
            .join(senders.select("file_name", "store_id", "contact"), "file_name", "left")
            .select("file_name", "record_no", "store_id", "contact", "order_id", "sku_id",
                    "order_date_time", "arrived_at", "days_late"))

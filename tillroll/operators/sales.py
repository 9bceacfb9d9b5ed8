"""Sales reports for planning: units by region, returning customers, companion products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.operators.kpis import check_limit


def sku_quantity_by_region(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per SKU, customer region and month of the line.

    A line belongs to the greatest customer_id holding its phone, so a shared
    phone counts it once. Unknown SKUs and regions form groups of their own.
    Units are summed per phone first, so the join sees few rows of a busy phone.
    """
    per_phone = lines.groupBy("sku_id", "mobile_number", month_label("order_date_time").alias("month")).agg(
        F.sum(F.coalesce("sku_count", F.lit(0))).alias("units"))
    holder = (customers.where(F.col("mobile_number").isNotNull()).groupBy("mobile_number")
              .agg(F.max(F.struct("customer_id", "region")).alias("_holder")))
    return (per_phone.join(holder, "mobile_number", "left")
            .groupBy("sku_id", F.col("_holder.region").alias("region"), "month")
            .agg(F.sum("units").cast("bigint").alias("units")))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order: how many of its customers order again, by months later.

    ``share`` is relative to the whole cohort, so it is 1 for the first month.
    """
    time = F.col("order_date_time")
    active = (orders.where(F.col("customer_id").isNotNull() & time.isNotNull())
              .groupBy("customer_id")
              .agg(F.min(time).alias("_first"),
                   F.collect_set((F.year(time) * 12 + F.month(time)).cast("int")).alias("_months")))
    later = active.select(
        month_label("_first").alias("cohort"),
        F.explode(F.transform("_months", lambda m: m - F.array_min("_months"))).alias("months_later"))
    counts = later.groupBy("cohort", "months_later").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / size)


def also_bought_skus(lines: DataFrame, limit: int = 5) -> DataFrame:
    """For each SKU, the ``limit`` other SKUs found in most of its orders.

    Orders holding the same SKUs are counted together before any pairs are
    formed. Ties go to the smaller SKU; ``share`` is relative to the orders
    that hold the first SKU.
    """
    check_limit(limit)
    baskets = (lines.where(F.col("sku_id").isNotNull()).groupBy("order_id")
               .agg(F.array_sort(F.collect_set("sku_id")).alias("skus"))
               .groupBy("skus").agg(F.count(F.lit(1)).alias("n")))
    pairs = (baskets.select("n", "skus", F.explode("skus").alias("sku_id"))
             .select("n", "sku_id", F.explode("skus").alias("companion_sku"))
             .groupBy("sku_id", "companion_sku").agg(F.sum("n").alias("shared_orders")))
    # a SKU paired with itself counts all orders that hold it
    holding = (pairs.where(F.col("sku_id") == F.col("companion_sku"))
               .select("sku_id", F.col("shared_orders").alias("_orders")))
    order = Window.partitionBy("sku_id").orderBy(F.desc("shared_orders"), "companion_sku")
    best = (pairs.where(F.col("sku_id") != F.col("companion_sku"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit))
    return best.join(holding, "sku_id").select(
        "sku_id", "rank", "companion_sku", "shared_orders",
        (F.col("shared_orders") / F.col("_orders")).alias("share"))

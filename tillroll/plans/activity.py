"""Distinct active customers over any range of days, from one stored summary per day.

A summary is a Theta sketch of the day's customers. Sketches of any days can be
united or intersected, so no order is read again once its day is summarised. A
sketch of 65,536 hashes errs by about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import TableStore

CUSTOMER_DAYS = "customer_days"
SKETCH_BITS = 16
YEAR = 12


def add_days(store: TableStore, orders: DataFrame) -> int:
    """Summarise the customers of ``orders`` by day and add them to the stored days."""
    tx = store.begin()
    days = orders.where("customer_id is not null and order_date_time is not null").groupBy(
        F.to_date("order_date_time").alias("day")).agg(
        F.theta_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
    if tx.parts(CUSTOMER_DAYS):
        days = tx.read(CUSTOMER_DAYS).unionByName(days).groupBy("day").agg(
            F.theta_union_agg("customers", F.lit(SKETCH_BITS)).alias("customers"))
    tx.write(CUSTOMER_DAYS, days)
    return tx.commit()


def rolling_active_customers(store: TableStore) -> DataFrame:
    """Per month with orders: customers active in the twelve months up to it, and those active the year before too."""
    number = F.year("day") * 12 + F.month("day") - 1
    months = store.read(CUSTOMER_DAYS).groupBy(number.alias("month")).agg(
        F.theta_union_agg("customers", F.lit(SKETCH_BITS)).alias("customers"))
    reached = months.select("customers", F.explode(F.sequence(F.lit(0), F.lit(2 * YEAR - 1))).alias("ago"),
                            (F.col("month") + F.col("ago")).alias("month")).join(months.select("month"), "month")

    def active(when):
        return F.theta_union_agg(F.when(when, F.col("customers")), F.lit(SKETCH_BITS))

    spans = reached.groupBy("month").agg(active(F.col("ago") < YEAR).alias("now"), active(F.col("ago") >= YEAR).alias("before"))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return spans.select(
        label.alias("month"), F.theta_sketch_estimate("now").cast("double").alias("active"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("double").alias("returning"))

"""How late and corrected order lines revise the months that were reported before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import AMOUNT_TYPE, ORDER_LINE_KEY, SUM_TYPE
from tillroll.functions.dates import month_label
from tillroll.operators.merge import POS, keep_last, order_feed_rows, order_master_rows


def monthly_revenue_revisions(master: DataFrame, cleaned_feed: DataFrame, closings: DataFrame) -> DataFrame:
    """Orders and revenue of every month as known at each closing.

    A closing (``closings.closing``, yyyy-MM) sees the lines that arrived in that
    month or earlier. An order is looked at only for closings in which a line of
    it arrived: it leaves the month and total it had and enters the new ones. The
    running sums of these moves, one row per closing and month, are the report.
    """
    arrived = F.col(f"{POS}.arrived_at")
    versions = keep_last(
        order_master_rows(master).unionByName(order_feed_rows(cleaned_feed)).withColumn(
            "closing", F.coalesce(month_label(arrived), F.lit(""))), [*ORDER_LINE_KEY, "closing"])
    # the closings at which an order changes, each with the lines it has by then
    at = versions.select("order_id", F.col("closing").alias("at")).distinct()
    known = keep_last(versions.join(at, "order_id").where(F.col("closing") <= F.col("at")).drop("closing"),
                      [*ORDER_LINE_KEY, "at"])
    states = known.groupBy("order_id", "at").agg(
        month_label(F.max("order_date_time")).alias("month"),
        F.max(F.coalesce(F.col("total_amount"), F.lit(0).cast(AMOUNT_TYPE))).alias("total"))
    state = F.struct("month", "total")
    moves = states.select("at", state.alias("to"), F.lag(state).over(
        Window.partitionBy("order_id").orderBy("at")).alias("from"))
    deltas = moves.select("at", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("to.month").alias("month"), F.col("to.total").alias("total")),
        F.struct(F.lit(-1).alias("n"), F.col("from.month").alias("month"), (-F.col("from.total")).alias("total"))))
        .alias("d")).where("d.month is not null").groupBy("at", "d.month").agg(
        F.sum("d.n").alias("n"), F.sum("d.total").alias("total"))
    # few rows from here on: at most one per closing and month
    return deltas.join(F.broadcast(closings), F.col("at") <= F.col("closing")).groupBy("closing", "month").agg(
        F.sum("n").cast("bigint").alias("orders_count"), F.sum("total").cast(SUM_TYPE).alias("revenue")).where(
        "orders_count > 0")

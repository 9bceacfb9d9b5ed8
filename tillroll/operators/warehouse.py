"""Upserts of the masters into the order-keyed warehouse tables.

The warehouse keeps one row per key and no history: a source row replaces
the stored row whole, keys found only in the target stay, nothing is
deleted. Both upserts are a full outer join on the (unique) key, so the
shuffle is balanced, and each output row carries ``_change`` (insert,
update, unchanged or kept) for the load report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import (
    CUSTOMER_MASTER_COLUMNS, ORDER_MASTER_COLUMNS, WAREHOUSE_ORDER_COLUMNS,
)
from tillroll.operators.merge import POS, keep_last, order_master_rows
from tillroll.operators.resolve import phone_lookup

CHANGE = "_change"


def upsert_by_key(target: DataFrame, source: DataFrame, key: str,
                  columns: tuple[str, ...], carried: tuple[str, ...] = ()) -> DataFrame:
    """Replace target rows by source rows on ``key``; classify every output row.

    ``columns`` lists all columns that both sides have, key included. Rows are
    compared null-safely, column by column. ``carried`` columns come from the
    target alone and are null in inserted rows.
    """
    values = [c for c in columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in values],
                      *carried, F.lit(True).alias("_in_t"))
    s = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in values],
                      F.lit(True).alias("_in_s"))
    both = t.join(s, key, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_t_{c}").eqNullSafe(F.col(f"_s_{c}"))
    change = (F.when(F.col("_in_s").isNull(), F.lit("kept"))
              .when(F.col("_in_t").isNull(), F.lit("insert"))
              .when(same, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    picked = [F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
              for c in values]
    return both.select(key, *picked, *carried, change.alias(CHANGE)).select(*columns, *carried, CHANGE)


def upsert_customers(target: DataFrame, master: DataFrame) -> DataFrame:
    """The customers table after upserting the customer master on customer_id."""
    return upsert_by_key(target.select(*CUSTOMER_MASTER_COLUMNS),
                         master.select(*CUSTOMER_MASTER_COLUMNS),
                         "customer_id", CUSTOMER_MASTER_COLUMNS)


def collapse_to_orders(lines: DataFrame) -> DataFrame:
    """One row per order_id: its last line (greatest position or line_no), unchanged."""
    return keep_last(order_master_rows(lines), ["order_id"])


def resolve_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the greatest customer_id holding each order's phone (null when none)."""
    lookup = phone_lookup(customers).select("mobile_number", "customer_id")
    return orders.join(lookup, "mobile_number", "left")


def upsert_orders(target: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The orders table after upserting the order-line master keyed on order_id alone.

    Only each order's last line survives, because the target key is
    order_id. Its customer is resolved by exact phone against ``customers``
    (the upserted customers table); the amount is stored single-precision.
    ``lines`` may hold earlier lines of the same key too.

    Collapsing leaves the orders where the join on order_id needs them, so customers
    are resolved after it; otherwise every order would be shuffled once more. Orders
    found only in the target keep their customer.
    """
    last = collapse_to_orders(lines).drop(POS).withColumn("total_amount", F.col("total_amount").cast("float"))
    merged = upsert_by_key(target.select(*WAREHOUSE_ORDER_COLUMNS), last, "order_id", ORDER_MASTER_COLUMNS,
                           carried=("customer_id",)).withColumnRenamed("customer_id", "_stored")
    moved = (F.col(CHANGE) == "unchanged") & ~F.col("_stored").eqNullSafe(F.col("customer_id"))
    return resolve_orders(merged, customers).select(
        *ORDER_MASTER_COLUMNS,
        F.when(F.col(CHANGE) == "kept", F.col("_stored")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.when(moved, F.lit("update")).otherwise(F.col(CHANGE)).alias(CHANGE))

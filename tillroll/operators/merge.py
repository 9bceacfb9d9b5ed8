"""Keep-last merges of cleaned feed records into the master tables.

Spark keeps no row order, so "latest" is an explicit position stored with
every master row: ``_pos = struct(arrived_at, file_name, record_no, line_no)``.
Feed records take the first three from their landing; rows of a master that
carries only a ``line_no`` (or nothing) have null landing fields and so sort
before every feed record, which makes the starting master count as earliest.
Because the position travels with the row, merging files in one run or in
many, in any grouping, gives the same master, and re-merging a file is a
no-op.

The keep-last itself is a grouped ``max`` over ``struct(_pos, row...)``:
partial aggregation collapses repeated keys before the shuffle, so even a key
that holds a large share of the rows never lands whole in one task.

Merging is therefore the same plan for every size of batch: union the batch
with the master and keep the last row per key, in one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import (
    CUSTOMER_KEY, CUSTOMER_MASTER_COLUMNS, ORDER_LINE_KEY,
    ORDER_MASTER_COLUMNS,
)
from tillroll.operators.common import join_null_safe, with_optional

POS = "_pos"


def feed_position() -> Column:
    """Position of a feed record: landing time, file name, record number."""
    return F.struct(
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("record_no").cast("int").alias("record_no"),
        F.lit(None).cast("bigint").alias("line_no"),
    )


def master_position(line_no: Column | None = None) -> Column:
    """Position of a row from a master without landing data: before any feed record."""
    return F.struct(
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("record_no"),
        (line_no if line_no is not None else F.lit(None)).cast("bigint").alias("line_no"),
    )


def keep_last(df: DataFrame, keys: Sequence[str], pos: str = POS) -> DataFrame:
    """One row per key: the whole row with the greatest position.

    Null key parts group together. Rows tied on position are ordered by their
    remaining values, so the result does not depend on partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c != pos]
    best = df.groupBy(*keys).agg(F.max(F.struct(pos, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest],
                       F.col(f"_best.{pos}").alias(pos))


# ---------------------------------------------------------------- customers

def customer_master_rows(master: DataFrame) -> DataFrame:
    """Master rows with their stored position, or the earliest one if none is stored."""
    master = with_optional(master, CUSTOMER_MASTER_COLUMNS)
    pos = F.col(POS) if POS in master.columns else master_position()
    return master.select(*CUSTOMER_MASTER_COLUMNS, pos.alias(POS))


def customer_feed_rows(cleaned_feed: DataFrame) -> DataFrame:
    """Cleaned customer records in master shape, positioned by landing."""
    return cleaned_feed.select(*CUSTOMER_MASTER_COLUMNS, feed_position().alias(POS))


def merge_customer_master(master: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """Merge cleaned customer records into the customer master.

    One row per customer_id in either input; the latest record wins whole,
    nulls included; nothing is deleted. ``email`` is not kept. The result
    carries ``_pos`` for later merges.
    """
    return keep_last(customer_master_rows(master).unionByName(customer_feed_rows(cleaned_feed)),
                     CUSTOMER_KEY)


# ------------------------------------------------------------------- orders

def order_master_rows(master: DataFrame) -> DataFrame:
    """Order-master lines with their stored position (``line_no`` orders old lines)."""
    master = with_optional(master, ORDER_MASTER_COLUMNS)
    if POS in master.columns:
        pos = F.col(POS)
    else:
        pos = master_position(F.col("line_no") if "line_no" in master.columns else None)
    return master.select(*ORDER_MASTER_COLUMNS, pos.alias(POS))


def order_feed_rows(cleaned_feed: DataFrame) -> DataFrame:
    """Cleaned order lines in master shape, positioned by landing."""
    return cleaned_feed.select(*ORDER_MASTER_COLUMNS, feed_position().alias(POS))


def merge_order_master(master: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """Merge cleaned order lines into the order-line master on (order_id, sku_id).

    A null sku_id counts as a value. The latest line wins whole; lines left
    out of a re-sent order survive; adding a line never changes another.
    """
    return keep_last(order_master_rows(master).unionByName(order_feed_rows(cleaned_feed)),
                     ORDER_LINE_KEY)


# ------------------------------------------------------------------ changes

def _changed(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def customer_master_changes(master: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """What a customer merge would change: inserts, and per-field updates.

    Only customers present in the feed can change, so the feed is reduced to
    its latest record per customer first and compared with the master's row
    for that customer (its last row, should the master repeat a key); a
    stored master row positioned later than the feed record keeps its values
    and gives no change.
    """
    latest = keep_last(customer_feed_rows(cleaned_feed), CUSTOMER_KEY)
    old = keep_last(customer_master_rows(master), CUSTOMER_KEY).select(
        "customer_id", *[F.col(c).alias(f"old_{c}") for c in CUSTOMER_MASTER_COLUMNS[1:]],
        F.col(POS).alias("old_pos"), F.lit(True).alias("_in_master"))
    pair = latest.join(old, "customer_id", "left")
    effective = pair.where(F.col("_in_master").isNull() | (F.col(POS) > F.col("old_pos")))
    inserts = effective.where(F.col("_in_master").isNull()).select(
        "customer_id", F.lit("insert").alias("change"), F.lit(None).cast("string").alias("field"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))
    fields = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"old_{c}").alias("old_value"),
                 F.col(c).alias("new_value"))
        for c in CUSTOMER_MASTER_COLUMNS[1:]
    ])
    updates = (
        effective.where(F.col("_in_master"))
        .select("customer_id", F.explode(fields).alias("f"))
        .where(_changed(F.col("f.old_value"), F.col("f.new_value")))
        .select("customer_id", F.lit("update").alias("change"), "f.field", "f.old_value",
                "f.new_value")
    )
    return inserts.unionByName(updates)


def order_master_changes(master: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """What an order-line merge would change: new line keys and re-sent lines that differ."""
    latest = keep_last(order_feed_rows(cleaned_feed), ORDER_LINE_KEY)
    old = keep_last(order_master_rows(master), ORDER_LINE_KEY).select(
        "order_id", "sku_id",
        *[F.col(c).alias(f"old_{c}") for c in ORDER_MASTER_COLUMNS if c not in ORDER_LINE_KEY],
        F.col(POS).alias("old_pos"), F.lit(True).alias("_in_master"))
    pair = join_null_safe(latest, old, list(ORDER_LINE_KEY), "left")
    effective = pair.where(F.col("_in_master").isNull() | (F.col(POS) > F.col("old_pos")))
    differs = None
    for c in ("mobile_number", "order_date_time", "sku_count", "total_amount"):
        d = _changed(F.col(f"old_{c}"), F.col(c))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_in_master").isNull(), F.lit("insert"))
              .when(differs, F.lit("update")))
    out = effective.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(
        "order_id", "sku_id", "change",
        F.col("old_total_amount").alias("old_total"), F.col("total_amount").alias("new_total"),
        F.col("old_order_date_time").alias("old_time"), F.col("order_date_time").alias("new_time"),
    )

"""Orders that land before any record of their customer, from streams of both feeds.

The two feeds come at their own pace, and a customer may turn up months after the
order. So nothing is held in the memory of a stream or dropped behind a watermark:
each micro-batch adds its orders or phones to a small table of the store, which keeps
the earliest landing of each. Whatever the order of files and batches, the tables end
up the same, and the list is the join of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.clean import clean_customer_feed, clean_order_feed
from tillroll.operators.merge import POS
from tillroll.plans.incremental import merge_into_store
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.store import TableStore
from tillroll.streaming.ingest import already_applied, run_available

LANDED_ORDERS, KNOWN_PHONES = "landed_orders", "known_phones"


def _earliest_first(at: Column) -> Column:
    """A position that grows the earlier ``at`` is, for a merge that keeps the greatest."""
    return -F.unix_micros(at.cast("timestamp_ltz"))


def landed_orders(feed: DataFrame) -> DataFrame:
    """Orders of a feed by phone, each with when it landed."""
    at = F.col("arrived_at").cast("timestamp_ntz")
    return clean_order_feed(feed).where(F.col("mobile_number").isNotNull()).select(
        "order_id", "mobile_number", at.alias("landed_at"), F.struct(_earliest_first(at).alias("at")).alias(POS))


def known_phones(feed: DataFrame) -> DataFrame:
    """Phones of a customer feed with when each was first seen, and the greatest customer_id then."""
    at = F.col("arrived_at").cast("timestamp_ntz")
    return clean_customer_feed(feed).where(F.col("mobile_number").isNotNull()).select(
        "mobile_number", at.alias("customer_at"), "customer_id",
        F.struct(_earliest_first(at).alias("at"), "customer_id").alias(POS))


def phones_from_the_start(master: DataFrame) -> DataFrame:
    """Phones of a customer master, which count as known before any file."""
    return master.where(F.col("mobile_number").isNotNull()).select(
        "mobile_number", F.lit(None).cast("timestamp_ntz").alias("customer_at"), "customer_id",
        F.struct(F.lit(2**62).cast("bigint").alias("at"), "customer_id").alias(POS))


def _collect_earliest(feed: DataFrame, store: TableStore, checkpoint_dir: str, table: str, keys: tuple[str, ...],
                      rows_of, start: DataFrame) -> None:
    def add(batch: DataFrame, mark: str, batch_id: int) -> None:
        if not already_applied(store, mark, batch_id):
            tx = store.begin()
            merge_into_store(tx, table, rows_of(batch), keys, None if tx.parts(table) else start)
            tx.commit({mark: batch_id})

    run_available(feed, checkpoint_dir, table, add)


def run_waiting_order_streams(order_feed: DataFrame, customer_feed: DataFrame, customer_master: DataFrame,
                              store: TableStore, checkpoint_dir: str) -> None:
    """Take in the files of both feeds that have landed since the last run, then stop."""
    ensure_checkpoint_dir(store.spark)
    none = store.spark.createDataFrame([], "order_id string, mobile_number string, landed_at timestamp_ntz, "
                                           f"{POS} struct<at: bigint>")
    _collect_earliest(order_feed, store, f"{checkpoint_dir}/orders", LANDED_ORDERS, ("order_id", "mobile_number"),
                      landed_orders, none)
    _collect_earliest(customer_feed, store, f"{checkpoint_dir}/customers", KNOWN_PHONES, ("mobile_number",),
                      known_phones, phones_from_the_start(customer_master))


def orders_awaiting_customer(store: TableStore, max_days: int = 90) -> DataFrame:
    """Orders that landed before their customer did, at most ``max_days`` calendar days, with the wait."""
    phones = store.read(KNOWN_PHONES).drop(POS)
    wait = F.date_diff(F.to_date("customer_at"), F.to_date("landed_at"))
    return store.read(LANDED_ORDERS).join(phones, "mobile_number").where(
        (F.col("customer_at") > F.col("landed_at")) & (wait <= max_days)).select(
        "order_id", "mobile_number", "landed_at", "customer_at", wait.alias("wait_days"), "customer_id")

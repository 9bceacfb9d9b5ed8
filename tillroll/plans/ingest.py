"""Ingest landed feeds into the two masters and publish them together.

Steps: check required columns of both feeds (schema only), clean both
feeds, merge each into its master, write both new masters into one store
transaction and commit it, then report row counts per table. Any read or
cleaning error raises before the commit, so the previous pair of masters
stays the readable one. Re-running on the same input yields the same
masters, because the merge is keyed and positioned (see operators.merge).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import CUSTOMER_REQUIRED, ORDER_REQUIRED
from tillroll.config import CUSTOMER_MASTER_COLUMNS, ORDER_MASTER_COLUMNS
from tillroll.operators.clean import clean_customer_feed, clean_order_feed, customer_feed_groups, order_feed_groups
from tillroll.operators.common import require_columns
from tillroll.config import CUSTOMER_KEY, ORDER_LINE_KEY
from tillroll.operators.merge import (
    customer_feed_rows, customer_master_rows, order_feed_rows, order_master_rows,
)
from tillroll.plans.incremental import merge_feed_into_store, merge_into_store
from tillroll.sources.landed import (
    customer_files_missing_columns, landed_customer_records, landed_order_records,
    order_files_missing_columns,
)
from tillroll.sources.store import TableStore

CUSTOMERS = "customers"
ORDER_LINES = "order_lines"
SKIPPED_FILES = "skipped_files"
COUNT_SCHEMA = ("table string, rows_read bigint, rows_dropped bigint, rows_duplicate bigint, "
                "rows_kept bigint, master_rows bigint")


@dataclass
class IngestResult:
    """Counts per table, the committed store version, and files that were skipped.

    ``changes`` has per master the keys added, the rows changed and its size, if asked for.
    """

    counts: DataFrame
    version: int
    skipped: DataFrame | None = None
    changes: dict[str, tuple[int, int, int]] = field(default_factory=dict)


def ingest_feeds(spark: SparkSession, store: TableStore, customer_feed: DataFrame,
                 order_feed: DataFrame, customer_master: DataFrame | None = None,
                 order_master: DataFrame | None = None,
                 reports: dict[str, DataFrame] | None = None,
                 progress: dict[str, int] | None = None, count_changes: bool = False,
                 beside: bool = False) -> IngestResult:
    """Clean and merge both feeds into the masters, publishing both as one version.

    ``customer_master`` / ``order_master`` are the masters before the run;
    when omitted, the store's latest committed masters are used (or empty
    ones for a new store), and only the key buckets the feeds touch are
    rewritten. Tables in ``reports`` and a stream's ``progress`` are published in
    the same version. ``count_changes`` fills the result's ``changes``. With ``beside``
    stored masters are not rewritten: the feeds' rows are stored beside them.
    """
    require_columns(customer_feed, CUSTOMER_REQUIRED, "customer feed")
    require_columns(order_feed, ORDER_REQUIRED, "order feed")
    tx = store.begin()
    if customer_master is None and tx.parts(CUSTOMERS) is None:
        customer_master = empty_customer_master(spark)
    if order_master is None and tx.parts(ORDER_LINES) is None:
        order_master = empty_order_master(spark)

    merged = {
        CUSTOMERS: merge_feed_into_store(
            tx, CUSTOMERS, customer_feed_groups(customer_feed), CUSTOMER_MASTER_COLUMNS, CUSTOMER_KEY,
            None if customer_master is None else customer_master_rows(customer_master), count_changes, beside),
        ORDER_LINES: merge_feed_into_store(
            tx, ORDER_LINES, order_feed_groups(order_feed), ORDER_MASTER_COLUMNS, ORDER_LINE_KEY,
            None if order_master is None else order_master_rows(order_master), count_changes, beside)}
    sizes = {table: tx.read(table).count() for table in merged}
    for name, rows in (reports or {}).items():
        tx.write(name, rows)
    version = tx.commit(progress)
    counts = spark.createDataFrame(
        [(table, m.rows_read, m.rows_dropped, m.rows_duplicate, m.rows_kept, sizes[table]) for table, m in merged.items()],
        COUNT_SCHEMA)
    changes = {table: (m.added, m.changed, sizes[table]) for table, m in merged.items()} if count_changes else {}
    return IngestResult(counts, version, changes=changes)


def merge_customers(store: TableStore, feed: DataFrame, master: DataFrame | None = None) -> int:
    """Clean a customer feed, merge it into the master and publish; returns the new version.

    ``master`` starts a store that holds none yet.
    """
    tx = store.begin()
    merge_into_store(tx, CUSTOMERS, customer_feed_rows(clean_customer_feed(feed)), CUSTOMER_KEY,
                     None if master is None else customer_master_rows(master))
    return tx.commit()


def merge_order_lines(store: TableStore, feed: DataFrame, master: DataFrame | None = None) -> int:
    """As ``merge_customers``, for order lines."""
    tx = store.begin()
    merge_into_store(tx, ORDER_LINES, order_feed_rows(clean_order_feed(feed)), ORDER_LINE_KEY,
                     None if master is None else order_master_rows(master))
    return tx.commit()


def store_masters(store: TableStore, customer_master: DataFrame, order_master: DataFrame) -> int:
    """Put two masters from elsewhere into the store, split by key; returns the new version."""
    tx = store.begin()
    for table, rows, keys in ((CUSTOMERS, customer_master_rows(customer_master), CUSTOMER_KEY),
                              (ORDER_LINES, order_master_rows(order_master), ORDER_LINE_KEY)):
        merge_into_store(tx, table, rows.limit(0), keys, rows)
    return tx.commit()


def empty_customer_master(spark: SparkSession) -> DataFrame:
    """A customer master with no rows."""
    return spark.createDataFrame(
        [], "customer_id string, customer_name string, mobile_number string, region string")


def empty_order_master(spark: SparkSession) -> DataFrame:
    """An order-line master with no rows."""
    return spark.createDataFrame(
        [], "line_no bigint, order_id string, mobile_number string, order_date_time timestamp_ntz, "
            "sku_id string, sku_count int, total_amount decimal(18,2)")


def rebuild_masters(spark: SparkSession, store: TableStore, customer_feed: DataFrame,
                    order_feed: DataFrame) -> IngestResult:
    """Rebuild both masters from empty by replaying every feed file, and publish them together.

    Positions order records by (arrived_at, file_name, record_no), so one
    replay or many give the same masters.
    """
    return ingest_feeds(spark, store, customer_feed, order_feed,
                        empty_customer_master(spark), empty_order_master(spark))


def ingest_landed(spark: SparkSession, store: TableStore, landed_files: DataFrame,
                  customer_master: DataFrame | None = None,
                  order_master: DataFrame | None = None,
                  progress: dict[str, int] | None = None) -> IngestResult:
    """Parse raw landed CSV and XML files, then ingest them like the feeds.

    Each file is validated before its rows are read: customer files whose
    header lacks a required column and order files in which no record has a
    required element are skipped, and published in table ``skipped_files`` with those of earlier runs. Order files
    ill-formed only through bad comments are recovered.
    """
    skipped = customer_files_missing_columns(landed_files).unionByName(
        order_files_missing_columns(landed_files))
    latest = store.latest()
    if latest and SKIPPED_FILES in latest.tables:
        skipped = skipped.unionByName(store.read(SKIPPED_FILES, latest)).distinct()
    result = ingest_feeds(spark, store, landed_customer_records(landed_files),
                          landed_order_records(landed_files), customer_master, order_master,
                          {SKIPPED_FILES: skipped}, progress)
    result.skipped = store.read(SKIPPED_FILES)
    return result

"""Ready-to-run jobs over a folder of the project's Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result as a DataFrame.
Jobs that export write below a fresh folder under the session's
``spark.checkpoint.dir`` (shared storage on a cluster). Jobs that publish
tables write a new version into the store at ``tillroll.store``, which lasts
from day to day: a master or warehouse table it already holds is built upon,
and the one in ``tables_dir`` only starts it. Without that setting each run
gets a fresh store. All of them return what they wrote, read back.

Report parameters: ``as_of`` is given, or comes from the session setting
``tillroll.as_of`` (a wall-clock timestamp such as ``2026-01-01 00:00:00``), and
otherwise is the current wall time in ``tillroll.tz`` (default Asia/Kolkata);
``limit`` comes from ``tillroll.limit`` (default 10).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import (
    CUSTOMER_MASTER_COLUMNS, DEFAULT_LIMIT, DEFAULT_TZ, ORDER_MASTER_COLUMNS,
)
from tillroll.functions import (
    digits_only, month_label, parse_amount, parse_local_timestamp, parse_quantity, resolve_as_of, tidy_label,
)
from tillroll.operators import (
    audits, clean, forecast, history, identity, kpis, merge, resolve, revisions, sales, typos, warehouse,
)
from tillroll.plans import activity, backlog, changes, ingest, load, lookup, masking, report
from tillroll.session import ensure_checkpoint_dir, fresh_work_dir
from tillroll.sources import landed
from tillroll.sources.exports import read_order_master_csv, write_json_records, write_master_csv
from tillroll.sources.store import TableStore, bucket_sizes
from tillroll.sources.tables import read_table
from tillroll.streaming.ingest import LATE_LINES, run_landed_stream, run_late_line_stream
from tillroll.streaming.waiting import orders_awaiting_customer, run_waiting_order_streams


def report_as_of(spark: SparkSession, as_of: str | None = None) -> str | None:
    """The date of a report: as given, else by the session setting, else None for now."""
    return as_of or spark.conf.get("tillroll.as_of", None)


def report_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("tillroll.limit", None) or DEFAULT_LIMIT)


def report_tz(spark: SparkSession) -> str:
    return spark.conf.get("tillroll.tz", None) or DEFAULT_TZ


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    """The lasting store that ``tillroll.store`` names, or a fresh one for this run."""
    ensure_checkpoint_dir(spark)
    return TableStore(spark, spark.conf.get("tillroll.store", None) or fresh_work_dir(spark, purpose))


def _held(spark: SparkSession, tables_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Both masters and both warehouse tables as the store holds them, or else as ``tables_dir`` does."""
    given = {ingest.CUSTOMERS: "customer_master", ingest.ORDER_LINES: "order_master",
             load.WAREHOUSE_CUSTOMERS: "warehouse_customers", load.WAREHOUSE_ORDERS: "warehouse_orders"}
    latest = store.latest()
    return {name: store.read(name, latest) if latest and name in latest.tables else _t(spark, tables_dir, table)
            for name, table in given.items()}


def _start(store: TableStore, name: str, start: DataFrame) -> DataFrame | None:
    """What an ingest starts from: nothing where the store already holds the master."""
    latest = store.latest()
    return None if latest and name in latest.tables else start


# ---------------------------------------------------------------- cleaning

def clean_customer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer feed records (one row per surviving record)."""
    return clean.clean_customer_feed(_t(spark, tables_dir, "customer_feed"))


def clean_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned order feed lines (one row per surviving line)."""
    return clean.clean_order_feed(_t(spark, tables_dir, "order_feed"))


def rejected_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records cleaning drops, with the reason."""
    return clean.rejected_customer_rows(_t(spark, tables_dir, "customer_feed"))


def rejected_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records cleaning drops, with the reason."""
    return clean.rejected_order_lines(_t(spark, tables_dir, "order_feed"))


def feed_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting per landed feed file."""
    return clean.feed_file_counts(_t(spark, tables_dir, "customer_feed"),
                                  _t(spark, tables_dir, "order_feed"))


def normalize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw phone text of both feeds with its digits-only form."""
    raw = (_t(spark, tables_dir, "customer_feed").select("mobile_number")
           .unionByName(_t(spark, tables_dir, "order_feed").select("mobile_number"))
           .where(F.col("mobile_number").isNotNull()).distinct())
    return raw.select(F.col("mobile_number").alias("raw_mobile"),
                      digits_only("mobile_number").alias("digits"))


def title_case_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw name and region with its cleaned form."""
    feed = _t(spark, tables_dir, "customer_feed")
    raw = (feed.select(F.lit("customer_name").alias("field"),
                       F.col("customer_name").alias("raw_value"))
           .unionByName(feed.select(F.lit("region").alias("field"),
                                    F.col("region").alias("raw_value")))
           .where(F.col("raw_value").isNotNull()).distinct())
    return raw.select("field", "raw_value", tidy_label("raw_value").alias("cleaned"))


def parse_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw order time text with its parsed wall-clock timestamp."""
    raw = (_t(spark, tables_dir, "order_feed").select(F.col("order_date_time").alias("raw_value"))
           .where(F.col("raw_value").isNotNull()).distinct())
    return raw.select("raw_value", parse_local_timestamp("raw_value").alias("parsed"))


def parse_order_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw amount and quantity text with its lenient parse."""
    feed = _t(spark, tables_dir, "order_feed")
    amounts = (feed.select(F.col("total_amount").alias("raw_value"))
               .where(F.col("raw_value").isNotNull()).distinct()
               .select(F.lit("total_amount").alias("field"), "raw_value",
                       parse_amount("raw_value").alias("amount"),
                       F.lit(None).cast("int").alias("quantity")))
    counts = (feed.select(F.col("sku_count").alias("raw_value"))
              .where(F.col("raw_value").isNotNull()).distinct()
              .select(F.lit("sku_count").alias("field"), "raw_value",
                      F.lit(None).cast("decimal(18,2)").alias("amount"),
                      parse_quantity("raw_value").alias("quantity")))
    return amounts.unionByName(counts)


# ------------------------------------------------------------------ merges

def merge_customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned customer feed into the customer master and publish it."""
    store = _store(spark, "merge-customers")
    ingest.merge_customers(store, _t(spark, tables_dir, "customer_feed"),
                           _start(store, ingest.CUSTOMERS, _t(spark, tables_dir, "customer_master")))
    return store.read(ingest.CUSTOMERS).select(*CUSTOMER_MASTER_COLUMNS)


def merge_order_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cleaned order feed into the order-line master and publish it.

    The stored lines keep their position by arrival for later merges.
    """
    store = _store(spark, "merge-orders")
    ingest.merge_order_lines(store, _t(spark, tables_dir, "order_feed"),
                             _start(store, ingest.ORDER_LINES, _t(spark, tables_dir, "order_master")))
    return store.read(ingest.ORDER_LINES).select(*ORDER_MASTER_COLUMNS)


def customer_master_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the customer feed would change in the customer master."""
    return merge.customer_master_changes(
        _t(spark, tables_dir, "customer_master"),
        clean.clean_customer_feed(_t(spark, tables_dir, "customer_feed")))


def order_master_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the order feed would change in the order-line master."""
    return merge.order_master_changes(
        _t(spark, tables_dir, "order_master"),
        clean.clean_order_feed(_t(spark, tables_dir, "order_feed")))


# ------------------------------------------------------- phones and orders

def phone_to_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order phone resolved to at most one customer."""
    return resolve.phone_to_customer(_t(spark, tables_dir, "order_master"),
                                     _t(spark, tables_dir, "customer_master"))


def enrich_lines_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-master lines with customer id and region, fanned out over shared phones."""
    lines = _t(spark, tables_dir, "order_master")
    out = resolve.enrich_lines(lines, _t(spark, tables_dir, "customer_master"))
    return out.select("line_no", *ORDER_MASTER_COLUMNS, "customer_id", "region")


def order_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (order, customer) of the fanned-out lines."""
    return resolve.order_view(_t(spark, tables_dir, "order_master"),
                              _t(spark, tables_dir, "customer_master"))


def order_grain_collapse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line master collapsed to each order's last line."""
    lines = _t(spark, tables_dir, "order_master")
    last = merge.keep_last(lines.withColumn("_pos", F.col("line_no")), ["order_id"])
    return last.select("order_id", "line_no", "mobile_number", "order_date_time", "sku_id",
                       "sku_count", "total_amount")


def shared_phone_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones held by more than one master customer."""
    return resolve.shared_phone_customers(_t(spark, tables_dir, "customer_master"))


# -------------------------------------------------------------- warehouse

def upsert_warehouse_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the customer master into the warehouse customers table and publish it."""
    store = _store(spark, "upsert-customers")
    held = _held(spark, tables_dir, store)
    out = warehouse.upsert_customers(held[load.WAREHOUSE_CUSTOMERS], held[ingest.CUSTOMERS])
    store.publish({load.WAREHOUSE_CUSTOMERS: out.drop(warehouse.CHANGE)})
    return store.read(load.WAREHOUSE_CUSTOMERS)


def upsert_warehouse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the order-line master into the warehouse orders table and publish it."""
    store = _store(spark, "upsert-orders")
    held = _held(spark, tables_dir, store)
    customers = warehouse.upsert_customers(held[load.WAREHOUSE_CUSTOMERS], held[ingest.CUSTOMERS])
    out = warehouse.upsert_orders(held[load.WAREHOUSE_ORDERS], held[ingest.ORDER_LINES],
                                  customers.drop(warehouse.CHANGE))
    store.publish({load.WAREHOUSE_ORDERS: out.drop(warehouse.CHANGE)})
    return store.read(load.WAREHOUSE_ORDERS)


def snapshot_warehouse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A columnar snapshot of the warehouse orders table, written as a table and read back."""
    store = TableStore(spark, fresh_work_dir(spark, "snapshot"))
    store.publish({"warehouse_orders": _t(spark, tables_dir, "warehouse_orders")})
    return store.read("warehouse_orders")


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both masters into the warehouse tables and publish them together; counts per table."""
    store = _store(spark, "load")
    return _load(spark, tables_dir, store).counts


def _load(spark: SparkSession, tables_dir: str, store: TableStore) -> load.LoadResult:
    held = _held(spark, tables_dir, store)
    if _start(store, ingest.ORDER_LINES, held[ingest.ORDER_LINES]) is None:
        # only each order's last line is loaded, so earlier ones needn't be merged first
        held[ingest.ORDER_LINES] = store.read_unmerged(ingest.ORDER_LINES)
    return load.load_warehouse(spark, store, held[ingest.CUSTOMERS], held[ingest.ORDER_LINES],
                               held[load.WAREHOUSE_CUSTOMERS], held[load.WAREHOUSE_ORDERS])


# ------------------------------------------------------------------- KPIs

def _wh(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "warehouse_orders"), _t(spark, tables_dir, "warehouse_customers")


def _masters(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, tables_dir, "order_master"), _t(spark, tables_dir, "customer_master")


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.repeat_customers(*_wh(spark, tables_dir))


def monthly_order_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_order_trend(_t(spark, tables_dir, "warehouse_orders"))


def regional_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.regional_revenue(*_wh(spark, tables_dir))


def regional_revenue_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.regional_revenue_labeled(*_wh(spark, tables_dir))


def top_spenders_30d(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    orders, customers = _wh(spark, tables_dir)
    return kpis.top_spenders_30d(orders, customers, as_of=report_as_of(spark, as_of),
                                 limit=report_limit(spark), tz=report_tz(spark))


def regional_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.regional_monthly_revenue(*_wh(spark, tables_dir))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.customer_spend_summary(*_wh(spark, tables_dir))


def repeat_customers_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.repeat_customers_compact(*_masters(spark, tables_dir))


def monthly_trend_by_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_trend_by_order_time(_t(spark, tables_dir, "order_master"))


def monthly_trend_by_line_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_trend_by_line_time(_t(spark, tables_dir, "order_master"))


def approx_monthly_order_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_monthly_order_trend(_t(spark, tables_dir, "order_master"))


def regional_revenue_known_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.regional_revenue_known_regions(*_masters(spark, tables_dir))


def top_spenders_30d_compact(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    orders, customers = _masters(spark, tables_dir)
    return kpis.top_spenders_30d_compact(orders, customers, as_of=report_as_of(spark, as_of), limit=report_limit(spark),
                                         tz=report_tz(spark))


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.unmatched_orders(*_masters(spark, tables_dir))


def kpi_report(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """All four warehouse KPIs from one read, written as JSON records, in long form.

    Reports the warehouse that the lasting store holds, if there is one.
    """
    return _report(spark, tables_dir, _store(spark, "report"), report_as_of(spark, as_of))


def _report(spark: SparkSession, tables_dir: str, store: TableStore, as_of) -> DataFrame:
    held = _held(spark, tables_dir, store)
    return report.kpi_report(spark, held[load.WAREHOUSE_ORDERS], held[load.WAREHOUSE_CUSTOMERS],
                             out_dir=fresh_work_dir(spark, "kpi-report"), as_of=as_of,
                             limit=report_limit(spark), tz=report_tz(spark))


def kpi_json_records(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Each warehouse KPI row as a ranked JSON object."""
    ensure_checkpoint_dir(spark)
    orders, customers = _wh(spark, tables_dir)
    return report.kpi_json_records(spark, orders, customers,
                                   out_dir=fresh_work_dir(spark, "kpi-json"),
                                   as_of=report_as_of(spark, as_of), limit=report_limit(spark),
                                   tz=report_tz(spark))


def kpi_path_reconciliation(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Where warehouse KPIs and master KPIs disagree."""
    orders, customers = _wh(spark, tables_dir)
    return report.kpi_path_reconciliation(
        orders, customers, *_masters(spark, tables_dir), as_of=report_as_of(spark, as_of),
        limit=report_limit(spark), tz=report_tz(spark))


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, mobile_number, region, order_count
FROM customers
JOIN (SELECT customer_id, count(*) AS order_count
      FROM (SELECT DISTINCT customer_id, order_id FROM orders
            WHERE customer_id IS NOT NULL AND order_id IS NOT NULL) AS placed
      GROUP BY customer_id) AS counted USING (customer_id)
WHERE order_count > :min_orders
ORDER BY order_count DESC, customer_id
"""


def parameterized_kpi_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeat-customer SQL run through the bound-argument SQL runner."""
    orders, customers = _wh(spark, tables_dir)
    return report.run_sql(spark, REPEAT_CUSTOMERS_SQL,
                          {"orders": orders, "customers": customers}, {"min_orders": 1})


# ------------------------------------------------------------------ audits

def duplicate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_key_audit(*[_t(spark, tables_dir, n) for n in (
        "customer_master", "order_master", "warehouse_customers", "warehouse_orders")])


def orphan_customer_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_customer_audit(*_wh(spark, tables_dir))


def phone_change_detachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.phone_change_detachments(_t(spark, tables_dir, "customer_master"),
                                           _t(spark, tables_dir, "warehouse_customers"),
                                           _t(spark, tables_dir, "order_master"))


def order_line_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.order_line_conflicts(_t(spark, tables_dir, "order_master"))


def stale_warehouse_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse orders a reload would re-link to another customer (or to none)."""
    return audits.stale_warehouse_links(*_wh(spark, tables_dir))


def late_line_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival date, how many cleaned order lines landed late and the longest lag."""
    return audits.late_line_lag(clean.clean_order_feed(_t(spark, tables_dir, "order_feed")))


# ------------------------------------------------------ history and sales

def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(_t(spark, tables_dir, "customer_master"),
                                    clean.clean_customer_feed(_t(spark, tables_dir, "customer_feed")))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name, phone and region a customer has had, and when each applied."""
    return _history(spark, tables_dir)


def orders_by_customer_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the customer who held its phone when it was placed."""
    return history.orders_by_customer_at_order_time(_t(spark, tables_dir, "order_master"),
                                                    _history(spark, tables_dir))


def unmatched_phone_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mistyped order phones, the customer each one means and the value at stake.

    Works on the masters as they are after merging both feeds.
    """
    return history.unmatched_phone_repairs(*_merged_masters(spark, tables_dir))


def _merged_masters(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and customers as they are after merging both feeds."""
    return (merge.merge_order_master(_t(spark, tables_dir, "order_master"),
                                     clean.clean_order_feed(_t(spark, tables_dir, "order_feed"))),
            merge.merge_customer_master(_t(spark, tables_dir, "customer_master"),
                                        clean.clean_customer_feed(_t(spark, tables_dir, "customer_feed"))))


def mistyped_order_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order phones one digit away from exactly one customer's, on the masters after merging both feeds."""
    return typos.mistyped_order_phones(*_merged_masters(spark, tables_dir))


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped by the phones they have shared, now or earlier."""
    records = [df.select("customer_id", "mobile_number") for df in (
        _t(spark, tables_dir, "customer_master"), _t(spark, tables_dir, "warehouse_customers"),
        clean.clean_customer_feed(_t(spark, tables_dir, "customer_feed")))]
    return identity.customer_identity_groups(records[0].unionByName(records[1]).unionByName(records[2]))


def forecast_sku_units(spark: SparkSession, tables_dir: str, first: str = "2025-10") -> DataFrame:
    """Units each SKU is expected to sell in the three months from ``first`` on."""
    return forecast.forecast_sku_units(_t(spark, tables_dir, "order_master"), first)


def monthly_revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per month as known at the end of each month in which order files arrived."""
    feed = _t(spark, tables_dir, "order_feed")
    return revisions.monthly_revenue_revisions(
        _t(spark, tables_dir, "order_master"), clean.clean_order_feed(feed),
        feed.select(month_label("arrived_at").alias("closing")).distinct())


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active in the twelve months up to each month, from stored daily summaries."""
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, fresh_work_dir(spark, "active-customers"))
    activity.add_days(store, _t(spark, tables_dir, "warehouse_orders"))
    return activity.rolling_active_customers(store)


def order_lookup(spark: SparkSession, tables_dir: str, order_ids: list[str] | None = None) -> DataFrame:
    """Stored lines of the given orders, or else of those in the newest order file."""
    store = _store(spark, "order-lookup")
    feed = _t(spark, tables_dir, "order_feed")
    ingest.merge_order_lines(store, feed, _start(store, ingest.ORDER_LINES, _t(spark, tables_dir, "order_master")))
    lookup.store_by_order(store)
    if order_ids is None:
        newest = feed.agg(F.max(F.struct("arrived_at", "file_name")).alias("f")).first()["f"]
        file = feed.where(F.col("file_name") == newest["file_name"]) if newest else feed.limit(0)
        order_ids = [r[0] for r in clean.clean_order_feed(file).select("order_id").distinct().collect()]
    return lookup.look_up_orders(store, order_ids)


def sku_quantity_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per SKU, customer region and month."""
    return sales.sku_quantity_by_region(*_masters(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers per month of first order."""
    return sales.customer_cohorts(_t(spark, tables_dir, "warehouse_orders"))


def also_bought_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SKUs most often bought together with each SKU."""
    return sales.also_bought_skus(_t(spark, tables_dir, "order_master"))


def master_bucket_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes per stored bucket of both masters."""
    store = TableStore(spark, fresh_work_dir(spark, "bucket-health"))
    ingest.store_masters(store, _t(spark, tables_dir, "customer_master"),
                         _t(spark, tables_dir, "order_master"))
    sizes = [bucket_sizes(store, name).select(F.lit(name).alias("table"), "*")
             for name in (ingest.CUSTOMERS, ingest.ORDER_LINES)]
    return sizes[0].unionByName(sizes[1])


# ----------------------------------------------------------- landed files

def parse_customer_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed customer files; files that lack a required column are
    reported as JSON records in a ``skipped-files`` folder of the work space."""
    files = _t(spark, tables_dir, "landed_files")
    write_json_records(landed.customer_files_missing_columns(files), fresh_work_dir(spark, "skipped-files"))
    return landed.parse_customer_csv_files(files)


def parse_order_xml_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.parse_order_xml_strict(_t(spark, tables_dir, "landed_files")).drop("arrived_at")


def recover_order_xml_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.recover_order_xml_files(_t(spark, tables_dir, "landed_files")).drop("arrived_at")


def validate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.validate_landed_files(_t(spark, tables_dir, "landed_files"))


def latest_landed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.latest_landed_file(_t(spark, tables_dir, "landed_files"))


def master_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the order-line master as CSV and read it back with types restored."""
    path = fresh_work_dir(spark, "master-csv")
    write_master_csv(_t(spark, tables_dir, "order_master").select(*ORDER_MASTER_COLUMNS), path)
    return read_order_master_csv(spark, path)


# --------------------------------------------------------------- pipelines

def _masters_to_start(spark: SparkSession, tables_dir: str, store: TableStore) -> tuple:
    return (_start(store, ingest.CUSTOMERS, _t(spark, tables_dir, "customer_master")),
            _start(store, ingest.ORDER_LINES, _t(spark, tables_dir, "order_master")))


def ingest_daily_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both feeds into the masters and publish them together; counts per table."""
    store = _store(spark, "ingest")
    return ingest.ingest_feeds(spark, store, _t(spark, tables_dir, "customer_feed"),
                               _t(spark, tables_dir, "order_feed"),
                               *_masters_to_start(spark, tables_dir, store)).counts


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, validate, clean and merge raw landed files; counts per table.

    Skipped files are published with the masters, as table ``skipped_files``.
    """
    store = _store(spark, "ingest-landed")
    return ingest.ingest_landed(spark, store, _t(spark, tables_dir, "landed_files"),
                                *_masters_to_start(spark, tables_dir, store)).counts


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # a pattern, because a stream takes a plain path for a folder and a table may be one file
    return (spark.readStream.schema(_t(spark, tables_dir, name).schema)
            .parquet(f"{tables_dir}/{name}.parque[t]"))


def _stream_places(spark: SparkSession, purpose: str) -> tuple[TableStore, str]:
    """The store of a stream and the folder of its progress, which lie together to be found again."""
    store = _store(spark, purpose)
    return store, f"{store.root}/_streams/{purpose}"


def stream_landed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw landed files as a stream; returns the order-line master after the last one.

    With a lasting store, the next run goes on with the files landed since.
    """
    store, progress = _stream_places(spark, "landed-files")
    run_landed_stream(_table_stream(spark, tables_dir, "landed_files"), store, progress,
                      _t(spark, tables_dir, "customer_master"), _t(spark, tables_dir, "order_master"))
    return store.read(ingest.ORDER_LINES).select(*ORDER_MASTER_COLUMNS)


def stream_late_line_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that landed over ten days late, with the store that sent them.

    With a lasting store, the next run adds the lines of files landed since.
    """
    store, progress = _stream_places(spark, "late-lines")
    run_late_line_stream(_table_stream(spark, tables_dir, "order_feed"), store, progress,
                         _t(spark, tables_dir, "order_file_senders"))
    return store.read(LATE_LINES).drop(merge.POS)


def stream_orders_awaiting_customer(spark: SparkSession, tables_dir: str, max_days: int = 90) -> DataFrame:
    """Orders that landed before any record of their customer, who turned up within ``max_days``.

    With a lasting store, the next run adds the files landed since.
    """
    store, progress = _stream_places(spark, "waiting-orders")
    run_waiting_order_streams(_table_stream(spark, tables_dir, "order_feed"), _table_stream(spark, tables_dir, "customer_feed"),
                              _t(spark, tables_dir, "customer_master"), store, progress)
    return orders_awaiting_customer(store, max_days)


def rebuild_masters_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both masters from every feed file; returns the rebuilt order-line master."""
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, fresh_work_dir(spark, "rebuild"))
    ingest.rebuild_masters(spark, store, _t(spark, tables_dir, "customer_feed"),
                           _t(spark, tables_dir, "order_feed"))
    return store.read(ingest.ORDER_LINES).select(*ORDER_MASTER_COLUMNS)


def daily_end_to_end(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Ingest the feeds, load the warehouse from the new masters, and report the KPIs.

    Each stage publishes before the next starts; a failing stage raises, so
    no later stage runs and the failed stage publishes nothing.
    """
    store = _store(spark, "daily")
    ingest.ingest_feeds(spark, store, _t(spark, tables_dir, "customer_feed"), _t(spark, tables_dir, "order_feed"),
                        *_masters_to_start(spark, tables_dir, store))
    _load(spark, tables_dir, store)
    return _report(spark, tables_dir, store, report_as_of(spark, as_of))


# ----------------------------------------------------------------- backlog

def _store_of_masters(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """A new store that starts with the masters of ``tables_dir``."""
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, fresh_work_dir(spark, purpose))
    ingest.store_masters(store, _t(spark, tables_dir, "customer_master"), _t(spark, tables_dir, "order_master"))
    return store


def backfill_by_year(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Ingest all feed files in yearly runs; keeps the masters of the last ``keep`` runs."""
    return backlog.backfill_by_year(spark, _store_of_masters(spark, tables_dir, "backfill"),
                                    _t(spark, tables_dir, "customer_feed"), _t(spark, tables_dir, "order_feed"), keep)


def yearly_backlog_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI report of each year of the backlog, from separate ingests and loads on one store.

    Every report is kept as a table of the store.
    """
    store = _store(spark, "yearly-reports")
    feeds = _t(spark, tables_dir, "customer_feed"), _t(spark, tables_dir, "order_feed")

    def ingest_year(year: int) -> None:
        ingest.ingest_feeds(spark, store, *[backlog.of_year(feed, year) for feed in feeds],
                            *_masters_to_start(spark, tables_dir, store), beside=True)

    def report_year(year: int, last) -> DataFrame:
        name = f"kpi_report_{year}"
        store.publish({name: _report(spark, tables_dir, store, last)})
        return store.read(name)

    return backlog.yearly_reports(*feeds, ingest_year, lambda: _load(spark, tables_dir, store), report_year)


def export_master_changes(spark: SparkSession, tables_dir: str, since: str = "2025-12-01 00:00:00") -> DataFrame:
    """Rows of the masters that the feed files arrived since then have added or changed."""
    store = _store_of_masters(spark, tables_dir, "export-changes")
    feeds = _t(spark, tables_dir, "customer_feed"), _t(spark, tables_dir, "order_feed")
    old = F.col("arrived_at") < F.lit(since).cast("timestamp_ntz")
    ingest.ingest_feeds(spark, store, *[feed.where(old) for feed in feeds])
    changes.mark_exported(store)
    ingest.ingest_feeds(spark, store, *[feed.where(~old) for feed in feeds])
    return changes.export_changes(store)


def mask_inactive_customers(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                            months: int = 24) -> DataFrame:
    """Ingest the feeds, then remove personal data of customers inactive for ``months`` from masters and warehouse.

    Tokens for phones are made with ``tillroll.mask.secret``. A lasting store needs
    that setting, so that every run gives a phone the same token; else each run
    draws a secret and forgets it.
    """
    secret = spark.conf.get("tillroll.mask.secret", None)
    if not secret and spark.conf.get("tillroll.store", None):
        raise ValueError("set tillroll.mask.secret to mask customers in a lasting store")
    store = _store(spark, "mask-inactive")
    feed = _t(spark, tables_dir, "customer_feed")
    ingest.ingest_feeds(spark, store, feed, _t(spark, tables_dir, "order_feed"),
                        *_masters_to_start(spark, tables_dir, store))
    return masking.mask_inactive_customers(
        store, _held(spark, tables_dir, store), clean.clean_customer_feed(feed),
        resolve_as_of(report_as_of(spark, as_of), report_tz(spark)), months,
        secret.encode() if secret else secrets.token_bytes(32))

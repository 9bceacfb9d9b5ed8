"""The KPI report: all four warehouse KPIs from one read, written as JSON records."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_LIMIT, DEFAULT_TZ
from tillroll.operators import kpis
from tillroll.operators.ranking import with_global_position
from tillroll.sources.exports import write_json_records

KPI_NAMES = ("repeat_customers", "monthly_order_trend", "regional_revenue", "top_spenders_30d")

# Per KPI: output columns, the item and value columns of the long form, and the sort
# order as (column, descending) pairs.
_SHAPES = {
    "repeat_customers": (
        "customer_id string, customer_name string, mobile_number string, region string, "
        "order_count bigint", "customer_id", "order_count",
        [("order_count", True), ("customer_id", False)]),
    "monthly_order_trend": ("month string, orders_count bigint", "month", "orders_count",
                            [("month", False)]),
    "regional_revenue": ("region string, revenue double", "region", "revenue",
                         [("revenue", True), ("region", False)]),
    "top_spenders_30d": (
        "customer_id string, customer_name string, mobile_number string, region string, "
        "total_spend double", "customer_id", "total_spend",
        [("total_spend", True), ("customer_id", False)]),
}


def warehouse_kpis(orders: DataFrame, customers: DataFrame,
                   as_of: str | _dt.datetime | None = None, limit: int = DEFAULT_LIMIT,
                   tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """The four KPI DataFrames over one pair of warehouse tables."""
    return {
        "repeat_customers": kpis.repeat_customers(orders, customers),
        "monthly_order_trend": kpis.monthly_order_trend(orders),
        "regional_revenue": kpis.regional_revenue(orders, customers),
        "top_spenders_30d": kpis.top_spenders_30d(orders, customers, as_of, limit, tz=tz),
    }


def kpi_report(spark: SparkSession, orders: DataFrame, customers: DataFrame, out_dir: str,
               as_of: str | _dt.datetime | None = None, limit: int = DEFAULT_LIMIT,
               tz: str = DEFAULT_TZ) -> DataFrame:
    """Write each KPI as JSON records under ``out_dir/<kpi>`` and return them in long form.

    Both tables are read once and kept (memory, spilling to disk) while the
    four KPIs are computed, so all four see the same version. The returned
    rows are read back from the written records: ``kpi``, ``item`` (customer
    id, month or region) and ``value`` as double.
    """
    kpis.check_limit(limit)
    orders = orders.select("order_id", "order_date_time", "total_amount", "customer_id") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    customers = customers.select("customer_id", "customer_name", "mobile_number", "region") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in warehouse_kpis(orders, customers, as_of, limit, tz).items():
            write_json_records(df, f"{out_dir}/{name}")
    finally:
        orders.unpersist()
        customers.unpersist()
    return read_kpi_records(spark, out_dir)


def read_kpi_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The long form (kpi, item, value) of KPI JSON records written by ``kpi_report``."""
    parts = []
    for name, (schema, item, value, _) in _SHAPES.items():
        df = spark.read.schema(schema).json(f"{out_dir}/{name}")
        parts.append(df.select(F.lit(name).alias("kpi"), F.col(item).cast("string").alias("item"),
                               F.col(value).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_json_records(spark: SparkSession, orders: DataFrame, customers: DataFrame,
                     out_dir: str, as_of: str | _dt.datetime | None = None,
                     limit: int = DEFAULT_LIMIT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each KPI row as a JSON object with its 1-based rank; one JSON-lines output per KPI.

    Nulls are written as null, text is JSON-escaped with non-ASCII kept, and
    numbers are plain JSON numbers. The rank follows the KPI's own sort order.
    """
    kpis.check_limit(limit)
    parts = []
    for name, df in warehouse_kpis(orders, customers, as_of, limit, tz).items():
        order = [F.desc(c) if desc else F.asc(c) for c, desc in _SHAPES[name][3]]
        ranked = with_global_position(df, order, "rank")
        record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        out = ranked.select(F.lit(name).alias("kpi"), "rank", record.alias("record"))
        out.select("record").write.mode("errorifexists").text(f"{out_dir}/{name}")
        parts.append(out)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
            args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL with named, bound arguments over the given tables.

    Each table is registered as a temporary view under its name; arguments
    are bound as literals (``:name`` markers), never spliced into the text.
    Views of the same name that the caller has are back afterwards.
    """
    mine = {name: spark.table(name) for name in tables
            if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql, args=args or {})
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in mine.items():
            df.createOrReplaceTempView(name)


_MONEY = ("regional_revenue", "top_spenders_30d")


def kpi_path_reconciliation(warehouse_orders: DataFrame, warehouse_customers: DataFrame,
                            order_master: DataFrame, customer_master: DataFrame,
                            as_of: str | _dt.datetime | None = None, limit: int = DEFAULT_LIMIT,
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """Compare warehouse KPIs with master KPIs, item by item, and flag disagreements.

    Covered: repeat-customer order counts, monthly distinct orders (order
    time basis), regional revenue and the top spenders of either path. Rows: ``kpi``, ``item``,
    ``warehouse_value``, ``master_value``, ``difference`` and ``status``
    (``match``, ``differs``, ``warehouse_only`` or ``master_only``).
    """
    pairs = [
        ("repeat_customers",
         kpis.repeat_customers(warehouse_orders, warehouse_customers)
         .select(F.col("customer_id").alias("item"), F.col("order_count").cast("double").alias("v")),
         kpis.repeat_customers_compact(order_master, customer_master)
         .select(F.col("customer_id").alias("item"), F.col("order_count").cast("double").alias("v"))),
        ("monthly_order_trend",
         kpis.monthly_order_trend(warehouse_orders)
         .select(F.col("month").alias("item"), F.col("orders_count").cast("double").alias("v")),
         kpis.monthly_trend_by_order_time(order_master)
         .select(F.col("month").alias("item"), F.col("orders_count").cast("double").alias("v"))),
        ("regional_revenue",
         kpis.regional_revenue(warehouse_orders, warehouse_customers)
         .where(F.col("region").isNotNull())
         .select(F.col("region").alias("item"), F.col("revenue").alias("v")),
         kpis.regional_revenue_known_regions(order_master, customer_master)
         .select(F.col("region").alias("item"), F.col("revenue").cast("double").alias("v"))),
        ("top_spenders_30d",
         kpis.top_spenders_30d(warehouse_orders, warehouse_customers, as_of=as_of, limit=limit, tz=tz)
         .select(F.col("customer_id").alias("item"), F.col("total_spend").cast("double").alias("v")),
         kpis.top_spenders_30d_compact(order_master, customer_master, as_of=as_of, limit=limit, tz=tz)
         .select(F.col("customer_id").alias("item"), F.col("total_spend").cast("double").alias("v"))),
    ]
    out = None
    for name, wh, ms in pairs:
        joined = wh.withColumnRenamed("v", "warehouse_value").join(
            ms.withColumnRenamed("v", "master_value"), "item", "full_outer")
        # counts must agree exactly; money to half a cent plus the rounding of single precision
        slack = F.lit(0.005) + F.abs("master_value") * 2.0 ** -24 if name in _MONEY else F.lit(0.0)
        status = (F.when(F.col("master_value").isNull(), F.lit("warehouse_only"))
                  .when(F.col("warehouse_value").isNull(), F.lit("master_only"))
                  .when(F.abs(F.col("warehouse_value") - F.col("master_value")) <= slack, F.lit("match"))
                  .otherwise(F.lit("differs")))
        part = joined.select(F.lit(name).alias("kpi"), "item", "warehouse_value", "master_value",
                             (F.col("warehouse_value") - F.col("master_value")).alias("difference"),
                             status.alias("status"))
        out = part if out is None else out.unionByName(part)
    return out

"""Load the full masters into the warehouse tables.

Customers are upserted first; orders are then collapsed to their last line,
resolved to a customer by phone against the upserted customers, and upserted
on order_id. Both new tables are written into one store transaction and
committed together, so readers see both or neither. Counts come from
metrics collected while each table is written, in the final stage of that
write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.warehouse import CHANGE, upsert_customers, upsert_orders
from tillroll.sources.store import TableStore

WAREHOUSE_CUSTOMERS = "warehouse_customers"
WAREHOUSE_ORDERS = "warehouse_orders"
LOAD_SCHEMA = ("table string, inserted bigint, updated bigint, unchanged bigint, "
               "target_rows bigint, unmatched bigint")


@dataclass
class LoadResult:
    counts: DataFrame
    version: int


def _write_classified(tx, name: str, df: DataFrame, count_unmatched: bool) -> dict:
    metrics = [
        F.count(F.when(F.col(CHANGE) == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col(CHANGE) == "update", 1)).alias("updated"),
        F.count(F.when(F.col(CHANGE) == "unchanged", 1)).alias("unchanged"),
        F.count(F.lit(1)).alias("target_rows"),
    ]
    if count_unmatched:
        metrics.append(F.count(F.when(F.col("customer_id").isNull(), 1)).alias("unmatched"))
    obs = Observation(f"load_{name}")
    observed = df.observe(obs, *metrics).drop(CHANGE)
    tx.write(name, observed)
    return dict(obs.get)


def load_warehouse(spark: SparkSession, store: TableStore, customer_master: DataFrame,
                   order_master: DataFrame, warehouse_customers: DataFrame,
                   warehouse_orders: DataFrame) -> LoadResult:
    """Upsert customers, then orders, and publish both warehouse tables together."""
    tx = store.begin()
    c = _write_classified(tx, WAREHOUSE_CUSTOMERS,
                          upsert_customers(warehouse_customers, customer_master), False)
    new_customers = tx.read(WAREHOUSE_CUSTOMERS)
    o = _write_classified(tx, WAREHOUSE_ORDERS,
                          upsert_orders(warehouse_orders, order_master, new_customers),
                          True)
    version = tx.commit()
    counts = spark.createDataFrame(
        [("customers", c["inserted"], c["updated"], c["unchanged"], c["target_rows"], None),
         ("orders", o["inserted"], o["updated"], o["unchanged"], o["target_rows"], o["unmatched"])],
        LOAD_SCHEMA)
    return LoadResult(counts, version)

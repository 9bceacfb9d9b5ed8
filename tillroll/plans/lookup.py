"""Finding the lines of a few orders without reading the whole master.

The master is merged by order and SKU, so an order's lines are spread over its
buckets. For lookups the store keeps a copy by order: one folder per hash of the
order id, files in order of the id, and a Bloom filter of the ids in every row group.
A lookup opens the folders its ids belong to and reads the row groups that may hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import ORDER_MASTER_COLUMNS
from tillroll.operators.common import key_bucket
from tillroll.plans.incremental import BUCKET, master_buckets
from tillroll.plans.ingest import ORDER_LINES
from tillroll.sources.store import TableStore

LINES_BY_ORDER = "lines_by_order"
#: More ids than this are joined to the lines instead of being pushed into the scan.
MOST_PUSHED = 1_000


def store_by_order(store: TableStore) -> int:
    """Write the order-line master as it is now so that orders can be looked up."""
    tx = store.begin()
    buckets = master_buckets(store.spark)
    lines = tx.read(ORDER_LINES).select(*ORDER_MASTER_COLUMNS, key_bucket(["order_id"], buckets).alias(BUCKET))
    tx.write_buckets(LINES_BY_ORDER, lines.repartition(BUCKET).sortWithinPartitions(BUCKET, "order_id"), BUCKET, buckets,
                     keep_other_buckets=False, options={"parquet.bloom.filter.enabled#order_id": "true"})
    return tx.commit()


def _any_of(column: Column, values: list[str]) -> Column:
    """``column`` equals one of ``values``, as equalities that Parquet can check against Bloom filters."""
    if len(values) == 1:
        return column == values[0]
    half = len(values) // 2
    return _any_of(column, values[:half]) | _any_of(column, values[half:])


def look_up_orders(store: TableStore, order_ids: list[str | None]) -> DataFrame:
    """All lines of the given orders; unknown, repeated and null ids add nothing."""
    spark, latest = store.spark, store.latest()
    ids = sorted({i for i in order_ids if i is not None})
    wanted = spark.createDataFrame([(i,) for i in ids], "order_id string")
    buckets = [r[0] for r in wanted.select(
        key_bucket(["order_id"], latest.tables[LINES_BY_ORDER].buckets)).distinct().collect()]
    lines = store.read(LINES_BY_ORDER, latest, buckets)
    if not ids:
        return lines.limit(0)
    if len(ids) > MOST_PUSHED:
        return lines.join(wanted, "order_id", "left_semi").select(*ORDER_MASTER_COLUMNS)
    return lines.where(_any_of(F.col("order_id"), ids))

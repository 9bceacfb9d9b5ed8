"""What changed in the masters between two versions of a store.

A master is stored in key buckets, and a new version carries over the folders
of the buckets it didn't touch. Buckets that have the same folder in both versions
are therefore equal and not read, unless rows were stored beside them meanwhile; of
the others, the rows are compared by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import CUSTOMER_KEY, CUSTOMER_MASTER_COLUMNS, ORDER_LINE_KEY, ORDER_MASTER_COLUMNS
from tillroll.plans.ingest import CUSTOMERS, ORDER_LINES
from tillroll.sources.store import Snapshot, TableStore

CHANGES = "master_changes"
EXPORTED = "exported_version"
MASTERS = {CUSTOMERS: (CUSTOMER_KEY, CUSTOMER_MASTER_COLUMNS), ORDER_LINES: (ORDER_LINE_KEY, ORDER_MASTER_COLUMNS)}
EXPORT_COLUMNS = ("customer_id", "order_id", "sku_id", "change", "customer_name", "region", "mobile_number",
                  "order_date_time", "sku_count", "total_amount")


def changed_rows(store: TableStore, table: str, old: Snapshot, new: Snapshot,
                 keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of ``table`` that are new in ``new`` or differ from ``old``, with ``change`` (insert or update).

    Nulls count as values, in keys too. Rows are never deleted from a master.
    """
    before, after = old.tables[table], new.tables[table]
    touched = None
    if before.bucketed and before.buckets == after.buckets and before.beside == after.beside:
        touched = [b for b, path in after.parts.items() if before.parts.get(b) != path]
    values = [c for c in columns if c not in keys]
    sides = [store.read(table, snapshot, touched).select(
        *keys, F.struct(*values).alias("row"), F.lit(side).alias("side")) for side, snapshot in enumerate((old, new))]
    # keys are unique in a master, so each group has one row of either side at most
    pairs = sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.max(F.when(F.col("side") == 0, F.col("row"))).alias("old"),
        F.max(F.when(F.col("side") == 1, F.col("row"))).alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(~F.col("old").eqNullSafe(F.col("new")), "update")
    return pairs.select(*keys, *[F.col(f"new.{c}").alias(c) for c in values], change.alias("change")).where(
        F.col("change").isNotNull())


def master_changes(store: TableStore, old: Snapshot, new: Snapshot) -> DataFrame:
    """New and changed rows of both masters; columns that a master lacks are null."""
    out = None
    for table, (keys, columns) in MASTERS.items():
        rows = changed_rows(store, table, old, new, keys, columns).select(
            F.lit(table).alias("table"), "change", *columns)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("table", *EXPORT_COLUMNS)


def mark_exported(store: TableStore) -> int:
    """Record that downstream copies equal the masters as they are now."""
    return store.begin().commit({EXPORTED: store.latest().version})


def export_changes(store: TableStore) -> DataFrame:
    """Write what changed in the masters since the last export to table ``master_changes``.

    The version exported is recorded in the same commit, so the next export
    starts there, and a failed one starts over.
    """
    tx = store.begin()
    old = store.version(tx.base.progress[EXPORTED])
    tx.write(CHANGES, master_changes(store, old, tx.base))
    tx.commit({EXPORTED: tx.base.version})
    return store.read(CHANGES)

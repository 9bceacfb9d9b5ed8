"""Merging a batch into a master held in the store, rewriting only touched buckets.

A stored master is split into ``MASTER_BUCKETS`` buckets by a hash of its key
and every bucket is its own folder. Only the buckets of a batch's keys can
change, so only their master rows are read, merged with the batch in one shuffle
and written; the other bucket folders carry over into the new version untouched. A master given from outside (or stored
whole) is merged in full once and stored bucketed from then on.

A stream brings many small batches whose keys fall into all buckets. Those are stored
beside the master, and merged into it only when they hold several times its rows, so
that what a stream writes grows with what it reads. Runs that follow each other on one
store can ask for the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.config import MASTER_BUCKETS
from tillroll.operators.common import key_bucket
from tillroll.operators.merge import POS, feed_position, keep_last
from tillroll.session import ensure_checkpoint_dir
from tillroll.sources.store import TableParts, Transaction

BUCKET = "bucket"
SLICE = "_slice"
#: Rows beside a master are merged into it once they are this many times its own.
MOST_BESIDE = 4
#: As soon as so many folders beside a master were merged equally often, they become one.
MOST_FOLDERS = 16


def cluster_by_bucket(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Shuffle rows by bucket, with columns ``bucket`` and ``_slice``, so that few tasks write into each bucket.

    Every bucket is cut into slices by a second hash of the key, about four
    slices in all per shuffle partition. Each task receives a few whole slices,
    so the number of buckets doesn't limit how many tasks write a master, and
    no task writes a file into every bucket.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = -(-4 * partitions // buckets)
    return (rows.withColumn(BUCKET, key_bucket(keys, buckets))
            .withColumn(SLICE, F.pmod(F.hash(*keys), F.lit(slices))).repartition(BUCKET, SLICE))


def _clustered_keep_last(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Keep-last with one shuffle that also groups rows by bucket.

    The grouping needs no second exchange. A key comes once per master and few
    times per feed file, so none is heavy.
    """
    return keep_last(cluster_by_bucket(rows, keys, buckets), [BUCKET, SLICE, *keys]).drop(SLICE)


def master_buckets(spark) -> int:
    """Bucket count for stored masters: the session setting, else the default."""
    return int(spark.conf.get("tillroll.master.buckets", None) or MASTER_BUCKETS)


def _to_merge(tx: Transaction, table: str, batch_rows: DataFrame, keys: Sequence[str],
              initial_master: DataFrame | None, buckets: int) -> tuple[DataFrame, DataFrame, bool]:
    """The master rows that a batch may replace, the batch, and whether other buckets of the master stay as they are."""
    stored = tx.parts(table)
    if initial_master is None and stored is not None and stored.buckets == buckets and not stored.beside:
        ensure_checkpoint_dir(batch_rows.sparkSession)
        batch_rows = batch_rows.checkpoint(eager=True)
        kept = batch_rows.where(~F.col("_dropped")) if "_dropped" in batch_rows.columns else batch_rows
        touched = [r[BUCKET] for r in kept.select(key_bucket(keys, buckets).alias(BUCKET)).distinct().collect()]
        return tx.read(table, buckets=touched), batch_rows, True
    if initial_master is None:
        if stored is None:
            raise KeyError(f"table {table!r} has no master to merge into")
        initial_master = tx.read_unmerged(table)
    return initial_master, batch_rows, False


def merge_into_store(tx: Transaction, table: str, batch_rows: DataFrame, keys: Sequence[str],
                     initial_master: DataFrame | None = None,
                     buckets: int | None = None) -> list[int]:
    """Merge positioned ``batch_rows`` into ``table``; return the buckets rewritten.

    ``initial_master`` (positioned rows) replaces the stored master as the
    starting point; without it the stored master is used, and when that is
    bucketed with the same bucket count only the touched buckets are read
    and rewritten.
    """
    keys = list(keys)
    buckets = buckets or master_buckets(batch_rows.sparkSession)
    master, batch_rows, partly = _to_merge(tx, table, batch_rows, keys, initial_master, buckets)
    merged = _clustered_keep_last(master.unionByName(batch_rows), keys, buckets)
    return tx.write_buckets(table, merged, BUCKET, buckets, keep_other_buckets=partly)


@dataclass(frozen=True)
class MergeCounts:
    """Landed rows read, dropped by cleaning and kept; keys added to the master and rows changed, where counted."""

    rows_read: int
    rows_dropped: int
    rows_kept: int
    added: int = 0
    changed: int = 0

    @property
    def rows_duplicate(self) -> int:
        return self.rows_read - self.rows_dropped - self.rows_kept


def _merge_counts(seen: Observation) -> MergeCounts:
    counts = seen.get
    return MergeCounts(*[int(counts.get(f.name) or 0) for f in fields(MergeCounts)])


def _room_beside(stored: TableParts | None) -> bool:
    """Whether more rows can be stored beside a master before it is merged with them."""
    return stored is not None and stored.bucketed and sum(b.size for b in stored.beside) <= MOST_BESIDE * stored.size


def merge_feed_into_store(tx: Transaction, table: str, groups: DataFrame, columns: Sequence[str], keys: Sequence[str],
                          initial_master: DataFrame | None = None, count_changes: bool = False,
                          beside: bool = False) -> MergeCounts:
    """As ``merge_into_store``, for the ``groups`` of a cleaned feed (see operators.clean); counts what it does.

    The merge has each key's stored and new row at hand, so with ``count_changes`` it
    compares them as it writes; neither the feed nor the master is read again for the
    counts. Groups of dropped rows take part for the counts only.

    With ``beside`` the rows are stored beside a stored master while there is room, and
    neither is shuffled. Changes can't be counted then.
    """
    keys, values = list(keys), [c for c in columns if c not in keys]
    buckets = master_buckets(groups.sparkSession)
    batch = groups.select(*columns, feed_position().alias(POS), "_dropped", "_rows")
    if beside and not count_changes and initial_master is None and _room_beside(tx.parts(table)):
        seen = Observation(f"merge_{table}_{tx.run_id}")
        read = batch.observe(seen, F.sum("_rows").alias("rows_read"),
                             F.sum(F.when(F.col("_dropped"), F.col("_rows"))).alias("rows_dropped"),
                             F.count_if(~F.col("_dropped")).alias("rows_kept"))
        tx.write_beside(table, read.where(~F.col("_dropped")).select(*columns, POS), keys)
        return _merge_counts(seen)
    master, batch, partly = _to_merge(tx, table, batch, keys, initial_master, buckets)
    stored = master.select(*columns, POS, F.lit(False).alias("_dropped"), F.lit(0).cast("bigint").alias("_rows"))
    row = F.struct(POS, *values)
    dropped = F.col("_dropped")
    found = [F.max(row).alias("_new"), F.sum("_rows").alias("_rows"), F.count_if(F.col("_rows") > 0).alias("_kept")]
    metrics = [F.sum("_rows").alias("rows_read"), F.sum(F.when(dropped, F.col("_rows"))).alias("rows_dropped"),
               F.sum(F.when(~dropped, F.col("_kept"))).alias("rows_kept")]
    if count_changes:
        found.append(F.max(F.when(F.col("_rows") == 0, row)).alias("_old"))
        new, same = F.col("_old").isNull(), F.lit(True)
        for c in values:
            same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
        metrics += [F.count_if(~dropped & new).alias("added"), F.count_if(~dropped & ~new & ~same).alias("changed")]
    seen = Observation(f"merge_{table}_{tx.run_id}")
    merged = (cluster_by_bucket(stored.unionByName(batch), keys, buckets).groupBy(BUCKET, SLICE, "_dropped", *keys)
              .agg(*found).observe(seen, *metrics).where(~dropped))
    tx.write_buckets(table, merged.select(BUCKET, *keys, *[F.col(f"_new.{c}").alias(c) for c in (*values, POS)]),
                     BUCKET, buckets, keep_other_buckets=partly)
    return _merge_counts(seen)


def add_to_store(tx: Transaction, table: str, batch_rows: DataFrame, keys: Sequence[str]) -> None:
    """Merge a small batch into a stored master as ``merge_into_store`` does, mostly without rewriting the master.

    Each row is written once, again once per ``MOST_FOLDERS`` batches, their squares and so on,
    and when the master is merged.
    """
    stored = tx.parts(table)
    if not _room_beside(stored):
        merge_into_store(tx, table, batch_rows, keys)
        return
    for merges in sorted({b.merges for b in stored.beside}, reverse=True):
        full = tuple(b for b in stored.beside if b.merges == merges)
        if len(full) >= MOST_FOLDERS:
            earlier = batch_rows.sparkSession.read.parquet(*[b.path for b in full])
            tx.write_beside(table, keep_last(earlier.unionByName(batch_rows), list(keys)), keys, replaces=full)
            return
    tx.write_beside(table, batch_rows, keys)

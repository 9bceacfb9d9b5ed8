"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when their bytes are, after lower-casing A to Z. Every text
has a 64-bit key. The index has a directory over the first bits of the key:
a bucket that would hold more than ``capacity`` keys is split by one more bit,
which doubles the directory, until it fits or the directory has its greatest
depth. One task owns a bucket, which is a range of keys. Different texts can
have the same key (at 10^11 texts some hundred do), so a key leads to a chain
of entries, one per distinct text.

Copies are combined by their bytes before the shuffle, in a few parts each, so a
text that makes up a third of all rows reaches its bucket as a few rows. The task
that owns the bucket puts the parts of a text together and chains the different
texts of a key. Everything runs on built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import look_up, lower_ascii, stored

#: Keys in one bucket, and bits of the largest directory (65,536 buckets, under 2 MB).
BUCKET_CAPACITY = 100_000
MAX_DEPTH = 16
#: Parts in which the copies of a text come to its bucket.
PARTS = 8


def _prefix(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit key (at least one)."""
    return F.shiftrightunsigned(key, 64 - depth)


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY,
              max_depth: int = MAX_DEPTH) -> DataFrame:
    """Directory of the distinct ``key`` values: cell, local depth and bucket.

    A cell is a prefix of the directory's full depth. Its bucket is the
    shortest prefix that holds at most ``capacity`` keys.
    """
    n = keys.count()
    depth = min(max_depth, max(1, math.ceil(math.log2(max(n, 1) / capacity)) + 2))
    cells = keys.groupBy(_prefix(F.col("key"), depth).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"))
    levels = F.sequence(F.lit(0), F.lit(depth))
    above = cells.select("cell", "n", F.explode(levels).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(cell, {depth} - depth)"))
    sizes = above.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fits = above.join(sizes, ["depth", "bucket"]).where(
        (F.col("held") <= capacity) | (F.col("depth") == depth))
    return fits.groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("b")).select(
        "cell", F.lit(depth).alias("full_depth"), F.col("b.depth").alias("depth"),
        F.col("b.bucket").alias("bucket"))


def build_index(docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64,
                capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Index the texts of ``docs`` on shared files: bucket, key and chain of entries.

    An entry holds the SHA-256 of the text, the greatest ``doc_id`` that has
    it and the number of its rows.
    """
    body = lower_ascii(F.coalesce("text", F.lit("")))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    entries = stored(
        docs.select("doc_id", part, body.alias("body")).withColumn("key", key(F.col("body")))
        .groupBy("key", "body", "part")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-entries")
    cells = stored(directory(entries.select("key").distinct(), capacity, max_depth), "directory")
    head = cells.first()
    depth = head["full_depth"] if head else 1
    owned = entries.withColumn("cell", _prefix(F.col("key"), depth)).join(
        F.broadcast(cells.select("cell", "depth", "bucket")), "cell")
    parts = owned.repartition("depth", "bucket").groupBy("depth", "bucket", "key").agg(
        F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("parts"))

    def entry(sha: Column) -> Column:
        mine = F.filter("parts", lambda p: p["text_sha256"] == sha)
        return F.struct(sha.alias("text_sha256"), F.array_max(F.transform(mine, lambda p: p["keep_id"])).alias("keep_id"),
                        F.aggregate(mine, F.lit(0).cast("bigint"), lambda n, p: n + p["group_size"]).alias("group_size"))

    return stored(parts.select("depth", "bucket", "key", F.transform(
        F.array_distinct("parts.text_sha256"), entry).alias("chain")), "text-index")


def exact_duplicates(docs: DataFrame, key: Callable[[Column], Column] = F.xxhash64,
                     capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per row of ``docs``: which document stays of each group of equal texts.

    Returns ``doc_id``, ``keep_id`` (greatest id of the group), ``group_size``
    (rows, repeated ones included), ``kept`` and ``text_sha256`` of the
    lower-cased text. A null text counts as empty. A null id loses to every
    other id. Repeated rows of the kept id are all marked as kept. Columns of
    ``docs`` other than ``doc_id`` and ``text`` are not read.
    """
    body = lower_ascii(F.coalesce("text", F.lit("")))
    records = stored(docs.select("doc_id", body.alias("body")).select(
        "doc_id", key(F.col("body")).alias("key"), F.sha2("body", 256).alias("sha")), "text-keys")
    index = build_index(docs, key, capacity, max_depth).select("key", "chain")
    found = look_up(records, index, "key", "doc_id", records.count())
    entry = F.filter("chain", lambda e: e["text_sha256"] == F.col("sha"))[0]
    return found.select("doc_id", entry.alias("e")).select(
        "doc_id", "e.keep_id", "e.group_size",
        F.col("doc_id").eqNullSafe(F.col("e.keep_id")).alias("kept"), "e.text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns.

    Of repeated rows with the same id and text, one stays.
    """
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    once = stored(kept.groupBy("_id", "_sha").agg(F.count(F.lit(1)).alias("_rows")), "kept-texts")
    sha = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    rows = docs.withColumn("_key", sha)
    out = rows.join(once, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_sha")),
                    "left_semi")
    if not once.where("_rows > 1").isEmpty():
        out = out.dropDuplicates(["doc_id", "_key"])
    return out.drop("_key")

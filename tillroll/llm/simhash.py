"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits. Bit i is 1 when more than half of the hashes of the
text's word shingles have it. Two texts are linked when their fingerprints
differ in at most ``radius`` bits, and everything linked is one component.

Distances between unrelated fingerprints crowd around 32, so a tree over
whole fingerprints prunes little. Two fingerprints within 3 bits are within 1
bit in at least one half, though, so there is one tree per half and its
queries have radius 1. A node of a tree has a vantage point and the median
distance to it; by the triangle inequality a query enters both branches only
when its own distance is within the radius of the median.

A tree built from a bounded sample deals all fingerprints into shards: each
lives in one and is a guest in those its radius overlaps. A task compares the
residents of a shard with residents and guests, pruning with vantage points of
its own, and returns links that span what it found connected, not all pairs.
Copies of a fingerprint are one entry throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import look_up, stored
from tillroll.llm.components import connected_components

#: Words in a shingle, differing bits of a link, and the seed of the hash.
SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42

#: Fingerprints per shard aimed at, least and greatest depth of the tree that deals them out.
SHARD_SIZE = 4096
MIN_DEPTH, MAX_DEPTH = 6, 14
#: Sampled fingerprints per shard that set the vantage points and medians.
SAMPLE_PER_SHARD = 16
#: A comparison of more pairs than this is split by a vantage point first.
BLOCK_PAIRS = 1 << 22

HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 without any word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    width = min(words, len(found))
    starts = [0, *(ends + 1).tolist()]
    total = np.zeros(64, np.int64)
    n = len(found) - width + 1
    stops = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], ">u8")
        total += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a bigint) of every row."""

    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def distance(points: np.ndarray, to: np.uint64, half: np.uint64) -> np.ndarray:
    """Differing bits within ``half``."""
    return np.bitwise_count((points ^ to) & half)


def vantage(points: np.ndarray, half: np.uint64) -> tuple[np.uint64, int]:
    """A vantage point and the median distance to it; of a few candidates the widest spread."""
    if not len(points):
        return np.uint64(0), 16
    best = max((points[i] for i in range(0, len(points), max(1, len(points) // 5))),
               key=lambda p: float(distance(points, p, half).std()))
    return best, int(np.median(distance(points, best, half)))


def plant(sample: np.ndarray, half: np.uint64, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and medians of a tree of ``depth`` levels, children of i at 2i+1 and 2i+2."""
    points = np.zeros(2 ** depth - 1, np.uint64)
    medians = np.zeros(2 ** depth - 1, np.int16)
    held = {0: sample}
    for node in range(2 ** depth - 1):
        mine = held.pop(node)
        points[node], medians[node] = vantage(mine, half)
        inner = distance(mine, points[node], half) <= medians[node]
        if 2 * node + 2 < 2 ** depth - 1:
            held[2 * node + 1], held[2 * node + 2] = mine[inner], mine[~inner]
    return points, medians


def route(values: np.ndarray, tree: tuple[np.ndarray, np.ndarray], half: np.uint64,
          depth: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every shard a value belongs to or may have neighbours in: row, shard, and whether it lives there."""
    points, medians = tree
    row = np.arange(len(values))
    node = np.zeros(len(values), np.int64)
    home = np.ones(len(values), bool)
    for _ in range(depth):
        gap = distance(values[row], points[node], half).astype(np.int16) - medians[node]
        into, out = gap <= radius, gap > -radius
        row, home, node = (np.concatenate([row[into], row[out]]),
                           np.concatenate([(home & (gap <= 0))[into], (home & (gap > 0))[out]]),
                           np.concatenate([2 * node[into] + 1, 2 * node[out] + 2]))
    return row, node - (2 ** depth - 1), home


class Union:
    """Groups of connected positions, merged by whole arrays of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                up = self.root[self.root]
                if (up == self.root).all():
                    break
                self.root = up


def connect(values: np.ndarray, homes: np.ndarray, guests: np.ndarray, union: Union,
            half: np.uint64, radius: int) -> None:
    """Merge each of ``homes`` with the ``guests`` within ``radius`` bits (positions in ``values``)."""
    near = radius // 2
    if len(homes) * len(guests) > BLOCK_PAIRS and len(homes) > 64:
        point, median = vantage(values[homes[:4096]], half)
        gap_h = distance(values[homes], point, half).astype(np.int16) - median
        gap_g = distance(values[guests], point, half).astype(np.int16) - median
        inner = gap_h <= 0
        if inner.any() and not inner.all():
            connect(values, homes[inner], guests[gap_g <= near], union, half, radius)
            connect(values, homes[~inner], guests[gap_g > -near], union, half, radius)
            return
    step = max(1, BLOCK_PAIRS // max(1, len(guests)))
    for at in range(0, len(homes), step):
        block = homes[at:at + step]
        h, g = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[guests]) <= radius)
        union.add(block[h], guests[g])


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``u``, ``v`` that connect all distinct fingerprints (``bits``) within ``radius`` bits."""
    n = distinct.count()
    depth = min(MAX_DEPTH, max(MIN_DEPTH, math.ceil(math.log2(max(n, 1) / SHARD_SIZE))))
    wanted = SAMPLE_PER_SHARD * 2 ** depth
    share = min(1.0, wanted / max(n, 1))
    picked = distinct.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.array([r[0] for r in picked.limit(2 * wanted).collect()], np.int64).view(np.uint64)
    sample.sort()
    trees = [plant(sample, half, depth) for half in HALVES]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["bits"].to_numpy().view(np.uint64)
            for side, (half, tree) in enumerate(zip(HALVES, trees)):
                row, shard, home = route(values, tree, half, depth, radius // 2)
                yield pd.DataFrame({"shard": (shard * 2 + side).astype("int32"),
                                    "bits": frame["bits"].to_numpy()[row], "home": home})

    def link(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(frame["bits"].to_numpy()).view(np.uint64)
        union = Union(len(values))
        connect(values, np.flatnonzero(frame["home"].to_numpy()), np.arange(len(values)), union,
                HALVES[key[0] % 2], radius)
        tied = np.flatnonzero(union.root != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"u": signed[tied], "v": signed[union.root[tied]]})

    dealt = distinct.select("bits").mapInPandas(deal, "shard int, bits bigint, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    The fingerprint is written as 16 lower-case hex digits. The component is
    named by its least ``doc_id``. Null, empty and blank texts have
    fingerprint zero and are linked like any other; null ids name a component
    only when it has no other. Repeated rows return repeated rows.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    groups = stored(connected_components(fingerprint_links(distinct, radius)), "fingerprint-groups")
    rooted = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    table = stored(rooted.join(names, "root").select("bits", "component_id"), "components")
    hex_ = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return look_up(marked, table, "bits", "doc_id", marked.count()).select(
        "doc_id", hex_.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id names their component, with all their columns."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")

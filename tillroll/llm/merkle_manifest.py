"""A Merkle tree over all documents, and the check of each document against it.

A document is a leaf: the SHA-256 of its fields. The documents of a source form
a tree of their own, in order of ``doc_id``; the roots of the sources, in order
of source, form the tree above. Every 16 consecutive nodes become one.

The work is done by superblock, 4,096 consecutive nodes that reduce to one in
three levels. Going up, each superblock is reduced in a task, until one node is
left. Coming down, the nodes of a superblock are cogrouped with the siblings that
it has outside, which completes the way from each node to the root: its proof is
joined and its present digest is folded up to a root in the same task. A source
with a third of all documents is thousands of superblocks, and what crosses
between them is one digest up and one list of siblings down.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.operators.ranking import with_global_position

FANOUT = 16
#: Levels that are reduced within one superblock, and the nodes it holds.
LEVELS = 3
BLOCK = FANOUT**LEVELS

NODE = "tree int, at bigint, size bigint, digest string"
#: Siblings to the left and right of a node at each step up to the root, lowest first.
WAY = "left array<string>, right array<string>, subroot string, root string"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of some fields: each as its byte count, a colon and its text; null as a dash."""
    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock and all levels above them, for a tree of ``size`` such nodes."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def ways_of(levels: list[list[str]]) -> list[tuple[list[str], list[str]]]:
    """Left and right siblings of each node of a superblock, from its own level up."""
    beside = []
    for level in levels[:-1]:
        runs = [i - i % FANOUT for i in range(len(level))]
        beside.append([("".join(level[run:i]), "".join(level[i + 1:run + FANOUT]))
                       for i, run in enumerate(runs)])
    return [tuple(map(list, zip(*steps))) if (steps := [
        side[i // FANOUT**up] for up, side in enumerate(beside)]) else ([], [])
        for i in range(len(levels[0]))]


def _block(at: str = "at") -> Column:
    return F.floor(F.col(at) / BLOCK).alias("block")


def _up(nodes: DataFrame) -> DataFrame:
    """Each superblock as one node."""
    def reduced(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame, size = frame.sort_values("at"), int(frame["size"].iat[0])
        top = levels_of(frame["digest"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // BLOCK)],
                             "digest": [top]})

    return stored(nodes.groupBy("tree", _block()).applyInPandas(reduced, NODE), "merkle-blocks")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, their superblocks, the superblocks of these and so on, up to one node per tree."""
    tiers = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        tiers.append(_up(tiers[-1]))
        most = -(-most // BLOCK)
    return tiers


def _down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The way from each node to the root, given the ways of the superblocks."""
    def joined(key: tuple, frame: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        frame, way = frame.sort_values("at"), outer.iloc[0]
        ways = ways_of(levels_of(frame["digest"].tolist(), int(frame["size"].iat[0])))
        return pd.DataFrame({"tree": frame["tree"], "at": frame["at"],
                             "left": [[*left, *way["left"]] for left, _ in ways],
                             "right": [[*right, *way["right"]] for _, right in ways],
                             "subroot": way["subroot"], "root": way["root"]})

    return nodes.groupBy("tree", _block()).cogroup(
        above.withColumnRenamed("at", "block").groupBy("tree", "block")
    ).applyInPandas(joined, f"tree int, at bigint, {WAY}")


def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with the number of their tree and their place in it; and number and size of the trees.

    Leaves are dealt out in ranges of their order, so a large source is many
    ranges. A leaf's place is its place in the range plus the source's leaves
    in earlier ranges.
    """
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest")]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "row", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("row", 33)
    ranges = rows.groupBy("source", part.alias("part")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = stored(with_global_position(
        ranges.groupBy("source").agg(F.sum("n").alias("size")),
        [F.col("source").asc_nulls_first()], "tree"), "merkle-trees")
    of_source = Window.partitionBy("source").orderBy("part")
    ranges = ranges.withColumn("before", F.sum("n").over(of_source) - F.col("n")).alias("r").join(
        trees.alias("t"), F.expr("r.source <=> t.source")).selectExpr(
        "r.source as of_source", "part as of_part", "first", "before", "tree", "size")
    placed = rows.join(ranges, F.col("source").eqNullSafe(F.col("of_source"))
                       & (part == F.col("of_part")))
    return placed.select("doc_id", "digest", "found", "tree", "size",
                         (F.col("before") + F.col("row") - F.col("first")).alias("at")), trees


def audit_documents(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and check what each document is now against it.

    ``leaves`` has ``doc_id``, ``source``, ``digest`` (the leaf as recorded) and
    ``found`` (the digest of the document as it is now). Returns per row
    ``doc_id``, ``leaf``, ``subroot`` (the root of its source), ``root``,
    ``proof_sha256`` (of all siblings on the way up), ``folded_root`` (the root
    that the present digest leads to) and ``verified``, whether that is the root.

    Null ids and null sources come first; rows that share an id go by digest, and
    each is a leaf. A table without rows gives none. Other columns are not read.
    """
    placed, trees = _placed(leaves.select("doc_id", "source", "digest", "found"))
    inner = _tiers(placed.select("tree", "at", "size", "digest"))
    n_trees = trees.count()
    # the trees' roots are the nodes of one more tree, numbered 0
    tops = inner[-1].select(F.lit(0).alias("tree"), (F.col("tree") - 1).cast("bigint").alias("at"),
                            F.lit(n_trees).cast("bigint").alias("size"), "digest")
    outer = _tiers(tops)
    none = F.array().cast("array<string>")
    ways = outer[-1].select("tree", "at", none.alias("left"), none.alias("right"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(outer[:-1]):
        ways = _down(tier, ways)
    ways = ways.drop("subroot").join(tops.select("at", F.col("digest").alias("subroot")), "at").select(
        (F.col("at") + 1).cast("int").alias("tree"), F.lit(0).cast("bigint").alias("at"),
        "left", "right", "subroot", "root")
    for tier in reversed(inner[1:-1]):
        ways = _down(tier, ways)

    def finished(key: tuple, frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, way = frame.sort_values("at"), above.iloc[0]
        levels = levels_of(frame["digest"].tolist(), int(frame["size"].iat[0]))
        outside = list(zip(way["left"], way["right"]))
        beyond = "".join(left + right for left, right in outside)
        proofs, folded = [], []
        for now, (lefts, rights) in zip(frame["found"], ways_of(levels)):
            steps = list(zip(lefts, rights))
            proofs.append(digest("".join(left + right for left, right in steps) + beyond))
            for left, right in [*steps, *outside]:
                now = digest(left + now + right)
            folded.append(now)
        return pd.DataFrame({"row_id": frame["row_id"], "leaf": frame["digest"], "subroot": way["subroot"],
                             "root": way["root"], "proof_sha256": proofs, "folded_root": folded})

    # ids travel as text, because pandas would turn a column with nulls into floats
    out = placed.withColumn("row_id", F.col("doc_id").cast("string")).drop("doc_id").groupBy(
        "tree", _block()).cogroup(ways.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInPandas(
        finished, "row_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return out.select(F.col("row_id").cast(leaves.schema["doc_id"].dataType).alias("doc_id"), "leaf",
                      "subroot", "root", "proof_sha256", "folded_root",
                      (F.col("folded_root") == F.col("root")).alias("verified"))


def document_manifest(docs: DataFrame, text_now: str = "text") -> DataFrame:
    """The tree over the fields of ``docs``, checked against the texts in column ``text_now``.

    See ``audit_documents`` for the result.
    """
    head = ("doc_id", "source", "lang", "n_chars")
    return audit_documents(docs.select("doc_id", "source", leaf_digest(*head, "text").alias("digest"),
                                       leaf_digest(*head, text_now).alias("found")))

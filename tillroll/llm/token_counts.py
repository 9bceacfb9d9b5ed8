"""Token counts that follow edits without encoding whole documents again.

A byte-pair encoder works on one pre-token at a time (a word, a number, a run
of signs), so a document's count is a sum over its pre-tokens. The count is
kept as a tree: leaves are segments of consecutive pre-tokens with their
length, hash and count, and every inner node is the sum of two below. Trees are
stored as a table, so an edit can follow days after the first count.

After an edit, leaves are matched from both ends by length and hash. Only the
text between, with one more leaf on each side as context (an edit can change
where the next pre-token starts), is encoded again. It goes into as many leaves
as before where it fits, so that only the sums above them are taken anew.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pre-tokens in a leaf.
LEAF = 64
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PRE_TOKEN)

TREE = "struct<chars:array<int>,hashes:array<bigint>,sums:array<array<int>>>"


class Tree(NamedTuple):
    """Characters and hash of each leaf, and token sums by level: leaves first, the root last."""

    chars: list[int]
    hashes: list[int]
    sums: list[list[int]]

    @property
    def tokens(self) -> int:
        return sum(self.sums[-1])


class Counter:
    """Counts tokens of pre-tokens by a vocabulary of ranks, remembering those seen."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=table,
                                          special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            n = len(self.encoding.encode_ordinary(piece))
            if len(self.known) > 500_000:
                self.known.clear()
            if len(piece) < 64:
                self.known[piece] = n
        return n

    def tree(self, text: str) -> Tree:
        """The tree of a text that has none yet."""
        chars, hashes, tokens = self.pack(_SPLIT.findall(text))
        return Tree(chars, hashes, tree_sums(tokens, [], 0, len(tokens)))

    def pack(self, pieces: list[str], leaves: int = 0) -> tuple[list[int], list[int], list[int]]:
        """Characters, hashes and tokens of leaves of consecutive pre-tokens; as many as ``leaves`` if they fit."""
        if not leaves <= len(pieces) <= 2 * LEAF * leaves:
            leaves = -(-len(pieces) // LEAF)
        cuts = [len(pieces) * i // leaves for i in range(leaves + 1)] if leaves else []
        parts = [pieces[a:b] for a, b in zip(cuts, cuts[1:])]
        return ([sum(map(len, p)) for p in parts], [_hash("".join(p)) for p in parts],
                [sum(map(self.count, p)) for p in parts])


@lru_cache(maxsize=1)
def counter(ranks: bytes) -> Counter:
    return Counter(ranks)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def tree_sums(tokens: list[int], old: list[list[int]], start: int, end: int) -> list[list[int]]:
    """Sums by level over the leaves' ``tokens``, of which those from ``start`` to ``end`` are new.

    Other sums are taken from ``old``, the levels before. If the number of
    leaves has changed, all leaves from ``start`` on have moved and count as new.
    """
    if not old or len(old[0]) != len(tokens):
        end = len(tokens)
    levels = [tokens]
    while len(levels[-1]) > 1:
        low, start, end = levels[-1], start // 2, (end + 1) // 2
        before = old[len(levels)] if len(levels) < len(old) else []
        start = min(start, len(before))
        levels.append(before[:start] + [sum(low[2 * i:2 * i + 2]) for i in range(start, end)]
                      + before[end:(len(low) + 1) // 2])
    return levels


def recount(old: Tree, text: str, count: Counter) -> tuple[Tree, int]:
    """The tree of the edited ``text`` and how many characters were encoded again."""
    chars, hashes, sums = old
    head, at = 0, 0
    while head < len(chars) and at + chars[head] <= len(text) \
            and _hash(text[at:at + chars[head]]) == hashes[head]:
        at += chars[head]
        head += 1
    if head == len(chars) and at == len(text):
        return old, 0
    if head:
        head -= 1
        at -= chars[head]
    tail, end = len(chars), len(text)
    while tail > head and end - chars[tail - 1] >= at \
            and _hash(text[end - chars[tail - 1]:end]) == hashes[tail - 1]:
        tail -= 1
        end -= chars[tail]
    # read on from the edit until a pre-token ends where an unchanged leaf starts
    pieces, here = [], at
    for m in _SPLIT.finditer(text, at):
        while end < here:
            end += chars[tail]
            tail += 1
        if here == end:
            break
        pieces.append(m.group())
        here = m.end()
    else:
        tail = len(chars)
    new_chars, new_hashes, tokens = count.pack(pieces, tail - head)
    levels = tree_sums(sums[0][:head] + tokens + sums[0][tail:], sums, head, head + len(tokens))
    return Tree(chars[:head] + new_chars + chars[tail:], hashes[:head] + new_hashes + hashes[tail:], levels), here - at


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A vocabulary file of ranks; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _tokens(tree: str) -> Column:
    """The sum at a tree's root; a tree without leaves has none."""
    return F.coalesce(F.get(F.element_at(F.col(tree)["sums"], -1), F.lit(0)), F.lit(0)).cast("bigint")


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``tree`` and ``text_hash`` of every row of ``docs``.

    Null and empty texts have no tokens and a tree without leaves. Store the
    result to follow later edits with ``count_after_edit``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(TREE)
    def tree(texts: pd.Series) -> pd.DataFrame:
        count = counter(shared.value)
        return pd.DataFrame([count.tree(t or "") for t in texts], columns=Tree._fields)

    return docs.select("doc_id", tree("text").alias("tree"), F.xxhash64("text").alias("text_hash")).select(
        "doc_id", _tokens("tree").alias("n_tokens"), "tree", "text_hash")


def count_after_edit(trees: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """Follow ``edits`` in stored ``trees``, as ``count_tokens`` returns them.

    ``edits`` has ``doc_id``, ``text`` (as it was counted) and ``edited`` (as it is now,
    null for emptied). Only rows whose two texts differ are looked up. Returns one row per tree:
    ``doc_id``, ``n_tokens`` (before), ``n_tokens_after``, ``encoded_chars``
    (characters encoded again) and the new ``tree`` with its ``text_hash``. Trees without an
    edit stay as they are. Of several edits of the same id and text, one is followed.
    """
    shared = trees.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(f"struct<tree:{TREE},encoded:int>")
    def follow(chars: pd.Series, hashes: pd.Series, sums: pd.Series, texts: pd.Series) -> pd.DataFrame:
        count, out = counter(shared.value), []
        for text, c, h, s in zip(texts, chars, hashes, sums):
            if text is None:
                out.append((None, None))
                continue
            tree, encoded = recount(Tree(c.tolist(), h.tolist(), [level.tolist() for level in s]), text, count)
            out.append((tree._asdict(), encoded))
        return pd.DataFrame(out, columns=["tree", "encoded"])

    changed = edits.where(~F.col("text").eqNullSafe(F.col("edited"))).select(
        F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"),
        F.coalesce("edited", F.lit("")).alias("edited"), F.xxhash64("edited").alias("new_hash"))
    one = changed.groupBy("_id", "_hash").agg(F.max_by(F.struct("edited", "new_hash"), "edited").alias("new"))
    # documents without an edit send nulls to Python, not their trees
    old = [F.when(F.col("new").isNotNull(), F.col("tree")[part]) for part in Tree._fields]
    followed = trees.join(one, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return followed.withColumn("now", follow(*old, F.col("new.edited"))).select(
        "doc_id", "n_tokens", F.coalesce("now.tree", "tree").alias("tree"),
        F.coalesce("now.encoded", F.lit(0)).cast("bigint").alias("encoded_chars"),
        F.when(F.col("new").isNotNull(), F.col("new.new_hash")).otherwise(F.col("text_hash")).alias("text_hash")).select(
        "doc_id", "n_tokens", _tokens("tree").alias("n_tokens_after"), "encoded_chars", "tree", "text_hash")

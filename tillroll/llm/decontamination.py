"""Benchmark passages in documents, also when slightly edited.

Texts are compared as lower-case letters and digits with single spaces. A
passage counts as found when a stretch of the document is within the allowed
number of edits of the whole item.

1. Long items are cut into pieces of 200 to 300 characters. When the whole item
   is within the allowed edits, so is at least one of its pieces, and each piece
   stands for the whole item.
2. Every place of a document opens windows as long as the pieces, so that copies
   in unspaced text are found too. A window within k edits of a piece shares all
   but ``8 * k`` of its 8-character grams, so windows with fewer grams from pieces
   of that length are dropped; none is lost.
3. The rest are embedded by CGK random walks: a walk reads a character at each
   step and moves on or stays by a random bit for that step and character. Two
   texts that differ by an edit soon walk in step again, so few edits mean few
   differing steps.
4. A few steps, drawn at random, form a key; windows and pieces with an equal
   key are candidates. Walks and keys are repeated until edited copies of the
   pieces are found at the target rate.
5. Candidates that share enough grams with their own piece are checked by their
   exact edit distance, first of the piece and then of the whole item.

Items are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.textgrams import blocks, bucket

#: Edits per character of an item, and the share of such copies that must be found.
EDIT_RATE = 0.05
TARGET_RECALL = 0.95
GRAM = 8
GRAM_BITS = 22
#: Characters in a piece of a long item, at least.
PIECE = 200
#: Steps that form a key, and repetitions at least.
KEY_STEPS = 5
LEAST_WALKS = 4
#: Edited copies that recall is measured on, and how far it must exceed the target there.
TRIED_COPIES = 300
MARGIN = 0.015
#: Places whose windows are ruled out together where the text has too few known grams.
STRIDE = 16
STARTS_AT_ONCE = 4096
#: Ratio of one window length to the next, and items compared at once.
LENGTH_RATIO = 1.25
ITEMS_PER_BLOCK = 20_000

SEPARATORS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case letters and digits, anything between them as one space."""
    return SEPARATORS.sub(" ", (text or "").lower()).strip()


def allowed_edits(length: int) -> int:
    """Edits allowed in an item of ``length`` characters; short ones get fewer."""
    return max(0, min(int(EDIT_RATE * length), (length - GRAM) // GRAM))


def find_in(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a stretch of ``text``, and where the first such ends.

    Bit-parallel dynamic programming: one column of the edit table is two
    integers with a bit per pattern character.
    """
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score = full, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up, less = (minus | ~(across | plus)) & full, plus & across
        score += bool(up & last) - bool(less & last)
        up, less = (up << 1) & full, (less << 1) & full
        plus, minus = (less | ~(down | up)) & full, up & down
        if score < best:
            best, end = score, at
    return best, end


@dataclass
class Walk:
    """A random walk for windows of one length: when to move on, and which steps form the key."""

    moves: np.ndarray
    steps: frozenset[int]

    @classmethod
    def draw(cls, length: int, seed: int) -> Walk:
        random = np.random.default_rng([length, seed])
        # the first steps: a walk strays further from its twin with every edit it has passed
        steps = frozenset(random.choice(length, KEY_STEPS, replace=False).tolist())
        return cls(random.integers(0, 2, (max(steps) + 1, 256)).astype(np.int64), steps)

    def keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Key of the window at each of ``starts`` in ``codes``, which must reach beyond them."""
        at = starts.astype(np.int64)
        key = np.full(len(at), len(self.moves), np.uint64)
        for step, moves in enumerate(self.moves):
            seen = codes[np.minimum(at, len(codes) - 1)]
            if step in self.steps:
                key = (key ^ seen) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)
            at += moves[seen & np.uint64(255)]
        return key


def pieces(item: str) -> list[tuple[int, str]]:
    """Offset and text of the pieces of an item, cut before words where there are any."""
    n = max(1, len(item) // PIECE)
    cuts = [i * len(item) // n for i in range(n)]
    cuts = [item.rfind(" ", cut - PIECE // 4, cut) + 1 or cut if cut else 0 for cut in cuts]
    return [(a, item[a:b]) for a, b in zip(cuts, [*cuts[1:], len(item)])]


def _codes(text: str, extra: int) -> np.ndarray:
    held = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    return np.concatenate([held, np.full(extra, 32, np.uint64)])


def _edited(text: str, edits: int, random: np.random.Generator) -> str:
    chars = list(text)
    for _ in range(edits):
        i = int(random.integers(1, len(chars)))
        letter = text[int(random.integers(0, len(text)))]
        kind = random.integers(0, 3)
        chars[i:i + (kind != 1)] = [letter] if kind else []
    return "".join(chars)


@dataclass
class Group:
    """Pieces of about one length, with their walks and keys."""

    length: int
    members: list[int]
    walks: list[Walk] = field(default_factory=list)
    keys: list[np.ndarray] = field(default_factory=list)
    owners: list[np.ndarray] = field(default_factory=list)
    most_edits: int = 0
    grams_needed: int = 0

    def measure(self, texts: list[str]) -> None:
        """Set the most edits of any member, and the different grams that a window on a copy of any member keeps."""
        members = [texts[i] for i in self.members]
        self.most_edits = max(allowed_edits(len(text)) for text in members)
        self.grams_needed = min(
            len({text[i:i + GRAM] for i in range(min(self.length, len(text) - GRAM + 1))})
            - GRAM * allowed_edits(len(text)) for text in members)

    def varied(self, starts: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Those of ``starts`` whose windows hold enough different ``grams``; 0 stands for an unknown one.

        Repetitive text can be full of one known gram.
        """
        kept = [starts[:0]]
        for part in np.array_split(starts, len(starts) // STARTS_AT_ONCE + 1):
            places = part[:, None] + np.arange(self.length + self.most_edits)
            held = np.sort(grams[np.minimum(places, len(grams) - 1)], axis=1)
            different = (np.diff(held, axis=1) != 0).sum(axis=1) + (held[:, 0] != 0)
            kept.append(part[different >= self.grams_needed])
        return np.concatenate(kept)

    def index(self, texts: list[str]) -> None:
        """Add walks until edited copies of the members, several of each if they are few, are found at the target rate."""
        random = np.random.default_rng(self.length)
        # members are in order of length, so these are of all lengths
        tried = np.linspace(0, len(self.members) - 1, TRIED_COPIES).astype(int)
        lines = [_codes(texts[i], 2 * self.length) for i in self.members]
        # a copy in a document has other text behind it
        after = " " + "x" * 2 * self.length
        copies = [_codes(_edited(text, allowed_edits(len(text)), random) + after, 0)
                  for text in (texts[self.members[i]] for i in tried)]

        def keys(walk: Walk, texts: list[np.ndarray]) -> np.ndarray:
            starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
            return walk.keys(np.concatenate(texts), starts)

        found = np.zeros(len(tried), bool)
        while len(self.walks) < LEAST_WALKS or found.mean() < TARGET_RECALL + MARGIN:
            walk = Walk.draw(self.length, len(self.walks))
            mine = keys(walk, lines)
            found |= mine[tried] == keys(walk, copies)
            order = np.argsort(mine, kind="stable")
            self.walks.append(walk)
            self.keys.append(mine[order])
            self.owners.append(np.array(self.members)[order])

    def candidates(self, codes: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of a start and a piece whose keys agree in some walk; those that agree in most come first."""
        votes: Counter[tuple[int, int]] = Counter()
        for walk, keys, owners in zip(self.walks, self.keys, self.owners):
            mine = walk.keys(codes, starts)
            low, high = np.searchsorted(keys, mine), np.searchsorted(keys, mine, "right")
            for i in np.flatnonzero(high > low):
                votes.update((int(starts[i]), int(o)) for o in owners[low[i]:high[i]])
        return sorted(votes, key=lambda pair: (-votes[pair], pair))


class Finder:
    """Finds a block of items in texts."""

    def __init__(self, ids: list[int], texts: list[str]):
        kept = [(i, p) for i, t in zip(ids, texts) if len(p := plain(t)) >= GRAM]
        self.ids, self.items = [i for i, _ in kept], [p for _, p in kept]
        self.groups: list[Group] = []
        # item and offset of each piece
        self.places = [(i, at) for i, item in enumerate(self.items) for at, _ in pieces(item)]
        self.parts = parts = [text for item in self.items for _, text in pieces(item)]
        for i in sorted(range(len(parts)), key=lambda i: len(parts[i])):
            if not self.groups or len(parts[i]) >= self.groups[-1].length * LENGTH_RATIO:
                self.groups.append(Group(len(parts[i]), []))
            self.groups[-1].members.append(i)
        # one bit per group: the last one stands for all groups beyond
        self.known = np.zeros(1 << GRAM_BITS, np.uint32)
        for number, group in enumerate(self.groups):
            group.measure(parts)
            group.index(parts)
            for block in blocks(parts[i] for i in group.members):
                hashes, whole = block.stretches(GRAM)
                self.known[bucket(hashes[whole], GRAM_BITS)] |= np.uint32(1 << min(number, 31))

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """Row, item id, start and end in the plain text, and edits of every passage found."""
        out: dict[tuple[int, int], list[tuple[int, int, int, int, int]]] = {}
        texts = [plain(t) for t in texts]
        checked: set[tuple[int, int, int]] = set()
        for group, held in zip(self.groups, self._windows(texts)):
            if not held:
                continue
            rows = np.concatenate([np.full(len(starts), row) for row, _, starts in held])
            shift = np.cumsum([0, *(len(codes) for _, codes, _ in held[:-1])])
            origin = np.concatenate([np.full(len(h[2]), s) for h, s in zip(held, shift)])
            starts = np.concatenate([h[2] for h in held]) + origin
            whose = dict(zip(starts.tolist(), zip(rows.tolist(), origin.tolist())))
            codes = np.concatenate([codes for _, codes, _ in held]).astype(np.uint64)
            for at, piece in group.candidates(codes, starts):
                row, first = whose[at]
                item, offset = self.places[piece]
                place = (row, at - first - offset, item)
                if (place not in checked and not self._reported(*place, out)
                        and self._holds(texts[row], at - first, piece)):
                    checked.add(place)
                    self._check(*place, texts[row], out)
        return sorted(hit for hits in out.values() for hit in hits)

    def _windows(self, texts: list[str]) -> list[list[tuple[int, np.ndarray, np.ndarray]]]:
        """Per group: row, codes and window starts of the texts with enough of its grams in a window."""
        out: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in self.groups]
        for block in blocks(texts, size=1 << 20, whole=True):
            if len(block.codes) <= GRAM:
                continue
            hashes, inside = block.stretches(GRAM)
            short = bucket(hashes, GRAM_BITS).astype(np.uint32)
            seen = self.known[short] * inside
            for number, group in enumerate(self.groups):
                known = (seen >> min(number, 31)) & 1
                sums = np.concatenate([[0], np.cumsum(known)])

                def enough(opens: np.ndarray, span: int) -> np.ndarray:
                    stop = np.minimum(opens + span, len(seen))
                    return opens[sums[stop] - sums[opens] >= group.grams_needed]

                span = group.length + group.most_edits
                cells = enough(np.arange(0, len(seen), STRIDE), span + STRIDE)
                places = (cells[:, None] + np.arange(STRIDE)).ravel()
                starts = enough(places[places < len(seen)], span)
                if len(starts):
                    starts = group.varied(starts, np.where(known, short, 0))
                for row in np.unique(block.row[starts]):
                    first, last = np.searchsorted(block.row, [row, row + 1])
                    first += block.codes[first] == 32
                    mine = starts[(starts >= first) & (starts < last)]
                    out[number].append((int(row), block.codes[first:last].astype(np.uint32), mine - first))
        return out

    def _holds(self, text: str, at: int, piece: int) -> bool:
        """Whether a piece may stand near ``at``, which costs less to check than the whole item."""
        part = self.parts[piece]
        most = allowed_edits(len(part))
        near = text[max(0, at - most):at + len(part) + 2 * most]
        missing = 0
        for i in range(len(part) - GRAM + 1):
            missing += part[i:i + GRAM] not in near
            if missing > GRAM * most:
                return False
        return len(part) == len(self.items[self.places[piece][0]]) or find_in(part, near)[0] <= most

    def _reported(self, row: int, at: int, item: int, out: dict) -> bool:
        size = len(self.items[item])
        return any(start - size < at < end for _, _, start, end, _ in out.get((row, item), ()))

    def _check(self, row: int, at: int, item: int, text: str, out: dict) -> None:
        pattern = self.items[item]
        most = allowed_edits(len(pattern))
        low = max(0, at - most)
        edits, end = find_in(pattern, text[low:at + len(pattern) + 2 * most])
        if edits <= most:
            _, back = find_in(pattern[::-1], text[low:low + end][::-1])
            hit = (row, self.ids[item], low + end - back, low + end, edits)
            out.setdefault((row, item), []).append(hit)


def _original(text: str, start: int, end: int) -> tuple[int, int]:
    """Offsets in ``text`` of a stretch of its plain form."""
    at, first = 0, None
    for m in re.finditer(r"[^\W_]+", text):
        size = len(m.group().lower())
        if first is None and start < at + size:
            first = m.start() + max(0, start - at)
        if end <= at + size:
            return first, min(m.end(), m.start() + max(0, end - at))
        at += size + 1
    return first or 0, len(text)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage in a document.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (character offsets
    in the text) and ``edits``. Null texts hold nothing; null items, and those
    with under 8 letters and digits, are never found. Repeated documents are
    reported each. Of finds of one item that
    overlap or nearly do, one is reported.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    n_blocks = -(-items.count() // ITEMS_PER_BLOCK) or 1
    out = None
    for part in range(n_blocks):
        rows = sorted(tuple(r) for r in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == part).collect())
        finder = Finder([i for i, _ in rows], [t for _, t in rows])
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                ids, texts = frame["doc_id"].tolist(), frame["text"].tolist()
                yield pd.DataFrame(
                    [(ids[r], i, *_original(texts[r], a, b), e) for r, i, a, b, e in shared.value.find(texts)],
                    columns=["doc_id", "item_id", "start", "end", "edits"])

        id_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
        found = docs.select("doc_id", "text").mapInPandas(
            search, f"doc_id {id_type.simpleString()}, item_id {item_type.simpleString()}, "
                    "start int, end int, edits int")
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    found = find_passages(docs, benchmark).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")

"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, the last one the assistant's. Each turn is
kept, given another role or deleted, and empty turns may be inserted. Of equally
cheap repairs, the one whose edits come first in ASCII order is taken.

A dynamic program goes through the turns and holds, for each state that a repaired
conversation can be in, the best edits so far. They are linked nodes, so repairs
share their common beginnings. A rolling hash finds the node of a sequence that is
already there; its letter and parent are compared too, so equal sequences are one
node and others never are. Ties are settled where two sequences part, which the
nodes' ancestors at distances 1, 2, 4 and so on find in a few steps.

Where all repairs that can still win begin alike, that beginning is final: its turns
are given out and forgotten. So a task holds the undecided end of one conversation,
not the whole of it, besides a digest per turn to recognise repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs besides, unless it is deleted.
TRUNCATED_COST = 5

#: Which initials may follow in each state; a conversation may end before it starts or after an answer.
START, SYSTEM, USER, ANSWER = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ANSWER}, ANSWER: {"u": USER}}
ENDS = (START, ANSWER)
ROLES = {"u": "user", "a": "assistant"}
#: Any state can be turned into any other for this much at most: two insertions and a deletion.
MOST_BETWEEN_STATES = 12

WHITE = " \t\n\x0b\x0c\r"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
#: Undecided turns after which a common beginning is looked for, and rows given out at once.
SETTLE_AFTER = 200
ROWS_AT_ONCE = 1_000

RESULT = ("seq bigint, edit string, fault string, illegal boolean, missing_turns bigint, cost int, "
          "role string, text string, sha256 string")


class Node:
    """The last edit of a sequence."""

    __slots__ = ("ancestors", "depth", "hash", "letter")

    def __init__(self, parent: Node | None, letter: str, value: int):
        self.letter, self.hash = letter, value
        self.depth = parent.depth + 1 if parent else 0
        self.ancestors = [parent] if parent else []
        k = 0
        while parent and k < len(self.ancestors[k].ancestors):
            self.ancestors.append(self.ancestors[k].ancestors[k])
            k += 1

    def back(self, steps: int) -> Node:
        node, k = self, 0
        while steps:
            if steps & 1:
                node = node.ancestors[k]
            steps, k = steps >> 1, k + 1
        return node


class Edits:
    """Sequences of edits that share their beginnings."""

    def __init__(self):
        self.root = Node(None, "", 0)
        self.known: dict[int, list[Node]] = {}

    def then(self, node: Node, letter: str) -> Node:
        """The sequence ``node`` with one more edit."""
        value = (node.hash * HASH_BASE + ord(letter)) % HASH_PRIME
        same_hash = self.known.setdefault(value, [])
        for other in same_hash:
            if other.letter == letter and other.ancestors[0] is node:
                return other
        same_hash.append(Node(node, letter, value))
        return same_hash[-1]


def common(a: Node, b: Node) -> tuple[Node, str, str]:
    """The longest common beginning of two sequences, and the letter after it in each (or none)."""
    depth = min(a.depth, b.depth)
    x, y = a.back(a.depth - depth), b.back(b.depth - depth)
    if x is y:
        return x, *(n.back(n.depth - depth - 1).letter if n.depth > depth else "" for n in (a, b))
    for k in range(len(x.ancestors) - 1, -1, -1):
        if k < len(x.ancestors) and x.ancestors[k] is not y.ancestors[k]:
            x, y = x.ancestors[k], y.ancestors[k]
    return x.ancestors[0], x.letter, y.letter


def word(node: Node, after: Node) -> str:
    """The letters of a sequence behind one of its beginnings."""
    letters = []
    while node is not after:
        letters.append(node.letter)
        node = node.ancestors[0]
    return "".join(reversed(letters))


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self):
        self.edits = Edits()
        self.best: dict[int, tuple[int, Node]] = {START: (0, self.edits.root)}
        self.waiting: list[tuple] = []
        self.seen: set[bytes] = set()
        self.last_role = self.last_turn = None
        self.state, self.given, self.sha = START, 0, sha256()
        self.empty = True

    def _offer(self, best: dict, state: int, cost: int, node: Node, letter: str) -> bool:
        held = best.get(state)
        if held and cost > held[0]:
            return False
        longer = self.edits.then(node, letter)
        if held and cost == held[0]:
            _, mine, other = common(longer, held[1])
            if mine >= other:
                return False
        best[state] = cost, longer
        return True

    def _insertions(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(self.best.items()):
                for initial in ROLES:
                    if initial in NEXT[state]:
                        changed |= self._offer(self.best, NEXT[state][initial], cost + COST[INSERT], node, INSERT)

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take the next turn; gives the rows that it makes final."""
        body = text.strip(WHITE)
        key = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = ("blank" if not body else "duplicate" if key in self.seen
                 else "truncated" if body[-1] not in ".!?" else None)
        self.seen.add(key)
        illegal = self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au")
        missing = 0
        if turn is not None:
            missing = max(0, turn - self.last_turn - 1) if self.last_turn is not None else 0
            self.last_turn = turn
        self.last_role = role[:1]
        self.waiting.append((fault, illegal, missing, role, text))

        self._insertions()
        after: dict[int, tuple[int, Node]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, node) in self.best.items():
            self._offer(after, state, cost + COST[DELETE], node, DELETE)
            if fault not in ("blank", "duplicate"):
                for initial, to in NEXT[state].items():
                    if initial == role[:1]:
                        self._offer(after, to, cost + extra, node, KEEP)
                    elif initial in ROLES:
                        self._offer(after, to, cost + extra + COST[REROLE], node, REROLE)
        least = min(cost for cost, _ in after.values())
        self.best = {s: held for s, held in after.items() if held[0] <= least + MOST_BETWEEN_STATES}
        if len(self.waiting) % SETTLE_AFTER == 0:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Give out what all repairs that can still win have in common."""
        nodes = [node for _, node in self.best.values()]
        shared = nodes[0]
        for node in nodes[1:]:
            shared = common(shared, node)[0]
        yield from self._rows(word(shared, self.edits.root))
        rest = {state: (cost, word(node, shared)) for state, (cost, node) in self.best.items()}
        self.edits = Edits()
        for state, (cost, letters) in rest.items():
            node = self.edits.root
            for letter in letters:
                node = self.edits.then(node, letter)
            self.best[state] = cost, node

    def _rows(self, letters: str) -> Iterator[tuple]:
        used = 0
        for letter in letters:
            fault, illegal, missing, role, text = None, False, 0, None, ""
            if letter != INSERT:
                fault, illegal, missing, role, text = self.waiting[used]
                used += 1
            cost = COST[letter] + (TRUNCATED_COST if fault == "truncated" and letter != DELETE else 0)
            if letter == DELETE:
                role = text = None
            else:
                if letter != KEEP:
                    role = ROLES["a" if self.state == USER else "u"]
                self.state = NEXT[self.state][role[0]]
                line = f"{role}:{text}" if self.empty else f"\n{role}:{text}"
                self.sha.update(line.encode("utf-8", "surrogatepass"))
                self.empty = False
            yield self.given, letter, fault, illegal, missing, cost, role, text, self.sha.hexdigest()
            self.given += 1
        del self.waiting[:used]

    def finish(self) -> Iterator[tuple]:
        """Settle the end of the conversation."""
        self._insertions()
        (cost, node), *others = (self.best[state] for state in ENDS if state in self.best)
        for other_cost, other in others:
            _, mine, theirs = common(node, other)
            if (other_cost, theirs) < (cost, mine):
                cost, node = other_cost, other
        yield from self._rows(word(node, self.edits.root))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit that repairs the conversations of ``turns``, deletions included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in
    order of number, role and text, nulls first; a null role or text counts as empty.
    Returns ``conv_id``, ``seq`` (place of the edit), ``edit`` (K keep, R change
    role, D delete, I insert), ``fault`` of the turn as it was (blank, duplicate,
    truncated or null), ``illegal`` (its role can't follow the one before),
    ``missing_turns`` (numbers left out before it), ``cost``, the repaired ``role``
    and ``text`` (null if deleted) and ``sha256`` of the repaired conversation up to
    here, as lines ``role:text``. A table without rows gives none. Other columns are
    not read.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {RESULT}"
    arrow = to_arrow_schema(turns.sparkSession.createDataFrame([], schema).schema)
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            now, repair = None, None
            for batch in batches:
                for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                    if repair is None or conv != now:
                        if repair:
                            yield from ((now, *row) for row in repair.finish())
                        now, repair = conv, Repair()
                    yield from ((conv, *row) for row in repair.add(*turn))
            if repair:
                yield from ((now, *row) for row in repair.finish())

        rows = edits()
        while held := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*held), arrow)], schema=arrow)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and edits per conversation, and the digest of what it becomes.

    Returns ``conv_id``, ``gaps`` (turn numbers left out), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (turns with that fault), ``cost``, ``audit`` (the
    edits in order) and ``repaired_sha256``.
    """
    def turns_with(what: str) -> Column:
        return F.count(F.when(F.col("fault") == what, 1)).alias(what)

    return repair_conversations(turns).groupBy("conv_id").agg(
        F.sum("missing_turns").alias("gaps"), turns_with("blank"), turns_with("duplicate"),
        turns_with("truncated"), F.count(F.when(F.col("illegal"), 1)).alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "edit"))), lambda e: e["edit"]), "")
        .alias("audit"),
        F.max_by("sha256", "seq").alias("repaired_sha256"))

"""All conversations here are made up for the tests."""

import heapq
import random
from hashlib import sha256

import pytest

from tillroll.llm import conversation_repair
from tillroll.llm.conversation_repair import Repair, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, cost string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen
                   else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Least cost and first edits by a search through all of them."""
    fault = faults(turns)
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        for initial in NEXT[state]:
            if initial != "s":
                heapq.heappush(heap, (cost + 5, edits + "I", i, initial))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
        if fault[i] in (None, "truncated"):
            here = cost + 5 * (fault[i] == "truncated")
            for initial in NEXT[state]:
                if initial == turns[i][0][:1]:
                    heapq.heappush(heap, (here, edits + "K", i + 1, initial))
                if initial != "s":
                    heapq.heappush(heap, (here + 1, edits + "R", i + 1, initial))


def repaired(turns):
    repair = Repair()
    rows = [row for i, turn in enumerate(turns) for row in repair.add(i, *turn)]
    return rows + list(repair.finish())


@pytest.mark.parametrize("settle_after", [1, 4, 200])
def test_edits_are_the_cheapest_and_the_first_of_equals(monkeypatch, settle_after):
    monkeypatch.setattr(conversation_repair, "SETTLE_AFTER", settle_after)
    draw = random.Random(settle_after)
    for length in [*range(9)] * 60 + [700]:
        turns = [(draw.choice(["user", "assistant", "system", "tool", "", "user", "assistant"]),
                  draw.choice(["a", "b!", "c", "", " "]) + draw.choice(["", ".", "?", str(draw.random())]))
                 for _ in range(length)]
        rows = repaired(turns)
        assert (sum(r[5] for r in rows), "".join(r[1] for r in rows)) == cheapest(turns)


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(conversation_repair, "HASH_PRIME", 3)
    turns = [(role, f"{i}{end}") for i, (role, end) in enumerate(
        [("user", "."), ("user", ""), ("assistant", "!"), ("system", "."), ("assistant", "?")] * 4)]
    assert "".join(r[1] for r in repaired(turns)) == cheapest(turns)[1]


def test_a_long_conversation_is_given_out_as_it_goes():
    repair = Repair()
    for i in range(5000):
        list(repair.add(i, "user" if i % 2 == 0 else "assistant", f"turn {i}" + "." * (i % 9 > 0)))
    assert len(repair.waiting) < 2 * conversation_repair.SETTLE_AFTER


def test_report_over_odd_rows(spark):
    long = "word " * 50_000 + "."
    rows = [(1, 2, "assistant", "Yes."), (1, 0, "user", long), (1, None, None, None), (1, 2, "assistant", "Yes."),
            (1, 7, "user", "And"), (2, 5, "user", "Only this."), (None, 1, "user", "Hm."), (None, 2, "assistant", "So.")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in repair_report(turns).collect()}
    assert len(got) == 3
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (5, 1, 1, 1, 2)
    assert (one["audit"], one["cost"]) == ("DKKDD", 6)
    assert one["repaired_sha256"] == sha256(f"user:{long}\nassistant:Yes.".encode()).hexdigest()
    assert (got[2]["audit"], got[2]["repaired_sha256"]) == ("D", sha256(b"").hexdigest())
    assert got[None]["audit"] == "KK"
    texts = [r["text"] for r in repair_conversations(turns).where("conv_id = 1 and role is not null").orderBy("seq").collect()]
    assert texts == [long, "Yes."]


def test_a_table_without_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

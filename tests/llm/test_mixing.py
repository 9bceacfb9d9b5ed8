from collections import Counter

import pytest

from tests.llm.rows import ODD, documents
from tillroll.llm.mixing import apply_mix, mix_sources


def targets(sizes):
    """Water filling in plain Python: budget by weight, at most twice the size."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + (
        [None] if None in sizes else [])
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in full]
        left = total - sum(2 * sizes[n] for n in full)
        share = left / max(1, sum(weight[n] for n in open_))
        more = {n for n in open_ if 2 * sizes[n] <= weight[n] * share}
        if not more:
            return {n: 2 * sizes[n] if n in full else weight[n] * share for n in names}
        full |= more


def test_sources_meet_their_targets_and_reruns_agree(spark):
    rows = [(i, "word " * (1 + i * 7 % 90), f"s{i % 4}" if i % 9 else None) for i in range(1200)]
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs).collect()))
    source = {i: s for i, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
    for name, aim in targets(sizes).items():
        assert target[name] == pytest.approx(aim)
        assert taken[name] == pytest.approx(aim, rel=0.02)


def test_odd_and_empty_tables(spark):
    got = mix_sources(documents(spark, ODD)).collect()
    assert len(got) == len(ODD)
    assert {r["size"] for r in got if r["doc_id"] in (901, 902, 903)} == {0}
    assert mix_sources(documents(spark, [])).count() == 0
    assert apply_mix(documents(spark, [])).count() == 0
    assert apply_mix(documents(spark, ODD)).columns == documents(spark, []).columns

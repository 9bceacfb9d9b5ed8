import random
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from tillroll.llm.components import connected_components
from tillroll.llm.exact_dedup import build_index, directory, drop_exact_duplicates, exact_duplicates
from tillroll.llm.simhash import (HALVES, drop_near_duplicates, fingerprint, fingerprint_links,
                                  near_duplicates, plant, route)

TEXTS = [(1, "A b"), (5, "a B"), (3, "a  b"), (2, "É"), (4, "é"), (7, "a b")]


def expected(rows):
    lowered = [(i, "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) for i, t in rows]
    out = []
    for i, text in lowered:
        ids = [j for j, other in lowered if other == text]
        keep = max((j for j in ids if j is not None), default=None)
        out.append((i, keep, len(ids), i == keep, sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("key", [F.xxhash64, lambda c: F.shiftleft((F.length(c) % 3).cast("bigint"), 61)])
def test_equal_texts_share_a_group_even_when_keys_collide(spark, key):
    rows = TEXTS + ODD
    got = exact_duplicates(documents(spark, rows), key, capacity=2).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_buckets_put_the_copies_of_a_text_together(spark):
    docs = documents(spark, [(i, "one text") for i in range(100)] + [(100, "another")])
    index = build_index(docs, lambda c: F.lit(7).cast("bigint")).collect()
    assert len(index) == 1
    assert sorted((e["keep_id"], e["group_size"]) for e in index[0]["chain"]) == [(99, 100), (100, 1)]


def test_directory_splits_full_buckets_only(spark):
    keys = spark.range(64).select((F.shiftleft(F.lit(0), 1).cast("bigint")
                                   + F.shiftleft(F.col("id"), 52)).alias("key"))
    cells = directory(keys, capacity=8, max_depth=10).collect()
    assert all(c["bucket"] == c["cell"] >> (c["full_depth"] - c["depth"]) for c in cells)
    assert max(c["depth"] for c in cells) <= 10


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = documents(spark, TEXTS + ODD)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({e[4] for e in expected(TEXTS + ODD)})


def test_empty_table(spark):
    none = documents(spark, [])
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_against_its_definition():
    for _, text in TEXTS + ODD[:-1] + [(0, "one two three four one two three")]:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def brute_components(values):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if bin(a ^ b).count("1") <= 3:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    return {frozenset(v for v in values if group[v] == g) for g in set(group.values())}


def test_links_connect_what_brute_force_connects(spark):
    random.seed(5)
    values = [random.getrandbits(64) for _ in range(60)]
    for _ in range(140):  # chains of neighbours, up to three bits apart
        v = random.choice(values)
        for _ in range(random.randint(1, 5)):
            v ^= 1 << random.randrange(64)
        values.append(v)
    values = sorted(set(values))
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    table = spark.createDataFrame(signed, "bits bigint")
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(table)).collect()}
    groups = {}
    for v, (s,) in zip(values, signed):
        groups.setdefault(roots.get(s, s), set()).add(v)
    assert {frozenset(g) for g in groups.values()} == brute_components(values)


def test_every_value_lives_in_one_shard():
    values = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    tree = plant(values[:100], HALVES[0], 4)
    row, _, home = route(values, tree, HALVES[0], 4, 1)
    assert (np.bincount(row[home], minlength=500) == 1).all()


def test_near_copies_form_a_component_named_by_its_least_id(spark):
    random.seed(3)
    words = [f"w{random.randrange(5000)}" for _ in range(3000)]
    copy = [*words[:1500], "changed", *words[1501:]]
    rows = [(9, " ".join(words)), (4, " ".join(copy)), (6, "something else altogether"), *ODD]
    docs = documents(spark, rows)
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert near_duplicates(docs).count() == len(rows)
    assert got[9]["component_id"] == got[4]["component_id"] == 4
    assert got[901]["component_id"] == got[902]["component_id"] == 901
    assert got[902]["fingerprint"] == "0" * 16
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {4, 6} <= {r["doc_id"] for r in kept.collect()}


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    got = connected_components(chain).collect()
    assert len(got) == 41 and {r["root"] for r in got} == {0}

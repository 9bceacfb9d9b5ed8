from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from tillroll.llm.merkle_manifest import document_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                          for v in (doc_id, source, lang, n_chars, text)))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def way(tree, i):
    for level in tree[:-1]:
        run = i - i % 16
        yield "".join(level[run:i]), "".join(level[i + 1:run + 16])
        i //= 16


def expected(rows, now):
    """The whole table built in one piece; ``rows`` as (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
              for s in sources]
    trees = [levels([leaf(*r) for r in group]) for group in groups]
    top = levels([tree[-1][0] for tree in trees])
    out = []
    for k, (group, tree) in enumerate(zip(groups, trees)):
        for i, row in enumerate(group):
            steps = [*way(tree, i), *way(top, k)]
            folded = leaf(*row[:4], now(row[4]))
            for left, right in steps:
                folded = digest(left + folded + right)
            out.append((row[0], leaf(*row), tree[-1][0], top[-1][0], digest("".join(a + b for a, b in steps)),
                        folded, folded == top[-1][0]))
    return sorted(out, key=str)


def test_proofs_and_roots_equal_a_tree_built_in_one_piece(spark):
    rows = [(i, f"text {i}", "é" if i % 40 else None) for i in range(400)] + [
        (i, None if i % 7 else "Odd", f"s{i}") for i in range(400, 420)] + ODD
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    got = document_manifest(docs.withColumn("now", F.lower("text")), "now").collect()
    full = [(r[0], r[2] if len(r) > 2 else None, "en", None if r[1] is None else len(r[1]), r[1]) for r in rows]
    assert sorted(map(tuple, got), key=str) == expected(full, lambda t: t and t.lower())
    assert {g["verified"] for g in got} == {True, False}


def test_a_source_of_several_superblocks(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"),
                                    F.lit(None).cast("string").alias("lang"), F.lit(1).alias("n_chars"),
                                    F.col("id").cast("string").alias("text"))
    got = document_manifest(docs).collect()
    full = [(i, "one", None, 1, str(i)) for i in range(5000)]
    assert sorted(map(tuple, got), key=str) == expected(full, lambda t: t)


def test_a_table_without_rows(spark):
    docs = documents(spark, []).withColumn("n_chars", F.length("text"))
    assert document_manifest(docs).count() == 0

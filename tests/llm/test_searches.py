import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from tillroll.llm.decontamination import (Finder, _edited, allowed_edits, drop_contaminated, find_in,
                                           find_passages, plain)
from tillroll.llm.licence_scan import Templates, scan_licences
from tillroll.llm.licence_templates import TEMPLATES, TEXTS
from tillroll.llm.personal_data import added_spans, find_personal_data, luhn, pattern_spans, train
from tillroll.llm.token_counts import Counter, count_after_edit, count_tokens, read_ranks, recount, tree_sums


def edit_table(pattern, text):
    column, best = list(range(len(pattern) + 1)), (len(pattern), 0)
    for at, c in enumerate(text, 1):
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(column[i] + 1, new[-1] + 1, column[i - 1] + (p != c)))
        column = new
        if column[-1] < best[0]:
            best = (column[-1], at)
    return best


def test_edit_distance_against_the_full_table():
    random.seed(1)
    for _ in range(200):
        pattern = "".join(random.choices("abc", k=random.randint(1, 12)))
        text = "".join(random.choices("abc", k=random.randint(0, 30)))
        assert find_in(pattern, text) == edit_table(pattern, text)


def test_edited_passages_are_found_and_clean_documents_left_alone(spark):
    random.seed(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(random.choices(letters, k=random.randint(2, 9))) for _ in range(900)]

    def prose(n):
        return " ".join(random.choice(vocabulary) for _ in range(n))

    items = [(i, prose(random.randint(12, 50))) for i in range(40)]
    rows, planted = [], set()
    for i in range(200):
        text = prose(150)
        if i % 2:
            item, passage = items[i % 40]
            chars = list(passage)
            for _ in range(allowed_edits(len(plain(passage))) // 2 * (i % 4 == 1)):
                chars[random.randrange(len(chars))] = random.choice(letters)
            text = f"{prose(60)} {''.join(chars).upper()}. {text}"
            planted.add((i, item))
        rows.append((i, text))
    benchmark = spark.createDataFrame([*items, (77, None), (78, "tiny")], "item_id long, text string")
    docs = documents(spark, rows + ODD)
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(docs, benchmark).collect()}
    assert found <= planted and len(found) >= 0.95 * len(planted)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) + len(ODD) - len({i for i, _ in found})


def substituted(text, edits):
    chars = list(text)
    for i in random.sample(range(1, len(text) - 1), edits):
        chars[i] = "#" if chars[i] == " " else random.choice("bcdfgh")
    return plain("".join(chars).replace("#", "x"))


@pytest.mark.parametrize("space", [" ", ""])
def test_long_items_are_found_with_all_their_edits(space):
    random.seed(5)

    def prose(n):
        return space.join("".join(random.choices("abcdefghijklmnop", k=random.randint(2, 9))) for _ in range(n))

    items = [prose(n) for n in (150, 700) for _ in range(6)]
    texts = [f"{prose(50)} {substituted(t, allowed_edits(len(t)))} {prose(50)}" for t in items]
    found = Finder(list(range(len(items))), items).find(texts)
    assert all(row == item for row, item, *_ in found)
    assert len(found) >= 0.95 * len(items)


def test_longer_items_of_a_group_are_found_with_their_own_edits():
    random.seed(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = ["".join(random.choices(letters, k=n)) for n in [39] + [40] * 60]
    # two letters far apart, which leaves the fewest 8-character stretches whole
    texts = [f"so {t[:12]}é{t[13:25]}é{t[26:]} it is" for t in items[1:]]
    found = Finder(list(range(len(items))), items).find(texts)
    assert all(item == row + 1 and edits == 2 for row, item, _, _, edits in found)
    assert len(found) >= 0.9 * len(texts)


@pytest.mark.parametrize("length", [50, 80, 121, 197, 250, 405, 1000])
@pytest.mark.parametrize("space", [" ", ""])
def test_the_only_item_of_a_benchmark_is_found_with_all_its_edits(length, space):
    random.seed(length)
    edits = np.random.default_rng(length)

    def prose(n):
        return " ".join("".join(random.choices("etaoinshrdlu", k=random.randint(2, 9))) for _ in range(n // 3))[:n].strip()

    item = prose(length)
    copies = [f"{prose(90)}{space}{_edited(item, allowed_edits(len(item)), edits)}{space}{prose(90)}" for _ in range(150)]
    found = Finder([1], [item]).find(copies)
    assert len({row for row, *_ in found}) >= 0.95 * len(copies)


def test_copies_inside_text_without_spaces():
    random.seed(8)

    def run(n):
        return "".join(chr(random.randint(0x4E00, 0x9000)) for _ in range(n))

    item = run(60)
    found = Finder([1], [item]).find([run(random.randint(1, 90)) + item + run(40) for _ in range(20)] + [run(200)])
    assert {row for row, *_ in found} == set(range(20))


def test_passages_of_tables_without_rows(spark):
    items = spark.createDataFrame([(1, "some benchmark item of a few words")], "item_id long, text string")
    assert find_passages(documents(spark, []), items).count() == 0
    assert find_passages(documents(spark, ODD), items.limit(0)).count() == 0


def test_licences_by_dice_coefficient(spark):
    rows = [(1, "Prose first. Released under the MIT License! More prose."),
            (2, "licensed, under the apache license version 2.0"), (3, "the licence of the version")]
    got = {r["doc_id"]: r for r in scan_licences(documents(spark, rows + ODD)).collect()}
    assert {i: r["licence"] for i, r in got.items()} == {1: "MIT", 2: "Apache-2.0"}
    assert rows[0][1][got[1]["start"]:got[1]["end"]] == "Released under the MIT License"
    assert got[1]["dice"] == 1.0


def test_each_licence_is_told_from_its_neighbours():
    known = Templates(TEMPLATES)
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation; either version {} of the License, or "
              "(at your option) any later version.")
    texts = [*TEXTS, ("GPL-2.0-or-later", notice.format("General", 2)),
             ("LGPL-2.1-or-later", notice.format("Lesser General", "2.1")),
             ("AGPL-3.0-or-later", notice.format("Affero General", 3)),
             ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                              "International License.")]
    assert {"GPL-2.0-only", "AGPL-3.0-only", "MPL-2.0", "BSD-3-Clause"} <= dict(TEXTS).keys()
    for name, text in texts:
        assert [hit[0] for hit in known.find(f"Some words before. {text} And some behind.")] == [name]


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_against_plain_regular_expressions():
    random.seed(3)
    for _ in range(5000):
        text = "".join(random.choices("a.@%1 25-+(é", k=random.randint(0, 40)))
        assert pattern_spans(text) == plain_spans(text)


def test_personal_data_keeps_what_patterns_find(spark):
    # made-up numbers and addresses
    rows = [(i, f"Call +1 (858) 555-72{i % 90 + 10} or write to a{i}@mail.example.com from 10.0.0.{i % 250}.")
            for i in range(60)]
    docs = documents(spark, rows + ODD)
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    for i, text in rows:
        names = [f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in plain_spans(text)]
        assert set(names) <= set(got[i]["spans"].split(","))
        assert (got[i]["n_email"], got[i]["n_ip"], got[i]["n_phone"]) == (1, 1, 1)
    assert got[901]["spans"] == "" and got[901]["n_email"] == 0


def test_the_field_finds_repeated_numbers_in_other_forms():
    # made-up numbers and addresses
    random.seed(9)

    def phone():
        return f"+1 ({random.randint(200, 999)}) 555-{random.randint(1000, 9999)}"

    texts = [f"Call {phone()} or write to a{i}@mail.example.com about order {random.randint(10**6, 10**10)}, "
             f"paid on 2024-05-{i % 28 + 1:02d} with 4111 1111 1111 1111." for i in range(600)]
    model = train(texts, [])

    def added(text, model=model):
        return [text[a:b] for a, _, b in added_spans(text, pattern_spans(text), model)]

    repeats = others = 0
    for _ in range(200):
        number = phone()
        digits = re.sub("[^0-9]", "", number)
        again, other = f"{digits[1:4]}-{digits[4:7]}-{digits[7:]}", f"858-556-{random.randint(1000, 9999)}"
        found = added(f"Call {number}. Not {other}, again: {again}")
        repeats += again in found
        others += other in found
    assert repeats >= 190 and others == 0
    # two equal numbers without any proven mention stay what they are
    assert added("order 8585557211 and 8585557211 again, a@mail.example.com") == []
    # without skip links nothing is found
    assert added("Call +1 (858) 555-7211. Again: 858-555-7211", (model[0], model[1], model[2] * 0)) == []


def test_recounted_trees_equal_a_full_count():
    random.seed(4)
    count = Counter(read_ranks())
    for _ in range(150):
        tree = count.tree(text := "".join(
            random.choices(["the ", "foo", "  ", "\n", "12", "!", "'s ", "é"], k=random.randint(0, 900))))
        for _ in range(4):
            a = random.randint(0, len(text))
            text = text[:a] + random.choice(["", " x", "ab", "  ", "new words " * 90]) + text[a + random.choice([0, 3, 9, 400]):]
            tree, encoded = recount(tree, text, count)
            assert tree.tokens == len(count.encoding.encode_ordinary(text)) and encoded <= len(text)
            assert tree.sums == tree_sums(tree.sums[0], [], 0, 0) and sum(tree.chars) == len(text)


def test_an_edit_encodes_little_and_keeps_other_sums():
    count = Counter(read_ranks())
    text = "some words of a long text " * 2000
    tree = count.tree(text)
    edited, encoded = recount(tree, text[:20_000] + "!" + text[20_000:], count)
    assert encoded < 2000 and len(edited.chars) == len(tree.chars)
    assert sum(a != b for a, b in zip(tree.sums[1], edited.sums[1])) <= 2


def test_edits_are_followed_in_stored_trees(spark, tmp_path):
    rows = ODD + [(907, "one two three"), (908, "ends here")]
    docs = documents(spark, rows)
    count_tokens(docs, read_ranks()).write.parquet(str(tmp_path / "trees"))
    trees = spark.read.parquet(str(tmp_path / "trees"))
    counts = {r["doc_id"]: r["n_tokens"] for r in trees.collect()}
    assert counts[901] == counts[902] == 0 and counts[904] == 2
    change = {901: "was null", 904: "same row twice", None: "an id would help", 907: "one two three four", 908: None}
    schema = "doc_id long, text string, edited string"
    edits = spark.createDataFrame([(i, text, change.get(i, text)) for i, text in rows], schema)
    got = count_after_edit(trees, edits, read_ranks())
    whole = Counter(read_ranks())
    expected = sorted((str(i), whole.tree(t or "").tokens, whole.tree(change.get(i, t) or "").tokens) for i, t in rows)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_tokens_after"]) for r in got.collect()) == expected
    # the new trees take the next edit
    trees = got.select("doc_id", F.col("n_tokens_after").alias("n_tokens"), "tree", "text_hash")
    more = spark.createDataFrame([(907, "one two three four", "one two")], schema)
    after = count_after_edit(trees, more, read_ranks()).where("n_tokens != n_tokens_after").collect()
    assert [(r["doc_id"], r["n_tokens"], r["n_tokens_after"]) for r in after] == [(907, 4, 2)]

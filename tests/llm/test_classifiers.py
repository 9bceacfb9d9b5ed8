"""Held-out accuracy on small made-up texts, and odd rows."""

import random
from zlib import crc32

import pytest

from tests.llm.rows import ODD, documents
from tillroll.llm.language_id import identify_languages
from tillroll.llm.quality import score_quality
from tillroll.llm.toxicity import Lexicon, read_clause, read_text, score_toxicity, train

WORDS = {"en": "the of and house water light people under green".split(),
         "de": "der und haus wasser licht leute unter grün schön".split()}


def sentence(random_, lang="en", n=40):
    return " ".join(random_.choice(WORDS[lang]) for _ in range(n)) + "."


def labelled(spark, column, spoil):
    random_ = random.Random(4)
    rows = [(i, spoil(sentence(random_), random_) if i % 3 == 0 else sentence(random_)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(3, None)],
                                   f"doc_id long, {column} int")
    return documents(spark, rows + ODD), labels


def held_out_accuracy(got):
    tested = [r for r in got if r["held_out"] and r["doc_id"] < 300]
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in tested)
    return sum(r["predicted"] == int(r["doc_id"] % 3 == 0) for r in tested) / len(tested)


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, "quality", lambda t, r: t.replace(" ", "!! ").upper())
    got = [r for r in score_quality(docs, labels).collect()]
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
    assert held_out_accuracy([r for r in got if r["doc_id"] is not None]) > 0.95


def test_toxicity_on_held_out_documents(spark):
    # made-up insult stem with changing endings
    docs, labels = labelled(spark, "toxic", lambda t, r: t.replace(
        " ", f" you grumbo{r.choice(['x', 'lin', 'tes'])} ", 3))
    got = [r for r in score_toxicity(docs, labels).collect()]
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
    assert held_out_accuracy([r for r in got if r["doc_id"] is not None]) > 0.95


@pytest.mark.parametrize("insult, around", [("zug", " {} "), ("山犬", "水{}火")])
def test_short_insults_and_those_inside_runs_are_learned(insult, around):
    # made-up insults of three letters, and within a run of characters without spaces
    random_ = random.Random(9)
    labels = [i % 3 == 0 for i in range(300)]
    texts = [sentence(random_) + (around.format(insult) if toxic else around.format("土")) for toxic in labels]
    words = Lexicon(train(texts, labels)[0])
    assert read_text(f"the {around.replace('水', '木').format(insult)} house", words).any()
    assert not read_text("the zugs house 土", words).any()


@pytest.mark.parametrize("text, expected", [
    ("what a grumbo", {"plain": 3.0}), ("you grumbo", {"targeted": 3.0}), ("grumbo like you", {"targeted": 3.0}),
    ("you are not a grumbo", {"negated": 3.0}), ("you grumbo i am not joking", {"targeted": 3.0}),
    ("not that it matters to us now but you grumbo", {"targeted": 3.0}),
    ("they said you grumbo", {"reported": 3.0}), ("you grumbo he said", {"targeted": 3.0}),
    ("you grumbo are not a grumbo", {"targeted": 3.0, "negated": 3.0}),
    ("i will hurt you", {"targeted": 4.0}), ("you i will hurt and beat", {"targeted": 4.0}), ("knives hurt", {}),
    ("i will not hurt you", {"negated": 4.0}), ("she wrote i will hurt you", {"reported": 4.0}),
    ("i will hurt you grumbo", {"targeted": 7.0})])
def test_clauses_land_on_their_tapes(text, expected):
    # made-up insult
    words = Lexicon({"grum": 3.0})
    tapes = read_clause([words.symbol(w) for w in text.split()])
    assert {tape: weight for tape, weight in tapes.items() if weight} == expected


def test_a_missing_text_has_no_clause():
    assert not read_text(None, Lexicon({"grum": 3.0})).any()


def test_languages_on_held_out_documents(spark):
    random_ = random.Random(8)
    langs = ["en" if i % 2 else "de" for i in range(240)]
    rows = [(i, sentence(random_, lang), lang, None, None, None) for i, lang in enumerate(langs)]
    docs = documents(spark, ODD).unionByName(spark.createDataFrame(rows, documents(spark, []).schema))
    got = identify_languages(docs).collect()
    assert len(got) == docs.count()
    tested = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 240]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in tested) / len(tested) > 0.95
    assert {r["lang_pred"] for r in got if r["doc_id"] in (901, 902, 903)} == {"und"}


@pytest.mark.parametrize("score, column", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_without_labels_every_text_has_even_odds(spark, score, column):
    none = spark.createDataFrame([], f"doc_id long, {column} int")
    assert {round(r["score"], 3) for r in score(documents(spark, ODD), none).collect()} == {0.5}

"""Toxic documents by a weighted finite-state grammar over clauses.

Each word becomes a symbol: insult, threat, target, negation or reported
speech. Insults are word stems, whole words and, in scripts without spaces,
short runs of characters, with weights learned from labelled documents in
whatever languages those have; the other lists are fixed. Small transducers,
one per phenomenon, are composed into one machine that reads the symbols of a
clause. Reported speech covers what follows the verb, a negation the next few
words, and a threat counts only with someone it is aimed at. The machine puts
the weight of every insult and threat on one of four tapes: plain, targeted,
negated or reported.

A document's score is a logistic function of what its matched clauses put on
the tapes; it is fitted on labelled documents that the stems were not learned
from, so that a stem which occurs by chance earns little trust.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import remainder
from tillroll.llm.learning import fit, labelled_sample

#: Labelled documents to learn from, at most.
SAMPLE = 8000
THRESHOLD = 0.7

#: Words of the fixed lists, in English, German, French and Spanish.
TARGETS = """you your yours they them their he him she her
du dich dir ihr euch dein sie tu toi vous ton votre ils elles tú te ti usted ustedes vosotros""".split()
NEGATIONS = "not never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = """said says wrote called claimed quoted reported sagte schrieb nannte zitierte
disait écrit appelé cité dijo escribió llamó citó""".split()
THREATS = """kill hurt destroy beat shoot stab töten umbringen schlagen vernichten
tuer frapper détruire matar golpear destruir""".split()

#: Weight of a threat with a target; alone it weighs nothing.
THREAT_WEIGHT = 4.0
#: Letters in a learned stem, and the evidence (G statistic) it takes.
STEM_LETTERS = range(4, 10)
EVIDENCE = 24.0

CLAUSE_END = re.compile(r"[.!?;:\n]+")
#: Thai, Lao, Burmese, Khmer, kana and Han are written without spaces; characters looked at together there.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
UNSPACED_RUN = re.compile(f"[{UNSPACED}]+")
GRAM_LETTERS = range(1, 5)
LETTERS = re.compile(rf"[{UNSPACED}]+|[^\W\d_{UNSPACED}]+(?:'[^\W\d_{UNSPACED}]+)?")
TAPES = ("plain", "targeted", "negated", "reported")


#: What a word is to the grammar: insult, threat, target, negation, reporting verb or any other word.
SYMBOLS = "ivtnr."
OTHER = (".", 0.0)
#: Words after a negation that it covers.
NEGATION_WORDS = 4

Arcs = dict[tuple[object, str], tuple[object, str]]


def _report() -> Arcs:
    """Insults and threats after a reporting verb become reported ones (``ir``, ``vr``)."""
    arcs: Arcs = {(state, s): (state, s) for state in (0, 1) for s in SYMBOLS}
    arcs |= {(1, "i"): (1, "ir"), (1, "v"): (1, "vr")}
    return arcs | {(state, "r"): (1, ".") for state in (0, 1)}


def _negation() -> Arcs:
    """Insults and threats among the few words after a negation become negated ones (``in``, ``vn``)."""
    arcs: Arcs = {}
    for left in range(NEGATION_WORDS + 1):
        arcs |= {(left, s): (max(0, left - 1), s + "n" if left and s in "iv" else s)
                 for s in ("i", "v", "t", ".", "ir", "vr")}
        arcs[left, "n"] = (NEGATION_WORDS, ".")
    return arcs


def _threat() -> Arcs:
    """A clause threatens once it has a threat and a target, in any order; then it gives ``T``, ``Tn`` or ``Tr``.

    The state is what has been read: nothing, a target, a threat of some kind, or both.
    """
    states = ("", "t", "v", "vn", "vr", "both")
    arcs: Arcs = {(state, s): (state, s) for state in states for s in ("i", "in", "ir", "t", ".")}
    arcs["", "t"] = ("t", "t")
    for threat in ("v", "vn", "vr"):
        arcs |= {(state, threat): (state, ".") for state in states}
        arcs["", threat] = (threat, ".")
        arcs["t", threat] = arcs[threat, "t"] = ("both", "T" + threat[1:])
    return arcs


def _insult() -> Arcs:
    """Puts insults and threats on their tapes; those neither negated nor reported stay open."""
    tapes = {"i": "open", "in": "negated", "ir": "reported", "T": "open", "Tn": "negated", "Tr": "reported"}
    return {(0, s): (0, tapes.get(s, "")) for s in (*tapes, "t", ".")}


def _target() -> Arcs:
    """Remembers whether the clause has a target, which decides where open weights go in the end."""
    return {(state, s): (int(state or s[0] in "tT"), s) for state in (0, 1)
            for s in ("i", "in", "ir", "T", "Tn", "Tr", "t", ".")}


def compose(first: tuple[Arcs, object], second: tuple[Arcs, object]) -> tuple[Arcs, object]:
    """The transducer that hands what ``first`` gives to ``second``, and its first state.

    Each comes with the state it starts in; only states that can be reached are kept.
    """
    start = (first[1], second[1])
    arcs, todo = {}, [start]
    while todo:
        state = todo.pop()
        for s in SYMBOLS:
            a, middle = first[0][state[0], s]
            b, out = second[0][state[1], middle]
            if (state, s) not in arcs:
                arcs[state, s] = ((a, b), out)
                todo.append((a, b))
    return arcs, start


GRAMMAR, START = reduce(compose, [(_report(), 0), (_negation(), 0), (_threat(), ""), (_target(), 0), (_insult(), 0)])
FIXED = ({w: ("t", 0.0) for w in TARGETS} | {w: ("n", 0.0) for w in NEGATIONS}
         | {w: ("r", 0.0) for w in REPORTS} | {w: ("v", 0.0) for w in THREATS})


def forms(word: str) -> list[str]:
    """What a word may be learned by: its stems and, with a space behind it, the whole word.

    A run in a script without spaces has its character n-grams instead. Words
    of the fixed lists have a meaning of their own and are not learned whole.
    """
    if UNSPACED_RUN.match(word):
        return [word[i:i + n] for n in GRAM_LETTERS for i in range(len(word) - n + 1)]
    stems = [word[:n] for n in STEM_LETTERS if n <= len(word)]
    return stems if word in FIXED else [*stems, word + " "]


class Lexicon:
    """Symbol and weight of a word, by the fixed lists or its heaviest learned form."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.known: dict[str, tuple[str, float]] = {}

    def symbol(self, word: str) -> tuple[str, float]:
        out = self.known.get(word)
        if out:
            return out
        weight = max((self.stems.get(form, 0.0) for form in forms(word)), default=0.0)
        out = ("i", weight) if weight else FIXED.get(word, OTHER)
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = out
        return out


def read_clause(symbols: list[tuple[str, float]]) -> dict[str, float]:
    """What the composed machine puts on each tape for one clause.

    An insult gives its own weight; a threat gives a fixed one, at the word that completes it.
    """
    state, tapes = START, dict.fromkeys(("open", *TAPES), 0.0)
    for symbol, weight in symbols:
        state, tape = GRAMMAR[state, symbol]
        if tape:
            tapes[tape] += weight if symbol == "i" else THREAT_WEIGHT
    targeted = state[0][1]
    tapes["targeted" if targeted else "plain"] = tapes.pop("open")
    return tapes


def read_text(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """What the clauses of a text put on the tapes, how dense it is, and the greatest weight."""
    tapes, most, words, matched = dict.fromkeys(TAPES, 0.0), 0.0, 0, 0
    for clause in CLAUSE_END.split((text or "").lower()):
        found = LETTERS.findall(clause)
        words += len(found)
        symbols = [lexicon.symbol(w) for w in found]
        if any(s is not OTHER and s[0] in "iv" for s in symbols):
            clause = read_clause(symbols)
            for tape, weight in clause.items():
                tapes[tape] += weight
            weight = sum(clause.values())
            matched += weight > 0
            most = max(most, weight)
    total = sum(tapes.values())
    return np.array([*(np.log1p(v) for v in tapes.values()), np.log1p(total), most / 5,
                     np.log1p(1000 * total / (words + 50)), np.log1p(matched)])


def learn_stems(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Stems and other forms that toxic documents use more than others, with their log-odds.

    A stem needs significant evidence by the G test on the documents that hold
    it. Where a shorter stem says as much, the longer ones are left out.
    """
    counts = {0: Counter(), 1: Counter()}
    for toxic in (1, 0):
        for text, label in zip(texts, labels):
            if label == toxic:
                found = {form for w in set(LETTERS.findall(text.lower())) for form in forms(w)}
                counts[toxic].update(found if toxic else found & counts[1].keys())
        # rare forms can't become insults, so other documents needn't count them
        counts[1] = Counter({form: n for form, n in counts[1].items() if n >= 3})
    n1, n0 = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    out: dict[str, float] = {}
    for stem, a in sorted(counts[1].items(), key=lambda x: len(x[0])):
        b = counts[0][stem]
        share = (a + b) / (n1 + n0)
        if a < 3 or a / n1 <= b / n0:
            continue
        evidence = 2 * (a * np.log(a / (n1 * share)) + (b * np.log(b / (n0 * share)) if b else 0))
        weight = float(np.log((a + 0.5) / n1) - np.log((b + 0.5) / n0))
        if evidence > EVIDENCE and weight > 1:
            if not any(out.get(stem[:n], 0) >= weight - 0.7 for n in range(4, len(stem))):
                out[stem] = weight
    return out


def train(texts: list[str], labels: list[int]) -> tuple[dict[str, float], np.ndarray]:
    """Stems and the coefficients of the tapes, the last one constant.

    With labels of one class only, or none, every text gets the odds of the sample.
    """
    y = np.array(labels, int)
    prior = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if len(set(labels)) < 2:
        return {}, np.array([0.0] * (len(TAPES) + 4) + [prior])
    # stems from each half are tried on the other; the scores of both fit one set of coefficients
    half = np.arange(len(y)) % 2 == 0
    rows = np.zeros((len(y), len(TAPES) + 5))
    rows[:, -1] = 1
    for learn, use in ((half, ~half), (~half, half)):
        lexicon = Lexicon(learn_stems([t for t, k in zip(texts, learn) if k], y[learn]))
        for i in np.flatnonzero(use):
            rows[i, :-1] = read_text(texts[i], lexicon)
    ridge = np.diag([0.1] * (rows.shape[1] - 1) + [1e-6])
    c = np.zeros(rows.shape[1])
    c[-1] = prior
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ c, -30, 30)))
        slope = rows.T @ (p - y) + ridge @ c
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
        c -= step * min(1.0, 3 / max(1e-9, np.abs(step).max()))
    return learn_stems(texts, y), c


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Learns from labelled documents outside the held-out third. Null and empty
    texts match no clause and get the score of such texts. Other columns of
    ``docs`` are not read.
    """
    held_out = remainder(F.col("doc_id"), 3) == 1
    stems, coefficients = fit(labelled_sample(docs, labels, "toxic", ~held_out, most), train)
    shared = docs.sparkSession.sparkContext.broadcast(stems)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        lexicon = Lexicon(shared.value)
        odds = np.array([read_text(t, lexicon) @ coefficients[:-1] for t in texts]) + coefficients[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Licence texts and notices in documents, by Dice coefficient over word bigrams.

Text and templates are reduced to lower-case words. A stretch of a document
matches a template when twice the bigrams they share, over the sum of both
counts, reaches the threshold. That bounds the size of a match: a stretch much
shorter or longer than the template can't reach it, which prunes most
templates and stretches before any coefficient is computed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.licence_templates import TEMPLATES

THRESHOLD = 0.8
WORDS = re.compile(r"[^\W_]+")


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


class Templates:
    """Templates as bags of word bigrams: a row per bigram, a column per template."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float = THRESHOLD):
        templates = list(templates)
        bags = [Counter(bigrams(WORDS.findall(text.lower()))) for _, text in templates]
        self.names = [name for name, _ in templates]
        self.sizes = np.array([sum(bag.values()) for bag in bags])
        self.numbers = {pair: i for i, pair in enumerate(dict.fromkeys(p for bag in bags for p in bag))}
        self.counts = np.zeros((len(self.numbers), len(bags)), np.int32)
        for template, bag in enumerate(bags):
            for pair, n in bag.items():
                self.counts[self.numbers[pair], template] = n
        self.least = threshold / (2 - threshold)
        self.threshold = threshold
        self.firsts = {a for a, _ in self.numbers}

    def matches(self, template: int, at: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Coefficient, first and last bigram of the best stretches that don't overlap.

        The best stretch starts and ends with a shared bigram: cutting off any
        other raises the coefficient.
        """
        size, held = self.sizes[template], self.counts[pairs, template]
        at, pairs, held = at[held > 0], pairs[held > 0], held[held > 0]
        # a bigram counts in a stretch unless as many as the template holds came before it there
        order = np.argsort(pairs, kind="stable")
        back = np.arange(len(at)) - held[order]
        full = (back >= 0) & (pairs[order[back]] == pairs[order])
        before = np.full(len(at), -1)
        before[order[full]] = order[back[full]]
        stops = np.searchsorted(at, at + size / self.least - 1, "right")
        found = []
        for i in np.flatnonzero(stops - np.arange(len(at)) >= self.least * size):
            ends = at[i:stops[i]]
            dice = 2 * np.cumsum(before[i:stops[i]] < i) / (size + ends - at[i] + 1)
            if dice[top := int(dice.argmax())] >= self.threshold:
                found.append((float(dice[top]), int(at[i]), int(ends[top])))
        yield from apart(sorted(found, key=lambda m: (-m[0], -m[1], m[2])))

    def find(self, text: str | None) -> Iterator[tuple[str, float, int, int]]:
        """Identifier, coefficient, start and end (characters) of each licence in a text, best match each.

        Of matches that overlap, the one with the greatest coefficient counts;
        one inside a match at least twice as long is a part of that text.
        """
        lowered = (text or "").lower()
        words = WORDS.findall(lowered)
        spots = [(i, n) for i, word in enumerate(words[:-1]) if word in self.firsts
                 and (n := self.numbers.get((word, words[i + 1]))) is not None]
        if len(spots) < self.least * self.sizes.min():
            return
        at, pairs = np.array(spots).T
        kinds, n = np.unique(pairs, return_counts=True)
        shared = np.minimum(n[:, None], self.counts[kinds]).sum(0)
        found = [(*match, self.names[t]) for t in np.flatnonzero(shared >= self.least * self.sizes)
                 for match in self.matches(t, at, pairs)]
        if not found:
            return
        around = np.zeros(len(words), int)
        for _, first, last, _ in sorted(found, key=lambda m: m[2] - m[1]):
            around[first:last + 1] = last - first + 1
        found = [m for m in found if around[m[1]:m[2] + 1].min() < 2 * (m[2] - m[1] + 1)]
        best: dict[str, tuple[float, int, int]] = {}
        for dice, first, last, name in apart(sorted(found, key=lambda m: (-m[0], m[1] - m[2], m[3]))):
            best.setdefault(name, (dice, first, last))
        where = [m.span() for m in WORDS.finditer(lowered)]
        for name, (dice, first, last) in sorted(best.items()):
            yield name, dice, where[first][0], min(where[last + 1][1], len(text))


def apart(found: list[tuple]) -> Iterator[tuple]:
    """Matches that overlap none before them in the list."""
    taken = np.zeros(max((m[2] for m in found), default=0) + 1, bool)
    for match in found:
        if not taken[match[1]:match[2] + 1].any():
            taken[match[1]:match[2] + 1] = True
            yield match


def scan_licences(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per licence found in a document.

    Returns ``doc_id``, ``licence`` (SPDX identifier), ``dice``, ``start`` and
    ``end`` (character offsets of the best match). Null and empty texts hold
    none; repeated rows are reported each. Other columns are not read.
    """
    known = Templates(templates, threshold)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(i, *hit) for i, text in zip(frame["doc_id"].tolist(), frame["text"])
                                for hit in known.find(text)],
                               columns=["doc_id", "licence", "dice", "start", "end"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scan, f"doc_id {id_type}, licence string, dice double, start int, end int")

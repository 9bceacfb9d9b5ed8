"""Language identification by sparse multinomial logistic regression.

Features are the TF-IDF weights of hashed character n-grams, scaled to length
one. The weights are learned by follow-the-regularised-leader with L1 and L2
penalties, which leaves most of them at exactly zero; a temperature found on
documents the weights did not see then makes the chances honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import remainder
from tillroll.llm.learning import fit
from tillroll.llm.textgrams import blocks, bucket

#: Documents learned from per language, at most.
SAMPLE_PER_LANGUAGE = 1500
BITS = 14
GRAMS = (1, 2, 3)
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
UNKNOWN = "und"

_RANGE = 1 << 30


def gram_counts(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and their counts per bucket; a text cut into pieces comes up several times."""
    size = 1 << BITS
    for block in blocks((t.lower() if t else t for t in texts), most=64):
        rows, local = np.unique(block.row, return_inverse=True)
        where = np.zeros(int(rows[-1]) + 1, np.int64)
        where[rows] = np.arange(len(rows))
        counts = np.zeros(len(rows) * size)
        for n in GRAMS:
            r, h = block.grams(n)
            counts += np.bincount(where[r] * size + bucket(h, BITS), minlength=len(rows) * size)
        yield rows, counts.reshape(len(rows), size)


def whole_counts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``gram_counts``, with the pieces of one text added up."""
    row, held = None, None
    for rows, counts in gram_counts(texts):
        if held is not None and rows[0] == row:
            counts[0] += held
        elif held is not None:
            yield np.array([row]), held[None]
        row, held = rows[-1], counts[-1]
        if len(rows) > 1:
            yield rows[:-1], counts[:-1]
    if held is not None:
        yield np.array([row]), held[None]


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each bucket occurs, and the number of texts; reads all of ``docs``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(1 << BITS, np.int64), 0
        for frame in frames:
            for rows, counts in whole_counts(frame["text"].tolist()):
                total += (counts > 0).sum(axis=0)
                n += len(rows)
        yield pd.DataFrame({"bucket": np.arange(-1, len(total)), "n": np.concatenate([[n], total])})

    found = docs.select("text").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).collect()
    by_bucket = {r["bucket"]: r["n"] for r in found}
    return np.array([by_bucket.get(i, 0) for i in range(1 << BITS)]), by_bucket.get(-1, 0)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    x = np.log1p(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                      classes: int, size: int) -> np.ndarray:
    """Weights (bucket by class) after ``EPOCHS`` passes over sparse rows."""
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(ids):
        zi = z[ids]
        return np.where(np.abs(zi) <= L1, 0.0,
                        -(zi - np.sign(zi) * L1) / ((BETA + np.sqrt(n[ids])) / ALPHA + L2))

    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(rows)):
            ids, x = rows[i]
            w = weights(ids)
            odds = x @ w
            chance = np.exp(odds - odds.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            g = x[:, None] * chance
            more = n[ids] + g * g
            z[ids] += g - (np.sqrt(more) - np.sqrt(n[ids])) / ALPHA * w
            n[ids] = more
    return weights(np.arange(size))


def temperature(odds: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the odds under which the labels are likeliest."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        o = odds / t
        o = o - o.max(axis=1, keepdims=True)
        return float((np.log(np.exp(o).sum(axis=1)) - o[np.arange(len(labels)), labels]).mean())

    return float(min(np.geomspace(0.02, 10, 60), key=loss))


def train(texts: list[str], langs: list[str], idf: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Names of the languages and the calibrated weights (bucket by language)."""
    names = sorted(set(langs))
    labels = np.array([names.index(lang) for lang in langs], int)
    rows = []
    for _, counts in whole_counts(texts):
        for x in weigh(counts, idf):
            ids = np.flatnonzero(x)
            rows.append((ids.astype(np.int32), x[ids].astype(np.float32)))
    test = np.arange(len(rows)) % 5 == 0
    weights = follow_the_leader([r for r, t in zip(rows, test) if not t], labels[~test],
                                max(1, len(names)), 1 << BITS)
    odds = np.array([x @ weights[ids] for (ids, x), t in zip(rows, test) if t])
    return names, weights / temperature(odds, labels[test])


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row of ``docs``.

    Learns from rows with a ``lang`` outside the held-out quarter. Texts that
    are null or have no letter are ``und`` with score 0, and so is every text
    when there is nothing to learn from.
    """
    held_out = remainder(F.col("doc_id"), 4) == 2
    usable = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.least(F.lit(1.0), F.lit(per_language) / F.col("n"))
    drawn = usable.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(_RANGE)) < share * _RANGE)
    seen, n = document_frequencies(usable)
    idf = np.log((1 + n) / (1 + seen)) + 0.05
    names, weights = fit(drawn.withColumnRenamed("lang", "label"),
                         lambda texts, langs: train(texts, langs, idf))
    shared = docs.sparkSession.sparkContext.broadcast((idf, weights))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        idf, weights = shared.value
        texts = texts.tolist()
        out, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at, counts in whole_counts(texts):
            odds = weigh(counts, idf) @ weights
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            for row, best, top in zip(at, chance.argmax(axis=1), chance.max(axis=1)):
                if names and any(map(str.isalpha, texts[row] or "")):
                    out[row], scores[row] = names[best], top
        return pd.DataFrame({"lang_pred": out, "score": scores})

    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")

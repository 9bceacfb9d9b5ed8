"""Text quality from supervised subword embeddings.

A document is the average of the vectors of its words, pairs of neighbouring
words and character n-grams, each looked up by a hash; a softmax layer on top
gives the class. Vectors and layer are trained together by stochastic gradient
descent. As average and layer are both linear, the trained model folds into
one number per bucket, and scoring a text is a sum of table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import remainder
from tillroll.llm.learning import fit, labelled_sample
from tillroll.llm.textgrams import Block, blocks, bucket

#: Labelled documents to learn from, at most.
SAMPLE = 6000
BITS = 18
DIMENSIONS = 16
GRAMS = (3, 4, 5)
EPOCHS = 4
LEARNING_RATE = 0.5
SEED = 7

#: Stands for a pair of equal words, whatever the word.
AGAIN = np.uint64(0xA5A5A5A5A5A5A5A5)
PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word, word pair and character n-gram of a block."""
    rows, words, _ = block.words()
    pairs = np.where(words[1:] == words[:-1], AGAIN, words[1:] * PAIR + words[:-1])
    same = rows[1:] == rows[:-1]
    parts = [(rows, words), (rows[1:][same], pairs[same]), *(block.grams(n) for n in GRAMS)]
    return (np.concatenate([r for r, _ in parts]),
            np.concatenate([bucket(h, BITS) for _, h in parts]))


def _counts(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and their shares."""
    held: list[list[np.ndarray]] = [[] for _ in texts]
    for block in blocks(texts):
        rows, found = features(block)
        order = np.argsort(rows, kind="stable")
        rows, found = rows[order], found[order]
        for row in np.unique(rows):
            a, b = np.searchsorted(rows, [row, row + 1])
            held[row].append(found[a:b])
    out = []
    for parts in held:
        ids, n = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.int64), return_counts=True)
        out.append((ids.astype(np.int32), (n / max(1, n.sum())).astype(np.float32)))
    return out


def train(texts: list[str], labels: list[int]) -> tuple[np.ndarray, float]:
    """Fit the model; returns the log-odds of class 1 per bucket and its constant part.

    With labels of one class only, or none, every text gets the odds of the
    sample (even odds when it is empty).
    """
    labels = np.array(labels, int)
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(set(labels.tolist())) < 2:
        return np.zeros(1 << BITS, np.float32), prior
    found = _counts(texts)
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, constant = np.zeros((DIMENSIONS, 2), np.float32), np.array([0, prior], np.float32)
    steps, done = EPOCHS * len(texts), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(texts)):
            ids, share = found[i]
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            mean = share @ vectors[ids]
            odds = mean @ layer + constant
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            constant -= rate * 0.1 * error
            # a bucket's step follows its share of the text, relative to the average share
            vectors[ids] -= (rate * len(ids)) * np.minimum(share, 4 / max(1, len(ids)))[:, None] * back
    return vectors @ (layer[:, 1] - layer[:, 0]), float(constant[1] - constant[0])


def score_texts(texts: Iterable[str | None], weights: np.ndarray, constant: float) -> np.ndarray:
    """Chance of class 1 for each text; without any word, that of the constant."""
    texts = list(texts)
    total, n = np.zeros(len(texts)), np.zeros(len(texts))
    for block in blocks(texts):
        rows, found = features(block)
        total += np.bincount(rows, weights[found], len(texts))
        n += np.bincount(rows, minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + constant, -30, 30)))


def quality_model(docs: DataFrame, labels: DataFrame, most: int = SAMPLE):
    """Train on labelled documents outside the held-out third; returns a function of a text column.

    The result maps a column of texts to the chance, 0 to 1, that a text is of
    good quality.
    """
    usable = remainder(F.col("doc_id"), 3) != 1
    weights, constant = fit(labelled_sample(docs, labels, "quality", usable, most), train)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts, shared.value, constant))

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Null and empty texts get the score of the model's constant. Other columns
    of ``docs`` are not read.
    """
    score: Column = quality_model(docs, labels)("text")
    return docs.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
                       score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

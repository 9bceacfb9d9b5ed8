"""Fitting a model on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    most: int) -> DataFrame:
    """``doc_id``, whole ``text`` and ``label`` of about ``most`` documents.

    Rows are drawn by a hash of their id from the labels alone; only the ids
    drawn, at most about ``most``, are broadcast to the scan of the texts.
    ``usable`` says which ids may be learned from. Null labels are left out,
    and an id with several labels counts with its greatest.
    """
    known = labels.where(usable & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_RANGE)) < int(share * _RANGE))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(drawn), "doc_id")


def fit(sample: DataFrame, train: Callable[[list[str], list], Any]) -> Any:
    """The result of ``train(texts, labels)``, run in one task, away from the driver.

    ``sample`` must be bounded. Its rows are put in order of their id first,
    so that the model is the same each time.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(i, t, y) for f in frames for i, t, y in zip(f["doc_id"], f["text"], f["label"])]
        rows.sort()
        model = train([t for _, t, _ in rows], [y for _, _, y in rows])
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    found = sample.select("doc_id", "text", "label").repartition(1).mapInPandas(
        run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else train([], [])

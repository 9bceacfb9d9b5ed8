"""From raw documents to a training mix, one stage after the other.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``
and returns what it keeps; ``run`` writes every result to the shared work
space and hands the next stage what it reads back, so a lost executor costs no
more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.mixing import apply_mix
from tillroll.llm.quality import quality_model
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_model(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "labels"))
    return docs.where(score(F.col("text")) >= 0.5)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each remaining document as often as the mix takes it."""
    return apply_mix(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_of_equal),
    ("near_dedup", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the mix."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

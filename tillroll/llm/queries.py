"""Each document operator applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import stored
from tillroll.llm.decontamination import find_passages
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.language_id import identify_languages
from tillroll.llm.licence_scan import scan_licences
from tillroll.llm.mixing import mix_sources
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.quality import score_quality
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.token_counts import count_after_edit, count_tokens, read_ranks
from tillroll.llm.toxicity import score_toxicity
from tillroll.sources.tables import read_table


def token_counts_of_versions(docs: DataFrame) -> DataFrame:
    """Tokens of each document's ``text`` and, by following the edit in its stored tree, of ``edited``."""
    ranks = read_ranks()
    trees = stored(count_tokens(docs, ranks), "token-trees")
    return count_after_edit(trees, docs, ranks).drop("tree", "text_hash")


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes from each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality."""
    return score_quality(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "labels"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic."""
    return score_toxicity(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "labels"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per benchmark passage found in a document."""
    return find_passages(read_table(spark, tables_dir, "documents"),
                         read_table(spark, tables_dir, "benchmark"))


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per licence found in a document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail addresses, IP addresses, card and phone numbers in each document."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))

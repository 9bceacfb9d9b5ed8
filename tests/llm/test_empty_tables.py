"""Every operator on documents returns no rows for an empty table."""

import pytest

from tests.llm.rows import documents
from tillroll.llm.decontamination import find_passages
from tillroll.llm.language_id import identify_languages
from tillroll.llm.licence_scan import scan_licences
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.quality import score_quality
from tillroll.llm.token_counts import count_after_edit, count_tokens, read_ranks
from tillroll.llm.toxicity import score_toxicity


@pytest.mark.parametrize("operator", [identify_languages, scan_licences, find_personal_data])
def test_operators_on_documents_alone(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("score, column", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_classifiers(spark, score, column):
    assert score(documents(spark, []), spark.createDataFrame([(1, 1)], f"doc_id long, {column} int")).isEmpty()


def test_passages(spark):
    schema = "item_id long, text string"
    item = spark.createDataFrame([(1, "a benchmark item that is long enough to look for in texts")], schema)
    assert find_passages(documents(spark, []), item).isEmpty()
    assert find_passages(documents(spark, [(1, "some text")]), spark.createDataFrame([], schema)).isEmpty()


def test_token_counts(spark):
    trees = count_tokens(documents(spark, []), read_ranks())
    edits = spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, edited string")
    assert trees.isEmpty() and count_after_edit(trees, edits, read_ranks()).isEmpty()

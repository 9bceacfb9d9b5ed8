from collections import Counter

import corpus_pipeline
from tillroll.llm.mixing import mix_sources


def test_stages_keep_the_columns_and_the_last_repeats_what_the_mix_takes(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
    assert 0 < docs.count() < n
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect() if r["copies"]}
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == copies
    assert set(copies.values()) == {1, 2}

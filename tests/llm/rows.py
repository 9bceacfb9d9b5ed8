"""Small document tables made up for the tests."""

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("kept", T.StringType()), T.StructField("score", T.StringType()),
])

# Odd rows: null, empty and blank texts, a repeated row, a null id, accents, a very long text.
ODD = [(901, None), (902, ""), (903, " \t\n"), (904, "same row"), (904, "same row"), (None, "no id"),
       (905, "ÀÉ İ ß ŉ"), (906, "long text " * 30_000)]


def documents(spark, rows):
    """A table of ``(doc_id, text[, source])`` with columns whose names clash with outputs."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else None, "x", "y") for r in rows]
    return spark.createDataFrame(full, SCHEMA)

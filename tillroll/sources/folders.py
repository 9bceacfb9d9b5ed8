"""Reading a landing folder of raw feed files.

Each file becomes one row shaped like ``landed_files``: its name, its kind
(``customers`` for ``.csv``, ``orders`` for ``.xml``), when it landed (the
file's modification time), its size and its whole text. The header-bound CSV
parser and the XML readers in ``sources.landed`` then work on these rows, so
files with reordered columns bind correctly and XML comments can be
recovered. Spark reads the files in parallel, one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``path``: file_name, kind, arrived_at, n_bytes, body."""
    return _file_rows(spark.read, path, glob)


def stream_landing_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """As ``read_landing_folder``, as a stream of the files that land."""
    return _file_rows(spark.readStream, path, glob)


def _file_rows(reader, path: str, glob: str | None) -> DataFrame:
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    kind = (F.when(F.lower(name).endswith(".csv"), F.lit("customers"))
            .when(F.lower(name).endswith(".xml"), F.lit("orders")))
    return files.select(
        name.alias("file_name"),
        kind.alias("kind"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_size").cast("bigint").alias("n_bytes"),
        F.col("value").alias("body"),
    ).where(F.col("kind").isNotNull())

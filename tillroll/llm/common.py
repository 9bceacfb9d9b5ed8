"""Helpers shared by the document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of one key that a lookup sends to one task at most, on average.
ROWS_PER_SALT = 1_000_000
LEAST_SALTS = 256


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character and its bytes stay.

    ``lower`` does the same for texts that are all ASCII and is much faster,
    so only the others go through ``translate``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work space and read it back.

    Cuts lineage: what follows survives lost executors without recomputing
    ``df``, and Spark knows the size of the result when it plans a join.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row per ``key``.

    One key may hold a third of all rows. Each row gets a salt from
    ``spread_by``; the table's row is repeated only for the (key, salt) pairs
    that occur, so no task receives all rows of a key and nothing is dropped.
    """
    salts = max(LEAST_SALTS, n_rows // ROWS_PER_SALT)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)))
    slots = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(slots, [key, "_salt"]).drop("_salt")


def remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``; splits rows for training and testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts

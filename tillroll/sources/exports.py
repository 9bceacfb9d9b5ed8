"""Plain-text exports: master CSV files and KPI JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import AMOUNT_TYPE, ORDER_MASTER_COLUMNS

# Read-side stand-in for a quoted empty field (""), so it is told apart from
# an unquoted empty field, which is how a null is written.
_QUOTED_EMPTY = "\u0000"

# Values keep their outer spaces, and quotes are doubled, so that a backslash is just a character.
_AS_TYPED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def write_master_csv(df: DataFrame, path: str) -> None:
    """Write a master as CSV with a header.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss``, amounts as plain
    decimals, nulls as empty fields (an empty string is written quoted, so
    the two stay apart).
    """
    (df.write.mode("errorifexists")
     .option("header", "true")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("nullValue", "")
     .options(**_AS_TYPED)
     .csv(path))


def read_order_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported order-line master back by header name with its types restored.

    Columns bind by header, never by position, so a reordered export reads
    correctly; every value is read as text and cast explicitly.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("nullValue", "").option("emptyValue", _QUOTED_EMPTY)
           .option("multiLine", "true").options(**_AS_TYPED).csv(path))
    types = {"order_date_time": "timestamp_ntz", "sku_count": "int", "total_amount": AMOUNT_TYPE}

    def restore(c: str):
        text = F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c))
        return text.cast(types.get(c, "string")).alias(c)

    return raw.select(*[restore(c) for c in ORDER_MASTER_COLUMNS])


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (JSON lines); null fields are written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)

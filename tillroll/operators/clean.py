"""Cleaning of the raw customer and order feeds.

A feed row is one landed record: ``file_name``, ``record_no`` (its position in
the file) and ``arrived_at`` (when the file landed), plus the raw text of the
data columns. Cleaning maps null tokens, drops rows without a key, normalises
the values, and removes copies inside a file, keeping the first record.

Copies are removed with a grouped minimum rather than a window, so Spark
combines copies before the shuffle (partial aggregation): a value repeated in
a third of all rows still reaches the reducers as one row per map task. The
aggregation buffers are fixed-width (an int and a timestamp), so Spark uses a
hash aggregate and sorts nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import (
    CUSTOMER_DATA_COLUMNS, CUSTOMER_REQUIRED, ORDER_DATA_COLUMNS, ORDER_REQUIRED,
)
from tillroll.functions import (
    digits_only, null_if_token, parse_amount, parse_local_timestamp, parse_quantity, tidy_label,
)
from tillroll.operators.common import require_columns, with_optional

META = ("file_name", "record_no", "arrived_at")


def _tokens_to_null(feed: DataFrame, data_cols: tuple[str, ...]) -> DataFrame:
    feed = with_optional(feed, data_cols)
    return feed.select(*META, *[null_if_token(c).alias(c) for c in data_cols])


def _group_copies(df: DataFrame, data_cols: tuple[str, ...]) -> DataFrame:
    """Within a file, rows equal in every data column (nulls equal) form one group
    that keeps the smallest record_no and counts its rows."""
    return df.groupBy("file_name", "_dropped", *data_cols).agg(
        F.min("record_no").alias("record_no"),
        F.min_by("arrived_at", "record_no").alias("arrived_at"),
        F.count(F.lit(1)).alias("_rows"))


def cleaned_from_groups(groups: DataFrame, data_cols: tuple[str, ...]) -> DataFrame:
    """The cleaned feed: the kept groups, one row per surviving record."""
    return groups.where(~F.col("_dropped")).select(*META, *data_cols)


def file_counts_from_groups(groups: DataFrame, feed_name: str) -> DataFrame:
    """Per file: rows read, dropped by cleaning, removed as copies, and kept."""
    per_file = groups.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.sum("_rows").cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("_dropped"), F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("rows_dropped"),
        F.count(F.when(~F.col("_dropped"), 1)).alias("rows_kept"))
    return per_file.select(
        F.lit(feed_name).alias("feed"), "file_name", "arrived_at", "rows_read", "rows_dropped",
        (F.col("rows_read") - F.col("rows_dropped") - F.col("rows_kept")).alias("rows_duplicate"),
        "rows_kept")


# ---------------------------------------------------------------- customers

def customer_feed_groups(feed: DataFrame) -> DataFrame:
    """One row per distinct cleaned record of a file, plus one per file for dropped rows.

    Columns: the cleaned record (first ``record_no`` and its ``arrived_at``),
    ``_dropped`` and ``_rows`` (how many landed rows the group stands for).
    Dropped rows keep no values, so a file's dropped rows form one group.
    Both the cleaned feed and the per-file counts come from this one pass.
    """
    require_columns(feed, CUSTOMER_REQUIRED, "customer feed")
    raw = _tokens_to_null(feed, CUSTOMER_DATA_COLUMNS)
    dropped = raw["customer_id"].isNull() | raw["mobile_number"].isNull()
    normal = raw.select(
        *META,
        dropped.alias("_dropped"),
        *[F.when(~dropped, value).alias(name) for name, value in (
            ("customer_id", F.col("customer_id")),
            ("customer_name", tidy_label("customer_name")),
            ("mobile_number", digits_only("mobile_number")),
            ("region", tidy_label("region")),
            ("email", F.col("email")))],
    )
    return _group_copies(normal, CUSTOMER_DATA_COLUMNS)


def clean_customer_feed(feed: DataFrame) -> DataFrame:
    """Clean raw customer records.

    Null tokens become null; rows without customer_id or mobile_number are
    dropped; the phone keeps its digits (null if none, and the row stays);
    name and region are stripped and title-cased per letter run, blank to
    null; customer_id and email are kept as landed. Within a file, copies of
    a record keep the smallest record_no.
    """
    return cleaned_from_groups(customer_feed_groups(feed), CUSTOMER_DATA_COLUMNS)


def rejected_customer_rows(feed: DataFrame) -> DataFrame:
    """The customer records cleaning drops, once each, with the first reason that applies."""
    require_columns(feed, CUSTOMER_REQUIRED, "customer feed")
    raw = with_optional(feed, CUSTOMER_DATA_COLUMNS)
    tokens = raw.select(
        "file_name", "record_no", "customer_id", "mobile_number",
        null_if_token("customer_id").alias("_cid"), null_if_token("mobile_number").alias("_mob"),
    )
    reason = (F.when(F.col("_cid").isNull(), F.lit("null_customer_id"))
              .when(F.col("_mob").isNull(), F.lit("null_mobile_number")))
    out = tokens.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return (out.select("file_name", "record_no", "customer_id", "mobile_number", "reason")
            .dropDuplicates(["file_name", "record_no"]))


# ------------------------------------------------------------------- orders

def _order_drop_reason() -> Column:
    return (F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
            .when(F.col("mobile_number").isNull(), F.lit("null_mobile_number"))
            .when(F.col("order_date_time").isNull(), F.lit("null_order_date_time"))
            .when(F.col("_ts").isNull(), F.lit("bad_order_date_time")))


def order_feed_groups(feed: DataFrame) -> DataFrame:
    """As ``customer_feed_groups``, for order lines (a line without id, phone or
    a parsable time is dropped)."""
    require_columns(feed, ORDER_REQUIRED, "order feed")
    raw = _tokens_to_null(feed, ORDER_DATA_COLUMNS)
    timed = raw.withColumn("_ts", parse_local_timestamp("order_date_time"))
    dropped = _order_drop_reason().isNotNull()
    normal = timed.select(
        *META,
        dropped.alias("_dropped"),
        *[F.when(~dropped, value).alias(name) for name, value in (
            ("order_id", F.col("order_id")),
            ("mobile_number", digits_only("mobile_number")),
            ("order_date_time", F.col("_ts")),
            ("sku_id", F.col("sku_id")),
            ("sku_count", parse_quantity("sku_count")),
            ("total_amount", parse_amount("total_amount")))],
    )
    return _group_copies(normal, ORDER_DATA_COLUMNS)


def clean_order_feed(feed: DataFrame) -> DataFrame:
    """Clean raw order lines.

    Null tokens become null; lines without order_id, phone or a parsable
    time are dropped; the phone keeps its digits; the time is read as an
    ISO-8601 wall-clock value; amount and quantity are parsed leniently (bad
    values become null, the line stays); order_id and sku_id are kept as
    landed. Within a file, copies of a line keep the smallest record_no.
    """
    return cleaned_from_groups(order_feed_groups(feed), ORDER_DATA_COLUMNS)


def rejected_order_lines(feed: DataFrame) -> DataFrame:
    """The order records cleaning drops, once each, with the first reason that applies."""
    require_columns(feed, ORDER_REQUIRED, "order feed")
    raw = with_optional(feed, ORDER_DATA_COLUMNS)
    tokens = raw.select(
        "file_name", "record_no",
        F.col("order_id").alias("_raw_order_id"),
        F.col("mobile_number").alias("_raw_mobile_number"),
        F.col("order_date_time").alias("_raw_order_date_time"),
        null_if_token("order_id").alias("order_id"),
        null_if_token("mobile_number").alias("mobile_number"),
        null_if_token("order_date_time").alias("order_date_time"),
    ).withColumn("_ts", parse_local_timestamp("order_date_time"))
    out = tokens.withColumn("reason", _order_drop_reason()).where(F.col("reason").isNotNull())
    return (out.select("file_name", "record_no",
                       F.col("_raw_order_id").alias("order_id"),
                       F.col("_raw_mobile_number").alias("mobile_number"),
                       F.col("_raw_order_date_time").alias("order_date_time"),
                       "reason")
            .dropDuplicates(["file_name", "record_no"]))


# ------------------------------------------------------------------- counts

def customer_file_counts(feed: DataFrame) -> DataFrame:
    """Per customer file: rows read, dropped by cleaning, removed as copies, and kept."""
    return file_counts_from_groups(customer_feed_groups(feed), "customers")


def order_file_counts(feed: DataFrame) -> DataFrame:
    """Per order file: rows read, dropped by cleaning, removed as copies, and kept."""
    return file_counts_from_groups(order_feed_groups(feed), "orders")


def feed_file_counts(customer_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Row accounting for every landed feed file of both feeds."""
    return customer_file_counts(customer_feed).unionByName(order_file_counts(order_feed))


def summarise_file_counts(per_file: DataFrame, table: str) -> DataFrame:
    """Roll per-file counts up to one row for a table."""
    return per_file.agg(
        F.lit(table).alias("table"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("rows_dropped"), F.lit(0)).cast("bigint").alias("rows_dropped"),
        F.coalesce(F.sum("rows_duplicate"), F.lit(0)).cast("bigint").alias("rows_duplicate"),
        F.coalesce(F.sum("rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
    )

"""Relational tables over JDBC: parallel range reads and a staged, set-based upsert.

Spark's JDBC writer has no upsert and no transaction spanning its tasks, so
an upsert writes the rows to a staging table first and then applies one
set-based statement inside the database, which is atomic there. The
statement below is MySQL's ``INSERT ... SELECT ... ON DUPLICATE KEY UPDATE``;
other databases would use ``MERGE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table_in_ranges(spark: SparkSession, url: str, table: str, properties: dict,
                         column: str | None = None, lower_bound: int | None = None,
                         upper_bound: int | None = None, num_partitions: int | None = None,
                         predicates: Sequence[str] | None = None) -> DataFrame:
    """Read a table with many parallel queries.

    Either a numeric/date ``column`` split into ``num_partitions`` ranges
    between the bounds, or explicit ``predicates`` (one query each, e.g.
    ``MOD(CRC32(order_id), 16) = 3`` for a text key). The predicates must
    cover every row exactly once; each range is read in its own task.
    """
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties)
    if column:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def hash_range_predicates(key: str, parts: int) -> list[str]:
    """Predicates splitting a text key into ``parts`` disjoint hash ranges (MySQL)."""
    return [f"MOD(CRC32({key}), {parts}) = {i}" for i in range(parts)]


def stage_rows(df: DataFrame, url: str, staging_table: str, properties: dict) -> None:
    """Write the upsert rows to a staging table, replacing its previous content."""
    df.write.jdbc(url, staging_table, mode="overwrite", properties=properties)


def upsert_statement(target: str, staging: str, columns: Sequence[str],
                     key: Sequence[str]) -> str:
    """The one set-based statement that applies a staged upsert (MySQL dialect)."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = VALUES({c})" for c in columns if c not in key)
    return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {updates}")

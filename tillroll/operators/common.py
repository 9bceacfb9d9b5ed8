"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column the input lacks.

    Runs on the schema only, before any row is touched.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def with_optional(df: DataFrame, columns: Iterable[str], dtype: str = "string") -> DataFrame:
    """Add absent optional columns as typed nulls, leaving present ones alone."""
    absent = {c: F.lit(None).cast(dtype) for c in columns if c not in df.columns}
    return df.withColumns(absent) if absent else df


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a key: a 64-bit hash of its parts (nulls included) modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the keys appear once in the output.

    For outer joins the key value is taken from whichever side has the row.
    """
    la, ra = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = la.join(ra, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    key_cols = []
    for k in keys:
        if how in ("inner", "left", "left_outer", "leftouter"):
            key_cols.append(F.col(f"_l.{k}").alias(k))
        elif how in ("right", "right_outer", "rightouter"):
            key_cols.append(F.col(f"_r.{k}").alias(k))
        else:
            key_cols.append(F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k))
    rest_l = [F.col(f"_l.{c}").alias(c) for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)

"""Dense 1-based positions in a global sort order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the sorted rows are checkpointed (so partition contents are fixed),
each partition's row count is taken, and a row's position is the rows in
earlier partitions plus its index inside its own partition. Only one row per
partition ever reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the row's 1-based position under ``order`` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    tagged = fixed.select("*", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_mono"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                           .alias("_offset"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_offset") + within + 1).cast("int").alias(name))

"""Customer ids that belong together: one person registered more than once.

Ids that have shared a phone, at any time, belong to one group, and so do chains
of such ids. Every id starts as its own group. In each step an id takes the least
group among the ids it shares a phone with, tells it to the group it was in, and
then moves on to the group that its new group has joined. Chains halve with each
step, so the number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def _joined_groups(links: DataFrame) -> DataFrame:
    """``customer_id`` and ``group_id`` for ids that share a phone, given as (customer_id, mobile_number)."""
    groups = links.select("customer_id").distinct().withColumn("group_id", F.col("customer_id"))
    while True:
        least = links.join(groups, "customer_id").groupBy("mobile_number").agg(F.min("group_id").alias("told"))
        heard = links.join(least, "mobile_number").groupBy("customer_id").agg(F.min("told").alias("told"))
        known = groups.join(heard, "customer_id").checkpoint()
        news = known.select("customer_id", "told").union(known.select("group_id", "told")).groupBy(
            "customer_id").agg(F.min("told").alias("told"))
        moved = known.drop("told").join(news, "customer_id").select(
            "customer_id", F.col("group_id").alias("before"), F.least("group_id", "told").alias("joined")).checkpoint()
        ends = moved.select(F.col("customer_id").alias("joined"), F.col("joined").alias("group_id"))
        after = moved.join(ends, "joined").select("customer_id", "before", "group_id").checkpoint()
        groups = after.select("customer_id", "group_id")
        if after.where("before <> group_id").isEmpty():
            return groups


def customer_identity_groups(records: DataFrame) -> DataFrame:
    """One row per distinct ``customer_id`` of ``records``: its group and the group's size.

    ``records`` ties ids to phones (``customer_id``, ``mobile_number``); a null
    phone ties nothing. ``group_id`` is the smallest id of the group.
    """
    ensure_checkpoint_dir(records.sparkSession)
    ties = records.select("customer_id", "mobile_number").distinct().checkpoint()
    shared = ties.where(F.col("mobile_number").isNotNull()).groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("ids")).where("ids > 1").select("mobile_number")
    groups = _joined_groups(ties.join(shared, "mobile_number").select("customer_id", "mobile_number").checkpoint())
    every = ties.select("customer_id").distinct().join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id"))
    return every.join(every.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select(
        "customer_id", "group_id", "group_size")

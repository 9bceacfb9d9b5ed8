"""Who held what, and when: customer history and the orders it explains.

The masters keep only a customer's latest record. The history keeps every
earlier one with the time it applied, so an order can be credited to the
customer who held its phone when it was placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import AMOUNT_TYPE, CUSTOMER_MASTER_COLUMNS, SUM_TYPE
from tillroll.operators.merge import POS, customer_feed_rows, customer_master_rows, keep_last


def customer_history(master: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """One row per customer and longest run of equal (name, phone, region).

    ``valid_from`` is when the run began (null: with the master row) and
    ``valid_to`` when the next one did (null: current). Of a customer's records
    that landed at the same time only the last counts. The current rows are
    exactly the customer master after merging the feed.
    """
    rows = customer_master_rows(master).unionByName(customer_feed_rows(cleaned_feed))
    states = keep_last(rows.withColumn("valid_from", F.col(f"{POS}.arrived_at")),
                       ["customer_id", "valid_from"])
    by_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    state = F.struct(*CUSTOMER_MASTER_COLUMNS[1:])
    begins = states.withColumn("_before", F.lag(state).over(by_time)).where(
        ~state.eqNullSafe(F.col("_before")))
    return begins.select(*CUSTOMER_MASTER_COLUMNS, "valid_from",
                         F.lead("valid_from").over(by_time).alias("valid_to"))


def _blocks(first: str, end: str) -> Column:
    """The numbers from ``first`` up to ``end`` as few aligned blocks of 1, 2, 4, ... numbers."""
    return F.expr(f"""flatten(transform(sequence(0, length(bin({end} - {first})) - 1), level -> transform(
        filter(array(struct(shiftright({first} + shiftleft(1, level) - 1, level) AS block, 1 AS odd),
                     struct(shiftright({end}, level) - 1 AS block, 0 AS odd)),
               b -> b.block % 2 = b.odd
                    AND shiftright({first} + shiftleft(1, level) - 1, level) < shiftright({end}, level)),
        b -> struct(level, b.block AS block))))""")


def phone_holders_over_time(history: DataFrame) -> DataFrame:
    """Per phone each time ``since`` at which its holders change (null: from the start), and the ``holder`` from then on.

    Of several customers who hold a phone at once the greatest customer_id
    counts; ``holder`` is null while nobody does. A phone's times are numbered,
    and each customer's span of them is cut into aligned blocks. A time lies in
    one block of each size, so spans and times meet in an ordinary join, without
    pairing all holders of a phone.
    """
    ends = history.where(F.col("mobile_number").isNotNull()).select(
        "mobile_number", F.struct("customer_id", "region").alias("holder"), "valid_from", F.explode(F.array(
            F.struct(F.when(F.col("valid_from").isNull(), 0).otherwise(1).alias("era"), F.col("valid_from").alias("time")),
            F.struct(F.when(F.col("valid_to").isNull(), 2).otherwise(1).alias("era"), F.col("valid_to").alias("time"))))
        .alias("end"))
    of_phone = Window.partitionBy("mobile_number")
    placed = ends.withColumn("place", F.dense_rank().over(of_phone.orderBy("end")))
    spans = (placed.groupBy("mobile_number", "holder", "valid_from")
             .agg(F.min("place").alias("first"), F.max("place").alias("end"))
             .select("mobile_number", "holder", F.inline(_blocks("first", "end"))))
    times = (placed.where(F.col("end.era") < 2).groupBy("mobile_number", "place").agg(F.first("end.time").alias("since"))
             .withColumn("last", F.max("place").over(of_phone))
             .select("mobile_number", "since", F.posexplode(F.expr(
                 "transform(sequence(0, length(bin(last))), level -> shiftright(place, level))")).alias("level", "block")))
    return (times.join(spans.groupBy("mobile_number", "level", "block").agg(F.max("holder").alias("holder")),
                       ["mobile_number", "level", "block"], "left")
            .groupBy("mobile_number", "since").agg(F.max("holder").alias("holder")))


def orders_by_customer_at_order_time(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer who held its phone then, and the one who holds it now.

    Phone and time are those of the order's last line. Of several holders the
    greatest customer_id counts; a null phone matches nobody. Each order takes
    the last change of its phone's holder before it. Orders are dealt out by
    phone and day, and every day opens with the holder it begins with, so a
    busy phone is spread over many tasks.
    """
    orders = lines.groupBy("order_id").agg(
        F.max(F.struct("line_no", "mobile_number", "order_date_time")).alias("_last"),
        F.coalesce(F.max(F.coalesce("total_amount", F.lit(0))), F.lit(0)).cast(AMOUNT_TYPE)
        .alias("order_total"),
    ).select("order_id", "_last.mobile_number", "_last.order_date_time", "order_total")
    # a state is never null itself, so that a phone without a holder counts as a change too
    changes = phone_holders_over_time(history).select(
        "mobile_number", F.col("since").alias("time"), F.struct("holder").alias("state"))
    days = lines.where(F.col("mobile_number").isNotNull()).select(
        "mobile_number", F.to_date("order_date_time").cast("timestamp_ntz").alias("time"), F.lit(True).alias("opens")).distinct()
    by_time = Window.partitionBy("mobile_number").orderBy(F.asc_nulls_first("time"), F.asc_nulls_first("opens"))
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    openings = (changes.unionByName(days, allowMissingColumns=True)
                .withColumn("now", F.last("state", ignorenulls=True).over(whole))
                .withColumn("state", F.last("state", ignorenulls=True).over(by_time))
                .where("opens").select("mobile_number", "time", "state", "now", F.lit(0).alias("turn")))
    events = (openings.unionByName(changes.withColumn("turn", F.lit(1)), allowMissingColumns=True)
              .unionByName(orders.withColumnRenamed("order_date_time", "time").withColumn("turn", F.lit(2)),
                           allowMissingColumns=True))
    of_day = Window.partitionBy("mobile_number", F.to_date("time")).orderBy("time", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.withColumns({"then": F.last("state", ignorenulls=True).over(of_day),
                                "now": F.last("now", ignorenulls=True).over(of_day)}).where(F.col("turn") == 2)
    return found.select("order_id", F.col("time").alias("order_date_time"),
                        F.col("then.holder.customer_id").alias("customer_then"),
                        F.col("then.holder.region").alias("region_then"),
                        F.col("now.holder.customer_id").alias("customer_now"), "order_total")


def _phone_core(phone: Column) -> Column:
    """A phone without the country code 91, or without the 0 that a trailing ``.0`` leaves."""
    return (F.when((F.length(phone) == 12) & phone.startswith("91"), F.right(phone, F.lit(10)))
            .when((F.length(phone) == 11) & phone.endswith("0"), F.left(phone, F.lit(10)))
            .otherwise(phone))


def orders_per_phone(lines: DataFrame) -> DataFrame:
    """Per order phone the orders that have it and their value, each at its greatest amount."""
    per_order = lines.groupBy("order_id").agg(
        F.max(F.coalesce("total_amount", F.lit(0))).alias("value"),
        F.collect_set("mobile_number").alias("phones"))
    return (per_order.select("value", F.explode("phones").alias("mobile_number"))
            .groupBy("mobile_number")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast(SUM_TYPE).alias("order_value")))


def unmatched_phone_repairs(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Order phones that match no customer as typed, but do once reduced to their core.

    One row per such phone: the customer meant (the greatest id with that
    core), how many customers share the core, and the orders and value at stake.
    An order counts at its greatest amount, once for each of its phones.
    """
    known = customers.where(F.col("mobile_number").isNotNull()).select("customer_id", "mobile_number")
    cores = known.groupBy(_phone_core(F.col("mobile_number")).alias("core_number")).agg(
        F.max("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("candidates"))
    unmatched = orders_per_phone(lines).join(known, "mobile_number", "left_anti").withColumn(
        "core_number", _phone_core(F.col("mobile_number")))
    return unmatched.join(cores, "core_number").select(
        "mobile_number", "core_number", "customer_id", "candidates", "orders", "order_value")

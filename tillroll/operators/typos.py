"""Order phones that miss a customer's phone by one digit.

Two texts of equal length differ in one place exactly if they are equal without
it, and one is the other with a digit more exactly if leaving out that digit makes
them equal. So each phone is filed under the forms it has with one digit left out,
and phones that share a form meet in an ordinary join. A phone has about a dozen
forms, and few phones share one, however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.history import orders_per_phone


def _without_one(phone: Column) -> Column:
    """Each place of a phone's digits with the phone as it is without it."""
    places = F.filter(F.sequence(F.lit(0), F.length(phone)), lambda i: i > 0)
    return F.transform(places, lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(phone, F.lit(1), i - 1), F.substring(phone, i + 1, F.length(phone))).alias("form")))


def _way(mistake: str, place: Column, form: Column) -> Column:
    return F.struct(F.lit(mistake).alias("mistake"), place.alias("place"), form.alias("form"))


def _forms(phones: DataFrame, whole: str, shortened: str) -> DataFrame:
    """Distinct phones under their forms; ``whole`` and ``shortened`` name what meeting there means.

    Repeated forms are dropped within each phone, so no task holds the forms of many.
    """
    phone = F.col("mobile_number")
    left_out = _without_one(phone)
    ways = F.concat(F.transform(left_out, lambda f: _way("wrong", f["place"], f["form"])),
                    F.transform(F.array_distinct(left_out["form"]), lambda form: _way(shortened, F.lit(0), form)),
                    F.array(_way(whole, F.lit(0), phone)))
    return phones.select(phone, F.explode(ways).alias("way")).select(phone, "way.*")


def mistyped_order_phones(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Unmatched order phones that are one digit from exactly one customer phone.

    ``mistake`` tells whether the digit is wrong, extra or missing in the order.
    ``customer_id`` is the greatest id that holds ``customer_mobile``. An order
    counts at its greatest amount, once for each of its phones.
    """
    held = customers.where(F.col("mobile_number").isNotNull()).groupBy("mobile_number").agg(
        F.max("customer_id").alias("customer_id"))
    unmatched = orders_per_phone(lines).join(held, "mobile_number", "left_anti")
    typed = _forms(unmatched.select("mobile_number"), "missing", "extra")
    meant = _forms(held.select("mobile_number"), "extra", "missing").withColumnRenamed("mobile_number", "customer_mobile")
    # phones are few bytes and their forms many, so they are dealt out by form rather than sent to every task
    close = typed.join(meant.hint("merge"), ["mistake", "place", "form"]).groupBy("mobile_number").agg(
        F.min("customer_mobile").alias("customer_mobile"), F.max("customer_mobile").alias("_other"),
        F.min("mistake").alias("mistake")).where(F.col("customer_mobile") == F.col("_other"))
    return unmatched.join(close, "mobile_number").join(
        held.withColumnRenamed("mobile_number", "customer_mobile"), "customer_mobile").select(
        "mobile_number", "customer_mobile", "mistake", "customer_id", "orders", "order_value")

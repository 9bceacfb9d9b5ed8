import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    digits_only, null_if_token, parse_amount, parse_local_timestamp, parse_quantity, tidy_label,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_null_tokens_are_exact(spark):
    got = _apply(spark, null_if_token, ["NA", "na", " NA", "None", "none", "", "x", None])
    assert got == [None, "na", " NA", None, "none", None, "x", None]


def test_digits_only(spark):
    # Made-up phone texts in the formats the feeds carry.
    got = _apply(spark, digits_only,
                 ["+91 12-3", "007", "abc", "(600) 256-3226", "6008478268.0", "600 4713720", None])
    assert got == ["91123", "007", None, "6002563226", "60084782680", "6004713720", None]


def test_digits_only_is_idempotent(spark):
    once = _apply(spark, digits_only, ["+91 98765-43210", "12.3"])
    assert _apply(spark, digits_only, once) == once


def test_tidy_label_title_cases_letter_runs(spark):
    got = _apply(spark, tidy_label, [
        "o'brien", "mary-jane SMITH", " \tnorth ", " WEST ", "   ", "zoë qudorper",
        "çelvin", "a1b", None, "x  y"])
    assert got == ["O'Brien", "Mary-Jane Smith", "North", "West", None, "Zoë Qudorper",
                   "Çelvin", "A1B", None, "X  Y"]


def test_tidy_label_is_idempotent(spark):
    values = ["o'brien", "mary-jane SMITH", "kapertris-passa, beli", "ÉLAN  d'arc"]
    once = _apply(spark, tidy_label, values)
    assert _apply(spark, tidy_label, once) == once


def test_parse_local_timestamp(spark):
    got = _apply(spark, parse_local_timestamp, [
        "2025-01-02T03:04:05", "2025-01-02 03:04:05", " 2025-01-02T03:04:05", "2025-01-02",
        "2025-01-02T03:04:05.250", "2025-01-02T03:04:05Z", "2025-01-02T03:04:05+05:30",
        "2025-02-30T00:00:00", "2025-13-01", "31/12/2024 10:00", "junk", "", "2025-01-02T03:04",
        "2023-05-1", None])
    assert got == [
        dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2, 3, 4, 5),
        dt.datetime(2025, 1, 2, 3, 4, 5), dt.datetime(2025, 1, 2),
        dt.datetime(2025, 1, 2, 3, 4, 5, 250000), dt.datetime(2025, 1, 2, 3, 4, 5),
        dt.datetime(2025, 1, 2, 3, 4, 5), None, None, None, None, None, None, None, None]


def test_parse_amount(spark):
    got = _apply(spark, parse_amount, [
        "7450", "7450.00", " 862.17 ", "1e3", "1,200", "NaN", "inf", "₹450", "abc", "-5",
        "0.125", "", "+3.5", ".5"])
    assert got == [Decimal("7450.00"), Decimal("7450.00"), Decimal("862.17"), Decimal("1000.00"),
                   None, None, None, None, None, Decimal("-5.00"), Decimal("0.13"), None,
                   Decimal("3.50"), Decimal("0.50")]


def test_parse_quantity(spark):
    got = _apply(spark, parse_quantity, ["2", "2.0", "2.5", "x", "0", "-1", "1e3", "1.00", None])
    assert got == [2, 2, None, None, 0, -1, 1000, 1, None]


def test_no_python_udf_in_cleaning_plan(spark):
    from tillroll.operators.clean import clean_order_feed
    df = spark.createDataFrame(
        [("f", 1, dt.datetime(2025, 1, 1), "o", "1", "2025-01-01", "s", "1", "2")],
        "file_name string, record_no int, arrived_at timestamp_ntz, order_id string, "
        "mobile_number string, order_date_time string, sku_id string, sku_count string, "
        "total_amount string")
    plan = clean_order_feed(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


@pytest.mark.parametrize("value", ["2025-01-02T03:04:05", "2025-01-02"])
def test_parse_timestamp_is_stable(spark, value):
    first = _apply(spark, parse_local_timestamp, [value])[0]
    assert _apply(spark, parse_local_timestamp, [first.isoformat(sep=" ")])[0] == first


def test_title_casing_twice_changes_nothing(spark):
    from tillroll.functions.text import title_case_letter_runs
    names = ["İSTANBUL", "ŉa", "ßen", "ǆep", "aİb", "o'BRIEN", "mary-jane  SMITH", "éCOLE", "a\nb", "ΑΣ", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", title_case_letter_runs("n").alias("once"))
    rows = {r["n"]: r for r in df.select("*", title_case_letter_runs("once").alias("twice")).collect()}
    assert all(r["once"] == r["twice"] for r in rows.values())
    assert rows["İSTANBUL"]["once"] == "İstanbul"
    assert rows["o'BRIEN"]["once"] == "O'Brien"
    assert rows["mary-jane  SMITH"]["once"] == "Mary-Jane  Smith"

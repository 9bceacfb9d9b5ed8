"""Versions of stored tables: commits by several writers, clean-up, and what changed between them."""

import os

import pytest

from tillroll import jobs
from tillroll.plans.changes import export_changes, mark_exported
from tillroll.plans.ingest import CUSTOMERS, ORDER_LINES, ingest_feeds, store_masters
from tillroll.plans.lookup import look_up_orders, store_by_order
from tillroll.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return {n: read_table(spark, folder, n) for n in ("customer_master", "order_master", "customer_feed", "order_feed")}


def test_the_day_runs_as_separate_jobs_on_one_store(spark, data_root, as_of_2026, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    together = jobs.daily_end_to_end(spark, folder).collect()
    spark.conf.set("tillroll.store", str(tmp_path / "store"))
    try:
        merged = {r["table"]: r["master_rows"] for r in jobs.ingest_daily_batch(spark, folder).collect()}
        loaded = {r["table"]: r for r in jobs.load_warehouse(spark, folder).collect()}
        assert loaded["customers"]["inserted"] + loaded["customers"]["updated"] + loaded["customers"][
            "unchanged"] == merged["customers"]
        assert sorted(map(tuple, jobs.kpi_report(spark, folder).collect()), key=str) == sorted(map(tuple, together), key=str)
        again = {r["table"]: r for r in jobs.load_warehouse(spark, folder).collect()}
        assert all(r["inserted"] == r["updated"] == 0 for r in again.values())
    finally:
        spark.conf.unset("tillroll.store")

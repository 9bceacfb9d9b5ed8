"""The backlog worked off in yearly runs equals one run over all files."""

import datetime as dt
import os

from tillroll import jobs
from tillroll.plans import backlog
from tillroll.plans.ingest import CUSTOMERS, ORDER_LINES, ingest_feeds, store_masters
from tillroll.sources.tables import read_table


def test_the_last_yearly_report_equals_one_over_all_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    reports = jobs.yearly_backlog_reports(spark, folder)
    years = backlog.arrival_years(read_table(spark, folder, "customer_feed"), read_table(spark, folder, "order_feed"))
    last, as_of = years[-1]
    assert {r["year"] for r in reports.select("year").distinct().collect()} == {year for year, _ in years}
    whole = jobs.daily_end_to_end(spark, folder, as_of=as_of)
    assert sorted(map(str, reports.where(reports.year == last).drop("year").collect())) == sorted(map(str, whole.collect()))

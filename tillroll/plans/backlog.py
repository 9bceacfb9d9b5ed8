"""Working off a backlog of feed files year by year on one store.

Each year is a run of its own: it reads that year's files and builds on what the
run before has stored, so a run that fails is repeated alone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.ingest import ingest_feeds
from tillroll.sources.store import TableStore

BACKFILL_SCHEMA = "year int, table string, added bigint, changed bigint, master_rows bigint, kept boolean"


def arrival_years(*feeds: DataFrame) -> list[tuple[int, _dt.datetime]]:
    """Each calendar year in which a file arrived, earliest first, with the year's last arrival."""
    arrivals = None
    for feed in feeds:
        rows = feed.groupBy(F.year("arrived_at").alias("year")).agg(F.max("arrived_at").alias("last"))
        arrivals = rows if arrivals is None else arrivals.unionByName(rows)
    return [tuple(r) for r in arrivals.groupBy("year").agg(F.max("last")).orderBy("year").collect()]


def of_year(feed: DataFrame, year: int) -> DataFrame:
    """The records that arrived in ``year``, as a range that a Parquet scan can skip files by."""
    start, end = (F.lit(_dt.datetime(y, 1, 1)).cast("timestamp_ntz") for y in (year, year + 1))
    return feed.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))


def backfill_by_year(spark: SparkSession, store: TableStore, customer_feed: DataFrame,
                     order_feed: DataFrame, keep: int = 2) -> DataFrame:
    """Ingest both feeds in yearly runs into a store that holds the starting masters.

    Returns per year and master the rows ``added`` and ``changed``, its size
    ``master_rows`` after the run, and whether that version is ``kept``: only
    the last ``keep`` runs are, older ones are removed.
    """
    runs = []
    for year, _ in arrival_years(customer_feed, order_feed):
        run = ingest_feeds(spark, store, of_year(customer_feed, year), of_year(order_feed, year), count_changes=True)
        runs += [(year, table, *changes, run.version) for table, changes in run.changes.items()]
        store.retire(keep)
    return spark.createDataFrame([(*run[:5], store.holds(run[5])) for run in runs], BACKFILL_SCHEMA)


def yearly_reports(customer_feed: DataFrame, order_feed: DataFrame, ingest: Callable[[int], object],
                   load: Callable[[], object], report: Callable[[int, _dt.datetime], DataFrame]) -> DataFrame:
    """Run ``ingest``, ``load`` and ``report`` for each year of the backlog; returns all reports.

    Reports are as of the year's last arrival.
    """
    out = None
    for year, last in arrival_years(customer_feed, order_feed):
        ingest(year)
        load()
        rows = report(year, last).select(F.lit(year).alias("year"), "kpi", "item", "value")
        out = rows if out is None else out.unionByName(rows)
    return out

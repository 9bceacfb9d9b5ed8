"""Units each SKU will sell, from its own level and a season and trend shared by all.

Most SKUs sell too little to show a season of their own. So each has a level, its
mean monthly units, and all share one factor per month: the one that fits the units
of all SKUs best as a multiple of their levels. A line through these factors is the
trend, damped by half, and their mean ratio to it per calendar month is the season.
Only these factors, one per month of history, leave the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How much of the trend is carried on, and the weight of "no season" in units of a year of history.
TREND_KEPT = 0.5
SEASON_PRIOR = 0.25


def month_factors(factors: dict[int, float], start: int, first: int, months: int) -> list[float]:
    """Factors of ``months`` months from ``first`` on, given those from ``start`` to before it.

    Months are numbered by 12 * year + month - 1; one without sales has factor 0.
    """
    past = np.arange(start, first)
    seen = np.array([factors.get(int(m), 0.0) for m in past])
    slope = np.polyfit(past - past.mean(), seen, 1)[0] * TREND_KEPT if len(past) > 12 else 0.0

    def line(month):
        return np.maximum(seen.mean() + slope * (month - past.mean()), 0.1 * seen.mean())

    out = []
    for month in range(first, first + months):
        same = past % 12 == month % 12
        season = ((seen[same] / line(past[same])).sum() + SEASON_PRIOR) / (same.sum() + SEASON_PRIOR)
        out.append(float(line(month) * season))
    return out


def forecast_sku_units(lines: DataFrame, first: str, months: int = 3) -> DataFrame:
    """Forecast ``units`` per SKU for ``months`` months from ``first`` (yyyy-MM) on.

    One row per month and SKU with a line before ``first``; lines dated then or
    later are not read. A null quantity counts as 0.
    """
    spark = lines.sparkSession
    time = F.col("order_date_time")
    past = lines.where(time < F.lit(f"{first}-01 00:00:00").cast("timestamp_ntz")).select(
        "sku_id", (F.year(time) * 12 + F.month(time) - 1).alias("month"), "sku_count")
    monthly = past.where(F.col("sku_id").isNotNull()).groupBy("sku_id", "month").agg(
        F.sum(F.coalesce("sku_count", F.lit(0))).alias("units"))
    start = past.agg(F.min("month")).first()[0]
    year, month = map(int, first.split("-"))
    ahead = year * 12 + month - 1
    if start is None:
        return spark.createDataFrame([], "sku_id string, month string, units double")
    levels = monthly.groupBy("sku_id").agg((F.sum("units") / (ahead - start)).alias("level"))
    fitted = monthly.join(levels, "sku_id").groupBy("month").agg(F.sum(F.col("units") * F.col("level")).alias("fit"))
    scale = levels.agg(F.sum(F.col("level") * F.col("level"))).first()[0] or 1.0
    factors = month_factors({r["month"]: r["fit"] / scale for r in fitted.collect()}, start, ahead, months)
    coming = F.array(*[F.struct(F.lit(f"{m // 12}-{m % 12 + 1:02d}").alias("month"), F.lit(f).alias("factor"))
                       for m, f in enumerate(factors, ahead)])
    return levels.select("sku_id", "level", F.explode(coming).alias("next")).select(
        "sku_id", "next.month", (F.col("level") * F.col("next.factor")).alias("units"))

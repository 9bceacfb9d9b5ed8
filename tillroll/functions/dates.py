"""Calendar helpers for the reports."""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_TZ, LOOKBACK_DAYS


def month_label(c: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def resolve_as_of(as_of: str | _dt.datetime | None, tz: str = DEFAULT_TZ) -> _dt.datetime:
    """The wall-clock instant a trailing window ends at.

    An explicit value wins. Otherwise it is the current wall time in ``tz``,
    without its offset, which is how stored order times are written.
    """
    if as_of is None:
        return _dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None)
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of)
    return as_of.replace(tzinfo=None)


def lookback_cutoff(as_of: str | _dt.datetime | None, days: int = LOOKBACK_DAYS,
                    tz: str = DEFAULT_TZ) -> Column:
    """Inclusive lower bound of the trailing window, as a timestamp_ntz literal."""
    cutoff = resolve_as_of(as_of, tz) - _dt.timedelta(days=days)
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")

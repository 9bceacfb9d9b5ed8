"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is an independent statement of a query's result
over the same tables, registered as views under their table names. The test
suite runs it with DuckDB and compares the rows with the Spark job's.
``$as_of`` and ``$limit`` mark the report parameters.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources
from string import Template

from tillroll.config import DEFAULT_LIMIT, DEFAULT_TZ
from tillroll.functions.dates import resolve_as_of


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str, as_of: str | _dt.datetime | None = None,
                  limit: int = DEFAULT_LIMIT, tz: str = DEFAULT_TZ) -> str:
    """The reference SQL of ``name`` with the report parameters filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    stamp = resolve_as_of(as_of, tz).isoformat(sep=" ")
    return Template(text).safe_substitute(as_of=stamp, limit=int(limit))
